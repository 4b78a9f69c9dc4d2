"""compwatch: predictive-maintenance analytics for air-compressor sensor data on Spark.

Raw gateway CSV files and zip archives become typed readings in Parquet; the
readings are checked, profiled and scored with boosted-tree models; alerts
are written as timestamped log lines; and the same transforms run on batch
tables and on Structured Streaming sources.
"""

import sys

from pyspark import cloudpickle

# Python functions run on executors (pandas UDFs, mapInPandas) are shipped by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
