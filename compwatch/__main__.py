"""Run a job from the shell: ``python -m compwatch JOB --help`` lists its paths.

Paths may be any URI that Spark reads. Session settings come from ``spark-submit`` or the Spark
configuration; without one the job runs on this machine.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from compwatch.plans import jobs
from compwatch.session import build_session, ensure_utc


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a folder, with ``path`` and ``content``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


JOBS = {
    "etl": ("type a sensor CSV, write it as Parquet and publish it", ("csv", "readings", "published"),
            lambda spark, a: jobs.csv_to_readings(spark, a.csv, a.readings, a.published)),
    "train": ("fit the classifier on labelled readings and save it", ("readings", "model"),
              lambda spark, a: jobs.train_from_readings(spark, a.readings, a.model)),
    "score": ("score requests with a saved model and append alert lines", ("model", "requests", "results", "alerts"),
              lambda spark, a: jobs.score_with_saved_model(spark, a.model, spark.read.parquet(a.requests), a.alerts, a.results)),
    "archives-to-alerts": ("everything from landed archives to alert lines", ("landing", "output", "alerts"),
                           lambda spark, a: jobs.archives_to_alerts(spark, landed_files(spark, a.landing), a.output, a.alerts)),
}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m compwatch", description=__doc__)
    names = parser.add_subparsers(dest="job", required=True)
    for name, (purpose, paths, _) in JOBS.items():
        own = names.add_parser(name, help=purpose, description=purpose)
        for path in paths:
            own.add_argument(path, help=f"path or URI of the {path}")
    found = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    ensure_utc(spark)
    JOBS[found.job][2](spark, found)


if __name__ == "__main__":
    main()
