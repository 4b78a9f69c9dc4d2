"""Landed archives as a batch and as a stream source."""

import io
import os
import zipfile

import pytest

from compwatch.plans import archive_queries as A
from compwatch.sources.archive_source import ArchiveSource
from compwatch.sources.archives import archive_lines

HEADER = ",timestamp,DV_pressure,Oil_temperature,Motor_current,COMP,unit\n"


def readings_csv(first, rows):
    """Readings made up for the test."""
    return HEADER + "".join(f"{i},2024-03-01 00:00:{i:02d},{first + i},50.5,NA,1.0,cpr-0001\n" for i in range(rows))


def zipped(**members):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name.replace("_", "."), text)
    return held.getvalue()


def damaged(content):
    """The archive with bytes of its first member made wrong on purpose."""
    return content[:60] + b"\xff" * 12 + content[72:]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing" / "day"
    folder.mkdir(parents=True)

    def land(second, **files):
        for name, content in files.items():
            path = folder / name.replace("_", ".")
            path.write_bytes(content)
            os.utime(path, (1_700_000_000 + second,) * 2)
        return str(tmp_path / "landing")

    return land


FILES = {
    "a_zip": zipped(readings_csv=readings_csv(1, 20), other_csv="x\n", note_txt="hello"),
    "b_zip": damaged(zipped(readings_csv=readings_csv(2, 50))), "c_zip": b"no archive", "d_zip": zipped(note_txt="none"),
    "e_csv": readings_csv(3, 5).encode(), "f_txt": b"?", "g_zip": zipped(readings_csv=HEADER),
}


def test_source_gives_the_lines_of_decoded_files(spark, landing):
    folder = landing(1, **FILES)
    spark.dataSource.register(ArchiveSource)
    found = spark.read.format("landed_archives").load(folder)
    assert found.rdd.getNumPartitions() == 8  # both tables of the first archive are partitions
    files = spark.createDataFrame([("day/" + name.replace("_", "."), bytearray(content)) for name, content in FILES.items()], "path string, content binary")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(found) == rows(archive_lines(files))
    assert found.where("problem is not null").select("path").distinct().count() == 2
