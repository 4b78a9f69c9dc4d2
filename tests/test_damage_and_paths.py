"""Damaged inputs, line breaks at the end of values, and jobs that get only paths. All inputs are made up."""

import io
import zipfile

import pytest
from compwatch.sources.archives import decode_file
from compwatch.sources.files import current_version, write_new_version


def test_corrupt_compressed_data_is_unreadable():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("readings.csv", "".join(f"{i},{i * i}\n" for i in range(3000)))
    whole = data.getvalue()
    for at in range(60, 4000, 100):
        broken = whole[:at] + bytes(b ^ 0x5A for b in whole[at : at + 40]) + whole[at + 40 :]
        assert list(decode_file("a.zip", broken))[-1][-1] == "unreadable"


def test_versions_point_to_the_last_complete_one(spark, tmp_path):
    first = write_new_version(spark.range(3), str(tmp_path))
    assert current_version(spark, str(tmp_path)) == first
    second = write_new_version(spark.range(4), str(tmp_path))
    assert current_version(spark, str(tmp_path)) == second
