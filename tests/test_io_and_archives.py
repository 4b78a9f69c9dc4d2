"""Archives, CSV round trips and append-only logs, on small inputs built here."""

import datetime as dt
import io
import zipfile
from compwatch.plans import archive_queries
from compwatch.plans.archive_queries import file_report, ingest_rows, landed_lines, member_lines
from compwatch.sources import files

HEADER = ",timestamp,DV_pressure,Oil_temperature,Motor_current,COMP,Reservoir_pressure,unit\n"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _landed(spark):
    # Made-up landed files for the test: good, reordered, over-long, short and
    # truncated archives, archives without the readings member, plain files.
    good = HEADER + "0,2024-03-01 00:00:00,1.5,55.0,0.1,1.0,8.0,cpr-0001\n1,2024-03-01 00:00:10,NA,,7.2,0.0,8.1,CPR-0001\r\n"
    reordered = ",unit,COMP,Motor_current,Oil_temperature,DV_pressure,timestamp\n0,CPR-0002,1.0,0.5,50,2,2024-03-02 00:00:00\n"
    long_line = HEADER + "0,2024-03-01 00:00:00,1,2,3,1,8,CPR-1,extra\n"
    short = HEADER + "0,2024-03-01 00:00:00,1.5\n"
    no_motor = ",timestamp,DV_pressure,Oil_temperature,COMP,unit\n0,2024-03-01 00:00:00,1,2,1,CPR-1\n"
    files_ = [
        ("a/good.zip", _zip({"readings.csv": good, "notes.txt": "x"})),
        ("a/reordered.zip", _zip({"readings.csv": reordered, "readings_part2.csv": HEADER})),
        ("a/long.zip", _zip({"readings.csv": long_line})),
        ("a/short.zip", _zip({"readings.csv": short})),
        ("a/nomotor.zip", _zip({"readings.csv": no_motor})),
        ("a/other.zip", _zip({"readings_backup.dat": "x"})),
        ("a/broken.zip", _zip({"readings.csv": good})[:40]),
        ("a/header_only.zip", _zip({"readings.csv": HEADER})),
        ("a/plain.csv", good.encode()),
        ("a/readme.txt", b"hello"),
    ]
    return spark.createDataFrame(files_, "path string, content binary")


def test_status_report(spark):
    report = file_report(landed_lines(_landed(spark)))
    got = {r.path: (r.status, r.data_lines, r.members) for r in report.collect()}
    assert got["a/good.zip"] == ("ok", 2, 2)
    assert got["a/reordered.zip"] == ("ok", 1, 2)
    assert got["a/long.zip"][0] == "long_line"
    assert got["a/short.zip"] == ("ok", 1, 1)
    assert got["a/nomotor.zip"][0] == "missing_column"
    assert got["a/other.zip"] == ("missing_member", None, 1)
    assert got["a/broken.zip"] == ("unreadable", None, None)
    assert got["a/header_only.zip"] == ("empty", 0, 1)
    assert got["a/plain.csv"] == ("ok", 2, None)
    assert got["a/readme.txt"] == ("other_type", None, None)


def test_ingest_binds_by_name_and_nulls_tokens(spark):
    rows, rejected = ingest_rows(landed_lines(_landed(spark)))
    got = {(r.path, r.line_no): r for r in rows.collect()}
    assert got[("a/good.zip", 2)].DV_pressure is None and got[("a/good.zip", 2)].Oil_temperature is None
    assert got[("a/good.zip", 2)].unit == "CPR-0001"
    assert got[("a/reordered.zip", 1)].DV_pressure == "2" and got[("a/reordered.zip", 1)].unit == "CPR-0002"
    assert got[("a/short.zip", 1)].Oil_temperature is None and got[("a/short.zip", 1)].COMP is None
    assert {p for p, _ in got} == {"a/good.zip", "a/reordered.zip", "a/short.zip", "a/plain.csv"}
    assert {r.path for r in rejected.collect()} == {"a/long.zip", "a/nomotor.zip", "a/other.zip",
                                                    "a/broken.zip", "a/readme.txt"}


def test_member_scan(spark):
    lines = member_lines(_landed(spark))
    got = {(r.path, r.member, r.line_no): r.line for r in lines.collect()}
    assert got[("a/good.zip", "readings.csv", 0)] == HEADER.rstrip("\n")
    assert ("a/good.zip", "notes.txt", 0) not in got
    assert got[("a/good.zip", "readings.csv", 2)].endswith("CPR-0001")
    assert ("a/reordered.zip", "readings_part2.csv", 0) in got
    assert not any(p == "a/broken.zip" for p, _, _ in got)
    assert len([k for k in got if k[0] == "a/good.zip"]) == 3


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up raw values with commas, quotes, line breaks and spaces.
    rows = [(1, 1, "a,b", 'say "hi"', "line\nbreak", "  padded ", None, "x")]
    df = spark.createDataFrame(rows, files.NORMALIZED_CSV_SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, files.NORMALIZED_CSV_SCHEMA).collect()
    assert [tuple(r) for r in back] == rows


def test_blank_lines_do_not_count_as_data_lines(spark):
    text = HEADER + "0,2024-03-01 00:00:00,1,2,3,1,8,CPR-1\n\n1,2024-03-01 00:00:10,1,2,3,0,8,CPR-1\n"
    landed = spark.createDataFrame([("b/gap.csv", text.encode())], "path string, content binary")
    rows, _ = ingest_rows(landed_lines(landed))
    assert sorted((r.line_no, r.COMP) for r in rows.collect()) == [(1, "1"), (2, "0")]
    report = file_report(landed_lines(landed))
    assert report.first().data_lines == 2


def test_archives_to_typed_readings(spark, tmp_path):
    tables = tmp_path / "tables"
    _landed(spark).write.parquet(str(tables / "landed_files.parquet"))
    typed = archive_queries.archives_to_readings(spark, str(tables), str(tmp_path / "out"))
    got = {(r.path, r.line_no): r for r in typed.collect()}
    first = got[("a/good.zip", 1)]
    assert (first.unit, first.pressure, first.temperature, first.motor_current, first.air_intake) == \
        ("CPR-0001", 1.5, 55.0, 0.1, 1)
    assert first.timestamp == dt.datetime(2024, 3, 1, 0, 0, 0)
    second = got[("a/good.zip", 2)]
    assert second.pressure is None and second.temperature is None and second.air_intake == 0
    assert len(got) == 6


def test_inferred_scan_types_columns(spark, tmp_path):
    tables = tmp_path / "tables"
    _landed(spark).write.parquet(str(tables / "landed_files.parquet"))
    scan = archive_queries.csv_inferred_scan(spark, str(tables), str(tmp_path / "scan"))
    types = dict(scan.dtypes)
    assert types["line_no"] == "int" and types["Motor_current"] == "double" and types["unit"] == "string"
    assert types["timestamp"] == "timestamp"
    assert scan.count() == 6
