"""Reading landed files (zip archives and plain CSV) as a table of lines.

Input is a DataFrame of files with ``path`` and ``content`` (the layout of
``spark.read.format("binaryFile")``).  Each file is decoded on the executor
that holds its row, by a ``mapInPandas`` function that streams archive
members line by line and yields Arrow batches of at most ``BATCH_LINES``
lines, so a member is never materialised whole.  Everything after decoding
(headers, column binding, checks, typing) is ordinary Spark SQL.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BATCH_LINES = 50_000
CHECK_BYTES = 1 << 20

#: What damaged archives and members raise while they are read.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError)

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),       # zip, csv or other
    T.StructField("member", T.StringType()),     # archive member, null for plain files and markers
    T.StructField("line_no", T.LongType()),      # from 0 (header); null on marker rows
    T.StructField("data_no", T.LongType()),      # non-empty lines after the header, from 1
    T.StructField("line", T.StringType()),
    T.StructField("members", T.IntegerType()),   # archive member count on the marker row
    T.StructField("problem", T.StringType()),    # unreadable archive or member, on marker rows
])

_COLUMNS = [f.name for f in LINE_SCHEMA.fields]


def file_kind(path: str) -> str:
    if path.endswith(".zip"):
        return "zip"
    if path.endswith(".csv"):
        return "csv"
    return "other"


def numbered_lines(stream) -> Iterator[tuple[int, int | None, str]]:
    """(line_no, data_no, text) for each newline-terminated line of a binary stream."""
    data = 0
    for i, raw in enumerate(stream):
        if raw.endswith(b"\n"):
            raw = raw[:-1]
        if raw.endswith(b"\r"):
            raw = raw[:-1]
        number = None
        if i > 0 and raw:
            data += 1
            number = data
        yield i, number, raw.decode("utf-8", errors="replace")


def check_member(archive: zipfile.ZipFile, name: str) -> None:
    """Read a member to its end, a piece at a time, so that damage shows before any line is given."""
    with archive.open(name) as member:
        while member.read(CHECK_BYTES):
            pass


def decode_file(path: str, content: bytes, wanted_member: str | None = None) -> Iterator[tuple]:
    """Rows of ``LINE_SCHEMA`` for one landed file.

    Archives give one marker row (member count, or ``unreadable``) and the
    lines of every ``.csv`` member (only ``wanted_member`` when given) that
    can be read to its end; a damaged member gives an ``unreadable`` marker
    and no lines.  Plain ``.csv`` files give their lines; other files only a
    marker row.
    """
    kind = file_kind(path)
    if kind == "csv":
        yield (path, kind, None, None, None, None, None, None)
        for i, n, text in numbered_lines(io.BytesIO(content)):
            yield (path, kind, None, i, n, text, None, None)
        return
    if kind != "zip":
        yield (path, kind, None, None, None, None, None, None)
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [info.filename for info in archive.infolist()]
    except DAMAGE:
        yield (path, kind, None, None, None, None, None, "unreadable")
        return
    yield (path, kind, None, None, None, None, len(names), None)
    for name in names:
        if not name.endswith(".csv") or (wanted_member is not None and name != wanted_member):
            continue
        yield (path, kind, name, None, None, None, None, None)
        try:
            check_member(archive, name)
        except DAMAGE:
            yield (path, kind, name, None, None, None, None, "unreadable")
            continue
        with archive.open(name) as member:
            for i, n, text in numbered_lines(member):
                yield (path, kind, name, i, n, text, None, None)


def _decoder(wanted_member: str | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in decode_file(path, bytes(content), wanted_member):
                    buffer.append(row)
                    if len(buffer) >= BATCH_LINES:
                        yield pd.DataFrame(buffer, columns=_COLUMNS)
                        buffer = []
        if buffer:
            yield pd.DataFrame(buffer, columns=_COLUMNS)

    return decode


def archive_lines(files: DataFrame, wanted_member: str | None = None) -> DataFrame:
    """Every line of every landed file as rows of ``LINE_SCHEMA``.

    Decoding is a narrow step: each task decodes the files of its own input
    split (``binaryFile`` packs whole files into splits), so no file content
    crosses a shuffle.
    """
    return files.select("path", "content").mapInPandas(_decoder(wanted_member), LINE_SCHEMA)
