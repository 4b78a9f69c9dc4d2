"""A folder of landed archives as a Spark data source, for batches and for streams.

    spark.dataSource.register(ArchiveSource)
    spark.read.format("landed_archives").load("s3://bucket/landing")
    spark.readStream.format("landed_archives").option("member", "readings.csv").load("/landing")

The rows are those of :data:`compwatch.sources.archives.LINE_SCHEMA`, with paths relative to the folder.
Every archive member is a partition of its own and is read from storage piece by piece, so neither an
archive nor a member is ever held whole. A damaged archive or member gives a row that says so.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from compwatch.sources.archives import BATCH_LINES, DAMAGE, LINE_SCHEMA, check_member, file_kind, numbered_lines

#: Archives whose contents are listed at the same time.
LISTED_AT_ONCE = 32


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    local = re.sub("^file:/+", "/", folder)
    return (fs.FileSystem.from_uri(local) if "://" in local else (fs.LocalFileSystem(), local))


@dataclass
class Member(InputPartition):
    """What one task reads: a member, a plain file, or only what is known of the file.

    ``rows`` come first: what the file and the member are.
    """

    path: str
    kind: str
    member: str | None
    rows: list[tuple]


class _Archives:
    """Finds and reads landed files; shared by the batch and the stream reader."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.wanted = options["path"].rstrip("/"), options.get("member")

    def files(self) -> list[tuple[int, str]]:
        """Modification time and relative path of every file, in this order."""
        system, root = _filesystem(self.folder)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        return sorted((file.mtime_ns or 0, file.path[len(root):].lstrip("/")) for file in found if file.is_file)

    def members(self, path: str) -> list[Member]:
        """The parts of a file; the first one also says what the file is."""
        kind = file_kind(path)
        about = lambda members=None, problem=None: (path, kind, None, None, None, None, members, problem)
        if kind != "zip":
            return [Member(path, kind, None, [about()])]
        try:
            system, root = _filesystem(self.folder)
            with system.open_input_file(f"{root}/{path}") as stored, zipfile.ZipFile(stored) as archive:
                names = archive.namelist()
        except DAMAGE:
            return [Member(path, kind, None, [about(problem="unreadable")])]
        wanted = [name for name in names if name.endswith(".csv") and self.wanted in (None, name)]
        parts = [Member(path, kind, name, [(path, kind, name, None, None, None, None, None)]) for name in wanted]
        if not parts:
            return [Member(path, kind, None, [about(len(names))])]
        parts[0].rows.insert(0, about(len(names)))
        return parts

    def split(self, paths: list[str]) -> list[Member]:
        with ThreadPoolExecutor(LISTED_AT_ONCE) as pool:
            return [part for parts in pool.map(self.members, paths) for part in parts]

    def read(self, part: Member) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(LINE_SCHEMA)
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
        rows = list(part.rows)
        if part.kind == "csv" or part.member is not None:
            system, root = _filesystem(self.folder)
            with system.open_input_file(f"{root}/{part.path}") as stored:
                for row in self._lines(part, stored):
                    rows.append(row)
                    if len(rows) >= BATCH_LINES:
                        yield batch(rows)
                        rows = []
        if rows:
            yield batch(rows)

    @staticmethod
    def _lines(part: Member, stored) -> Iterator[tuple]:
        if part.member is None:
            opened = io.BufferedReader(stored)
        else:
            archive = zipfile.ZipFile(stored)
            try:
                check_member(archive, part.member)
            except DAMAGE:
                yield part.path, part.kind, part.member, None, None, None, None, "unreadable"
                return
            opened = archive.open(part.member)
        for line_no, data_no, text in numbered_lines(opened):
            yield part.path, part.kind, part.member, line_no, data_no, text, None, None


class ArchiveReader(_Archives, DataSourceReader):
    def partitions(self) -> list[Member]:
        return self.split([path for _, path in self.files()])


class ArchiveStreamReader(_Archives, DataSourceStreamReader):
    """Reads files in order of modification time, then path; an offset is the last file read.

    A file must land whole, and later than the files before it: one that is moved in with an
    old modification time is passed over.
    """

    def initialOffset(self) -> dict:
        return {"time": -1, "path": ""}

    def latestOffset(self) -> dict:
        time, path = max(self.files(), default=(-1, ""))
        return {"time": time, "path": path}

    def partitions(self, start: dict, end: dict) -> list[Member]:
        first, last = ((offset["time"], offset["path"]) for offset in (start, end))
        return self.split([file[1] for file in self.files() if first < file <= last])


class ArchiveSource(DataSource):
    """Format ``landed_archives``. Option ``member``: read only the archive member of this name."""

    @classmethod
    def name(cls) -> str:
        return "landed_archives"

    def schema(self) -> StructType:
        return LINE_SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options)

    def streamReader(self, schema: StructType) -> ArchiveStreamReader:
        return ArchiveStreamReader(self.options)
