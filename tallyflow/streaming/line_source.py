"""A user-written streaming source: text files of lines in a folder.

The driver lists the folder and hands out files as offsets: the offset is the
number of files taken, in the order in which they were first seen.  That order
is kept in the folder's ``_order``, so that an offset means the same files
after a restart and no file is lost or read twice.  Each file of a micro-batch is one input partition,
read on an executor, which emits ``(file, line_no, line)`` rows with
1-based line numbers.  Any file system that Arrow can open (local, HDFS,
object stores) works, given a path or URI that executors can reach.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def _filesystem(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


class FileSlice(InputPartition):
    def __init__(self, uri: str, path: str, name: str):
        super().__init__(path)
        self.uri = uri
        self.path = path
        self.name = name


class LineFilesStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self.uri = uri
        self.seen: list[str] = []

    def _refresh(self) -> None:
        """Load the known order of files and put new files at its end."""
        from pyarrow import fs

        filesystem, root = _filesystem(self.uri)
        order = f"{root}/_order"
        filesystem.create_dir(order)
        entries = sorted(i.path for i in filesystem.get_file_info(fs.FileSelector(order)) if i.path.endswith(".json"))
        for path in entries:
            if int(path.rsplit("/", 1)[-1].removesuffix(".json")) >= len(self.seen):
                with filesystem.open_input_stream(path) as entry:
                    self.seen.extend(json.loads(entry.read()))
        known = set(self.seen)
        infos = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        fresh = [
            i for i in infos
            if i.type == fs.FileType.File and not i.base_name.startswith((".", "_")) and i.path not in known
        ]
        fresh.sort(key=lambda i: (i.mtime_ns or 0, i.path))
        if fresh:
            # Written under another name first: a half-written entry is never read.
            entry = f"{order}/{len(self.seen):012d}.json"
            with filesystem.open_output_stream(f"{entry}.new") as out:
                out.write(json.dumps([i.path for i in fresh]).encode())
            filesystem.move(f"{entry}.new", entry)
            self.seen.extend(i.path for i in fresh)

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        self._refresh()
        return {"files": len(self.seen)}

    def partitions(self, start: dict, end: dict):
        if len(self.seen) < end["files"]:
            self._refresh()
        chosen = self.seen[start["files"]:end["files"]]
        return [FileSlice(self.uri, p, p.rsplit("/", 1)[-1]) for p in chosen]

    def read(self, partition: FileSlice) -> Iterator[tuple]:
        filesystem, _ = _filesystem(partition.uri)
        with filesystem.open_input_stream(partition.path) as stream:
            lines = io.TextIOWrapper(stream, encoding="utf-8", newline="\n")
            for number, line in enumerate(lines, start=1):
                yield (partition.name, number, line.removesuffix("\n"))

    def commit(self, end: dict) -> None:
        return None


class LineFilesSource(DataSource):
    """``spark.readStream.format("line_files").option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return "line_files"

    def schema(self) -> StructType:
        return SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return LineFilesStreamReader(self.options["path"])


def register(spark) -> None:
    """Register the source for ``format("line_files")``.

    Spark instantiates a Python source in a planning process of its own,
    which may not see files added for executors; the source's classes are
    therefore serialized by value, so neither side needs this package
    installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LineFilesSource)
