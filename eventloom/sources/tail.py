"""Follow growing text files as a stream, resuming from checkpointed byte offsets.

Spark's file source reads a file once and ignores later appends, so files that
keep growing (logs written by other programs) need a source of their own. Its
offset is, per file, the size seen when the micro-batch was planned (listing
metadata only; the driver reads no file content). Each micro-batch reads the
newly appended bytes of each file in ranges of up to ``RANGE`` bytes, each an input
partition of its own, and delivers the lines whose newline falls in that range; a line that started
in an earlier range is read back from its start. Offsets live in the query
checkpoint, so a restarted query resumes every file exactly where the previous
run stopped, and every line is delivered once, tagged with its byte offset
(``eventloom.operators.records.number_file_lines`` turns offsets into line
numbers with a distributed ordered count).

Only newline-terminated lines are delivered while the input is open; a final
line without a newline is delivered once the input is declared complete (a
``_COMPLETE`` file in the followed folder, or the ``complete`` option). A file
that shrinks below its delivered offset fails the query.

Usage::

    spark.dataSource.register(GrowingTextSource)
    stream = spark.readStream.format("growing_text").option("path", folder).load()
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMPLETE_MARKER = "_COMPLETE"
# Bytes read at a time when searching appended bytes for line ends.
CHUNK = 1 << 20
# Most appended bytes that one task reads.
RANGE = 1 << 25

SCHEMA = StructType([
    StructField("folder", StringType()),
    StructField("shard", StringType()),
    StructField("byte_offset", LongType()),
    StructField("line", StringType()),
])


def _filesystem(root: str):
    from pyarrow import fs
    filesystem, base = fs.FileSystem.from_uri(root if "://" in root else "file://" + posixpath.abspath(root))
    return filesystem, base.rstrip("/")


def _list_files(filesystem, base: str, suffix: str) -> dict[str, int]:
    from pyarrow import fs
    infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
    out = {}
    for info in infos:
        if info.type == fs.FileType.File and info.path.endswith(suffix):
            rel = info.path[len(base) + 1:]
            if posixpath.basename(rel) != COMPLETE_MARKER:
                out[rel] = info.size
    return out


def _line_start(f, pos: int) -> int:
    """Start of the line that contains byte ``pos`` (just after the previous newline)."""
    cursor = pos
    while cursor > 0:
        step = min(CHUNK, cursor)
        chunk = f.read_at(step, cursor - step)
        nl = chunk.rfind(b"\n")
        if nl >= 0:
            return cursor - step + nl + 1
        cursor -= step
    return 0


@dataclass
class FileRange(InputPartition):
    rel: str
    start: int
    end: int
    emit_tail: bool


class GrowingTextReader(DataSourceStreamReader):
    """Offsets are ``{relative path: [size, complete flag]}``."""

    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.suffix = options.get("suffix", ".txt")
        self.force_complete = options.get("complete", "false").lower() == "true"
        self._last: dict = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        filesystem, base = _filesystem(self.root)
        complete = self.force_complete or filesystem.get_file_info(
            base + "/" + COMPLETE_MARKER).type.name == "File"
        out = dict(self._last)
        for rel, size in _list_files(filesystem, base, self.suffix).items():
            seen = out.get(rel, (0, 0))[0]
            if size < seen:
                raise RuntimeError(f"file {rel} was truncated: {size} bytes < {seen} delivered")
            out[rel] = [size, int(complete)]
        self._last = out
        return out

    def partitions(self, start: dict, end: dict):
        parts = []
        for rel, (end_bytes, end_complete) in sorted(end.items()):
            start_bytes, start_complete = start.get(rel, (0, 0))
            if end_bytes < start_bytes:
                raise RuntimeError(f"file {rel} was truncated below its checkpointed offset")
            if end_bytes > start_bytes or (end_complete and not start_complete):
                for at in range(start_bytes, max(end_bytes, start_bytes + 1), RANGE):
                    stop = min(at + RANGE, end_bytes)
                    parts.append(FileRange(rel, at, stop, bool(end_complete) and stop == end_bytes))
        return parts

    def read(self, partition: FileRange):
        filesystem, base = _filesystem(self.root)
        folder, name = posixpath.split(partition.rel)
        shard = name[: -len(self.suffix)] if name.endswith(self.suffix) else name
        with filesystem.open_input_file(base + "/" + partition.rel) as f:
            data = f.read_at(partition.end - partition.start, partition.start)
            if b"\n" not in data and not partition.emit_tail:
                return
            begin = _line_start(f, partition.start)
            if begin < partition.start:
                data = f.read_at(partition.start - begin, begin) + data
        pos = 0
        while True:
            nl = data.find(b"\n", pos)
            if nl < 0:
                break
            yield (folder, shard, begin + pos, data[pos:nl].decode("utf-8"))
            pos = nl + 1
        if partition.emit_tail and pos < len(data):
            yield (folder, shard, begin + pos, data[pos:].decode("utf-8"))

    def commit(self, end: dict) -> None:
        return None


class GrowingTextSource(DataSource):
    """``format("growing_text")``: lines appended to ``*.txt`` files below ``path``."""

    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> StructType:
        return SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return GrowingTextReader(self.options)


def register_growing_text(spark) -> None:
    """Register ``format("growing_text")`` on the session.

    The source classes are shipped by value, so the Python processes that plan
    and read the stream need no copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(GrowingTextSource)
