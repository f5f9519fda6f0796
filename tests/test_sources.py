"""File sources on files written here: growing files, gzip and folder trees."""

import gzip
import os
import uuid

import pytest

from eventloom.operators.records import number_file_lines
from eventloom.sources.files import scan_gzip, scan_tree
from eventloom.sources import tail
from eventloom.sources.tail import COMPLETE_MARKER, register_growing_text
from eventloom.streaming.jobs import run_to_end


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "src-" + uuid.uuid4().hex[:8])
    os.makedirs(path)
    return path


def follow(spark, data, out, check):
    register_growing_text(spark)
    stream = spark.readStream.format("growing_text").option("path", data).load()
    query = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", check)
             .trigger(availableNow=True).start())
    run_to_end(query, 300)


def lines_of(spark, out):
    numbered = number_file_lines(spark.read.parquet(out), rows_per_bucket=2)
    return sorted((r.folder, r.shard, r.line_no, r.line) for r in numbered.collect())


def append(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as f:
        f.write(data)


def test_growing_files_hold_partial_lines_and_resume(spark, folder):
    data, out, check = (os.path.join(folder, p) for p in ("files", "out", "check"))
    append(os.path.join(data, "tail", "0.txt"), "first\nsecond café ’\nhalf".encode("utf-8"))
    append(os.path.join(data, "tail", "1.txt"), b"\n")
    follow(spark, data, out, check)
    assert lines_of(spark, out) == [("tail", "0", 1, "first"), ("tail", "0", 2, "second café ’"),
                                   ("tail", "1", 1, "")]
    # The writer finishes the half-written line and adds more; a restarted run resumes.
    append(os.path.join(data, "tail", "0.txt"), b"-done\nthird\n")
    follow(spark, data, out, check)
    assert lines_of(spark, out)[2:4] == [("tail", "0", 3, "half-done"), ("tail", "0", 4, "third")]
    # Once the input is declared complete, a final line without newline is delivered.
    append(os.path.join(data, "tail", "1.txt"), b"last")
    open(os.path.join(data, COMPLETE_MARKER), "w").close()
    follow(spark, data, out, check)
    got = lines_of(spark, out)
    assert ("tail", "1", 2, "last") in got
    assert len(got) == len(set((f, s, n) for f, s, n, _ in got)) == 6
    offsets = [r.byte_offset for r in spark.read.parquet(out).filter("shard = '0'").orderBy("byte_offset").collect()]
    assert offsets == [0, 6, 23, 33]


def test_truncated_file_fails_the_stream(spark, folder):
    data, out, check = (os.path.join(folder, p) for p in ("files", "out", "check"))
    target = os.path.join(data, "2.txt")
    append(target, b"aaaa\nbbbb\n")
    follow(spark, data, out, check)
    with open(target, "wb") as f:
        f.write(b"a\n")
    with pytest.raises(Exception, match="truncated"):
        follow(spark, data, out, check)


def test_gzip_rows_are_spread_over_tasks(spark, folder):
    for i in range(2):
        with gzip.open(os.path.join(folder, f"part{i}.txt.gz"), "wb") as f:
            f.write("".join(f"line {i} {j}\n" for j in range(500)).encode("utf-8"))
    lines = scan_gzip(spark, folder, partitions=6)
    assert lines.rdd.getNumPartitions() == 6
    assert lines.count() == 1000


def test_tree_scan_reads_every_depth(spark, folder):
    for rel in ("a.txt", "x/b.log", "x/y/z/c.txt"):
        append(os.path.join(folder, rel), f"{rel}\n".encode("utf-8"))
    assert sorted(r.value for r in scan_tree(spark, folder).collect()) == ["a.txt", "x/b.log", "x/y/z/c.txt"]


@pytest.mark.parametrize("complete", [0, 1])
def test_growing_file_is_read_in_ranges(tmp_path, monkeypatch, complete):
    monkeypatch.setattr(tail, "RANGE", 5)
    body = "a\n\nlonger than two ranges é\nfour\nfive5\nno line end".encode("utf-8")
    (tmp_path / "0.txt").write_bytes(body)
    reader = tail.GrowingTextReader({"path": str(tmp_path)})
    parts = reader.partitions({}, {"0.txt": [len(body), complete]})
    assert len(parts) == -(-len(body) // 5) and max(p.end - p.start for p in parts) == 5
    rows = [row for p in parts for row in reader.read(p)]
    lines = body.decode("utf-8").split("\n")
    assert [r[3] for r in rows] == (lines if complete else lines[:-1])
    assert all(body[r[2]:].startswith(r[3].encode("utf-8")) for r in rows)
    late = reader.partitions({"0.txt": [len(body), 0]}, {"0.txt": [len(body), 1]})
    assert [row[3] for p in late for row in reader.read(p)] == ["no line end"]
