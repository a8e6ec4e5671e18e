"""The line-file source over restarts, and the wait for a stream's end."""

import os

import pytest

from tallyflow.streaming.line_source import register
from tallyflow.streaming.sinks import run_available
from tallyflow.workspace import ship_package


def test_no_line_is_lost_or_read_twice_over_a_restart(spark, tmp_path):
    ship_package(spark)
    register(spark)
    folder = tmp_path / "in"
    folder.mkdir()

    def run():
        lines = spark.readStream.format("line_files").option("path", str(folder)).load()
        sink = lines.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
        run_available(sink.trigger(availableNow=True).start(str(tmp_path / "out")))

    # Made-up files; the last one to come is the oldest by its time.
    (folder / "b.txt").write_text("b1\n")
    (folder / "c.txt").write_text("c1\nc2")
    run()
    (folder / "a.txt").write_text("a1\na2\n\na4\na5\n")
    os.utime(folder / "a.txt", (1, 1))
    run()
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.file, r.line_no, r.line) for r in rows) == [
        *[("a.txt", i, line) for i, line in enumerate(["a1", "a2", "", "a4", "a5"], 1)],
        ("b.txt", 1, "b1"),
        ("c.txt", 1, "c1"),
        ("c.txt", 2, "c2"),
    ]


def test_a_wait_has_a_limit_only_if_asked_for(spark, tmp_path):
    rates = spark.readStream.format("rate").load()
    query = rates.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "state")).start()
    with pytest.raises(TimeoutError):
        run_available(query, timeout_s=2)
    assert not query.isActive
