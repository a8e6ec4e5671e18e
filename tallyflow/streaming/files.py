"""Streams of text files landing in a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.streaming.jobs import DEFAULT_TRIGGER
from tallyflow.streaming.sinks import changelog


def ingest_text_files(
    spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every line of every file in ``folder`` to the table at ``out``.

    Each file is read whole and split into numbered lines, so a row carries
    its file name and 1-based line number.  The checkpoint remembers the
    files already taken, so a restart never reads a file twice, and the
    file sink's commit log keeps a replayed batch from writing twice.
    """
    files = (
        spark.readStream.text(folder, wholetext=True)
        .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), "value")
    )
    pieces = F.split(F.col("value"), "\n", -1)
    trailing = F.col("value").endswith("\n")
    lines = F.when(trailing, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    rows = files.select("file", F.posexplode(lines).alias("pos", "line")).select(
        "file", (F.col("pos") + F.lit(1)).cast("bigint").alias("line_no"), "line"
    )
    return (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def line_file_counts(
    spark: SparkSession, folder: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running line count per file, fed by the user-written line-file source."""
    from tallyflow.streaming.line_source import register
    from tallyflow.workspace import ship_package

    ship_package(spark)
    register(spark)
    lines = spark.readStream.format("line_files").option("path", folder).load()
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
