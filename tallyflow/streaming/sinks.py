"""Sinks for micro-batches that may be replayed after a failure.

A micro-batch that fails before Spark records it in the checkpoint is run
again with the same id and the same input.  Every writer here is therefore
keyed by the batch id: a replay overwrites the folder of its own batch and
never appends twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def changelog(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's changed rows by batch id."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return store


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key in a changelog (highest batch id)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (
        changes.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") == F.lit(1))
        .drop("__r", BATCH_COL)
    )


def final_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key of a changelog sink."""
    return latest_per_key(read_changelog(spark, path), keys)


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by the highest batch id (for whole-table snapshots)."""
    snaps = read_changelog(spark, path)
    last = snaps.agg(F.max(BATCH_COL).alias(BATCH_COL))
    return snaps.join(F.broadcast(last), BATCH_COL).drop(BATCH_COL)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its failure.

    It may take as long as its input needs; with ``timeout_s`` a query that
    runs longer is stopped and a ``TimeoutError`` raised.
    """
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


@contextmanager
def state_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Start stream queries inside this block with ``n`` shuffle (state) partitions.

    A stateful query fixes its number of state partitions when it first
    starts and keeps it in its checkpoint; size it to the state and the
    cluster, not to the batch default.  The session setting is restored on
    leaving the block; queries already started keep theirs.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
