"""Joins whose plan choice is checked against the data, and keyed lookups.

A side is broadcast only when its row count is known to be small: either
the count of a Parquet table (read from the file footers, no scan) that
bounds the side from above, or a side built to hold a fixed number of rows.
Beyond the bound the join is left to Spark's shuffle join, where adaptive
execution splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count for which a join side is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(
    side: DataFrame, bound: DataFrame | int | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``broadcast(side)`` when an upper bound on its rows is at most ``max_rows``.

    ``bound`` is a DataFrame whose row count bounds ``side`` (typically the
    raw table the side is filtered or de-duplicated from), a known number,
    or None to count ``side`` itself.
    """
    if isinstance(bound, int):
        rows = bound
    else:
        rows = (side if bound is None else bound).count()
    return F.broadcast(side) if rows <= max_rows else side


def lookup(
    left: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    default: str,
    out_col: str,
    matched_col: str = "matched",
) -> DataFrame:
    """Attach ``dim.value`` by ``key`` with a default for missing keys.

    ``dim`` must hold one row per key; a matched key with a null value keeps
    the null, and ``matched_col`` tells matched from defaulted rows.
    """
    d = dim.select(F.col(key), F.col(value).alias("__v"), F.lit(True).alias("__m"))
    joined = left.join(d, key, "left")
    return joined.select(
        *[F.col(c) for c in left.columns],
        F.when(F.col("__m"), F.col("__v")).otherwise(F.lit(default)).alias(out_col),
        F.coalesce(F.col("__m"), F.lit(False)).alias(matched_col),
    )


def split_by_keys(
    df: DataFrame, key: str, keys: DataFrame, side_col: str = "side",
    inside: str = "hot", outside: str = "rest",
) -> DataFrame:
    """Tag every row as inside or outside a key set (null keys are outside).

    ``keys`` is a small one-column DataFrame of key values; rows are never
    duplicated however often a key is listed.
    """
    k = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    tagged = k.withColumn("__in", F.lit(True))
    out = df.join(F.broadcast(tagged), key, "left")
    return out.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("__in"), F.lit(inside)).otherwise(F.lit(outside)).alias(side_col),
    )


def key_set(spark, values: Sequence, key: str, type_name: str) -> DataFrame:
    """A one-column DataFrame of the given key values."""
    return spark.createDataFrame([(v,) for v in values], f"{key} {type_name}")


#: Members of a group that meet the members of another block in one task.
BLOCK_MEMBERS = 1000


def pairs_within(members: DataFrame, group: str, member: str) -> DataFrame:
    """Every two different members of a group, as ``a`` < ``b``, once for each group that has both.

    ``members`` holds each member of a group once.  A group of more than
    ``BLOCK_MEMBERS`` is dealt into blocks and every two blocks meet on their own,
    so that a very large group is spread over many tasks.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("__blocks"))
    dealt = members.join(sizes, group).withColumn("__own", F.pmod(F.xxhash64(member), F.col("__blocks")).cast("int"))
    met = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    a = met.select(group, F.col("__own").alias("__i"), F.col("__other").alias("__j"), F.col(member).alias("a"))
    b = met.select(group, F.col("__other").alias("__i"), F.col("__own").alias("__j"), F.col(member).alias("b"))
    return a.join(b, [group, "__i", "__j"]).where("a < b").select("a", "b")
