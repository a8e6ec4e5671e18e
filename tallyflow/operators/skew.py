"""Skew handling: hot-key detection, salted two-stage aggregation and joins.

Salts are a separate integer column, never pasted into the key, so keys
with underscores, digits or nulls come out unchanged.  Salts and samples
are hashes of a row's identity, so a retried task assigns the same salt to
the same row.  Hot-key sets hold at most ``k`` rows, which bounds what is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ranking import top_k

_HASH_RANGE = float(2**63)


def row_identity(df: DataFrame) -> Column:
    """A per-row hash that differs between exact copies of a row.

    The position of the row in its input split tells copies apart; it is
    the same on every attempt of the task that reads the split.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns], F.monotonically_increasing_id())


def hash_fraction(h: Column) -> Column:
    """Map a 64-bit hash to [0, 1)."""
    return F.abs(h.cast("double")) / F.lit(_HASH_RANGE)


def hash_sample(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably."""
    h = F.xxhash64(F.lit(seed), row_identity(df))
    return df.where(hash_fraction(h) < F.lit(fraction))


def hot_keys(
    df: DataFrame, key: str, k: int = 1, fraction: float = 0.6, seed: int = 0, est_col: str = "est_n"
) -> DataFrame:
    """The ``k`` keys most frequent in a sample, with estimated full counts.

    Counting runs on the executors with a partial aggregate; only the top
    ``k`` rows leave them.  An empty sample gives no rows.
    """
    sample = hash_sample(df.select(key).where(F.col(key).isNotNull()), fraction, seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
    top = top_k(counts, [F.col("__c").desc(), F.col(key).asc()], k)
    est = F.round(F.col("__c") / F.lit(fraction)).cast("bigint")
    return top.select(F.col("rank").cast("int"), key, est.alias(est_col))


def fixed_keys(keys: DataFrame) -> DataFrame:
    """Evaluate a small key table once and keep it as literal rows.

    For tables bounded by construction (the top ``k`` keys): later plans that
    use the key set several times then do not re-run the sample that found it.
    """
    return keys.sparkSession.createDataFrame(keys.collect(), keys.schema)


def with_salt(df: DataFrame, key: str, hot: DataFrame, salts: int, salt_col: str = "salt") -> DataFrame:
    """Add a salt: a row hash modulo ``salts`` for hot keys, 0 for the rest."""
    flags = hot.select(key).distinct().withColumn("__hot", F.lit(True))
    tagged = df.join(F.broadcast(flags), key, "left")
    salt = F.when(F.col("__hot"), F.pmod(row_identity(df), F.lit(salts))).otherwise(F.lit(0))
    return tagged.withColumn(salt_col, salt.cast("int")).drop("__hot")


def salted_aggregate(
    df: DataFrame, key: str, hot: DataFrame, salts: int, partial: Sequence[Column], final: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``(key, salt)``, drop the salt, aggregate again by ``key``.

    ``partial`` are the first-stage aggregates (named), ``final`` combine
    them in the second stage.
    """
    salted = with_salt(df, key, hot, salts)
    first = salted.groupBy(key, "salt").agg(*partial)
    return first.groupBy(key).agg(*final)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot: DataFrame, salts: int
) -> DataFrame:
    """Inner join with hot keys spread over ``salts`` tasks.

    Left rows of hot keys get a salt from their hash; right rows of hot keys
    are repeated once per salt; both hot parts join on ``(key, salt)``.  The
    rest joins on the key alone, and the two results are unioned.
    """
    keys = hot.select(key).where(F.col(key).isNotNull()).distinct()
    flagged = F.broadcast(keys.withColumn("__hot", F.lit(True)))
    lf = left.join(flagged, key, "left")
    rf = right.join(flagged, key, "left")
    left_hot = lf.where(F.col("__hot")).drop("__hot").withColumn(
        "__salt", F.pmod(row_identity(left), F.lit(salts)).cast("int")
    )
    right_hot = rf.where(F.col("__hot")).drop("__hot").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    left_rest = lf.where(F.col("__hot").isNull()).drop("__hot")
    right_rest = rf.where(F.col("__hot").isNull()).drop("__hot")
    cols = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    hot_part = left_hot.join(right_hot, [key, "__salt"]).select(*cols)
    rest_part = left_rest.join(right_rest, key).select(*cols)
    return hot_part.unionByName(rest_part)


def group_splits(
    df: DataFrame, key: str, max_rows: int, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """``(key, splits)`` for every key estimated to hold more than ``max_rows / 2`` rows.

    ``splits`` is the number of sub-groups that brings each below about
    ``max_rows / 2`` rows.  Estimates come from a hash sample; at most
    ``2 N / max_rows`` keys can qualify, which bounds the table's size.
    """
    half = max(max_rows // 2, 1)
    sample = hash_sample(df.select(key).where(F.col(key).isNotNull()), fraction, seed)
    est = sample.groupBy(key).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("__est"))
    return est.where(F.col("__est") > F.lit(half)).select(
        key, F.ceil(F.col("__est") / F.lit(half)).cast("int").alias("splits")
    )


def with_bounded_groups(
    df: DataFrame, key: str, max_rows: int, salt_col: str = "salt", fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Add a salt that splits every large group into sub-groups of bounded size.

    Keys estimated above ``max_rows / 2`` rows get a salt spread over as many
    values as needed; every other key gets salt 0.  The split table holds at
    most ``2 N / max_rows`` rows and is broadcast.
    """
    splits = group_splits(df, key, max_rows, fraction, seed)
    tagged = df.join(F.broadcast(splits), key, "left")
    salt = F.when(F.col("splits").isNotNull(), F.pmod(row_identity(df), F.col("splits"))).otherwise(F.lit(0))
    return tagged.withColumn(salt_col, salt.cast("int")).drop("splits")
