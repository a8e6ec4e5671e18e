"""Orderings: grouped top-N, global top-k and global 1-based positions.

Every ranking takes an explicit, total order so that ties are broken the
same way on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    ``row_number`` compared with a literal lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot group sends at most
    ``n`` rows per input partition instead of all of its rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= F.lit(n))
    )


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows overall under ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the numbering then runs over those
    ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def global_positions(
    df: DataFrame, order: Sequence[Column], pos_col: str = "pos"
) -> DataFrame:
    """Number every row 1..N in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted, and each row takes its index
    within its sorted partition.  The sorted rows are saved to the
    checkpoint folder once, the rows per partition are counted (one row per
    partition, so a bounded table), turned into starting offsets and joined
    back by broadcast.
    """
    from tallyflow.workspace import cut_lineage

    idx = "__idx"
    part = "__part"
    ordered = df.orderBy(*order).withColumn(idx, F.monotonically_increasing_id())
    ordered = cut_lineage(ordered.withColumn(part, F.shiftright(F.col(idx), 33)))
    sizes = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part, F.coalesce(F.sum("__rows").over(w), F.lit(0)).alias("__start")
    )
    local = F.col(idx) - F.shiftleft(F.col(part), 33)
    return (
        ordered.join(F.broadcast(offsets), part)
        .withColumn(pos_col, F.col("__start") + local + F.lit(1))
        .drop(idx, part, "__start")
    )
