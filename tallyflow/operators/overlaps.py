"""Sets with many members in common, without a row for every two sets of a member.

The sets are dealt into blocks.  Any two blocks make up a cell, which one task
counts in a matrix of fixed size while the members' shares of both blocks pass by;
only the closest sets of each cell leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.joins import bounded_broadcast
from tallyflow.operators.ranking import global_positions
from tallyflow.workspace import ship_package

#: Most sets of a block: the counts of a cell then take 64 MB.
BLOCK_SETS = 4096
#: Pairs that are counted at once.
PAIRS_AT_ONCE = 1 << 21


def _count_pairs(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Add one for every left and right place that stand in the same row."""
    widths = pc.list_value_length(right).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(left)), pc.list_value_length(left).to_numpy(zero_copy_only=False))
    a, b = left.flatten().to_numpy().astype(np.int64), right.flatten().to_numpy().astype(np.int64)
    starts, widths = (np.cumsum(widths) - widths)[row], widths[row]
    ends = np.cumsum(widths)
    lo = 0
    while lo < len(a):
        done = ends[lo] - widths[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        w = widths[lo:hi]
        partner = np.arange(w.sum()) + np.repeat(starts[lo:hi] - (ends[lo:hi] - w - done), w)
        np.add.at(counts.reshape(-1), np.repeat(a[lo:hi] * counts.shape[1], w) + b[partner], np.int32(1))
        lo = hi


def _closest(counts: np.ndarray, sizes: np.ndarray, others: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The ``k`` columns closest to each row, the first of equal ones: ``row, column, shared, similarity``."""
    for at in range(0, len(sizes), 256):
        shared = counts[at : at + 256]
        similarity = shared / (sizes[at : at + 256, None] + others[None, :] - shared)
        keep = shared > 0
        if len(others) > k:
            least = np.partition(similarity, len(others) - k, axis=1)[:, len(others) - k, None]
            above, equal = similarity > least, similarity == least
            room = k - above.sum(axis=1, keepdims=True)
            keep &= above | (equal & (np.cumsum(equal, axis=1) <= room))
        row, column = np.nonzero(keep)
        yield row + at, column, shared[row, column], similarity[row, column]


def closest_in_cells(shares: DataFrame, blocks: int, k: int) -> DataFrame:
    """``a, b, shared, similarity`` for the ``k`` sets of each cell that are closest to ``a``.

    Each partition of ``shares`` is one cell of blocks ``i`` and ``j``.  Its rows hold a
    member's places in both blocks, and one row, marked ``sized``, the sizes of all sets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, counts = None, np.zeros((BLOCK_SETS, BLOCK_SETS), np.int32)
        for batch in batches:
            for sized in batch.filter(batch["sized"]).to_pylist():
                cell = sized["i"], sized["j"], np.array(sized["left"]), np.array(sized["right"])
            rest = batch.filter(pc.invert(batch["sized"]))
            _count_pairs(counts, rest["left"], rest["right"])
        if cell is None:
            return
        i, j, left, right = cell
        counts = counts[: len(left), : len(right)]
        if i == j:
            np.fill_diagonal(counts, 0)
        sides = [(i, j, counts, left, right)] + ([(j, i, counts.T, right, left)] if i != j else [])
        for own, other, table, sizes, others in sides:
            for row, column, shared, similarity in _closest(table, sizes, others, k):
                found = [row * blocks + own, column * blocks + other, shared.astype(np.int64), similarity]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b", "shared", "similarity"])

    return shares.mapInArrow(count, "a bigint, b bigint, shared bigint, similarity double")


def close_sets(rows: DataFrame, set_col: str, member_col: str, k: int) -> DataFrame:
    """Candidates for the ``k`` sets that share the largest part of their members with each set.

    ``rows`` holds each member of a set once.  Returns ``set_col, other_id, shared,
    similarity`` with the exact Jaccard similarity: the ``k`` closest sets and, at
    most, ``k`` for each block; those without a common member never.  Of equally close ones the
    smaller id comes first.
    """
    spark = rows.sparkSession
    ship_package(spark)
    sizes = rows.groupBy(set_col).agg(F.count(F.lit(1)).cast("int").alias("size"))
    numbered = global_positions(sizes, [F.asc(set_col)]).withColumn("pos", F.col("pos") - 1)
    total = numbered.count()
    # At least as many cells as cores.
    blocks = max(math.ceil(total / BLOCK_SETS), math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    block, place = (F.col("pos") % blocks).cast("int"), F.floor(F.col("pos") / blocks).cast("int")
    numbered = numbered.select(set_col, "pos", "size", block.alias("block"), place.alias("place"))

    placed = rows.join(bounded_broadcast(numbered.select(set_col, "block", "place"), total), set_col)
    shares = placed.repartition(member_col).groupBy(member_col, "block").agg(F.collect_list("place").alias("places"))
    by_place = F.sort_array(F.collect_list(F.struct("place", "size")))
    block_sizes = numbered.groupBy("block").agg(F.transform(by_place, lambda s: s["size"]).alias("places"))
    side = lambda df, i, places: df.withColumnsRenamed({"block": i, "places": places})
    met = side(shares, "i", "left").join(side(shares, "j", "right"), member_col).where("i <= j")
    sized = side(block_sizes, "i", "left").join(F.broadcast(side(block_sizes, "j", "right")), F.expr("i <= j"))
    columns = ["i", "j", "left", "right"]
    cells = met.select(*columns, F.lit(False).alias("sized")).unionAll(sized.select(*columns, F.lit(True).alias("sized")))
    cell = (F.col("j") * (F.col("j") + 1) / 2).cast("int") + F.col("i")
    found = closest_in_cells(cells.repartitionById(blocks * (blocks + 1) // 2, cell), blocks, k)

    ids = lambda pos, name: bounded_broadcast(numbered.select(F.col("pos").alias(pos), F.col(set_col).alias(name)), total)
    return found.join(ids("a", set_col), "a").join(ids("b", "other_id"), "b").select(set_col, "other_id", "shared", "similarity")
