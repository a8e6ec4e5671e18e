"""Comparing all members of a bucket with each other in lists of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket that are compared in one go; larger buckets are split into blocks.
BLOCK = 1024


def bucket_cells(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Lists of the members of each bucket, every two of them together in one list.

    ``members`` has ``key``, ``node`` and further columns; ``counts`` has ``key``
    and ``count`` for the buckets to compare.  A bucket of up to ``BLOCK``
    members is one cell.  A larger one is dealt into blocks, with a cell for
    every two blocks.
    """
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = members.join(counts, "key").withColumn("blocks", blocks).withColumn("block", block)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    member = F.struct("block", *[c for c in members.columns if c != "key"])
    cell = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return met.groupBy("key", *cell).agg(F.collect_list(member).alias("members"))


def _array(column: pa.Array) -> np.ndarray:
    """A column of numbers, or one row for each of equally long lists or byte strings."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def cells_of(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, dict[str, np.ndarray]]]:
    """Key, whether it joins two blocks, and the members' columns, for each cell.

    In a cell of two blocks only pairs across them are left to compare.
    """
    lists = batch.column("members")
    columns = dict(zip((f.name for f in lists.type.value_type), map(_array, lists.values.flatten()), strict=True))
    ends = lists.offsets.to_numpy()
    crossed = batch.column("low").to_numpy() != batch.column("high").to_numpy()
    for key, cross, a, b in zip(batch.column("key").to_numpy(), crossed, ends[:-1], ends[1:], strict=True):
        yield key, cross, {name: c[a:b] for name, c in columns.items()}
