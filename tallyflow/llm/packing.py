"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents and the gaps of open sequences are sorted by size.  In each step the
longest documents left sweep over the gaps: each takes the smallest gap that
holds it (its successor in the order), equal claims are settled by rank, and
what remains of the gaps is sorted in again.  Sizes are whole numbers up to the
sequence length, so equal ones form runs and a step settles whole runs at once:
the sweep works on at most one run for each size, however many documents there
are, while ranking and placing the documents is left to Spark.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import map_texts, saved
from tallyflow.llm.tokens import default_rank_file, library_encoder
from tallyflow.workspace import table

SEQUENCE_LENGTH = 2048

PIECES = "part int, piece int, start bigint, length int, ids_crc32 bigint"


def cut_points(n: int, capacity: int) -> list[int]:
    """Where the pieces of ``n`` tokens start and end: full ones, led by the shorter rest."""
    return [0, *range(n % capacity or capacity, n + 1, capacity)]


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """One row for each piece of each text's ids and ``end_id``, cut only where longer than ``capacity``."""

    def cut(texts: list[str]) -> list:
        part, rows = TaskContext.get().partitionId(), []
        for ids in library_encoder(rank_file)(texts):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            at = cut_points(len(ids), capacity)
            rows.append([(part, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(at, at[1:]))])
        kind = pa.struct([("part", pa.int32()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])
        names = [field.name for field in kind]
        return [pa.array([[dict(zip(names, r)) for r in pieces] for pieces in rows], pa.list_(kind))]

    pieces = map_texts(docs, id_col, text_col, f"pieces array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>", cut)
    return pieces.select(id_col, F.inline("pieces"))


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where to put ``counts[length]`` documents of each length.

    Returns (length, rank, sequence, offset, each): from ``rank`` on, documents
    of this length go to consecutive sequences from ``sequence`` on, ``each`` to
    one, the first at ``offset``.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    sequences = 0

    def open_gap(size: int, first: int, n: int) -> None:
        if size and n:
            if not gaps[size]:
                bisect.insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                open_gap(capacity, sequences, -(-left // (capacity // length)))
                sequences += -(-left // (capacity // length))
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            # A gap keeps taking documents of this length: what is left of it is the smallest that fits, or fits none.
            each = size // length
            full, rest = divmod(min(left, n * each), each)
            placed.append((length, rank, first, capacity - size, each))
            open_gap(size - each * length, first, full)
            if rest:
                open_gap(size - rest * length, first + full, 1)
            open_gap(size, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``part`` must tell apart the tasks that made the rows; it spreads rows of one
    length over many tasks when they are ranked, and is dropped.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row for each length up to the capacity.
    totals = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("n")).collect()}
    plan = np.array(sorted(plan_runs(totals, capacity)), np.int64).reshape(-1, 5)
    others = [c for c in pieces.columns if c != "part"]
    own = F.row_number().over(Window.partitionBy("part", "length").orderBy(*others)) - 1
    ranked = pieces.withColumn("rank", own).join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            step, turn = np.divmod(rank - row[:, 1], row[:, 4])
            made = [pa.array(row[:, 2] + step), pa.array(row[:, 3] + turn * length)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *made], names=[*others, "sequence_id", "offset"])

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*others).schema)
    return ranked.select(*others, "rank").mapInArrow(place, f"{ddl}, sequence_id bigint, offset bigint")


def pack_texts(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The place of every piece of every text in sequences of at most ``capacity`` tokens.

    Returns ``id_col``, ``piece``, ``start`` (ids of the text before the piece),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty
    text is its end id alone, a repeated row is packed again, a null document id
    is kept, and an empty table gives no rows.
    """
    return pack(saved(token_pieces(docs, rank_file, capacity, id_col, text_col), "token-pieces"), capacity)


def corpus_packing(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """The whole corpus packed into sequences."""
    return pack_texts(table(spark, tables_dir, "documents"), rank_file or default_rank_file())
