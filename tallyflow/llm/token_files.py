"""Token ids of a corpus as ORC files in order of document id.

ORC stores integer lists run-length encoded in stripes, each with an index of
its rows; a Bloom filter on the document id lets a reader skip the stripes
without the documents that it looks for, and tasks read stripes in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import TEXTS_AT_ONCE
from tallyflow.llm.tokens import default_rank_file, id_lists, library_encoder
from tallyflow.workspace import new_folder, ship_package, table

STRIPE_BYTES = 64 << 20


def write_token_files(
    docs: DataFrame, path: str, rank_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> None:
    """Write the ids of every whole text, then ``end_id``, in ascending order of ``id_col``.

    Columns: ``id_col``, ``ids``, ``part`` (files in order of the ids) and
    ``start`` (ids before the text in its part).  A null text has only the end
    id, a null document id comes first, repeated rows stay next to each other,
    and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    ordered = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, "text")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                piece = batch.slice(i, TEXTS_AT_ONCE)
                texts = [t or "" for t in piece.column(1).to_pylist()]
                packed = [ids.tobytes() + end for ids in library_encoder(rank_file)(texts)]
                ends = start + np.cumsum([len(p) // 4 for p in packed])
                starts = np.concatenate([[start], ends[:-1]])
                start = int(ends[-1])
                columns = [piece.column(0), id_lists(packed), pa.array(np.full(len(texts), part, np.int32)), pa.array(starts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "ids", "part", "start"])

    id_type = ordered.schema[0].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>, part int, start bigint")
    options = {"orc.bloom.filter.columns": id_col, "orc.create.index": "true", "orc.stripe.size": str(STRIPE_BYTES)}
    encoded.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start`` counted over all files."""
    files = spark.read.orc(path)
    sizes = files.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("size"))
    # One row for each file that was written.
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part", before.alias("before"))
    return files.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("before", "part")


def with_checksums(encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace the ids by ``n_tokens`` and ``ids_crc32``, that of the ids as little-endian 32-bit integers."""
    others = [c for c in encoded.columns if c != ids_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*others).schema)

    def run(batches):
        for batch in batches:
            lists = batch.column(ids_col)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            made = [pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *made], names=[*others, "n_tokens", "ids_crc32"])

    return encoded.mapInArrow(run, f"{ddl}, n_tokens bigint, ids_crc32 bigint")


def corpus_token_files(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, rank_file or default_rank_file())
    return with_checksums(read_token_files(spark, path))
