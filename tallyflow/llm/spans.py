"""Replacing marked spans of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replace_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "") -> DataFrame:
    """``docs`` with every span of ``spans`` replaced by its label.

    ``spans`` has ``id_col``, ``start`` and ``end`` (characters, end exclusive);
    ``label`` is an SQL expression over it, by default nothing, which cuts the
    span out.  Spans that overlap are replaced by the label of each, one after
    the other.  All rows and columns of ``docs`` stay, also those without spans.
    """
    before = Window.partitionBy("_id").orderBy("start", "end", "_label")
    marked = spans.select(F.col(id_col).alias("_id"), "start", "end", (F.expr(label) if label else F.lit("")).alias("_label")).distinct()
    done = F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    piece = F.struct("start", "end", "_label", F.col("_done").alias("done"))
    lists = marked.withColumn("_done", done).groupBy("_id").agg(F.sort_array(F.collect_list(piece)).alias("_spans"), F.max("end").alias("_rest"))
    # The row is kept in a struct, so that its columns may have any names.
    text = F.col("_row")[text_col]
    part = lambda start, size: F.substring(text, (start + 1).cast("int"), F.greatest(size, F.lit(0)).cast("int"))
    pieces = F.transform("_spans", lambda s: F.concat(part(s["done"], s["start"] - s["done"]), s["_label"]))
    replaced = F.concat(F.array_join(pieces, ""), part(F.col("_rest"), F.length(text)))
    joined = docs.select(F.struct("*").alias("_row")).join(lists, F.col("_row")[id_col] == F.col("_id"), "left")
    changed = F.when(F.col("_spans").isNull(), text).otherwise(replaced)
    return joined.select(*[(changed if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns])
