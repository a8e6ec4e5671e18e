"""What is wrong with source tables before anything is built on them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import trim_ws
from tallyflow.workspace import table

SOURCE_TABLES = ["viewers", "films", "ratings", "topic_log", "blocked_ips", "cell_store", "score_lines", "usage_log"]
#: Columns that refer to a column of another table.
REFERENCES = {("ratings", "user_id"): ("viewers", "user_id"), ("ratings", "movie_id"): ("films", "movie_id")}
#: Rows whose different values one task holds at a time.
TASK_ROWS = 100_000


def column_audit(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: rows, repeated rows, nulls, blank texts and different values.

    Equal rows are first brought together, about ``TASK_ROWS`` rows to a task however
    the table is stored, and count as one row with its copies from then on.
    """
    tasks = math.ceil(df.count() / TASK_ROWS) or 1
    whole = df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    copies = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("__copies"))), F.lit(0))
    figures = [copies(F.lit(True)).alias("rows"), F.count(F.lit(1)).alias("whole")]
    for i, field in enumerate(df.schema):
        c = F.col(field.name)
        blank = copies(trim_ws(c) == "") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        figures += [copies(c.isNotNull()).alias(f"filled{i}"), blank.alias(f"blanks{i}"), F.count_distinct(c).alias(f"distinct{i}")]
    one = whole.agg(*figures)
    lines = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col("whole")).alias("repeats"),
            (F.col("rows") - F.col(f"filled{i}")).alias("nulls"),
            F.col(f"blanks{i}").alias("blanks"),
            F.col(f"distinct{i}").alias("distinct_values"),
        )
        for i, column in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*lines)))


def unmatched_rows(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """How many rows of ``df`` hold a value that ``known`` lacks, counted per value before the join."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    lost = counts.join(known.select(F.col(known_column).alias("value")), "value", "left_anti")
    return lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched"))


def source_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all source tables, with references to other tables checked."""
    audits, lost = None, None
    for name in SOURCE_TABLES:
        found = column_audit(table(spark, tables_dir, name), name)
        audits = found if audits is None else audits.unionAll(found)
    for (name, column), (other, other_column) in REFERENCES.items():
        found = unmatched_rows(table(spark, tables_dir, name), column, table(spark, tables_dir, other), other_column)
        found = found.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "unmatched")
        lost = found if lost is None else lost.unionAll(found)
    return audits.join(lost, ["table_name", "column_name"], "left")
