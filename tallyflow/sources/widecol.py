"""A wide-column store kept as a cell table.

A cell is ``(tbl, row_key, family, qualifier, value, version)`` with the
value as UTF-8 bytes.  Writing appends cells (a put never rewrites another
table's cells); reading takes, per cell, the value with the highest
version.  Rows are rebuilt by one aggregation per row key, so each key's
cells meet in one task without any wide pivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["tbl", "row_key", "family", "qualifier", "value", "version"]


def to_cells(
    df: DataFrame, tbl: str, row_key: Column, family: str, columns: Sequence[str], version: int
) -> DataFrame:
    """One cell per non-null field of ``columns``; the value is its UTF-8 text."""
    stacked = df.select(
        row_key.cast("string").alias("row_key"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in columns])
        ).alias("c"),
    )
    return stacked.where(F.col("c.v").isNotNull()).select(
        F.lit(tbl).alias("tbl"),
        "row_key",
        F.lit(family).alias("family"),
        F.col("c.q").alias("qualifier"),
        F.encode(F.col("c.v"), "UTF-8").alias("value"),
        F.lit(version).cast("bigint").alias("version"),
    )


def put_cells(cells: DataFrame, store: str) -> None:
    """Append cells to a store folder partitioned by table name."""
    cells.select(*CELL_COLUMNS).write.mode("append").partitionBy("tbl").parquet(store)


def latest_cells(cells: DataFrame) -> DataFrame:
    """Per ``(tbl, row_key, family, qualifier)``, the highest version and its value."""
    return cells.groupBy("tbl", "row_key", "family", "qualifier").agg(
        F.max("version").alias("version"), F.max_by("value", "version").alias("value")
    )


def rows_from_cells(cells: DataFrame, wanted: dict[str, str], key: str = "row_key") -> DataFrame:
    """One row per row key with the latest text of each wanted ``family:qualifier``.

    ``wanted`` maps an output column name to ``'family:qualifier'``; a
    missing cell gives null, also where a row has none of the wanted cells.
    """
    cell = F.concat(F.col("family"), F.lit(":"), F.col("qualifier"))
    aggs = [
        F.max_by(F.col("value"), F.when(cell == F.lit(fq), F.col("version"))).alias(name)
        for name, fq in wanted.items()
    ]
    rows = cells.groupBy(key).agg(*aggs)
    return rows.select(key, *[F.decode(F.col(n), "UTF-8").alias(n) for n in wanted])
