"""User functions registered for SQL: a scalar length and a row-count aggregate.

Both run in Python over Arrow batches (pandas UDFs).  They exist to show
the registration surface; where a built-in does the same work (``length``,
``count(*)``) the built-in is the fast path.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tallyflow.workspace import ship_package


@pandas_udf(T.IntegerType())
def code_point_length(s: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string; null stays null."""
    return s.str.len().astype("Int32")


@pandas_udf(T.LongType())
def row_count(v: pd.Series) -> int:
    """Rows in the group, nulls included (the input values are never read)."""
    return len(v)


def register_title_length(spark: SparkSession, name: str = "title_length") -> None:
    ship_package(spark)
    spark.udf.register(name, code_point_length)


def register_row_count(spark: SparkSession, name: str = "row_count") -> None:
    ship_package(spark)
    spark.udf.register(name, row_count)
