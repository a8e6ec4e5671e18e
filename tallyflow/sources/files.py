"""Delimited text, nested records and plain text in and out of folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import fields_literal


def write_delimited(df: DataFrame, path: str, sep: str = "::", mode: str = "error") -> None:
    """Write rows as text lines: fields in column order joined by ``sep``.

    Null is written as an empty field and nothing is quoted, so a value that
    contains ``sep`` cannot be read back.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = "::", line_col: str = "value") -> DataFrame:
    """Typed rows from delimited lines plus a ``__ok`` flag.

    A line is well formed when it has exactly one field per schema column
    and every non-empty field parses as its column's type; an empty field is
    null.
    """
    parts = fields_literal(F.col(line_col), sep)
    cols, checks = [], [F.size(parts) == F.lit(len(schema.fields))]
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        text = F.when(raw != F.lit(""), raw)
        if isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
            checks.append(text.isNull() | value.isNotNull())
        cols.append(value.alias(field.name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return lines.select(*cols, F.coalesce(ok, F.lit(False)).alias("__ok"))


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "::"
) -> tuple[DataFrame, Observation]:
    """Read delimited text files with an explicit schema, dropping bad lines.

    Returns the good rows and an :class:`Observation` whose ``malformed``
    metric holds the number of dropped lines once the rows have been read.
    """
    obs = Observation("delimited_read")
    parsed = parse_delimited(spark.read.text(path), schema, sep).observe(
        obs, F.count_if(~F.col("__ok")).alias("malformed")
    )
    return parsed.where("__ok").drop("__ok"), obs


def write_nested(df: DataFrame, path: str, record: str = "record", mode: str = "error") -> None:
    """Store whole rows as one struct column in Parquet."""
    df.select(F.struct(*[F.col(c) for c in df.columns]).alias(record)).write.mode(mode).parquet(path)


def read_flat(spark: SparkSession, path: str, record: str = "record") -> DataFrame:
    """Read nested records back and flatten the struct into columns."""
    return spark.read.parquet(path).select(f"{record}.*")


def write_csv_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """Comma-separated text without header; null as an empty field, quoting as needed.

    An empty string is written quoted (``""``) so a reader can tell it from null.
    """
    (
        df.write.mode(mode)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
