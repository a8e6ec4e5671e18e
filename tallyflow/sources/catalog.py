"""Catalog databases and tables over delimited files.

Tables are Spark data-source tables (``USING csv``), which any session can
create; Hive-format DDL (``ROW FORMAT DELIMITED``, ``LOAD DATA``) needs a
Hive-enabled session and is not required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Unquoted empty fields read as null, and a quoted empty field ("") as an
# empty string: the null marker is set to a control character that exported
# text never holds, so only the parser's own null (an unquoted empty field)
# becomes null.
_NEVER_WRITTEN = "\u0001"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_delimited_table(
    spark: SparkSession, database: str, table: str, columns_ddl: str, location: str, sep: str = ","
) -> str:
    """Create the database if absent and a comma-separated text table in it.

    Returns the qualified table name.  The table's files live at
    ``location``; an existing table of that name is kept.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING csv "
        f"OPTIONS (header 'false', sep '{sep}', nullValue '{_NEVER_WRITTEN}', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') LOCATION '{location}'"
    )
    return name


def load_files(spark: SparkSession, table: str, files_path: str, sep: str = ",") -> None:
    """Append delimited files to a catalog table, typed by the table's schema."""
    target = spark.table(table)
    rows = (
        spark.read.schema(target.schema)
        .option("header", False)
        .option("sep", sep)
        .option("nullValue", _NEVER_WRITTEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(files_path)
    )
    rows.write.insertInto(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
