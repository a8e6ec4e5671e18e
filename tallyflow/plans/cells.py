"""Jobs over the wide-column cell table ``cell_store``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import utc_compact_millis
from tallyflow.plans.ratings import viewers
from tallyflow.sources.widecol import latest_cells, put_cells, rows_from_cells, to_cells
from tallyflow.workspace import new_folder, table

PERSON_CELLS = {
    "name": "cf1:name",
    "age": "cf1:age",
    "first_name": "name:first_name",
    "last_name": "name:last_name",
}

SIGNAL_CELLS = {"station": "f:station", "sink": "f:sink", "source": "f:source", "payload": "f:payload"}

# Salts of the signal row keys: two digits, 00 to 75.
SIGNAL_SALTS = 76


def cells_of(spark: SparkSession, tables_dir: str, tbl: str) -> DataFrame:
    return table(spark, tables_dir, "cell_store").where(F.col("tbl") == F.lit(tbl))


def person_cells_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records rebuilt from their latest cells; missing cells are null."""
    rows = rows_from_cells(cells_of(spark, tables_dir, "person"), PERSON_CELLS)
    age = F.when(F.col("age").rlike("^[+-]?[0-9]+$"), F.col("age").try_cast("int"))
    return rows.select("row_key", "name", age.alias("age"), "first_name", "last_name")


def person_cells_put(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Viewer records put twice as cells of table 'viewer'; the latest cells back.

    ``store`` is the cell-store folder to append to (a new one by default).
    """
    store = store or new_folder(spark, "cell-store")
    v = viewers(spark, tables_dir)
    for version in (1, 2):
        cells = to_cells(v, "viewer", F.col("user_id"), "info", ["gender", "age", "occupation", "zip"], version)
        put_cells(cells, store)
    stored = spark.read.parquet(store).where(F.col("tbl") == F.lit("viewer"))
    latest = latest_cells(stored)
    return latest.select(
        "row_key", "family", "qualifier", F.decode("value", "UTF-8").alias("value"), "version"
    )


def _key_text(t: datetime) -> str:
    return t.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S") + f"{t.microsecond // 1000:03d}"


def signal_salted_range_scan(
    spark: SparkSession,
    tables_dir: str,
    system: str = "04",
    message: str = "112",
    start: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2026, 4, 1, tzinfo=timezone.utc),
    sink: str = "6",
    source: str = "3",
) -> DataFrame:
    """Signal records of one system and message strictly inside a time range.

    The row key is salt(2) system(2) message(3) time(17) sequence(9).  The
    scan is one key range per salt, OR-ed, so a store sorted by row key
    skips the row groups outside every range; the parsed key fields are
    then checked exactly.
    """
    lo_t, hi_t = _key_text(start), _key_text(end)
    key = F.col("row_key")
    ranges = None
    for s in range(SIGNAL_SALTS):
        prefix = f"{s:02d}{system}{message}"
        r = (key > F.lit(prefix + lo_t + "9" * 9)) & (key < F.lit(prefix + hi_t))
        ranges = r if ranges is None else ranges | r
    cells = cells_of(spark, tables_dir, "signal").where(ranges)
    t = F.substring(key, 8, 17)
    exact = (
        (F.length(key) == 33)
        & key.rlike("^[0-9]+$")
        & (F.substring(key, 3, 2) == F.lit(system))
        & (F.substring(key, 5, 3) == F.lit(message))
        & (t > F.lit(lo_t))
        & (t < F.lit(hi_t))
    )
    rows = rows_from_cells(cells.where(exact), SIGNAL_CELLS)
    return rows.where((F.col("sink") == F.lit(sink)) & (F.col("source") == F.lit(source))).select(
        "row_key",
        utc_compact_millis(F.substring("row_key", 8, 17)).alias("event_time"),
        "station", "sink", "source", "payload",
    )


# --- expected results as SQL (DuckDB dialect) ------------------------------------------------

PERSON_CELLS_SQL = """
WITH l AS (SELECT row_key, family || ':' || qualifier AS c, arg_max(value, version) AS v
           FROM cell_store WHERE tbl = 'person' GROUP BY ALL)
SELECT row_key,
  decode(max(v) FILTER (WHERE c = 'cf1:name')) AS name,
  CASE WHEN regexp_full_match(decode(max(v) FILTER (WHERE c = 'cf1:age')), '[+-]?[0-9]+')
       THEN TRY_CAST(decode(max(v) FILTER (WHERE c = 'cf1:age')) AS INTEGER) END AS age,
  decode(max(v) FILTER (WHERE c = 'name:first_name')) AS first_name,
  decode(max(v) FILTER (WHERE c = 'name:last_name')) AS last_name
FROM l GROUP BY row_key
"""

PERSON_PUT_SQL = """
SELECT row_key, 'info' AS family, qualifier, value, 2::BIGINT AS version FROM (
  SELECT CAST(user_id AS VARCHAR) AS row_key, 'gender' AS qualifier, gender AS value FROM (SELECT DISTINCT * FROM viewers)
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'age', CAST(age AS VARCHAR) FROM (SELECT DISTINCT * FROM viewers)
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'occupation', occupation FROM (SELECT DISTINCT * FROM viewers)
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'zip', zip FROM (SELECT DISTINCT * FROM viewers)
) WHERE value IS NOT NULL
"""

SIGNAL_SCAN_SQL = """
WITH l AS (SELECT row_key, family || ':' || qualifier AS c, decode(arg_max(value, version)) AS v
           FROM cell_store WHERE tbl = 'signal' AND length(row_key) = 33 AND regexp_full_match(row_key, '[0-9]+')
             AND substr(row_key, 3, 2) = '04' AND substr(row_key, 5, 3) = '112'
             AND substr(row_key, 8, 17) > '20260101000000000' AND substr(row_key, 8, 17) < '20260401000000000'
           GROUP BY ALL),
r AS (SELECT row_key, max(v) FILTER (WHERE c = 'f:station') AS station, max(v) FILTER (WHERE c = 'f:sink') AS sink,
             max(v) FILTER (WHERE c = 'f:source') AS source, max(v) FILTER (WHERE c = 'f:payload') AS payload
      FROM l GROUP BY row_key)
SELECT row_key, strptime(substr(row_key, 8, 17), '%Y%m%d%H%M%S%g')::TIMESTAMPTZ AS event_time, station, sink, source, payload
FROM r WHERE sink = '6' AND source = '3'
"""
