"""Batch jobs over the partitioned message log ``topic_log``.

A message is identified by ``(topic, partition, offset)``; a replayed
delivery repeats a message exactly and is counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import access_fields, fields_ws, gateway_pieces, trim_ws, utc_time
from tallyflow.operators.windows import sessions, value_changes
from tallyflow.sources.refreshed import RefreshedTable
from tallyflow.workspace import new_folder, table

ACCESS_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
ROW_KEY_SALTS = 76


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table(spark, tables_dir, "topic_log").where(F.col("topic") == F.lit(name))


def messages_once(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: replayed deliveries dropped."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def topic_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and deliveries per topic and partition."""
    per_msg = table(spark, tables_dir, "topic_log").groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("__d")
    )
    return per_msg.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("__d").alias("deliveries")
    )


def shop_sales(df: DataFrame) -> DataFrame:
    """``(brand, category)`` of sales lines with at least three fields."""
    f = df.select(fields_ws(F.col("value")).alias("f"))
    return f.where(F.size("f") >= 3).select(F.get("f", 1).alias("brand"), F.get("f", 2).alias("category"))


def shop_brand_category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct brand and category pairs of the sales topic."""
    return shop_sales(topic(spark, tables_dir, "shop")).distinct()


def access_time(df: DataFrame) -> DataFrame:
    """Access lines of exactly five fields with a valid time (UTC) in field 1."""
    f = df.withColumn("__f", access_fields(F.col("value")))
    text = F.get(F.col("__f"), 1)
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return f.where(F.size("__f") == 5).withColumn(
        "event_time", F.when(valid, utc_time(text, ACCESS_TIME_PATTERN))
    ).where(F.col("event_time").isNotNull())


def salted_row_key(offset: Column, time_text: Column, salts: int = ROW_KEY_SALTS) -> Column:
    """Two-digit salt, ``yyyyMMddHHmmssSSS`` time (milliseconds 000), offset."""
    salt = F.lpad(F.pmod(offset, F.lit(salts)).cast("string"), 2, "0")
    digits = F.regexp_replace(time_text, "[^0-9]", "")
    return F.concat(salt, digits, F.lit("000"), offset.cast("string"))


def access_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted time row keys for each access message."""
    lines = access_time(messages_once(topic(spark, tables_dir, "access")))
    return lines.select(
        "partition", "offset", salted_row_key(F.col("offset"), F.get(F.col("__f"), 1)).alias("row_key")
    )


def access_visits(
    spark: SparkSession, tables_dir: str, gap: str = "30 minutes", out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Client visits: access lines with at most ``gap`` between them, by the time written in each.

    Saves the visits to ``out`` and the messages that hold no well-formed line
    to ``quarantine`` (new folders by default); returns the saved visits.
    """
    out, quarantine = out or new_folder(spark, "visits"), quarantine or new_folder(spark, "malformed-lines")
    messages = messages_once(topic(spark, tables_dir, "access"))
    lines = access_time(messages)
    # Splitting again is cheaper than keeping the messages: a line is malformed exactly if access_time drops it.
    fields = access_fields(F.col("value"))
    text = F.get(fields, 1)
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    well_formed = (F.size(fields) == 5) & written & utc_time(text, ACCESS_TIME_PATTERN).isNotNull()
    messages.where(~F.coalesce(well_formed, F.lit(False))).write.parquet(quarantine)
    visits = sessions(lines.select(trim_ws(F.get("__f", 0)).alias("ip"), "event_time"), "ip", "event_time", gap)
    visits.select("ip", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "hits").write.parquet(out)
    return spark.read.parquet(out)


# --- order names over time ---------------------------------------------------------------------

#: Parts into which orders are dealt; a load rewrites only the parts that it touches.
ORDER_PARTS = 16


def order_names(messages: DataFrame) -> DataFrame:
    """``(partition, offset, arrival, orderid, name)`` of the messages that name an order."""
    fields = F.split("value", ",", -1)
    named = messages.where(F.size(fields) >= 2).select(
        "partition", "offset", "arrival", trim_ws(F.get(fields, 1)).alias("orderid"), trim_ws(F.get(fields, 0)).alias("name")
    )
    return named.where("orderid != ''")


def name_versions(names: DataFrame) -> DataFrame:
    """Each order's names one after the other, with the time from which and to which each was valid."""
    changes = value_changes(names, "orderid", "arrival", ["partition", "offset"], "name")
    order = Window.partitionBy("orderid").orderBy("arrival", "partition", "offset")
    return changes.select(
        "part",
        "orderid",
        F.row_number().over(order).alias("version"),
        "name",
        F.col("arrival").alias("valid_from"),
        F.lead("arrival").over(order).alias("valid_to"),
    )


def order_history(spark: SparkSession, folder: str | None = None) -> RefreshedTable:
    """The stored history of order names; ``folder`` holds one already begun."""
    return RefreshedTable(spark, folder or new_folder(spark, "order-history"), ["partition", "offset"], "part", name_versions)


def load_order_names(history: RefreshedTable, messages: DataFrame) -> None:
    """Add messages of the orders topic to a history, in whatever order they come."""
    part = F.pmod(F.xxhash64("orderid"), F.lit(ORDER_PARTS)).cast("int")
    history.load(order_names(messages).withColumn("part", part))


def order_name_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every name that an order has had, from the stored history after loading the log into it."""
    history = order_history(spark, folder)
    load_order_names(history, topic(spark, tables_dir, "orders"))
    return history.result().select("orderid", "version", "name", "valid_from", "valid_to")


# --- gateway traffic ----------------------------------------------------------------------------


def gateway_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and different clients for every combination of day, host and port; null stands for all.

    Records are first counted for each client, so the subtotals run over one row
    for each day, host, port and client.
    """
    pieces = gateway_pieces(F.col("value"))
    records = messages_once(topic(spark, tables_dir, "gateway")).select(pieces.alias("p")).where(F.col("p").isNotNull())
    written = F.get("p", 2)
    real = written.rlike("^[0-9]{14}$") & utc_time(written, "yyyyMMddHHmmss").isNotNull()
    records = records.where(real).select(
        F.try_to_date(F.substring(written, 1, 8), "yyyyMMdd").alias("day"),
        F.get("p", 7).alias("host"),
        F.get("p", 6).alias("port"),
        F.get("p", 3).alias("client"),
    )
    counted = records.groupBy("day", "host", "port", "client").agg(F.count(F.lit(1)).alias("n"))
    return counted.cube("day", "host", "port").agg(F.sum("n").alias("records"), F.count_distinct("client").alias("clients"))


# --- expected results as SQL (DuckDB dialect) ------------------------------------------------

_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

TOPIC_MESSAGE_COUNTS_SQL = """
SELECT topic, partition, count(DISTINCT "offset")::BIGINT AS messages, count(*)::BIGINT AS deliveries
FROM topic_log GROUP BY topic, partition
"""

SHOP_PAIRS_SQL = f"""
SELECT DISTINCT f[2] AS brand, f[3] AS category FROM (
  SELECT CASE WHEN trim(value, {_WS}) = '' THEN []::VARCHAR[]
              ELSE string_split_regex(trim(value, {_WS}), '[ \\t\\n\\r\\x0b\\f]+') END AS f
  FROM topic_log WHERE topic = 'shop'
) WHERE len(f) >= 3
"""

ACCESS_ROW_KEYS_SQL = f"""
SELECT partition, "offset",
  lpad(CAST("offset" % 76 AS VARCHAR), 2, '0') || regexp_replace(f[2], '[^0-9]', '', 'g') || '000' || CAST("offset" AS VARCHAR) AS row_key
FROM (SELECT DISTINCT partition, "offset", string_split(trim(value, {_WS}), '##') AS f FROM topic_log WHERE topic = 'access')
WHERE len(f) = 5 AND regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

ACCESS_VISITS_SQL = f"""
WITH lines AS (
  SELECT trim(f[1], {_WS}) AS ip, TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS t
  FROM (SELECT DISTINCT partition, "offset", string_split(trim(value, {_WS}), '##') AS f FROM topic_log WHERE topic = 'access')
  WHERE len(f) = 5 AND regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL),
opened AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE, true)::INT AS opens FROM lines),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM opened)
SELECT ip, min(t) AS visit_start, max(t) AS visit_end, count(*)::BIGINT AS hits FROM numbered GROUP BY ip, visit
"""

ORDER_NAME_HISTORY_SQL = f"""
WITH named AS (
  SELECT DISTINCT partition, "offset", arrival, trim(f[2], {_WS}) AS orderid, trim(f[1], {_WS}) AS name
  FROM (SELECT *, string_split(value, ',') AS f FROM topic_log WHERE topic = 'orders')
  WHERE len(f) >= 2 AND trim(f[2], {_WS}) <> ''),
changes AS (
  SELECT * FROM (SELECT *, lag(name) OVER (PARTITION BY orderid ORDER BY arrival, partition, "offset") AS before FROM named)
  WHERE before IS NULL OR before <> name)
SELECT orderid, (row_number() OVER o)::INT AS version, name, arrival AS valid_from, lead(arrival) OVER o AS valid_to
FROM changes WINDOW o AS (PARTITION BY orderid ORDER BY arrival, partition, "offset")
"""

GATEWAY_TRAFFIC_SQL = r"""
WITH pieces AS (
  SELECT string_split(regexp_replace(value, '(<<<!>>>,<<<!>>>)+$', ''), '<<<!>>>,<<<!>>>') AS p
  FROM (SELECT DISTINCT partition, "offset", value FROM topic_log WHERE topic = 'gateway')),
records AS (
  SELECT TRY_STRPTIME(p[3], '%Y%m%d%H%M%S')::DATE AS day, p[8] AS host, p[7] AS port, p[4] AS client FROM pieces
  WHERE len(p) = 15 AND regexp_full_match(p[3], '[0-9]{14}') AND TRY_STRPTIME(p[3], '%Y%m%d%H%M%S') IS NOT NULL)
SELECT day, host, port, count(*)::BIGINT AS records, count(DISTINCT client)::BIGINT AS clients
FROM records GROUP BY CUBE (day, host, port) HAVING count(*) > 0
"""
