"""Counters: packed per-viewer score counters and word counters of a job run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.packed import pack, packed_add, packed_get
from tallyflow.operators.aggregate import word_rows
from tallyflow.plans.ratings import ratings
from tallyflow.plans.words import documents_text
from tallyflow.workspace import new_folder


def packed_score_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer, ``'sK -> n'`` for each distinct non-null score K, by name.

    Rows are counted per ``(viewer, score)`` first, so what one viewer
    gathers is bounded by its number of distinct scores.
    """
    whole = F.col("score").cast("bigint").alias("score")
    per_score = ratings(spark, tables_dir).groupBy("user_id", whole).agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(
        F.col("score").isNotNull(),
        F.struct(
            F.concat(F.lit("s"), F.col("score").cast("string")).alias("name"),
            F.col("n").alias("value"),
        ),
    )
    gathered = per_score.groupBy("user_id").agg(F.collect_list(entry).alias("entries"))
    return gathered.select("user_id", pack(F.col("entries")).alias("packed"))


def packed_counters_get(spark: SparkSession, tables_dir: str, field: str = "s5") -> DataFrame:
    """Per viewer, the packed counters and the value of one field."""
    p = packed_score_counters(spark, tables_dir)
    return p.select("user_id", "packed", packed_get(F.col("packed"), F.lit(field)).alias("value"))


def packed_counters_add(spark: SparkSession, tables_dir: str, field: str = "new", amount: int = 12) -> DataFrame:
    """Per viewer, the packed counters with ``amount`` added to ``field``."""
    p = packed_score_counters(spark, tables_dir)
    return p.select("user_id", packed_add(F.col("packed"), F.lit(field), F.lit(amount)).alias("result"))


def counted_word_count(
    spark: SparkSession, tables_dir: str, names: Sequence[str]
) -> tuple[str, dict[str, int]]:
    """Run the word-count job once, counting tokens equal to each name.

    The counters are observed on the counted words as they are written, after
    the shuffle, so a map task that runs twice is not counted twice.  The job's
    table is written once and its folder returned.
    """
    unique = list(dict.fromkeys(names))
    obs = Observation("word_counters")
    metrics = [F.sum(F.when(F.col("word") == F.lit(w), F.col("n"))).alias(f"c{i}") for i, w in enumerate(unique)]
    tokens = word_rows(documents_text(spark, tables_dir), "text")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")).observe(obs, *metrics)
    out = new_folder(spark, "word-counts")
    counts.write.mode("error").parquet(out)
    got = obs.get
    return out, {n: int(got[f"c{i}"] or 0) for i, n in enumerate(unique)}


def word_counter_metric(spark: SparkSession, tables_dir: str, word: str = "the") -> DataFrame:
    """One word counted as a side metric of the word-count job."""
    _, values = counted_word_count(spark, tables_dir, [word])
    return spark.createDataFrame([(word, values[word])], "counter string, value bigint")


def word_counter_map(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = ("the", "and", "local")
) -> DataFrame:
    """Several named word counters collected in one pass of the word count."""
    _, values = counted_word_count(spark, tables_dir, names)
    return spark.createDataFrame(list(values.items()), "counter string, value bigint")


# --- expected results as SQL (DuckDB dialect) ------------------------------------------------

_TOKENS = r"(SELECT unnest(string_split_regex(text, '[ \t\n\r\x0b\f]+')) AS word FROM documents)"

WORD_COUNTER_SQL = f"SELECT 'the' AS counter, count(*)::BIGINT AS value FROM {_TOKENS} WHERE word = 'the'"

WORD_COUNTER_MAP_SQL = f"""
SELECT n.counter, (SELECT count(*) FROM {_TOKENS} t WHERE t.word = n.counter)::BIGINT AS value
FROM (VALUES ('the'), ('and'), ('local')) n(counter)
"""

_PACKED = """(
  SELECT user_id, coalesce(string_agg(name || ' -> ' || CAST(n AS VARCHAR), '|' ORDER BY name)
                           FILTER (WHERE name IS NOT NULL), '') AS packed
  FROM (SELECT user_id, 's' || CAST(CAST(score AS BIGINT) AS VARCHAR) AS name, count(*) AS n
        FROM ratings GROUP BY user_id, score)
  GROUP BY user_id)"""

PACKED_GET_SQL = f"""
SELECT user_id, packed,
  CASE WHEN packed = '' THEN NULL ELSE regexp_extract(packed, '(?:^|\\|)s5 -> ([^|]*)', 1) END AS value
FROM {_PACKED}
"""

PACKED_ADD_SQL = f"""
SELECT user_id,
  CASE WHEN packed = '' THEN packed
       WHEN regexp_matches(packed, '(?:^|\\|)new -> ') THEN packed
       ELSE array_to_string(list_sort(string_split(packed, '|') || ['new -> 12']), '|') END AS result
FROM {_PACKED}
"""
