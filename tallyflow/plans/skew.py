"""Skew-resistant jobs over ratings (one title holds a large share of rows)
and the word corpus (a few words dominate).

Each salted job equals its plain counterpart for any hot-key set and any
salt count; salting only decides how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.joins import key_set, split_by_keys
from tallyflow.operators.skew import fixed_keys, hash_fraction, hot_keys, salted_aggregate, salted_join
from tallyflow.plans.ratings import films, ratings
from tallyflow.plans.words import documents_text
from tallyflow.workspace import table

SALTS = 8


def skew_hot_keys(
    spark: SparkSession, tables_dir: str, k: int = 1, fraction: float = 0.6, seed: int = 0
) -> DataFrame:
    """The ``k`` most frequent title ids of ratings, estimated from a sample."""
    return hot_keys(ratings(spark, tables_dir), "movie_id", k, fraction, seed)


def skew_two_stage_agg(
    spark: SparkSession, tables_dir: str, hot_k: int = 1, salts: int = SALTS
) -> DataFrame:
    """Per-title count and score sum, with detected hot titles salted."""
    r = ratings(spark, tables_dir)
    hot = hot_keys(r, "movie_id", hot_k) if hot_k > 0 else key_set(spark, [], "movie_id", "bigint")
    return salted_aggregate(
        r,
        "movie_id",
        hot,
        salts,
        [F.count(F.lit(1)).alias("n"), F.sum("score").alias("score_sum")],
        [F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")],
    ).select("movie_id", F.col("n").cast("bigint"), "score_sum")


def skew_salted_join(
    spark: SparkSession, tables_dir: str, hot_k: int = 2, salts: int = SALTS
) -> DataFrame:
    """Ratings inner-joined to titles with hot titles spread over tasks."""
    r = ratings(spark, tables_dir)
    hot = fixed_keys(hot_keys(r, "movie_id", hot_k)) if hot_k > 0 else key_set(spark, [], "movie_id", "bigint")
    j = salted_join(r, films(spark, tables_dir), "movie_id", hot, salts)
    return j.select("user_id", "movie_id", "score", "rated_at", "title", "genres")


def split_by_hot_keys(spark: SparkSession, tables_dir: str, hot: Sequence[int] = (1,)) -> DataFrame:
    """Every rating tagged 'hot' when its title is in ``hot``, else 'rest'."""
    keys = key_set(spark, list(hot), "movie_id", "bigint")
    return split_by_keys(ratings(spark, tables_dir), "movie_id", keys)


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of ratings (each row kept with ``fraction``).

    A row is drawn by its place in its file, so the sample does not depend on
    how the files are split into tasks.
    """
    rows = table(spark, tables_dir, "ratings")
    draw = hash_fraction(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")))
    return rows.where(draw < F.lit(fraction))


SALTED_WORD_COUNT_SQL = """
SELECT word, CAST(sum(n) AS BIGINT) AS n
FROM (
  SELECT word, salt, count(*) AS n
  FROM (
    SELECT word,
           CASE WHEN word = :hot THEN pmod(xxhash64(doc_key, pos), :salts) ELSE 0 END AS salt
    FROM (SELECT doc_key, posexplode(filter(split(text, '\\\\s+'), t -> t != '')) AS (pos, word)
          FROM (SELECT monotonically_increasing_id() AS doc_key, text FROM {documents}))
  )
  GROUP BY word, salt
)
GROUP BY word
"""


def skew_two_stage_word_count(
    spark: SparkSession, tables_dir: str, hot: str = "the", salts: int = 2
) -> DataFrame:
    """Word count in SQL whose first stage splits one hot word over salts."""
    return spark.sql(
        SALTED_WORD_COUNT_SQL, args={"hot": hot, "salts": salts}, documents=documents_text(spark, tables_dir)
    )


# --- expected results as SQL (DuckDB dialect) ------------------------------------------------

PER_TITLE_TOTALS_SQL = """
SELECT movie_id, count(*)::BIGINT AS n, sum(score) AS score_sum FROM ratings GROUP BY movie_id
"""

RATINGS_JOIN_FILMS_SQL = """
SELECT r.user_id, r.movie_id, r.score, r.rated_at, f.title, f.genres FROM ratings r JOIN films f USING (movie_id)
"""

SPLIT_BY_HOT_KEYS_SQL = """
SELECT user_id, movie_id, score, rated_at, CASE WHEN movie_id = 1 THEN 'hot' ELSE 'rest' END AS side FROM ratings
"""
