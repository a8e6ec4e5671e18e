"""Monthly statistics of every title, kept up to date as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregate import unscaled
from tallyflow.plans.ratings import split_valid
from tallyflow.sources.refreshed import RefreshedTable

RATING_COLUMNS = ["user_id", "movie_id", "score", "rated_at"]


def title_months(films: DataFrame):
    """A function from stored ratings to the statistics of each month and title in ``films``."""

    def derive(ratings: DataFrame) -> DataFrame:
        mean = F.sum(unscaled(F.col("score"))).cast("double") / F.count(F.lit(1)) / F.lit(1e6)
        months = ratings.groupBy("month", "movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("viewers"), mean.alias("mean_score")
        )
        return months.join(films.select("movie_id", "title"), "movie_id").select("month", "movie_id", "title", "n", "viewers", "mean_score")

    return derive


def monthly_statistics(spark: SparkSession, films: DataFrame, folder: str) -> RefreshedTable:
    """The statistics stored under ``folder``, begun anew if it has none."""
    return RefreshedTable(spark, folder, RATING_COLUMNS, "month", title_months(films))


def load_ratings(months: RefreshedTable, ratings: DataFrame, quarantine: str) -> list:
    """Add a load of ratings and refresh the months that it touches, which are returned.

    Ratings already stored change nothing.  Invalid ones are appended to the
    ``quarantine`` folder with the reason.
    """
    valid, bad = split_valid(ratings.select(*RATING_COLUMNS))
    bad.write.mode("append").parquet(quarantine)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86_400).cast("int"))
    return months.load(valid.withColumn("month", F.trunc(day, "month")))


MONTHLY_STATISTICS_SQL = """
SELECT date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month, movie_id, title, count(*)::BIGINT AS n,
  count(DISTINCT user_id)::BIGINT AS viewers, avg(score) AS mean_score
FROM (SELECT DISTINCT user_id, movie_id, score, rated_at FROM ratings WHERE score BETWEEN 1 AND 5) JOIN films USING (movie_id)
GROUP BY ALL
"""
