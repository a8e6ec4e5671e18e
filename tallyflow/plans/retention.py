"""How long viewers stay: activity in the weeks after their first rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.ratings import ratings


def week_number(seconds: Column) -> Column:
    """Weeks from Monday to Sunday (UTC), counted from the one that holds 1970-01-01, a Thursday."""
    return F.floor((F.floor(seconds / 86_400) + 3) / 7).cast("int")


def viewer_retention_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the viewers with their first rating in the same week, how many rate in each later one.

    A viewer is reduced to its set of weeks, which partial aggregation keeps small for busy ones.
    """
    week = week_number(F.col("rated_at"))
    viewers = ratings(spark, tables_dir).groupBy("user_id").agg(F.min(week).alias("first"), F.collect_set(week).alias("weeks"))
    active = viewers.select("first", F.explode("weeks").alias("week")).groupBy("first", "week").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.where("week = first").select("first", F.col("active").alias("viewers"))
    return active.join(cohorts, "first").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("first") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_later"),
        "viewers",
        "active",
        (F.col("active") / F.col("viewers")).alias("share"),
    )


VIEWER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', make_timestamp(rated_at * 1000000))::DATE AS week FROM ratings),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*)::BIGINT AS viewers FROM firsts GROUP BY cohort_week)
SELECT cohort_week, weeks_later, viewers, count(*)::BIGINT AS active, count(*) / viewers AS share
FROM (SELECT cohort_week, ((week - cohort_week) / 7)::INT AS weeks_later, viewers FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week))
GROUP BY cohort_week, weeks_later, viewers
"""
