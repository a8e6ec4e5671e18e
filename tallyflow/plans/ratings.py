"""Film-ratings analytics over ``ratings``, ``films`` and ``viewers``.

Conventions shared by the jobs:

* a *counted* rating has a non-null score between 1 and 5; every such row
  counts, exact repeats and re-ratings included;
* a viewer's gender is ``viewers.gender`` trimmed and upper-cased; repeated
  viewer rows are exact copies and count once;
* a title's year is the integer in the last pair of parentheses of its
  trimmed title, and its name the trimmed text before the last ``(``.

Per-title and per-viewer figures are aggregated before they are joined to
titles or viewers, so the joins run over one row per key rather than one
row per rating; the ratings table itself is only ever shuffled by keys
whose skew is absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.text import genre_items, title_name, title_year, trim_ws
from tallyflow.operators.aggregate import (
    count_of_counts,
    mean_half_even,
    rounded_mean,
    sorted_value_lists,
)
from tallyflow.operators.joins import bounded_broadcast, lookup
from tallyflow.operators.ranking import top_k, top_n_per_group
from tallyflow.workspace import new_folder, table

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

AGE_BANDS = [("18-25", 18, 25), ("26-30", 26, 30), ("31-40", 31, 40), ("41-50", 41, 50), ("51-60", 51, 60)]


# --- inputs -------------------------------------------------------------------

def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/ratings.parquet")


def is_counted(score: Column | None = None) -> Column:
    """A usable rating: score present and between 1 and 5."""
    score = F.col("score") if score is None else score
    return score.isNotNull() & (score >= F.lit(1.0)) & (score <= F.lit(5.0))


def counted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings(spark, tables_dir).where(is_counted())


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "films")


def raw_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "viewers")


def viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user_id (repeated rows are copies)."""
    return raw_viewers(spark, tables_dir).dropDuplicates(["user_id"])


def normal_gender(c: Column) -> Column:
    return F.upper(trim_ws(c))


def viewer_genders(spark: SparkSession, tables_dir: str, only: tuple[str, ...] = ("M", "F")) -> DataFrame:
    """``(user_id, gender)`` for viewers whose normalised gender is in ``only``."""
    g = viewers(spark, tables_dir).select("user_id", normal_gender(F.col("gender")).alias("gender"))
    return g.where(F.col("gender").isin(*only))


def small(side: DataFrame, bound: DataFrame) -> DataFrame:
    return bounded_broadcast(side, bound)


def title_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated title: ``n`` counted ratings, their ``score_sum`` and exact sum."""
    total, _ = rounded_mean(F.col("score"))
    return counted_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("score_sum"),
        total.alias("exact_sum"),
    )


# --- loading and cleaning ---------------------------------------------------------

def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (exact repeats once) and quarantined rows with a reason."""
    valid = raw.where(is_counted()).dropDuplicates()
    reason = F.when(F.col("score").isNull(), F.lit("null_score")).otherwise(F.lit("score_out_of_range"))
    bad = raw.where(~F.coalesce(is_counted(), F.lit(False))).withColumn("reason", reason)
    return valid, bad


def ratings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ratings with an explicit schema, save valid and quarantined rows.

    Valid rows are saved once per distinct row with ``rated_time``; invalid
    rows go, one per input row, to a quarantine table with a reason.
    Returns the saved valid table.
    """
    valid, bad = split_valid(ratings(spark, tables_dir))
    out = new_folder(spark, "ratings-valid")
    quarantine = new_folder(spark, "ratings-quarantine")
    valid.withColumn("rated_time", F.timestamp_seconds("rated_at")).write.mode("error").parquet(out)
    bad.write.mode("error").parquet(quarantine)
    return spark.read.parquet(out)


# --- joins ----------------------------------------------------------------------

def ratings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its title, genres, and the rater's gender and age."""
    f = films(spark, tables_dir)
    v = viewers(spark, tables_dir).select("user_id", "gender", "age")
    r = ratings(spark, tables_dir)
    joined = r.join(small(f, f), "movie_id", "left").join(
        small(v, raw_viewers(spark, tables_dir)), "user_id", "left"
    )
    return joined.select("user_id", "movie_id", "score", "rated_at", "title", "genres", "gender", "age")


def film_rating_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title with each of its ratings, rated or not.

    An inner join and the unrated titles beside it: unlike an outer join from
    the titles, that lets Spark broadcast the titles or split a hot one.
    """
    f = films(spark, tables_dir).select("movie_id", "title")
    rated = ratings(spark, tables_dir).join(small(f, f), "movie_id").select("movie_id", "title", "user_id", "score", "rated_at")
    return rated.unionByName(unrated_films(spark, tables_dir), allowMissingColumns=True)


def unrated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose id occurs in no rating."""
    rated = ratings(spark, tables_dir).select("movie_id").distinct()
    return films(spark, tables_dir).join(rated, "movie_id", "left_anti").select("movie_id", "title")


def viewer_rating_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers and per-viewer rating counts matched both ways."""
    left = viewers(spark, tables_dir).select("user_id", "gender", F.lit(True).alias("__l"))
    right = ratings(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    right = right.withColumn("__r", F.lit(True))
    j = left.join(right, "user_id", "full")
    return j.select(
        "user_id",
        F.coalesce("__l", F.lit(False)).alias("in_viewers"),
        F.coalesce("__r", F.lit(False)).alias("in_ratings"),
        "gender",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def rating_gender_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with the rater's gender, ``UnKnown`` for unknown raters."""
    dim = viewers(spark, tables_dir).select("user_id", normal_gender(F.col("gender")).alias("gender"))
    dim = small(dim, raw_viewers(spark, tables_dir))
    return lookup(ratings(spark, tables_dir), dim, "user_id", "gender", "UnKnown", "gender")


# --- whole-table summaries ---------------------------------------------------------

def latest_ratings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most recent ratings overall."""
    order = [
        F.col("rated_at").desc(),
        F.col("user_id").asc(),
        F.col("movie_id").asc(),
        F.col("score").desc_nulls_last(),
    ]
    top = top_k(ratings(spark, tables_dir), order, k)
    return top.select(F.col("rank").cast("int"), "user_id", "movie_id", "score", "rated_at")


def ratings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and score sum of the whole table."""
    return ratings(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score_sum")
    )


def cached_ratings_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two summaries from one cached copy of ratings; the cache is released."""
    cached = ratings(spark, tables_dir).select("score").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        scored = cached.where(F.col("score").isNotNull()).count()
    finally:
        cached.unpersist()
    return spark.createDataFrame([("rows", rows), ("scored_rows", scored)], "metric string, value bigint")


def ratings_coalesced_export(spark: SparkSession, tables_dir: str, files: int = 3) -> DataFrame:
    """Valid ratings written as at most ``files`` files, without a shuffle."""
    out = new_folder(spark, "ratings-export")
    ratings(spark, tables_dir).where(is_counted()).coalesce(files).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per non-empty partition of ratings as read."""
    return (
        ratings(spark, tables_dir)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ratings_count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers rated exactly n times, for each n."""
    return count_of_counts(ratings(spark, tables_dir), "user_id", "ratings_per_viewer", "viewers")


def viewer_film_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer, all rated title ids (duplicates kept) in ascending order."""
    lists = sorted_value_lists(ratings(spark, tables_dir), "user_id", "movie_id", "movie_ids")
    return lists.select("user_id", "movie_ids", F.col("n").cast("bigint"))


def viewer_rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewer, number and sum of counted ratings."""
    return counted_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("score_sum")
    )


def viewer_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_user = counted_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.avg("score").alias("mean_score")
    )
    v = viewers(spark, tables_dir)
    return v.join(per_user, "user_id", "left").select(
        "user_id", "gender", "age", "occupation", "zip",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("n"), "mean_score",
    )


def viewer_profile_catalog_table(
    spark: SparkSession, tables_dir: str, name: str = "viewer_profiles"
) -> DataFrame:
    """Viewers left-joined to their rating summary, saved as a catalog table.

    The table's files live in the shared folder; a rerun replaces the table.
    """
    path = new_folder(spark, "viewer-profiles")
    viewer_profile_table(spark, tables_dir).write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


# --- the ten questions -----------------------------------------------------------

def ratings_most_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most-rated titles with their names (year removed)."""
    f = films(spark, tables_dir).select("movie_id", title_name(F.col("title")).alias("name"))
    stats = title_stats(spark, tables_dir).join(f, "movie_id")
    top = top_k(stats, [F.col("n").desc(), F.col("movie_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "movie_id", "name", "n")


def _gender_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = viewer_genders(spark, tables_dir)
    r = counted_ratings(spark, tables_dir)
    titled = films(spark, tables_dir).select("movie_id")
    return r.join(small(g, raw_viewers(spark, tables_dir)), "user_id").join(
        small(titled, titled), "movie_id", "left_semi"
    )


def ratings_top_scores_by_gender(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per gender, the ten highest single ratings (score, then ids, then time)."""
    order = [F.col("score").desc(), F.col("movie_id").asc(), F.col("user_id").asc(), F.col("rated_at").asc()]
    top = top_n_per_group(_gender_ratings(spark, tables_dir), ["gender"], order, n)
    f = films(spark, tables_dir).select("movie_id", "title")
    return top.join(f, "movie_id").select(
        "gender", F.col("rank").cast("int"), "movie_id", "title", "user_id", "score"
    )


def ratings_best_by_gender(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per gender, the ten titles with the highest mean score."""
    per = _gender_ratings(spark, tables_dir).groupBy("gender", "movie_id").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n")
    )
    order = [F.col("mean_score").desc(), F.col("n").desc(), F.col("movie_id").asc()]
    top = top_n_per_group(per, ["gender"], order, n)
    f = films(spark, tables_dir).select("movie_id", "title")
    return top.join(f, "movie_id").select(
        "gender", F.col("rank").cast("int"), "movie_id", "title", "mean_score", "n"
    )


def ratings_most_watched_by_gender(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per gender, the ten titles rated most often."""
    per = _gender_ratings(spark, tables_dir).groupBy("gender", "movie_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = top_n_per_group(per, ["gender"], [F.col("n").desc(), F.col("movie_id").asc()], n)
    f = films(spark, tables_dir).select("movie_id", "title")
    return top.join(f, "movie_id").select("gender", F.col("rank").cast("int"), "movie_id", "title", "n")


def ratings_segment_favourites(
    spark: SparkSession, tables_dir: str, gender: str = "M", min_age: int = 18, max_age: int = 24, k: int = 10
) -> DataFrame:
    """The ten titles most rated by one viewer segment."""
    seg = viewers(spark, tables_dir).where(
        (normal_gender(F.col("gender")) == F.lit(gender))
        & F.col("age").isNotNull()
        & F.col("age").between(min_age, max_age)
    ).select("user_id")
    r = counted_ratings(spark, tables_dir).join(small(seg, raw_viewers(spark, tables_dir)), "user_id", "left_semi")
    f = films(spark, tables_dir).select("movie_id", "title")
    per = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).join(f, "movie_id")
    top = top_k(per, [F.col("n").desc(), F.col("movie_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "movie_id", "title", "n")


def age_band(age: Column) -> Column:
    """'18-25', '26-30', '31-40', '41-50', '51-60', else 'other' (null too)."""
    expr = F.lit("other")
    for label, lo, hi in reversed(AGE_BANDS):
        expr = F.when(age.between(lo, hi), F.lit(label)).otherwise(expr)
    return F.coalesce(expr, F.lit("other"))


def ratings_by_age_band(spark: SparkSession, tables_dir: str, movie_id: int | None = None) -> DataFrame:
    """Mean score (half to even, two decimals) and count per viewer age band.

    Ratings are summed per viewer first, so the join to viewers runs over
    one row per viewer.
    """
    r = counted_ratings(spark, tables_dir)
    if movie_id is not None:
        r = r.where(F.col("movie_id") == F.lit(movie_id))
    total, _ = rounded_mean(F.col("score"))
    per_user = r.groupBy("user_id").agg(total.alias("__t"), F.count(F.lit(1)).alias("__n"))
    v = viewers(spark, tables_dir).select("user_id", age_band(F.col("age")).alias("band"))
    per_band = per_user.join(v, "user_id").groupBy("band").agg(
        F.sum("__t").alias("__t"), F.sum("__n").alias("n")
    )
    return per_band.select(
        "band", mean_half_even(F.col("__t"), F.col("n"), 6).alias("mean_score"), "n"
    )


def ratings_top_reviewer_picks(
    spark: SparkSession, tables_dir: str, gender: str | None = None, k: int = 10
) -> DataFrame:
    """Everyone's mean score for the busiest reviewer's ten highest ratings."""
    r = counted_ratings(spark, tables_dir)
    candidates = r
    if gender is not None:
        g = viewers(spark, tables_dir).where(normal_gender(F.col("gender")) == F.lit(gender)).select("user_id")
        candidates = r.join(small(g, raw_viewers(spark, tables_dir)), "user_id", "left_semi")
    per_user = candidates.groupBy("user_id").agg(F.count(F.lit(1)).alias("__c"))
    reviewer = per_user.orderBy(F.col("__c").desc(), F.col("user_id").asc()).limit(1).select("user_id")
    f = films(spark, tables_dir).select("movie_id", "title")
    mine = r.join(F.broadcast(reviewer), "user_id").join(f, "movie_id")
    picks = top_k(mine, [F.col("score").desc(), F.col("movie_id").asc(), F.col("rated_at").asc()], k)
    picked_ids = picks.select("movie_id").distinct()
    total, _ = rounded_mean(F.col("score"))
    means = (
        r.join(F.broadcast(picked_ids), "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(total.alias("__t"), F.count(F.lit(1)).alias("__n"))
        .select("movie_id", mean_half_even(F.col("__t"), F.col("__n"), 6).alias("mean_score"))
    )
    return picks.join(F.broadcast(means), "movie_id").select(
        F.col("rank").cast("int"), "user_id", "movie_id", "title", "score", "mean_score"
    )


def _film_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films(spark, tables_dir).select(
        "movie_id", "title", title_year(F.col("title")).alias("year"), title_name(F.col("title")).alias("name")
    )


def ratings_best_year_most_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The year with most ratings of 4 or more, then its ten most-rated titles."""
    per_title = counted_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("score") >= F.lit(4.0)).alias("__hi")
    )
    titles = _film_years(spark, tables_dir).where(F.col("year").isNotNull())
    t = titles.join(per_title, "movie_id", "left").select(
        "movie_id", "name", "year",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("__hi", F.lit(0)).alias("__hi"),
    )
    best = (
        t.groupBy("year").agg(F.sum("__hi").alias("__h"))
        .orderBy(F.col("__h").desc(), F.col("year").asc()).limit(1).select("year")
    )
    of_year = t.join(F.broadcast(best), "year")
    top = top_k(of_year, [F.col("n").desc(), F.col("movie_id").asc()], k)
    return top.select("year", F.col("rank").cast("int"), "movie_id", "name", "n")


def ratings_best_year_best_rated(
    spark: SparkSession, tables_dir: str, threshold: float = 4.0, k: int = 10
) -> DataFrame:
    """The year with most titles averaging at least ``threshold``, then its ten best."""
    means = counted_ratings(spark, tables_dir).groupBy("movie_id").agg(F.avg("score").alias("mean_score"))
    t = _film_years(spark, tables_dir).where(F.col("year").isNotNull()).join(means, "movie_id")
    best = (
        t.where(F.col("mean_score") >= F.lit(threshold))
        .groupBy("year").agg(F.count(F.lit(1)).alias("__c"))
        .orderBy(F.col("__c").desc(), F.col("year").asc()).limit(1).select("year")
    )
    of_year = t.join(F.broadcast(best), "year")
    top = top_k(of_year, [F.col("mean_score").desc(), F.col("movie_id").asc()], k)
    return top.select("year", F.col("rank").cast("int"), "movie_id", "title", "mean_score")


def ratings_best_in_year_genre(
    spark: SparkSession, tables_dir: str, genre: str = "Comedy", year: int = 1997, k: int = 10
) -> DataFrame:
    """The ten best titles of one genre and release year by mean score."""
    f = films(spark, tables_dir).where(
        F.array_contains(genre_items(F.col("genres")), F.lit(genre))
        & (title_year(F.col("title")) == F.lit(year))
    ).select("movie_id", "title")
    r = counted_ratings(spark, tables_dir).join(small(f, films(spark, tables_dir)), "movie_id", "left_semi")
    per = r.groupBy("movie_id").agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n"))
    top = top_k(per.join(f, "movie_id"), [F.col("mean_score").desc(), F.col("movie_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "movie_id", "title", "mean_score", "n")


def ratings_best_per_genre(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The five best titles of every genre by mean score."""
    stats = title_stats(spark, tables_dir).select(
        "movie_id", (F.col("score_sum") / F.col("n")).alias("mean_score"), "n"
    )
    g = films(spark, tables_dir).select(
        "movie_id", "title", F.explode(F.array_distinct(genre_items(F.col("genres")))).alias("genre")
    )
    per = g.join(stats, "movie_id")
    top = top_n_per_group(per, ["genre"], [F.col("mean_score").desc(), F.col("movie_id").asc()], n)
    return top.select("genre", F.col("rank").cast("int"), "movie_id", "title", "mean_score", "n")


def ratings_best_genre_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best genre of each release year, weighting every rating equally."""
    stats = title_stats(spark, tables_dir).select("movie_id", "n", "score_sum")
    g = films(spark, tables_dir).select(
        "movie_id",
        title_year(F.col("title")).alias("year"),
        F.explode(F.array_distinct(genre_items(F.col("genres")))).alias("genre"),
    ).where(F.col("year").isNotNull())
    per = g.join(stats, "movie_id").groupBy("year", "genre").agg(
        (F.sum("score_sum") / F.sum("n")).alias("mean_score"), F.sum("n").alias("n")
    )
    top = top_n_per_group(per, ["year"], [F.col("mean_score").desc(), F.col("genre").asc()], 1)
    return top.select("year", "genre", "mean_score", F.col("n").cast("bigint"))


# --- expected results as SQL (DuckDB dialect) ----------------------------------------------
# Shared pieces: WS is the six ASCII white-space characters; counted ratings,
# viewers once per user, title year and name as described in the module doc.

_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
_COUNTED = "(SELECT * FROM ratings WHERE score IS NOT NULL AND score BETWEEN 1 AND 5)"
_VIEWERS = "(SELECT DISTINCT * FROM viewers)"
_GENDERS = f"(SELECT user_id, upper(trim(gender, {_WS})) AS gender FROM {_VIEWERS})"
_MF = f"(SELECT * FROM {_GENDERS} WHERE gender IN ('M', 'F'))"
_T = f"trim(title, {_WS})"
_YEAR_TEXT = f"trim(regexp_extract({_T}, '\\(([^()]*)\\)[^)]*$', 1), {_WS})"
_YEAR = (
    f"(CASE WHEN regexp_matches({_T}, '\\([^()]*\\)') AND regexp_full_match({_YEAR_TEXT}, '[+-]?[0-9]+') "
    f"THEN TRY_CAST({_YEAR_TEXT} AS INTEGER) END)"
)
_NAME = f"(CASE WHEN strpos({_T}, '(') > 0 THEN trim(regexp_extract({_T}, '(?s)^(.*)\\(', 1), {_WS}) ELSE {_T} END)"
_ITEMS = "list_filter(string_split(genres, '|'), lambda x: x <> '')"


def _half_even(s: str, n: str) -> str:
    return (
        f"(((100*{s}) // {n} + CASE WHEN 2*((100*{s}) % {n}) > {n} "
        f"OR (2*((100*{s}) % {n}) = {n} AND ((100*{s}) // {n}) % 2 = 1) THEN 1 ELSE 0 END) / 100::DOUBLE)"
    )


RATINGS_VALID_SQL = """
SELECT DISTINCT user_id, movie_id, score, rated_at, to_timestamp(rated_at) AS rated_time
FROM ratings WHERE score IS NOT NULL AND score BETWEEN 1 AND 5
"""

RATINGS_ENRICHED_SQL = f"""
SELECT r.user_id, r.movie_id, r.score, r.rated_at, f.title, f.genres, v.gender, v.age
FROM ratings r LEFT JOIN films f USING (movie_id) LEFT JOIN {_VIEWERS} v USING (user_id)
"""

FILM_RATING_COVERAGE_SQL = """
SELECT f.movie_id, f.title, r.user_id, r.score, r.rated_at
FROM ratings r RIGHT JOIN films f ON r.movie_id = f.movie_id
"""

UNRATED_FILMS_SQL = """
SELECT movie_id, title FROM films f
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = f.movie_id)
"""

VIEWER_RATING_FULL_OUTER_SQL = f"""
SELECT coalesce(v.user_id, c.user_id) AS user_id, v.user_id IS NOT NULL AS in_viewers,
       c.user_id IS NOT NULL AS in_ratings, v.gender, coalesce(c.n, 0)::BIGINT AS n
FROM {_VIEWERS} v FULL JOIN (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id) c
ON v.user_id = c.user_id
"""

RATING_GENDER_LOOKUP_SQL = f"""
SELECT r.user_id, r.movie_id, r.score, r.rated_at,
       CASE WHEN g.user_id IS NULL THEN 'UnKnown' ELSE g.gender END AS gender,
       g.user_id IS NOT NULL AS matched
FROM ratings r LEFT JOIN {_GENDERS} g USING (user_id)
"""

LATEST_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY rated_at DESC, user_id, movie_id, score DESC NULLS LAST)::INTEGER AS rank,
       user_id, movie_id, score, rated_at
FROM ratings ORDER BY rated_at DESC, user_id, movie_id, score DESC NULLS LAST LIMIT 10
"""

RATINGS_TOTALS_SQL = "SELECT count(*)::BIGINT AS rows, sum(score) AS score_sum FROM ratings"

CACHED_RATINGS_SUMMARIES_SQL = """
SELECT 'rows' AS metric, count(*)::BIGINT AS value FROM ratings
UNION ALL SELECT 'scored_rows', count(score)::BIGINT FROM ratings
"""

COUNTED_RATINGS_SQL = f"SELECT user_id, movie_id, score, rated_at FROM {_COUNTED}"

RATINGS_COUNT_OF_COUNTS_SQL = """
SELECT c AS ratings_per_viewer, count(*)::BIGINT AS viewers
FROM (SELECT user_id, count(*)::BIGINT AS c FROM ratings GROUP BY user_id) GROUP BY c
"""

VIEWER_FILM_LISTS_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids, count(*)::BIGINT AS n FROM ratings GROUP BY user_id
"""

VIEWER_RATING_TOTALS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n, sum(score) AS score_sum FROM {_COUNTED} GROUP BY user_id
"""

VIEWER_PROFILES_SQL = f"""
SELECT v.user_id, v.gender, v.age, v.occupation, v.zip, coalesce(c.n, 0)::BIGINT AS n, c.mean_score
FROM {_VIEWERS} v LEFT JOIN (SELECT user_id, count(*) AS n, avg(score) AS mean_score FROM {_COUNTED} GROUP BY user_id) c
USING (user_id)
"""

RATINGS_MOST_RATED_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, movie_id)::INTEGER AS rank, movie_id, name, n FROM (
  SELECT r.movie_id, {_NAME} AS name, count(*)::BIGINT AS n
  FROM {_COUNTED} r JOIN films f USING (movie_id) GROUP BY r.movie_id, f.title
) ORDER BY n DESC, movie_id LIMIT 10
"""

_GENDER_RATINGS = f"(SELECT r.*, g.gender FROM {_COUNTED} r JOIN {_MF} g USING (user_id) WHERE r.movie_id IN (SELECT movie_id FROM films))"

RATINGS_TOP_SCORES_BY_GENDER_SQL = f"""
SELECT gender, rank::INTEGER AS rank, movie_id, title, user_id, score FROM (
  SELECT x.*, f.title, row_number() OVER (PARTITION BY gender ORDER BY score DESC, movie_id, user_id, rated_at) AS rank
  FROM {_GENDER_RATINGS} x JOIN films f USING (movie_id)
) WHERE rank <= 10
"""

RATINGS_BEST_BY_GENDER_SQL = f"""
SELECT gender, rank::INTEGER AS rank, movie_id, title, mean_score, n FROM (
  SELECT a.*, f.title, row_number() OVER (PARTITION BY gender ORDER BY mean_score DESC, n DESC, movie_id) AS rank
  FROM (SELECT gender, movie_id, avg(score) AS mean_score, count(*)::BIGINT AS n FROM {_GENDER_RATINGS} GROUP BY ALL) a
  JOIN films f USING (movie_id)
) WHERE rank <= 10
"""

RATINGS_MOST_WATCHED_BY_GENDER_SQL = f"""
SELECT gender, rank::INTEGER AS rank, movie_id, title, n FROM (
  SELECT a.*, f.title, row_number() OVER (PARTITION BY gender ORDER BY n DESC, movie_id) AS rank
  FROM (SELECT gender, movie_id, count(*)::BIGINT AS n FROM {_GENDER_RATINGS} GROUP BY ALL) a
  JOIN films f USING (movie_id)
) WHERE rank <= 10
"""

RATINGS_SEGMENT_FAVOURITES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, movie_id)::INTEGER AS rank, movie_id, title, n FROM (
  SELECT r.movie_id, f.title, count(*)::BIGINT AS n
  FROM {_COUNTED} r JOIN films f USING (movie_id)
  WHERE r.user_id IN (SELECT user_id FROM {_VIEWERS} WHERE upper(trim(gender, {_WS})) = 'M' AND age BETWEEN 18 AND 24)
  GROUP BY r.movie_id, f.title
) ORDER BY n DESC, movie_id LIMIT 10
"""

RATINGS_BY_AGE_BAND_SQL = f"""
SELECT band, {_half_even('s', 'n')} AS mean_score, n::BIGINT AS n FROM (
  SELECT CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 30 THEN '26-30'
              WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50'
              WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'other' END AS band,
         sum(score::HUGEINT) AS s, count(*)::HUGEINT AS n
  FROM {_COUNTED} r JOIN {_VIEWERS} v USING (user_id) GROUP BY band
)
"""

RATINGS_TOP_REVIEWER_PICKS_SQL = f"""
WITH who AS (SELECT user_id FROM {_COUNTED} GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
picks AS (
  SELECT row_number() OVER (ORDER BY score DESC, movie_id, rated_at)::INTEGER AS rank, r.user_id, r.movie_id, f.title, r.score
  FROM {_COUNTED} r JOIN films f USING (movie_id) WHERE r.user_id = (SELECT user_id FROM who)
  ORDER BY score DESC, movie_id, rated_at LIMIT 10),
m AS (SELECT movie_id, {_half_even('sum(score::HUGEINT)', 'count(*)::HUGEINT')} AS mean_score FROM {_COUNTED} GROUP BY movie_id)
SELECT p.rank, p.user_id, p.movie_id, p.title, p.score, m.mean_score FROM picks p JOIN m USING (movie_id)
"""

_FILM_YEARS = f"(SELECT movie_id, title, {_YEAR} AS year, {_NAME} AS name FROM films)"

RATINGS_BEST_YEAR_MOST_RATED_SQL = f"""
WITH t AS (
  SELECT f.movie_id, f.name, f.year, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.hi, 0) AS hi
  FROM {_FILM_YEARS} f LEFT JOIN (SELECT movie_id, count(*) AS n, count(*) FILTER (WHERE score >= 4) AS hi
                                FROM {_COUNTED} GROUP BY movie_id) c USING (movie_id)
  WHERE f.year IS NOT NULL),
best AS (SELECT year FROM t GROUP BY year ORDER BY sum(hi) DESC, year LIMIT 1)
SELECT year, row_number() OVER (ORDER BY n DESC, movie_id)::INTEGER AS rank, movie_id, name, n
FROM t WHERE year = (SELECT year FROM best) ORDER BY n DESC, movie_id LIMIT 10
"""

RATINGS_BEST_YEAR_BEST_RATED_SQL = f"""
WITH t AS (
  SELECT f.movie_id, f.title, f.year, c.mean_score
  FROM {_FILM_YEARS} f JOIN (SELECT movie_id, avg(score) AS mean_score FROM {_COUNTED} GROUP BY movie_id) c USING (movie_id)
  WHERE f.year IS NOT NULL),
best AS (SELECT year FROM t WHERE mean_score >= 4.0 GROUP BY year ORDER BY count(*) DESC, year LIMIT 1)
SELECT year, row_number() OVER (ORDER BY mean_score DESC, movie_id)::INTEGER AS rank, movie_id, title, mean_score
FROM t WHERE year = (SELECT year FROM best) ORDER BY mean_score DESC, movie_id LIMIT 10
"""

RATINGS_BEST_IN_YEAR_GENRE_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_score DESC, movie_id)::INTEGER AS rank, movie_id, title, mean_score, n FROM (
  SELECT r.movie_id, f.title, avg(r.score) AS mean_score, count(*)::BIGINT AS n
  FROM {_COUNTED} r JOIN {_FILM_YEARS} f USING (movie_id) JOIN films g USING (movie_id)
  WHERE f.year = 1997 AND list_contains({_ITEMS.replace('genres', 'g.genres')}, 'Comedy')
  GROUP BY r.movie_id, f.title
) ORDER BY mean_score DESC, movie_id LIMIT 10
"""

RATINGS_BEST_PER_GENRE_SQL = f"""
SELECT genre, rank::INTEGER AS rank, movie_id, title, mean_score, n FROM (
  SELECT g.genre, g.movie_id, g.title, s.mean_score, s.n,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.mean_score DESC, g.movie_id) AS rank
  FROM (SELECT movie_id, title, unnest(list_distinct({_ITEMS})) AS genre FROM films) g
  JOIN (SELECT movie_id, avg(score) AS mean_score, count(*)::BIGINT AS n FROM {_COUNTED} GROUP BY movie_id) s USING (movie_id)
) WHERE rank <= 5
"""

RATINGS_BEST_GENRE_PER_YEAR_SQL = f"""
SELECT year, genre, mean_score, n FROM (
  SELECT year, genre, sum(s) / sum(n) AS mean_score, sum(n)::BIGINT AS n,
         row_number() OVER (PARTITION BY year ORDER BY sum(s) / sum(n) DESC, genre) AS rk
  FROM (SELECT movie_id, {_YEAR} AS year, unnest(list_distinct({_ITEMS})) AS genre FROM films) g
  JOIN (SELECT movie_id, sum(score) AS s, count(*) AS n FROM {_COUNTED} GROUP BY movie_id) c USING (movie_id)
  WHERE year IS NOT NULL GROUP BY year, genre
) WHERE rk = 1
"""


def ratings_with_title_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted rating with its title's highest, lowest and mean score.

    The figures a window over each title would attach to every row, computed
    as one aggregate per title joined back on ``movie_id``: a title that
    holds a large share of the ratings is combined map-side instead of being
    gathered into one window task.  The figures are saved, so that their number
    is known and they are broadcast where they are few: the ratings then need
    neither a shuffle nor a sort.
    """
    r = counted_ratings(spark, tables_dir)
    total, count = rounded_mean(F.col("score"))
    stats = r.groupBy("movie_id").agg(
        F.max("score").alias("max_score"), F.min("score").alias("min_score"),
        total.alias("__t"), count.alias("__n"),
    ).select("movie_id", "max_score", "min_score", mean_half_even(F.col("__t"), F.col("__n"), 6).alias("mean_score"))
    folder = new_folder(spark, "title-stats")
    stats.write.parquet(folder)
    return r.join(bounded_broadcast(spark.read.parquet(folder)), "movie_id").select(
        "user_id", "movie_id", "score", "rated_at", "max_score", "min_score", "mean_score"
    )


def title_daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and UTC day: counted ratings that day and the running count to date.

    Ratings are counted per (title, day) first; the running count is a window
    over each title's days, so a title holds one row per day in the window
    whatever its number of ratings.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / F.lit(86400)).cast("int"))
    daily = counted_ratings(spark, tables_dir).groupBy("movie_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("movie_id", "day", "n", F.sum("n").over(w).alias("running_n"))


def nested_record_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings stored as one struct column per row, read back and flattened."""
    from tallyflow.sources.files import read_flat, write_nested

    folder = new_folder(spark, "ratings-nested")
    write_nested(ratings(spark, tables_dir), folder)
    return read_flat(spark, folder)


RATINGS_ROWS_SQL = "SELECT user_id, movie_id, score, rated_at FROM ratings"

RATINGS_WITH_TITLE_STATS_SQL = f"""
SELECT user_id, movie_id, score, rated_at,
       max(score) OVER (PARTITION BY movie_id) AS max_score,
       min(score) OVER (PARTITION BY movie_id) AS min_score,
       {_half_even('sum(score::HUGEINT) OVER (PARTITION BY movie_id)', 'count(*) OVER (PARTITION BY movie_id)::HUGEINT')} AS mean_score
FROM {_COUNTED}
"""

TITLE_DAILY_RATING_COUNTS_SQL = f"""
SELECT movie_id, day, n, (sum(n) OVER (PARTITION BY movie_id ORDER BY day))::BIGINT AS running_n FROM (
  SELECT movie_id, DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS day, count(*)::BIGINT AS n
  FROM {_COUNTED} GROUP BY ALL
)
"""
