import pytest
from compare import assert_same_rows, duck

from tallyflow.plans import ratings as R

CASES = [
    (R.ratings_load, R.RATINGS_VALID_SQL),
    (R.ratings_enriched, R.RATINGS_ENRICHED_SQL),
    (R.film_rating_coverage, R.FILM_RATING_COVERAGE_SQL),
    (R.unrated_films, R.UNRATED_FILMS_SQL),
    (R.viewer_rating_full_outer, R.VIEWER_RATING_FULL_OUTER_SQL),
    (R.rating_gender_lookup, R.RATING_GENDER_LOOKUP_SQL),
    (R.latest_ratings, R.LATEST_RATINGS_SQL),
    (R.ratings_totals, R.RATINGS_TOTALS_SQL),
    (R.cached_ratings_summaries, R.CACHED_RATINGS_SUMMARIES_SQL),
    (R.ratings_coalesced_export, R.COUNTED_RATINGS_SQL),
    (R.ratings_count_of_counts, R.RATINGS_COUNT_OF_COUNTS_SQL),
    (R.viewer_film_lists, R.VIEWER_FILM_LISTS_SQL),
    (R.viewer_rating_totals, R.VIEWER_RATING_TOTALS_SQL),
    (R.viewer_profile_catalog_table, R.VIEWER_PROFILES_SQL),
    (R.ratings_most_rated, R.RATINGS_MOST_RATED_SQL),
    (R.ratings_top_scores_by_gender, R.RATINGS_TOP_SCORES_BY_GENDER_SQL),
    (R.ratings_best_by_gender, R.RATINGS_BEST_BY_GENDER_SQL),
    (R.ratings_most_watched_by_gender, R.RATINGS_MOST_WATCHED_BY_GENDER_SQL),
    (R.ratings_segment_favourites, R.RATINGS_SEGMENT_FAVOURITES_SQL),
    (R.ratings_by_age_band, R.RATINGS_BY_AGE_BAND_SQL),
    (R.ratings_top_reviewer_picks, R.RATINGS_TOP_REVIEWER_PICKS_SQL),
    (R.ratings_best_year_most_rated, R.RATINGS_BEST_YEAR_MOST_RATED_SQL),
    (R.ratings_best_year_best_rated, R.RATINGS_BEST_YEAR_BEST_RATED_SQL),
    (R.ratings_best_in_year_genre, R.RATINGS_BEST_IN_YEAR_GENRE_SQL),
    (R.ratings_best_per_genre, R.RATINGS_BEST_PER_GENRE_SQL),
    (R.ratings_best_genre_per_year, R.RATINGS_BEST_GENRE_PER_YEAR_SQL),
    (R.ratings_with_title_stats, R.RATINGS_WITH_TITLE_STATS_SQL),
    (R.title_daily_rating_counts, R.TITLE_DAILY_RATING_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    expected = duck(tables, sql)
    got = job(spark, tables)
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected)


def test_partition_profile_covers_all_rows(spark, sf001):
    prof = R.partition_profile(spark, sf001).collect()
    ids = [r.partition_id for r in prof]
    assert len(ids) == len(set(ids)) and all(r.rows > 0 for r in prof)
    assert sum(r.rows for r in prof) == R.ratings(spark, sf001).count()


def test_quarantine_reasons(spark):
    # made-up ratings: null, out-of-range and repeated rows
    raw = spark.createDataFrame(
        [(1, 1, None, 5), (1, 1, 0.0, 5), (1, 1, 6.0, 5), (1, 1, 3.0, 5), (1, 1, 3.0, 5)],
        "user_id bigint, movie_id bigint, score double, rated_at bigint",
    )
    valid, bad = R.split_valid(raw)
    assert valid.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["null_score", "score_out_of_range", "score_out_of_range"]


def test_title_parts_examples(spark):
    from pyspark.sql import functions as F
    from tallyflow.functions.text import title_name, title_year

    df = spark.createDataFrame(
        [(" Night Train (1994) ",), ("X (1997) (director's cut)",), ("Untitled",), ("Bad (19x4)",), ("Open (2001",)],
        "title string",
    )
    got = [(r.n, r.y) for r in df.select(title_name("title").alias("n"), title_year("title").alias("y")).collect()]
    assert got == [("Night Train", 1994), ("X (1997)", None), ("Untitled", None), ("Bad", None), ("Open", None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nested_roundtrip(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(R.nested_record_roundtrip(spark, tables), duck(tables, R.RATINGS_ROWS_SQL))


def test_titles_without_ratings(spark, tmp_path):
    """Made-up tables with one title that nobody rated."""
    spark.createDataFrame([(1, "A (1990)", "x"), (2, "B (1991)", "x")], "movie_id bigint, title string, genres string").write.parquet(f"{tmp_path}/films.parquet")
    ratings = "user_id bigint, movie_id bigint, score double, rated_at bigint"
    spark.createDataFrame([(7, 1, 4.0, 9), (8, 1, 5.0, 9), (8, 3, 5.0, 9)], ratings).write.parquet(f"{tmp_path}/ratings.parquet")
    assert [tuple(r) for r in R.unrated_films(spark, str(tmp_path)).collect()] == [(2, "B (1991)")]
    rows = sorted(tuple(r) for r in R.film_rating_coverage(spark, str(tmp_path)).collect())
    assert rows == [(1, "A (1990)", 7, 4.0, 9), (1, "A (1990)", 8, 5.0, 9), (2, "B (1991)", None, None, None)]
