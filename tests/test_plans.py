"""Physical plans: the shapes the jobs rely on to scale."""

import contextlib
import io

from tallyflow.plans import films, ratings, scores, skew


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_grouped_top_n_limits_before_the_shuffle(spark, sf001):
    text = plan(scores.course_top3(spark, sf001))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and "Final" in text
    assert text.index("Exchange") < text.rindex("Partial")
    assert partial < text.index("Exchange")


def test_prefix_filter_reaches_the_scan(spark, sf001):
    text = plan(films.films_title_prefix(spark, sf001))
    assert "StringStartsWith(title,Star)" in text


def test_only_needed_columns_are_read(spark, sf001):
    assert "ReadSchema: struct<score:double>" in plan(ratings.ratings_totals(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint,score:double>" in plan(ratings.ratings_most_rated(spark, sf001))


def test_counted_ratings_filter_is_pushed(spark, sf001):
    text = plan(ratings.viewer_rating_totals(spark, sf001))
    assert "GreaterThanOrEqual(score,1.0)" in text and "LessThanOrEqual(score,5.0)" in text


def test_native_jobs_run_no_python(spark, sf001):
    for df in (
        scores.course_extremes(spark, sf001),
        ratings.ratings_best_per_genre(spark, sf001),
        ratings.rating_gender_lookup(spark, sf001),
        skew.skew_salted_join(spark, sf001),
    ):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_hot_key_set_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(skew.split_by_hot_keys(spark, sf001))


def test_salted_join_shuffles_on_key_and_salt(spark, sf001):
    text = plan(skew.skew_salted_join(spark, sf001, hot_k=1, salts=4))
    assert "__salt" in text and "Union" in text
