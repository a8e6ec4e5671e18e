import pytest
from compare import assert_same_rows, duck

from tallyflow.plans import scores

CASES = [
    (scores.course_top3, scores.COURSE_TOP3_SQL),
    (scores.course_top3_distinct, scores.COURSE_TOP3_DISTINCT_SQL),
    (scores.course_score_stats, scores.COURSE_SCORE_STATS_SQL),
    (scores.course_extremes, scores.COURSE_EXTREMES_SQL),
    (scores.score_secondary_sort, scores.SCORE_SECONDARY_SORT_SQL),
    (scores.score_line_parse, scores.SCORE_LINE_PARSE_SQL),
    (scores.key_value_text_export, scores.KEY_VALUE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    got = job(spark, tables)
    expected = duck(tables, sql)
    cols = list(expected.columns)
    if job is scores.score_secondary_sort:
        # rows equal in all three fields are interchangeable; compare the order
        got = got.toPandas().sort_values("pos")
        exp = expected.sort_values("pos")
        assert list(got["pos"]) == list(exp["pos"])
        assert list(zip(got.score, got.name, got.course)) == list(zip(exp.score, exp.name, exp.course))
        return
    assert_same_rows(got, expected, cols)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_parse_modes(spark):
    # made-up score lines, several deliberately malformed
    df = lines_df(spark, ["math ann 90", "  math  bob\t87 ", "", "math cy", "math dee 9O", "math eve 8 x", "Math fay 100"])
    rows = scores.parse_score_lines(df).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, True]
    assert rows[1].name == "bob" and rows[1].score == 87
    assert rows[2].course is None and rows[3].score is None and rows[4].score is None
    assert scores.parse_score_lines(df, on_error="drop").count() == 3
    with pytest.raises(Exception, match="bad score line"):
        scores.parse_score_lines(df, on_error="fail").collect()


def test_top3_ties_and_extremes_pairs(spark):
    from tallyflow.operators.aggregate import group_extremes

    df = spark.createDataFrame(
        [("c", "b", 9), ("c", "a", 9), ("c", "a", 9), ("c", "z", 1), ("c", "y", 1), ("d", "q", 5)],
        "course string, name string, score int",
    )
    ext = group_extremes(df, "course", "name", "score").collect()
    pairs = sorted((r.course, r.max_name, r.min_name) for r in ext)
    assert pairs == [("c", "a", "y"), ("c", "a", "z"), ("c", "b", "y"), ("c", "b", "z"), ("d", "q", "q")]
    assert {r.mean_score for r in ext if r.course == "c"} == {5.8}


def test_mean_half_even_exact(spark):
    from pyspark.sql import functions as F
    from tallyflow.operators.aggregate import mean_half_even, rounded_mean

    # 1.015 -> 1.02 and 1.025 -> 1.02 (halves go to the even digit)
    rows = [("a", v) for v in (1.01, 1.02)] + [("b", v) for v in (1.02, 1.03)] + [("c", v) for v in (1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    t, n = rounded_mean(F.col("v"))
    got = dict(df.groupBy("g").agg(t.alias("t"), n.alias("n")).select("g", mean_half_even(F.col("t"), F.col("n"), 6)).collect())
    assert got == {"a": 1.02, "b": 1.02, "c": 1.0}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_parse_equals_native_parse(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(scores.score_line_batches(spark, tables), duck(tables, scores.SCORE_LINE_PARSE_SQL))
