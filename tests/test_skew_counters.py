import pytest
from compare import assert_same_rows, duck

from tallyflow.plans import skew


@pytest.mark.parametrize("hot_k,salts", [(0, 4), (1, 1), (3, 5), (5, 16)])
def test_salting_equals_plain(spark, sf001, hot_k, salts):
    plain = duck(sf001, skew.PER_TITLE_TOTALS_SQL)
    assert_same_rows(skew.skew_two_stage_agg(spark, sf001, hot_k, salts), plain)
    joined = duck(sf001, skew.RATINGS_JOIN_FILMS_SQL)
    assert_same_rows(skew.skew_salted_join(spark, sf001, hot_k, salts), joined)


def test_salted_keys_with_underscores_and_nulls(spark):
    from pyspark.sql import functions as F
    from tallyflow.operators.joins import key_set
    from tallyflow.operators.skew import salted_aggregate, salted_join

    rows = [("a_1", 1), ("a_1", 2), ("a_1", 3), ("b", 4), (None, 5), ("1_", 6)] * 3
    df = spark.createDataFrame(rows, "k string, v int")
    right = spark.createDataFrame([("a_1", "x"), ("b", "y"), (None, "z")], "k string, w string")
    hot = key_set(spark, ["a_1", "1_"], "k", "string")
    agg = salted_aggregate(df, "k", hot, 7, [F.sum("v").alias("s")], [F.sum("s").alias("s")])
    assert sorted(agg.collect(), key=str) == sorted(df.groupBy("k").agg(F.sum("v").alias("s")).collect(), key=str)
    j = salted_join(df, right, "k", hot, 3)
    assert sorted(j.collect(), key=str) == sorted(df.join(right, "k").collect(), key=str)


def test_hot_keys_within_error(spark, sf01):
    from tallyflow.plans.ratings import ratings

    r = ratings(spark, sf01)
    n = r.count()
    truth = {row.movie_id: row["count"] for row in r.groupBy("movie_id").count().collect() if row.movie_id is not None}
    for k in (1, 3):
        got = skew.skew_hot_keys(spark, sf01, k=k).collect()
        assert [g["rank"] for g in got] == list(range(1, k + 1))
        kth = sorted(truth.values(), reverse=True)[k - 1]
        for g in got:
            assert truth[g.movie_id] >= kth - 0.02 * n
            assert abs(g.est_n - truth[g.movie_id]) <= 0.02 * n


def test_hot_keys_empty_sample(spark):
    from tallyflow.operators.skew import hot_keys

    df = spark.createDataFrame([], "movie_id bigint")
    assert hot_keys(df, "movie_id").count() == 0


def test_sample_size_and_repeatable(spark, sf01):
    from tallyflow.plans.ratings import ratings

    n = ratings(spark, sf01).count()
    a = skew.sample_ratings(spark, sf01, 0.1, seed=7)
    size = a.count()
    assert abs(size - n * 0.1) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    b = skew.sample_ratings(spark, sf01, 0.1, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_sample_does_not_depend_on_splits(spark, sf01):
    key = "spark.sql.files.maxPartitionBytes"
    whole = sorted(map(str, skew.sample_ratings(spark, sf01).collect()))
    spark.conf.set(key, "64k")
    try:
        assert sorted(map(str, skew.sample_ratings(spark, sf01).collect())) == whole
    finally:
        spark.conf.unset(key)


def test_packed_examples(spark):
    from pyspark.sql import functions as F
    from tallyflow.functions.packed import packed_add, packed_get

    # made-up counter strings, one with a duplicated name
    packed = [("late -> 3|lost -> 41",), ("",), (None,), ("late -> 5|late -> 8|sent -> 2",)]
    df = spark.createDataFrame(packed, "p string")
    got = df.select(
        packed_get(F.col("p"), F.lit("lost")).alias("lost"),
        packed_get(F.col("p"), F.lit("late")).alias("late"),
        packed_add(F.col("p"), F.lit("made"), F.lit(6)).alias("made"),
        packed_add(F.col("p"), F.lit("lost"), F.lit(9)).alias("more"),
        packed_get(F.col("p"), F.lit("")).alias("blank"),
    ).collect()
    assert (got[0].lost, got[0].late, got[0].blank) == ("41", "3", None)
    assert (got[0].made, got[0].more) == ("late -> 3|lost -> 41|made -> 6", "late -> 3|lost -> 50")
    assert (got[1].lost, got[1].made) == (None, "")
    assert (got[2].lost, got[2].made) == (None, None)
    assert (got[3].late, got[3].lost) == ("8", "")
    assert got[3].made == "late -> 8|made -> 6|sent -> 2"


def test_bounded_groups_split_large_keys(spark):
    from pyspark.sql import functions as F
    from tallyflow.operators.skew import with_bounded_groups

    df = spark.range(0, 20000).select(F.when(F.col("id") < 12000, F.lit(1)).otherwise(F.col("id") % 50).alias("k"))
    salted = with_bounded_groups(df, "k", max_rows=2000, fraction=0.5)
    sizes = salted.groupBy("k", "salt").count().collect()
    assert max(r["count"] for r in sizes) < 2000
    assert sum(r["count"] for r in sizes) == 20000
    assert {r.k for r in sizes if r.salt > 0} == {1}
