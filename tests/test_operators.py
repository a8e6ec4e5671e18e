"""Operator behaviour on small inputs built by the tests."""

import contextlib
import io

from pyspark.sql import functions as F

from tallyflow.operators.joins import bounded_broadcast, lookup
from tallyflow.operators.ranking import global_positions, top_k, top_n_per_group
from tallyflow.streaming.sinks import state_partitions


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_under_the_bound(spark):
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=100), "k")
        plain = big.join(bounded_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in plan(hinted)
        assert "BroadcastHashJoin" not in plan(plain)
        assert hinted.count() == plain.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_defaults_only_missing_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    got = sorted(lookup(left, dim, "k", "v", "UnKnown", "v").collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [(r.k, r.v, r.matched) for r in got] == [
        (1, "a", True), (2, None, True), (3, "UnKnown", False), (None, "UnKnown", False)
    ]


def test_positions_on_ties_and_empty_input(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (2, "a"), (0, "c")], "s int, n string")
    got = global_positions(df, [F.col("s").desc(), F.col("n")]).orderBy("pos").collect()
    assert [(r.pos, r.s, r.n) for r in got] == [(1, 2, "a"), (2, 2, "a"), (3, 1, "b"), (4, 0, "c")]
    empty = spark.createDataFrame([], "s int")
    assert global_positions(empty, [F.col("s")]).count() == 0


def test_top_n_keeps_small_groups_whole_and_caps_large_ones(spark):
    rows = [("g", i) for i in range(10)] + [("h", 5), ("h", 5)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.rank, r.v) for r in got) == [
        ("g", 1, 9), ("g", 2, 8), ("g", 3, 7), ("h", 1, 5), ("h", 2, 5)
    ]
    assert [r.rank for r in top_k(df, [F.col("v").desc(), F.col("g")], 2).collect()] == [1, 2]


def test_state_partitions_restores_the_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
