"""Likes, recommendations and forecasts against brute-force versions and known series."""

import datetime
import random

import numpy as np
from pyspark.sql import functions as F

from tallyflow.operators import joins, overlaps
from tallyflow.plans import audit, ratings, tastes
from tallyflow.workspace import new_folder, table

CHANCE = random.Random(9)


def test_pairs_within_groups_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_MEMBERS", 7)
    groups = {g: CHANCE.sample(range(200), n) for g, n in enumerate([1, 2, 7, 8, 60])}
    rows = spark.createDataFrame([(g, m) for g, ms in groups.items() for m in ms], "g int, m int")
    found = sorted(map(tuple, joins.pairs_within(rows, "g", "m").collect()))
    assert found == sorted((a, b) for ms in groups.values() for a in ms for b in ms if a < b)


def test_liked_together_ranks_few_candidates_of_many_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_SETS", 20)
    # Few viewers and many titles: most fractions are equal, and the first viewer likes every title.
    likes = {u: set(CHANCE.sample(range(90), 90 if u == 0 else 6)) for u in range(30)}
    rows = spark.createDataFrame([(u, m, 5.0, m) for u, ms in likes.items() for m in ms], "user_id bigint, movie_id bigint, score double, rated_at bigint")
    rows.write.parquet(f"{tmp_path}/ratings.parquet")
    spark.range(90).selectExpr("id as movie_id", "string(id) as title").write.parquet(f"{tmp_path}/films.parquet")
    ranked = []
    rank = tastes.top_n_per_group
    monkeypatch.setattr(tastes, "top_n_per_group", lambda df, *args: ranked.append(df.count()) or rank(df, *args))
    found = tastes.films_liked_together(spark, str(tmp_path), k=2).select("movie_id", "rank", "other_id", "shared", "similarity")
    admirers = {m: {u for u, ms in likes.items() if m in ms} for m in range(90)}
    expected = []
    for m, own in admirers.items():
        alike = sorted((-len(own & other) / len(own | other), o, len(own & other)) for o, other in admirers.items() if o != m)
        expected += [(m, r, o, shared, -s) for r, (s, o, shared) in enumerate(alike[:2], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert ranked[0] < 90 * 89 / 4


def test_recommendations_learn_tastes(spark):
    # Two kinds of viewers, each fond of other titles; nobody has rated everything.
    rows = [(u, m, float((5 if u % 2 == m % 2 else 1)), u * 100 + m) for u in range(60) for m in range(30) if (u * 7 + m * 3) % 5]
    scores = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, score double, rated_at bigint")
    model = tastes.learn_tastes(scores)
    pairs = spark.range(62).withColumnRenamed("id", "user_id").crossJoin(spark.range(31).withColumnRenamed("id", "movie_id"))
    predicted = {(r.user_id, r.movie_id): r.predicted for r in model.predict(pairs).collect()}
    assert len(predicted) == 62 * 31
    assert all((predicted[u, m] > 3) == (u % 2 == m % 2) for u in range(60) for m in range(30))
    seen = {(u, m) for u, m, *_ in rows}
    found = {}
    for r in tastes.recommend(model, scores.select("user_id", "movie_id"), 4).orderBy("rank").collect():
        found.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.predicted))
    for u in range(60):
        best = sorted(((-predicted[u, m], m) for m in range(30) if (u, m) not in seen))[:4]
        assert [r for r, *_ in found[u]] == [1, 2, 3, 4]
        assert np.allclose([p for *_, p in found[u]], [-p for p, _ in best])


def test_recommendations_beyond_the_head_of_the_list(spark, monkeypatch):
    monkeypatch.setattr(tastes, "SHORT_LIST", 2)
    fits = {(t, m): CHANCE.random() for t in range(2) for m in range(40)}
    tables = [
        spark.createDataFrame([(u, u / 8, u % 2) for u in range(12)], "user_id bigint, lean double, taste int"),
        spark.createDataFrame([(m, 0.0) for m in range(40)], "movie_id bigint, lift double"),
        spark.createDataFrame([(t, m, f) for (t, m), f in fits.items()], "taste int, movie_id bigint, fit double"),
    ]
    # From a viewer without ratings to one who has seen all titles.
    seen = {u: CHANCE.sample(range(40), min(u * 4, 40)) for u in range(12)}
    pairs = spark.createDataFrame([(u, m) for u, ms in seen.items() for m in ms * 2], "user_id bigint, movie_id bigint")
    expected = []
    for u, ms in seen.items():
        best = sorted((-fits[u % 2, m], m) for m in range(40) if m not in ms)[:3]
        expected += [(u, r, m, u / 8 + (3.0 - f)) for r, (f, m) in enumerate(best, 1)]
    assert sorted(map(tuple, tastes.recommend(tastes.TasteModel(3.0, *tables), pairs, 3).collect())) == expected


def test_latest_scores_are_split_off_without_sorting_all(spark, monkeypatch):
    sorted_rows = []
    number = tastes.global_positions
    monkeypatch.setattr(tastes, "global_positions", lambda df, *args: sorted_rows.append(df.count()) or number(df, *args))
    monkeypatch.setattr(tastes, "learn_tastes", lambda earlier: tastes.TasteModel(0.0, *(spark.createDataFrame([], s) for s in (
        "user_id bigint, lean double, taste int", "movie_id bigint, lift double", "taste int, movie_id bigint, fit double"))))
    for n, times in [(1, 5), (2, 5), (19, 3), (4000, 1), (4000, 3000)]:
        rows = [(CHANCE.randrange(times), i % 50, i // 50) for i in range(n)]
        scores = spark.createDataFrame(rows, "rated_at bigint, user_id bigint, movie_id bigint").withColumn("score", F.lit(3.0))
        found = tastes.held_out_predictions(scores).select("rated_at", "user_id", "movie_id").collect()
        assert sorted(map(tuple, found)) == sorted(rows)[int(n * 0.9):]
    assert sorted_rows[-1] < 100


def test_recommendations_of_the_ratings(spark, sf001):
    held_out = new_folder(spark, "held-out")
    found = tastes.viewer_recommendations(spark, sf001, held_out)
    assert found.count() == found.select("user_id", "movie_id").distinct().count() > 0
    assert found.join(table(spark, sf001, "ratings"), ["user_id", "movie_id"]).count() == 0
    error = lambda c: F.sqrt(F.avg(F.pow(F.col("score") - F.col(c), 2)))
    ours, baseline = spark.read.parquet(held_out).agg(error("predicted"), error("baseline")).first()
    assert ours <= 1.05 * baseline


def test_audit_equals_plain_counts(spark, odd):
    found = {(r.table_name, r.column_name): r for r in audit.source_data_audit(spark, odd).collect()}
    known = {name: table(spark, odd, name).toPandas() for name in ("viewers", "films")}
    for name in audit.SOURCE_TABLES:
        rows = table(spark, odd, name).collect()
        for i, column in enumerate(table(spark, odd, name).columns):
            values = [bytes(r[i]) if isinstance(r[i], bytearray) else r[i] for r in rows]
            texts = [v for v in values if isinstance(v, str)]
            line = found.pop((name, column))
            whole = {tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows}
            assert (line.rows, line.repeats) == (len(rows), len(rows) - len(whole))
            assert (line.nulls, line.distinct_values) == (values.count(None), len({*values} - {None}))
            assert line.blanks == (sum(not t.strip(" \t\n\v\f\r") for t in texts) if texts else None)
            if (name, column) in audit.REFERENCES:
                other, key = audit.REFERENCES[name, column]
                ids = {*known[other][key]}
                assert line.unmatched == sum(v not in ids for v in values)
            else:
                assert line.unmatched is None
    assert not found


def test_title_stats_leave_ratings_unsorted(spark, sf001, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ratings.ratings_with_title_stats(spark, sf001).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Sort" not in plan


def test_audit_deals_out_large_tables(spark, monkeypatch, capsys):
    rows = spark.range(100).selectExpr("id % 30 as a", "if(id % 7 = 0, null, string(id % 20)) as b").coalesce(1)
    whole = sorted(map(tuple, audit.column_audit(rows, "t").collect()))
    monkeypatch.setattr(audit, "TASK_ROWS", 10)
    dealt = audit.column_audit(rows, "t")
    dealt.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, dealt.collect())) == whole
    empty = audit.column_audit(rows.where("a < 0"), "t").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, None, 0), (0, 0, 0, 0, 0)]
