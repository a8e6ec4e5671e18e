"""Tables kept up to date by loads, and sessions and changes over time, on made-up rows."""

import datetime
import glob
import random

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.windows import sessions
from tallyflow.plans import monthly, topics
from tallyflow.workspace import new_folder

CHANCE = random.Random(4)
START = datetime.datetime(2026, 1, 1, 23, 0, tzinfo=datetime.timezone.utc)


def after(seconds):
    return START + datetime.timedelta(seconds=seconds)


def test_sessions_end_after_more_than_the_gap(spark):
    times = {"a": [0, 1800, 3600, 3600, 5401, 90_000], "b": [CHANCE.randrange(400_000) for _ in range(300)], "c": [60 * i for i in range(3000)], None: [5]}
    rows = [(k, after(t)) for k, ts in times.items() for t in ts]
    CHANCE.shuffle(rows)
    expected = set()
    for k, ts in times.items():
        ts, runs = sorted(ts), []
        for t in ts:
            if runs and t - runs[-1][-1] <= 1800:
                runs[-1].append(t)
            else:
                runs.append([t])
        expected |= {(k, after(r[0]), after(r[-1]), len(r)) for r in runs}
    found = sessions(spark.createDataFrame(rows, "ip string, t timestamp"), "ip", "t").collect()
    utc = lambda t: t.astimezone(datetime.timezone.utc)
    assert {(r.ip, utc(r.start), utc(r.end), r.hits) for r in found} == expected and len(found) == len(expected)


def messages(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset bigint, arrival timestamp, value string")


@pytest.fixture(scope="module")
def order_messages():
    # One order holds a third of all messages and goes over several days.
    order = lambda: "7" if CHANCE.random() < 0.4 else str(CHANCE.randrange(20))
    rows = [(i % 3, i, after(CHANCE.randrange(300_000)), f" {CHANCE.choice(['ann', 'bo', ''])},{order()} ,x") for i in range(300)]
    return rows + rows[:30] + [(0, 900, after(1), None), (0, 901, after(1), "no order"), (0, 902, after(1), "x, ")]


def test_order_history_is_the_same_for_any_loads(spark, order_messages):
    named = {}
    for partition, offset, arrival, value in order_messages:
        fields = (value or "").split(",")
        if len(fields) > 1 and fields[1].strip():
            named.setdefault(fields[1].strip(), set()).add((arrival, partition, offset, fields[0].strip()))
    expected = []
    for order, seen in named.items():
        seen = sorted(seen)
        changes = [m for i, m in enumerate(seen) if i == 0 or m[3] != seen[i - 1][3]]
        ends = [m[0] for m in changes[1:]] + [None]
        expected += [(order, i + 1, m[3], m[0], end) for i, (m, end) in enumerate(zip(changes, ends))]
    utc = lambda t: t and t.astimezone(datetime.timezone.utc)
    rows = CHANCE.sample(order_messages, len(order_messages))
    for cuts in ([0, 400], [0, 20, 200, 400]):
        history = topics.order_history(spark)
        for a, b in zip(cuts, cuts[1:]):
            topics.load_order_names(history, messages(spark, rows[a:b]))
        if len(cuts) > 2:
            topics.load_order_names(history, messages(spark, rows[:20]))
        found = history.result().collect()
        assert sorted((r.orderid, r.version, r.name, utc(r.valid_from), utc(r.valid_to)) for r in found) == sorted(expected)


def test_order_history_without_orders(spark):
    history = topics.order_history(spark)
    topics.load_order_names(history, messages(spark, []))
    assert history.result().count() == 0


RATINGS = "user_id bigint, movie_id bigint, score double, rated_at bigint"
DAY = 86_400


@pytest.fixture
def months(spark):
    titles = spark.createDataFrame([(1, "One"), (2, "Two")], "movie_id bigint, title string")
    return monthly.monthly_statistics(spark, titles, new_folder(spark, "months"))


def statistics(table):
    return {(str(r.month), r.movie_id): (r.title, r.n, r.viewers, r.mean_score) for r in table.result().collect()}


def test_loads_refresh_only_the_months_they_touch(spark, months):
    quarantine = new_folder(spark, "quarantine")
    load = lambda rows: monthly.load_ratings(months, spark.createDataFrame(rows, RATINGS), quarantine)
    files = lambda month: sorted(glob.glob(f"{months.result_folder}/month={month}-01/*"))
    first = [(1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 1, 2.0, 5), (1, 1, 3.0, 9), (3, 2, 5.0, 40 * DAY), (3, 9, 5.0, 1), (4, 1, None, 2), (4, 1, 6.0, 2)]
    load(first)
    january = ("One", 3, 2, 3.0)
    assert statistics(months) == {("1970-01-01", 1): january, ("1970-02-01", 2): ("Two", 1, 1, 5.0)}
    untouched = files("1970-01")
    assert [str(m) for m in load([(5, 2, 1.0, 41 * DAY)])] == ["1970-02-01"]
    assert files("1970-01") == untouched
    load([(6, 2, 3.0, 3), (7, 1, 1.0, -1)])
    expected = {("1969-12-01", 1): ("One", 1, 1, 1.0), ("1970-01-01", 1): january, ("1970-01-01", 2): ("Two", 1, 1, 3.0), ("1970-02-01", 2): ("Two", 2, 2, 3.0)}
    assert statistics(months) == expected
    load(first)
    assert statistics(months) == expected
    assert spark.read.parquet(quarantine).count() == 4


def test_an_interrupted_load_can_be_repeated(spark, months):
    load = lambda: monthly.load_ratings(months, spark.createDataFrame([(1, 1, 4.0, 0), (2, 2, 5.0, 0)], RATINGS), new_folder(spark, "quarantine"))
    derive, calls = months.derive, []

    def interrupted(rows):
        calls.append(rows)
        if len(calls) == 2:
            raise ConnectionError("made up for the test")
        return derive(rows)

    months.derive = interrupted
    with pytest.raises(ConnectionError):
        load()
    load()
    assert {k[1]: v[1] for k, v in statistics(months).items()} == {1: 1, 2: 1}
    assert spark.read.parquet(months.received_folder).count() == 2


def test_gateway_traffic_counts_every_record_in_eight_rows(spark, sf001):
    found = topics.gateway_traffic_report(spark, sf001)
    total = found.where("day is null and host is null and port is null").first()
    assert found.agg(F.sum("records")).first()[0] == 8 * total.records
