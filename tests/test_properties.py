"""Property tests of the column functions against plain Python models."""

import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.functions.packed import packed_add, packed_get
from tallyflow.functions.text import WHITE_SPACE, title_name, title_year, tokens
from tallyflow.operators.aggregate import mean_half_even, rounded_mean

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text_chars = st.sampled_from(list("ab Zé(1)9| \t\n\x0b\x0c\r-:_") + ["😀", "字"])
texts = st.lists(st.text(alphabet=text_chars, max_size=30), min_size=1, max_size=25)


def _ws_split(s):
    out, cur = [], ""
    for ch in s:
        if ch in WHITE_SPACE:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


@SETTINGS
@given(texts)
def test_tokens_are_runs_of_non_white_space(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.w for r in df.select(tokens("t").alias("w")).collect()]
    assert got == [_ws_split(v) for v in values]


def _name_year(title):
    t = title.strip(WHITE_SPACE)
    name = t[: t.rfind("(")].strip(WHITE_SPACE) if "(" in t else t
    close = t.rfind(")")
    year = None
    if close >= 0:
        open_ = t.rfind("(", 0, close)
        if open_ >= 0:
            inner = t[open_ + 1: close].strip(WHITE_SPACE)
            if re.fullmatch(r"[+-]?[0-9]+", inner):
                value = int(inner)
                year = value if -(2**31) <= value < 2**31 else None
    return name, year


@SETTINGS
@given(texts)
def test_title_parts_match_a_python_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [(r.n, r.y) for r in df.select(title_name("t").alias("n"), title_year("t").alias("y")).collect()]
    assert got == [_name_year(v) for v in values]


names = st.sampled_from(["a", "b", "c", "s1", "s10"])
entries = st.lists(st.tuples(names, st.integers(0, 99)), max_size=6)


def _get(entries_, field):
    if not entries_ or not field:
        return None
    found = [v for n, v in entries_ if n == field]
    return str(found[-1]) if found else ""


def _add(entries_, field, amount):
    if not entries_ or not field:
        return "|".join(f"{n} -> {v}" for n, v in entries_)
    merged = {}
    for n, v in entries_:
        merged[n] = v
    merged[field] = merged.get(field, 0) + amount
    return "|".join(f"{n} -> {merged[n]}" for n in sorted(merged))


@SETTINGS
@given(st.lists(entries, min_size=1, max_size=10), names, st.integers(1, 50))
def test_packed_counters_match_a_python_model(spark, rows, field, amount):
    packed = ["|".join(f"{n} -> {v}" for n, v in e) for e in rows]
    df = spark.createDataFrame([(p,) for p in packed], "p string")
    got = df.select(
        packed_get(F.col("p"), F.lit(field)).alias("g"), packed_add(F.col("p"), F.lit(field), F.lit(amount)).alias("a")
    ).collect()
    assert [r.g for r in got] == [_get(e, field) for e in rows]
    assert [r.a for r in got] == [_add(e, field, amount) for e in rows]


def _half_even(values):
    mean = Fraction(sum(Fraction(v).limit_denominator(100) for v in values), len(values))
    scaled = mean * 100
    q, r = divmod(scaled.numerator, scaled.denominator)
    if 2 * r > scaled.denominator or (2 * r == scaled.denominator and q % 2 == 1):
        q += 1
    return q / 100


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 500).map(lambda i: i / 100), min_size=1, max_size=12), min_size=1, max_size=8))
def test_rounded_mean_is_exact_half_even(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    t, n = rounded_mean(F.col("v"))
    got = dict(
        df.groupBy("g").agg(t.alias("t"), n.alias("n")).select("g", mean_half_even(F.col("t"), F.col("n"), 6)).collect()
    )
    assert got == {g: _half_even(values) for g, values in enumerate(groups)}
