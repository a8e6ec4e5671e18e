"""Jobs over a course-score file: one ``course name score`` line per row.

A line is valid when, trimmed, it splits on runs of white space into exactly
three fields and the third is made of ASCII digits.  Malformed lines are
skipped (or kept with nulls, or fail the job, as the parser is told).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import fields_ws, score_fields
from tallyflow.operators.aggregate import group_extremes, mean_half_even, rounded_mean
from tallyflow.operators.ranking import global_positions, top_n_per_group
from tallyflow.workspace import new_folder, ship_package, spread, table


def parse_score_lines(lines: DataFrame, line_col: str = "line", on_error: str = "null") -> DataFrame:
    """Typed ``(course, name, score, ok)`` rows from raw score lines.

    ``on_error``: ``'null'`` keeps every line with null for missing or
    unparsable parts, ``'drop'`` keeps only good lines, ``'fail'`` stops the job
    with a ``bad score line`` error at the first bad line it meets.
    """
    parsed = score_fields(lines.select(fields_ws(F.col(line_col)).alias("__f")), "__f")
    if on_error == "null":
        return parsed
    if on_error == "drop":
        return parsed.where("ok")
    if on_error == "fail":
        checked = parsed.withColumn(
            "ok",
            F.when(F.col("ok"), F.col("ok")).otherwise(
                F.raise_error(F.lit("bad score line"))
            ),
        )
        return checked
    raise ValueError(f"on_error must be 'null', 'drop' or 'fail', not {on_error!r}")


_ASCII_WS = " \t\n\r\x0b\f"


def parse_line_batches(batches):
    """Parse batches of score lines with pandas string methods, batch by batch.

    The same rules as :func:`parse_score_lines` with ``on_error='null'``:
    trim, split on runs of ASCII white space, score from an all-digit third
    field, ``ok`` for exactly three fields and a valid score.
    """
    import pandas as pd

    for pdf in batches:
        trimmed = pdf["line"].str.strip(_ASCII_WS)
        parts = trimmed.map(lambda t: [] if t is None or t == "" else None)
        split = trimmed.str.split(r"[ \t\n\r\x0b\f]+", regex=True)
        parts = parts.where(parts.notna(), split)
        size = parts.map(lambda p: len(p) if isinstance(p, list) else -1)
        field = [parts.map(lambda p, i=i: p[i] if isinstance(p, list) and len(p) > i else None) for i in range(3)]
        digits = field[2].map(lambda t: isinstance(t, str) and t.isascii() and t.isdigit())
        value = field[2].where(digits).map(lambda t: int(t) if isinstance(t, str) else None)
        score = value.map(lambda v: v if v is not None and v <= 2**31 - 1 else None)
        yield pd.DataFrame(
            {
                "course": field[0],
                "name": field[1],
                "score": pd.array(score, dtype="Int32"),
                "ok": (size == 3) & score.notna(),
            }
        )


def score_line_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score line parsed by user code running on batches of rows.

    The per-partition form of :func:`score_line_parse`: rows reach Python as
    Arrow batches (``mapInPandas``), for parsing rules that have no native
    expression; the native form is the fast path for these rules.
    """
    ship_package(spark)
    lines = spread(table(spark, tables_dir, "score_lines").select("line"))
    return lines.mapInPandas(parse_line_batches, "course string, name string, score int, ok boolean")


def valid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "score_lines")
    return parse_score_lines(lines, on_error="drop").select("course", "name", "score")


def score_line_parse(spark: SparkSession, tables_dir: str, on_error: str = "null") -> DataFrame:
    """Every score line parsed into typed fields, with an ``ok`` flag."""
    return parse_score_lines(table(spark, tables_dir, "score_lines"), on_error=on_error)


def course_top3(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three best rows of each course: score down, then name up."""
    top = top_n_per_group(
        valid_scores(spark, tables_dir),
        ["course"],
        [F.col("score").desc(), F.col("name").asc()],
        n,
    )
    return top.select("course", F.col("rank").cast("int"), "name", "score")


def course_top3_distinct(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each course's three highest distinct scores, one row (and name) each."""
    per_score = valid_scores(spark, tables_dir).groupBy("course", "score").agg(
        F.min("name").alias("name")
    )
    top = top_n_per_group(per_score, ["course"], [F.col("score").desc()], n)
    return top.select("course", F.col("rank").cast("int"), "score", "name")


def course_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest, lowest and mean (half to even, two decimals) score per course."""
    total, count = rounded_mean(F.col("score"))
    return (
        valid_scores(spark, tables_dir)
        .groupBy("course")
        .agg(
            F.max("score").alias("max_score"),
            F.min("score").alias("min_score"),
            total.alias("__t"),
            count.alias("__n"),
        )
        .select(
            "course",
            "max_score",
            "min_score",
            mean_half_even(F.col("__t"), F.col("__n"), 6).alias("mean_score"),
        )
    )


def course_extremes(spark: SparkSession, tables_dir: str, one_row: bool = False) -> DataFrame:
    """Holders of each course's highest and lowest score, with the mean."""
    ext = group_extremes(valid_scores(spark, tables_dir), "course", "name", "score", one_row)
    return ext.select("course", "max_score", "max_name", "min_score", "min_name", "mean_score")


def score_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid rows in one total order: score down, name up, course up."""
    ranked = global_positions(
        valid_scores(spark, tables_dir),
        [F.col("score").desc(), F.col("name").asc(), F.col("course").asc()],
    )
    return ranked.select("pos", "score", "name", "course")


def course_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_scores(spark, tables_dir).groupBy("course").agg(F.count(F.lit(1)).alias("n"))


def write_key_value_lines(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` text lines to a folder."""
    df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")).write.mode(
        "error"
    ).text(path)


def key_value_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-course valid-row counts written as tab-separated text, read back."""
    out = new_folder(spark, "course-counts")
    write_key_value_lines(course_row_counts(spark, tables_dir), "course", "n", out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# Expected results as SQL (DuckDB dialect).  VALID_SCORES_SQL is the common parse of a
# score line; the six characters are the ASCII white space.
VALID_SCORES_SQL = r"""
WITH t AS (SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS s FROM score_lines),
p AS (SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, '[ \t\n\r\x0b\f]+') END AS f FROM t)
SELECT f[1] AS course, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS score
FROM p WHERE len(f) = 3 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

COURSE_TOP3_SQL = f"""
WITH v AS ({VALID_SCORES_SQL})
SELECT course, rank::INTEGER AS rank, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY course ORDER BY score DESC, name ASC) AS rank FROM v
) WHERE rank <= 3
"""

COURSE_TOP3_DISTINCT_SQL = f"""
WITH v AS ({VALID_SCORES_SQL})
SELECT course, rank::INTEGER AS rank, score, name FROM (
  SELECT course, score, name, row_number() OVER (PARTITION BY course ORDER BY score DESC) AS rank
  FROM (SELECT course, score, min(name) AS name FROM v GROUP BY course, score)
) WHERE rank <= 3
"""

# Half-to-even mean of non-negative integers, computed on whole numbers.
COURSE_SCORE_STATS_SQL = f"""
WITH v AS ({VALID_SCORES_SQL}),
a AS (SELECT course, max(score) AS max_score, min(score) AS min_score,
             sum(score)::HUGEINT AS s, count(*)::HUGEINT AS n FROM v GROUP BY course)
SELECT course, max_score, min_score,
  ((100*s) // n + CASE WHEN 2*((100*s) % n) > n
                         OR (2*((100*s) % n) = n AND ((100*s) // n) % 2 = 1)
                       THEN 1 ELSE 0 END) / 100::DOUBLE AS mean_score
FROM a
"""

COURSE_EXTREMES_SQL = f"""
WITH v AS ({VALID_SCORES_SQL}),
st AS ({COURSE_SCORE_STATS_SQL})
SELECT st.course, st.max_score, hx.name AS max_name, st.min_score, hn.name AS min_name, st.mean_score
FROM st
JOIN (SELECT DISTINCT course, name, score FROM v) hx ON hx.course = st.course AND hx.score = st.max_score
JOIN (SELECT DISTINCT course, name, score FROM v) hn ON hn.course = st.course AND hn.score = st.min_score
"""

SCORE_SECONDARY_SORT_SQL = f"""
WITH v AS ({VALID_SCORES_SQL})
SELECT row_number() OVER (ORDER BY score DESC, name ASC, course ASC)::BIGINT AS pos, score, name, course FROM v
"""

SCORE_LINE_PARSE_SQL = r"""
WITH t AS (SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS s FROM score_lines),
p AS (SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, '[ \t\n\r\x0b\f]+') END AS f FROM t)
SELECT f[1] AS course, f[2] AS name,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score,
       coalesce(len(f) = 3 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false) AS ok
FROM p
"""

KEY_VALUE_LINES_SQL = f"""
WITH v AS ({VALID_SCORES_SQL})
SELECT course || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM v GROUP BY course
"""
