"""Jobs over the ``films`` title table and the ``viewers`` account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyflow.functions.text import genre_items, title_name, title_year
from tallyflow.functions.udfs import register_row_count, register_title_length
from tallyflow.operators.aggregate import sorted_value_lists
from tallyflow.operators.ranking import top_k
from tallyflow.operators.skew import with_bounded_groups
from tallyflow.plans.ratings import age_band, ratings, viewers
from tallyflow.workspace import new_folder, table


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "films")


def film_title_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title split into its name and release year."""
    return films(spark, tables_dir).select(
        "movie_id", title_name(F.col("title")).alias("name"), title_year(F.col("title")).alias("year")
    )


def film_genre_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title and non-empty genre item, with its 0-based position."""
    rows = films(spark, tables_dir).select(
        "movie_id", F.posexplode(F.split(F.col("genres"), r"\|")).alias("pos", "genre")
    )
    return rows.where(F.col("genre") != F.lit("")).select("movie_id", F.col("pos").cast("int"), "genre")


def genre_title_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: number of (title, item) pairs and the sorted title ids."""
    items = films(spark, tables_dir).select("movie_id", F.explode(genre_items(F.col("genres"))).alias("genre"))
    lists = sorted_value_lists(items, "genre", "movie_id", "movie_ids")
    return lists.select("genre", F.col("n").cast("bigint"), "movie_ids")


def films_title_prefix(spark: SparkSession, tables_dir: str, prefix: str = "Star") -> DataFrame:
    """Titles starting with ``prefix`` (case-sensitive, no wildcards)."""
    return films(spark, tables_dir).where(F.col("title").startswith(prefix)).select("movie_id", "title")


def first_films(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` titles with the smallest ids."""
    top = top_k(films(spark, tables_dir), [F.col("movie_id").asc()], n, "pos")
    return top.select(F.col("pos").cast("int"), "movie_id", "title")


def title_length_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title lengths in code points through a function registered for SQL."""
    register_title_length(spark)
    return spark.sql(
        "SELECT movie_id, title_length(title) AS title_length FROM {films}", films=films(spark, tables_dir)
    )


# Largest number of rows one call of the Python aggregate is given: titles
# estimated (from a sample) to hold more are split into sub-groups.
ROW_COUNT_GROUP_ROWS = 1_000_000


def viewer_count_udaf(spark: SparkSession, tables_dir: str, max_rows: int = ROW_COUNT_GROUP_ROWS) -> DataFrame:
    """Rows per title counted by a registered aggregate called from SQL.

    The aggregate counts each sub-group of a title (one for most titles,
    several for titles with more than about ``max_rows / 2`` rows); SQL then
    adds the partial counts, which is the aggregate's merge step.
    """
    register_row_count(spark)
    r = ratings(spark, tables_dir)
    return spark.sql(
        """
        SELECT movie_id, CAST(sum(n) AS BIGINT) AS n
        FROM (SELECT movie_id, row_count(score) AS n FROM {rows} GROUP BY movie_id, split)
        GROUP BY movie_id
        """,
        rows=with_bounded_groups(r, "movie_id", max_rows, "split"),
    )


def save_modes_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write films to one folder under each save mode; rows after each step."""
    f = films(spark, tables_dir)
    folder = new_folder(spark, "save-modes")
    steps = []
    for step, mode in enumerate(["error", "error", "append", "ignore", "overwrite"], start=1):
        try:
            f.write.mode(mode).parquet(folder)
            ok = True
        except AnalysisException:
            ok = False
        steps.append((step, mode, ok, spark.read.parquet(folder).count()))
    return spark.createDataFrame(steps, "step int, mode string, ok boolean, rows bigint")


# --- viewers -------------------------------------------------------------------

def occupations_by_size(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten occupations with the fewest distinct viewers, smallest first."""
    sizes = viewers(spark, tables_dir).groupBy("occupation").agg(F.count(F.lit(1)).alias("viewers"))
    top = top_k(sizes, [F.col("viewers").asc(), F.col("occupation").asc_nulls_first()], k)
    return top.select(F.col("rank").cast("int"), "occupation", "viewers")


def viewers_age_window(
    spark: SparkSession, tables_dir: str, low: int = 19, high: int = 30, threshold: int = 19
) -> DataFrame:
    """Viewer rows aged ``low``..``high`` with a flag for age > ``threshold``."""
    v = table(spark, tables_dir, "viewers")
    return v.where(F.col("age").isNotNull() & F.col("age").between(low, high)).select(
        "user_id", "age", (F.col("age") > F.lit(threshold)).alias("over")
    )


def viewer_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct viewer with an age band label."""
    return viewers(spark, tables_dir).select("user_id", "age", age_band(F.col("age")).alias("band"))


# --- expected results as SQL (DuckDB dialect) ------------------------------------------------

_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

FILM_GENRE_ROWS_SQL = """
SELECT movie_id, (pos - 1)::INTEGER AS pos, genre FROM (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre,
         unnest(range(1, len(string_split(genres, '|')) + 1)) AS pos
  FROM films WHERE genres IS NOT NULL
) WHERE genre <> ''
"""

GENRE_TITLE_LISTS_SQL = """
SELECT genre, count(*)::BIGINT AS n, list_sort(list(movie_id)) AS movie_ids FROM (
  SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM films
) GROUP BY genre
"""

FILMS_TITLE_PREFIX_SQL = "SELECT movie_id, title FROM films WHERE starts_with(title, 'Star')"

FIRST_FILMS_SQL = """
SELECT row_number() OVER (ORDER BY movie_id)::INTEGER AS pos, movie_id, title FROM films ORDER BY movie_id LIMIT 3
"""

TITLE_LENGTH_SQL = "SELECT movie_id, length(title)::INTEGER AS title_length FROM films"

RATINGS_PER_TITLE_SQL = "SELECT movie_id, count(*)::BIGINT AS n FROM ratings GROUP BY movie_id"

SAVE_MODES_SQL = """
SELECT step::INTEGER AS step, mode, ok, (k * (SELECT count(*) FROM films))::BIGINT AS rows FROM (VALUES (1, 'error', true, 1), (2, 'error', false, 1), (3, 'append', true, 2),
                      (4, 'ignore', true, 2), (5, 'overwrite', true, 1)) s(step, mode, ok, k)
"""

OCCUPATIONS_BY_SIZE_SQL = """
SELECT row_number() OVER (ORDER BY viewers, occupation NULLS FIRST)::INTEGER AS rank, occupation, viewers FROM (
  SELECT occupation, count(*)::BIGINT AS viewers FROM (SELECT DISTINCT * FROM viewers) GROUP BY occupation
) ORDER BY viewers, occupation NULLS FIRST LIMIT 10
"""

VIEWERS_AGE_WINDOW_SQL = """
SELECT user_id, age, age > 19 AS over FROM viewers WHERE age IS NOT NULL AND age BETWEEN 19 AND 30
"""

VIEWER_AGE_BANDS_SQL = """
SELECT user_id, age, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 30 THEN '26-30'
  WHEN age BETWEEN 31 AND 40 THEN '31-40' WHEN age BETWEEN 41 AND 50 THEN '41-50'
  WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'other' END AS band
FROM (SELECT DISTINCT * FROM viewers)
"""

_T = f"trim(title, {_WS})"
_YEAR_TEXT = f"trim(regexp_extract({_T}, '\\(([^()]*)\\)[^)]*$', 1), {_WS})"
FILM_TITLE_PARTS_SQL = f"""
SELECT movie_id,
  CASE WHEN strpos({_T}, '(') > 0 THEN trim(regexp_extract({_T}, '(?s)^(.*)\\(', 1), {_WS}) ELSE {_T} END AS name,
  CASE WHEN regexp_matches({_T}, '\\([^()]*\\)') AND regexp_full_match({_YEAR_TEXT}, '[+-]?[0-9]+')
       THEN TRY_CAST({_YEAR_TEXT} AS INTEGER) END AS year
FROM films
"""
