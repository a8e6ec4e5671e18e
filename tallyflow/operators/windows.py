"""Running totals, sessions and changes over time, safe under a hot key.

A window over raw rows partitioned by a key sends every row of that key to
one task.  These operators first sum per ``(key, date)`` (a partial
aggregate), run the window over the daily sums (one row per key and date),
and, where row-level output is wanted, join the totals back on
``(key, date)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_sums(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    return df.groupBy(key, date).agg(F.sum(value).alias("__day"))


def running_total(
    df: DataFrame, key: str, date: str, value: str, out_col: str = "running_total"
) -> DataFrame:
    """Every row with the sum of ``value`` over its key's rows dated on or before it.

    Rows sharing a key and date share one total (a RANGE frame).
    """
    days = daily_sums(df, key, date, value)
    w = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select(key, date, F.sum("__day").over(w).alias(out_col))
    return df.join(totals, [key, date])


def trailing_total(
    df: DataFrame, key: str, date: str, value: str, lookback_days: int = 1, out_col: str = "total"
) -> DataFrame:
    """Per key and date present, the sum over dates ``date - lookback_days .. date``."""
    days = daily_sums(df, key, date, value).withColumn("__d", F.unix_date(F.col(date)))
    w = Window.partitionBy(key).orderBy("__d").rangeBetween(-lookback_days, 0)
    return days.select(key, date, F.sum("__day").over(w).alias(out_col))


def merged_spans(spans: DataFrame, keys: Sequence[str], gap: str) -> DataFrame:
    """Spans of one key joined wherever at most ``gap`` lies between them.

    ``spans`` has the keys, ``start``, ``end`` and ``hits``; a joined span adds up the hits.
    """
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before + F.expr(f"interval {gap}"), 0).otherwise(1)
    numbered = spans.withColumn("__opens", opens).withColumn("__span", F.sum("__opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*keys, "__span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("hits").alias("hits"))
    return joined.drop("__span")


def sessions(df: DataFrame, key: str, time: str, gap: str = "30 minutes") -> DataFrame:
    """Runs of a key's rows with at most ``gap`` between neighbours: key, ``start``, ``end``, ``hits``.

    Equal times are counted first and days are joined one by one; what then
    meets in one task for a busy key is a few spans a day, not its rows.
    """
    moments = df.groupBy(key, F.col(time).alias("start")).agg(F.count(F.lit(1)).alias("hits")).withColumn("end", F.col("start"))
    days = merged_spans(moments.withColumn("__day", F.to_date("start")), [key, "__day"], gap)
    return merged_spans(days.drop("__day"), [key], gap)


def value_changes(df: DataFrame, key: str, time: str, order: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` differs from the one before them in their key, and each key's first row.

    Rows go by ``time``, then ``order``.  Each day is thinned out on its own first: a
    row that repeats the value before it can't start anything, so a busy key
    brings its changes together rather than its rows.
    """

    def thinned(rows: DataFrame, *keys: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(time, *order)
        marked = rows.withColumn("__first", F.row_number().over(before) == 1).withColumn("__before", F.lag(value).over(before))
        return marked.where(F.col("__first") | ~F.col(value).eqNullSafe(F.col("__before"))).drop("__first", "__before")

    return thinned(thinned(df.withColumn("__day", F.to_date(time)), key, "__day").drop("__day"), key)
