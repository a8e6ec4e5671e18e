"""Grouped aggregates: word counts, counts of counts, sorted lists, extremes.

Everything here is a hash aggregate with a partial (map-side) step, so a
key that holds a large share of the rows is combined inside each input task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import tokens


def word_rows(df: DataFrame, text_col: str, word_col: str = "word") -> DataFrame:
    """One row per token of ``text_col``."""
    return df.select(F.explode(tokens(F.col(text_col))).alias(word_col))


def word_count(
    df: DataFrame, text_col: str, word_col: str = "word", count_col: str = "n"
) -> DataFrame:
    """Occurrences of every token: ``(word, n)``."""
    return (
        word_rows(df, text_col, word_col)
        .groupBy(word_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def count_of_counts(
    df: DataFrame, key: str, count_col: str, keys_col: str
) -> DataFrame:
    """For each row count ``c`` per key, how many keys have exactly ``c`` rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return per_key.groupBy(count_col).agg(F.count(F.lit(1)).alias(keys_col))


def sorted_value_lists(
    df: DataFrame,
    key: str,
    value: str,
    list_col: str,
    size_col: str = "n",
) -> DataFrame:
    """Per key, all values (duplicates kept) as an ascending list and its size.

    Rows are first counted per ``(key, value)``, so what one key gathers is
    bounded by its number of distinct values, not by its number of rows; the
    list is then rebuilt by repeating each value by its count.
    """
    pairs = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("__c")
    )
    gathered = pairs.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), "__c"))).alias(
            "__runs"
        ),
        F.sum("__c").alias(size_col),
    )
    expand = F.flatten(
        F.transform("__runs", lambda r: F.array_repeat(r["v"], r["__c"].cast("int")))
    )
    return gathered.select(key, expand.alias(list_col), size_col)


def mean_half_even(total_unscaled: Column, count: Column, scale: int, digits: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half to even, as a double.

    ``total_unscaled`` is the exact sum of the values times ``10**scale`` as a
    whole number (``decimal(38,0)``).  The rounding is done on whole numbers,
    so a mean such as 1.015 rounds to 1.02 and 1.025 to 1.02 exactly, with no
    binary floating-point error.  Values must be non-negative.
    """
    denom = count.cast("decimal(38,0)") * F.lit(10 ** (scale - digits)).cast(
        "decimal(38,0)"
    )
    q = (total_unscaled / denom).cast("decimal(38,0)")
    # the division is rounded to a few decimals before the cast; step back
    # when that rounding carried it past the true floor
    q = F.when(q * denom > total_unscaled, q - F.lit(1)).otherwise(q)
    rem = total_unscaled - q * denom
    twice = rem * F.lit(2)
    up = (twice > denom) | ((twice == denom) & (F.pmod(q, F.lit(2)) == F.lit(1)))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return (rounded.cast("double") / F.lit(float(10**digits))).alias("mean")


def unscaled(value: Column, scale: int = 6) -> Column:
    """A value times ``10**scale`` as an exact whole number, to be summed."""
    return (value.cast(f"decimal(24,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_mean(value: Column, digits: int = 2, scale: int = 6) -> tuple[Column, Column]:
    """Aggregate expressions ``(sum, count)`` for :func:`mean_half_even`."""
    return F.sum(unscaled(value, scale)), F.count(value)


def group_extremes(
    df: DataFrame,
    group: str,
    holder: str,
    value: str,
    one_row: bool = False,
) -> DataFrame:
    """Who holds each group's maximum and minimum ``value``, and the mean.

    By default every pair of a distinct holder of the maximum and a distinct
    holder of the minimum is a row.  ``one_row`` keeps one row per group with
    the smallest holder name on each side.
    """
    total, count = rounded_mean(F.col(value))
    stats = df.groupBy(group).agg(
        F.max(value).alias("max_score"),
        F.min(value).alias("min_score"),
        total.alias("__t"),
        count.alias("__n"),
    ).select(
        group,
        "max_score",
        "min_score",
        mean_half_even(F.col("__t"), F.col("__n"), 6).alias("mean_score"),
    )
    if one_row:
        return (
            df.join(stats, group)
            .groupBy(group, "max_score", "min_score", "mean_score")
            .agg(
                F.min(F.when(F.col(value) == F.col("max_score"), F.col(holder))).alias(
                    "max_name"
                ),
                F.min(F.when(F.col(value) == F.col("min_score"), F.col(holder))).alias(
                    "min_name"
                ),
            )
        )
    holders = df.join(stats, group)
    top = (
        holders.where(F.col(value) == F.col("max_score"))
        .select(group, F.col(holder).alias("max_name"))
        .distinct()
    )
    bottom = (
        holders.where(F.col(value) == F.col("min_score"))
        .select(group, F.col(holder).alias("min_name"))
        .distinct()
    )
    return stats.join(top, group).join(bottom, group)
