"""Mixing the sources of a corpus to target shares, block by block.

Each source has a target number of words.  Its documents are dealt into shards of
bounded size, and blocks of equal length are apportioned to all shards at once by
the method of Sainte-Laguë: the next block always goes to the shard with the
highest quotient of its target by twice its blocks plus one.  In each shard an
order drawn from the seed lays the documents end to end, and the quota takes
the first blocks of it, starting over once all are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.operators.ranking import global_positions
from tallyflow.workspace import table

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: How many times a source's own size its target may be.
MOST_REPEATS = 3
#: Documents of a shard, about; longest block, and how many blocks the least target spans at least.
SHARD_DOCUMENTS, BLOCK_WORDS, LEAST_BLOCKS = 1000, 1024, 500


def with_targets(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``sources`` (``source``, ``size``) with ``target``: shares of all sizes by weight.

    Weights go by the order of the names, null last.  A target stops at ``most``
    times the source's size, and what is over is shared out again by weight
    until no target is above that.
    """
    ranked = global_positions(sources, [F.asc_nulls_last("source")])
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("pos") - 1, F.lit(len(weights))).cast("int"))
    weighted = saved(ranked.withColumn("weight", weight).withColumn("most", F.col("size") * most).drop("pos"), "weighted-sources")
    total, share = weighted.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], 0.0
    while True:
        full = F.col("most") <= F.col("weight") * share
        left, open_weight = weighted.agg(F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        wanted = (total - left) / open_weight if open_weight else share
        if wanted <= share * (1 + 1e-12):
            return weighted.withColumn("target", F.least(F.col("most"), F.col("weight") * share).cast("double")).drop("most", "weight")
        share = wanted


def apportioned(claims: DataFrame, seats: int) -> DataFrame:
    """``claims`` with ``seats`` whole numbers in proportion to ``claim``, by highest quotients.

    What surely belongs to each row is divided off first, which leaves at most
    one seat a row on average; these go to the highest remaining quotients in
    one sorted order.  Equal quotients go by ``name``, which differs for all rows.
    """
    rows, total = claims.agg(F.count("*"), F.sum("claim")).first()
    if not total or seats <= 0:
        return claims.withColumn("seats", F.lit(0).cast("bigint"))
    sure = max(seats - rows / 2, 0.0) / total
    based = claims.withColumn("base", F.floor(F.col("claim") * sure + 0.5) if sure else F.lit(0).cast("bigint"))
    left = seats - based.agg(F.sum("base")).first()[0]
    most = F.ceil(F.col("claim") / total * 2 * (rows + 1)) + 1
    further = based.where("claim > 0").select("name", "claim", "base", F.explode(F.sequence(F.lit(0).cast("bigint"), most)).alias("more"))
    quotient = F.col("claim") / (2 * (F.col("base") + F.col("more")) + 1)
    ordered = global_positions(further.select("name", quotient.alias("quotient")), [F.desc("quotient"), F.asc("name")])
    won = ordered.where(F.col("pos") <= left).groupBy("name").agg(F.count("*").alias("won"))
    return based.join(won, "name", "left").withColumn("seats", F.col("base") + F.coalesce("won", F.lit(0))).drop("base", "won")


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """How much of each document a mix of the sources takes.

    ``size`` gives a document's length.  Returns ``id_col``, ``size``,
    ``source_size``, ``target`` (of the source) and ``taken``, one row for each row
    of ``docs``.  All sources together take about as much as there is; no
    document is taken more than ``most`` times.  Rows without a source form one of their own, and those
    without length take no part.  Equal tables and seeds give equal mixes,
    whatever the order of the rows.  An empty table gives no rows.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), size)
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("bigint").alias("size"), drawn.alias("drawn")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    sources = saved(with_targets(sources, weights, most), "targets")
    least, total = sources.agg(F.min(F.when(F.col("target") > 0, F.col("target"))), F.sum("target")).first()
    block = min(max(int((least or 0) / LEAST_BLOCKS), 1), BLOCK_WORDS)

    known = sources.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "documents")
    shards = F.ceil(F.col("documents") / SHARD_DOCUMENTS)
    dealt = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).withColumn("shard", F.pmod("drawn", shards))
    own = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("target").alias("target"), F.first("source_size").alias("all"))
    claim = F.when(F.col("all") > 0, F.col("target") * F.col("shard_size") / F.col("all")).otherwise(0.0)
    claims = own.select(F.struct("source", "shard").alias("name"), "shard_size", claim.alias("claim"))
    quotas = saved(apportioned(saved(claims, "claims"), round((total or 0) / block)), "quotas")

    words = F.least(F.col("seats") * block, F.col("shard_size") * most)
    quotas = quotas.select(F.col("name.source").alias("_source"), F.col("name.shard").alias("_shard"), "shard_size", words.alias("words"))
    met = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    order = Window.partitionBy("source", "shard").orderBy("drawn", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = dealt.drop("_source").withColumn("end", F.sum("size").over(order)).join(quotas, met)
    times = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - times * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("end") - F.col("size"))))
    return laid.select(F.col("id").alias(id_col), "size", "source_size", "target", (times * F.col("size") + part).cast("bigint").alias("taken"))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents by number of words."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return mix_sources(table(spark, tables_dir, "documents"), words)
