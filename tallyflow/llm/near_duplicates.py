"""Near-duplicate texts by a Hamming join of MinHash signatures.

A text's signature holds the lowest bits of its MinHash values, one symbol for
each.  Texts of the wanted similarity differ in more than ``limit`` symbols only
once in a hundred thousand times.  The first symbols are cut into so many chunks that two
signatures within the limit differ in at most one symbol of some chunk; each
text is filed under every chunk with every single symbol left out, so any such
pair meets in a bucket.

Buckets can be large and full of texts that are all alike, so their pairs are
not written out.  First only the closest pairs that hold a bucket together are
confirmed on the full shingle sets; then all pairs within the limit that this
leaves in different groups.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import distinct, map_texts, saved, window_hashes, word_hashes
from tallyflow.llm.buckets import bucket_cells, cells_of
from tallyflow.llm.components import connected_components
from tallyflow.workspace import table

#: Symbols (bytes) of a signature, and how many of them the chunks cover.
SYMBOLS, FILED_SYMBOLS = 256, 60
#: Chance that a pair just as similar as asked for has a larger signature distance than looked for.
MISSED = 1e-5

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SYMBOLS, dtype=np.uint32)
_CODES = _random.integers(0, 2**63, (FILED_SYMBOLS, 256), dtype=np.uint64)
_SLOTS = _random.integers(0, 2**63, FILED_SYMBOLS, dtype=np.uint64)


def distance_limit(symbols: int, percent: int) -> int:
    """The signature distance that pairs of this similarity stay within but for ``MISSED`` of them."""
    p, limit, beyond = 1 - percent / 100, -1, 1.0
    while beyond > MISSED:
        limit += 1
        beyond -= comb(symbols, limit) * p**limit * (1 - p) ** (symbols - limit)
    return limit


def chunk_starts(percent: int) -> np.ndarray:
    """First symbol of each chunk: one of them has at most one of the allowed errors."""
    chunks = distance_limit(FILED_SYMBOLS, percent) // 2 + 1
    return np.arange(chunks) * FILED_SYMBOLS // chunks


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = word_hashes(text, lower=True)
    return distinct(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest byte of each MinHash value."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(SYMBOLS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 512):
        values = short[i : i + 512, None] * _FACTORS
        values += _SHIFTS
        least = np.minimum(least, values.min(0))
    return ((least ^ (least >> np.uint32(11))) & np.uint32(255)).astype(np.uint8)


def bucket_keys(signatures: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each signature and filed symbol, a hash of that symbol's chunk without the symbol."""
    codes = _CODES[np.arange(FILED_SYMBOLS), signatures[:, :FILED_SYMBOLS]]
    chunk = np.searchsorted(starts, np.arange(FILED_SYMBOLS), "right") - 1
    return np.add.reduceat(codes, starts, axis=1)[:, chunk] - codes + _SLOTS


def content_id(shingles: np.ndarray) -> int:
    return np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)


def text_signatures(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``n`` shingles, ``content`` (equal for equal sets) and ``signature``; nulls without words."""

    def sign(texts: list[str]) -> list:
        sets = [shingle_set(t, size) for t in texts]
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([content_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([signature(s).tobytes() for s in sets], pa.binary()),
        ]

    return map_texts(docs, id_col, text_col, "n bigint, content bigint, signature binary", sign)


def shared_buckets(traits: DataFrame, percent: int) -> DataFrame:
    """``key``, ``node`` and ``slot`` for every bucket that a signature shares with another."""
    starts = chunk_starts(percent)

    def file(batches):
        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            keys = pa.array(list(bucket_keys(signatures, starts).view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys], names=["node", "keys"])

    filed = traits.select("node", "signature").mapInArrow(file, "node bigint, keys array<bigint>").select("node", F.posexplode("keys").alias("slot", "key"))
    beside = Window.partitionBy("key").orderBy("node")
    alone = F.lag("node").over(beside).isNull() & F.lead("node").over(beside).isNull()
    return filed.withColumn("alone", alone).where("not alone").select("key", "node", "slot")


def closest_pairs(cells: DataFrame, limit: int) -> DataFrame:
    """Pairs ``a``, ``b`` within the limit that join each cell's members with the least distances."""

    def run(batches):
        for batch in batches:
            pairs = [np.empty((0, 2), np.int64)]
            for _, _, members in cells_of(batch):
                node, signatures = members["node"], members["signature"]
                n = len(node)
                near, least, out = np.zeros(n, int), np.full(n, SYMBOLS + 1), np.ones(n, bool)
                at = 0
                for _ in range(n - 1):
                    out[at] = False
                    distance = np.count_nonzero(signatures != signatures[at], axis=1)
                    closer = distance < least
                    least[closer], near[closer] = distance[closer], at
                    at = np.where(out, least, SYMBOLS + 2).argmin()
                    if least[at] <= limit:
                        pairs.append(np.array([[node[near[at]], node[at]]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(pairs).T], names=["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def open_pairs(cells: DataFrame, limit: int, percent: int) -> DataFrame:
    """Every pair within the limit whose members are in different components, from one bucket only."""
    starts = chunk_starts(percent)

    def run(batches):
        for batch in batches:
            pairs = [np.empty((0, 2), np.int64)]
            for _, cross, members in cells_of(batch):
                node, n, component, block, signatures, shareable = (
                    members[c] for c in ("node", "n", "component", "block", "signature", "shareable")
                )
                for i in range(len(node) - 1):
                    most = np.minimum(shareable[i + 1 :], shareable[i])
                    fits = (component[i + 1 :] != component[i]) & (100 * most >= percent * (n[i + 1 :] + n[i] - most))
                    if cross:
                        fits &= block[i + 1 :] != block[i]
                    others = i + 1 + np.flatnonzero(fits)
                    differs = signatures[others] != signatures[i]
                    close = np.count_nonzero(differs, axis=1) <= limit
                    others, differs = others[close], differs[close, :FILED_SYMBOLS]
                    # The pair is reported by the first of the buckets that it shares.
                    errors = np.add.reduceat(differs, starts, axis=1, dtype=int)
                    chunk = (errors <= 1).argmax(1)
                    start, stop = starts[chunk], np.append(starts[1:], FILED_SYMBOLS)[chunk]
                    at = np.arange(FILED_SYMBOLS)
                    inside = differs & (at >= start[:, None]) & (at < stop[:, None])
                    own = np.where(inside.any(1), inside.argmax(1), start) == members["slot"][0]
                    pairs.append(np.stack([np.full(own.sum(), node[i]), node[others[own]]], 1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(pairs).T], names=["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint")


def shingle_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``node`` and ``shingles``, the full sets of the wanted nodes, from their texts."""

    def sets(texts: list[str]) -> list:
        found = [shingle_set(t, size) for t in texts]
        return [pa.array([content_id(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))]

    # Saved, so that Spark knows their size and sends a small number of them to the texts, not the texts to them.
    ids = saved(nodes.join(wanted, F.col("content") == F.col("node")).select(id_col).distinct(), "compared-texts")
    texts = docs.select(id_col, text_col).join(ids, id_col, "left_semi")
    known = map_texts(texts, id_col, text_col, "node bigint, shingles array<bigint>", sets).drop(id_col)
    return saved(known.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are as similar as asked for."""
    of = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return compared.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def with_shareable(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``shareable``: how many of a member's shingles any other member has.

    No pair has more in common than the lesser of its two numbers, which rules
    out most pairs of a large group whose texts each have changes of their own.
    """
    single = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("texts"), F.min("node").alias("node"))
    own = single.where("texts = 1").groupBy("node").agg(F.count("*").alias("own"))
    return members.join(own, "node", "left").withColumn("shareable", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of texts joined by links of at least ``percent`` Jaccard similarity.

    A text's set holds its distinct runs of ``shingle_words`` words, A to Z in
    lower case; a shorter text is one shingle.  Returns ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (the row has that id), one row for each row of ``docs``.  Texts that
    are null or have no word are linked with nothing; repeated rows are copies of
    each other; rows without an id never name a component.  An empty table gives
    no rows.
    """
    signed = saved(text_signatures(docs, shingle_words, id_col, text_col), "signatures")
    first = F.min_by(F.struct("n", "signature"), F.struct(id_col)).alias("first")
    nodes = saved(signed.where("n > 0").groupBy("content").agg(F.min(id_col).alias(id_col), first), "distinct-sets")
    traits = nodes.select(F.col("content").alias("node"), "first.n", "first.signature")
    shared = saved(shared_buckets(traits, percent), "shared-buckets")
    counts = saved(shared.groupBy("key").count(), "bucket-sizes")

    limit = distance_limit(SYMBOLS, percent)
    pairs = saved(closest_pairs(bucket_cells(shared.join(traits, "node"), counts), limit), "closest-pairs")
    # A text's least distance in a bucket is among these pairs, so texts without one have no other within the limit.
    close = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = shingle_sets(close, docs, nodes, shingle_words, id_col, text_col)
    links = saved(confirmed(pairs, sets, percent), "links")

    groups = connected_components(links)
    grouped = shared.join(close, "node", "left_semi").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    undecided = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("count"))
    undecided = saved(undecided.where("low != high").select("key", "count"), "undecided-buckets")
    members = grouped.join(undecided.select("key"), "key", "left_semi").join(traits, "node")
    compared = sets.join(members.select("node").distinct(), "node", "left_semi")
    pairs = saved(open_pairs(bucket_cells(with_shareable(members, compared), undecided), limit, percent), "open-pairs")
    more = confirmed(pairs, sets, percent)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "content")

    joined = nodes.select("content", id_col).join(groups, "content", "left").withColumn("component", F.coalesce("component", "content"))
    least = joined.groupBy("component").agg(F.min(id_col).alias("component_id"))
    named = joined.join(least, "component").select("content", "component_id")
    result = signed.select(id_col, "n", "content").join(named, "content", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(id_col))
    return result.select(id_col, F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id"))
    )


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of the corpus on runs of three words and a similarity of 85 percent."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
