"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in order.
Close vectors share many of them.  The index files each vector under every
``SHARED`` of its ``NEAREST`` pivots, so a list holds just the vectors that have
these in common, and two vectors meet when their count of shared pivots reaches
``SHARED``.  Each pair that meets is confirmed by its cosine, in the list of the
first pivots that it shares.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.llm.buckets import bucket_cells, cells_of
from tallyflow.llm.components import connected_components
from tallyflow.workspace import ship_package, table

#: Reference points, how many of them describe a vector, and how many two vectors must share.
PIVOTS, NEAREST, SHARED = 128, 7, 3
#: Cosine that two sampled pivots stay below.
PIVOTS_APART = 0.7


def choose_pivots(vectors: DataFrame, vector_col: str, id_col: str) -> dict[int, np.ndarray]:
    """Unit reference points for each length of vector, from a sample of ``PIVOTS`` vectors.

    They lie apart: pivots from one group of close vectors would be about as near
    as each other to all its members, which would then share few of them.
    """
    sample = [np.array(r[0], float) for r in vectors.orderBy(F.xxhash64(id_col), id_col).select(vector_col).limit(PIVOTS).collect()]
    chosen: dict[int, np.ndarray] = {}
    for vector in sample:
        unit = vector / np.linalg.norm(vector)
        known = chosen.get(len(unit), np.empty((0, len(unit))))
        if (known @ unit < PIVOTS_APART).all():
            chosen[len(unit)] = np.concatenate([known, unit[None]])
    return chosen


def pivots_for(size: int, chosen: dict[int, np.ndarray]) -> np.ndarray:
    """The chosen pivots of this length, filled up with random directions."""
    more = np.random.default_rng(size).normal(size=(PIVOTS, size))
    more /= np.linalg.norm(more, axis=1, keepdims=True)
    return np.concatenate([chosen.get(size, more[:0]), more])[:PIVOTS]


def links_in(vectors: np.ndarray, least: float) -> np.ndarray:
    """Which rows have a cosine of ``least`` or more; none with itself."""
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    return linked


def spanning_pairs(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of linked rows that connect all that is connected, without a cycle."""
    pairs, left = [], linked.any(1)
    while left.any():
        front = np.array([left.argmax()])
        left[front] = False
        while len(front):
            reached = np.flatnonzero(left & linked[front].any(0))
            pairs += zip(front[linked[np.ix_(front, reached)].argmax(0)].tolist(), reached.tolist())
            left[reached] = False
            front = reached
    return pairs


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Number of links and component of every vector.

    Vectors are linked when their cosine is ``least`` or more.  Returns
    ``id_col``, ``n_links``, ``component_id`` (the smallest id that links lead
    to) and ``kept`` (the row has that id), one row for each row of ``vectors``.
    Vectors that are null or zero or hold a null or non-finite number are linked
    with nothing, as are vectors of another length and rows without an id; rows
    with the same id count as one vector, the first by its numbers.  An empty
    table gives no rows.
    """
    ship_package(vectors.sparkSession)
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = vectors.where(finite & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("node")).agg(F.min(numbers).alias("vector"))
    usable = saved(usable, "usable-vectors")
    chosen = choose_pivots(usable, "vector", "node")
    choices = np.array(list(combinations(range(NEAREST), SHARED)))

    def file(batches):
        for batch in batches:
            rows = batch.column("vector").to_pylist()
            near = np.zeros((len(rows), NEAREST), np.int64)
            sizes = np.array([len(r) for r in rows], np.int64)
            for size in set(sizes.tolist()):
                own = np.flatnonzero(sizes == size)
                likeness = np.array([rows[i] for i in own]) @ pivots_for(size, chosen).T
                near[own] = np.sort(np.argsort(-likeness, axis=1)[:, :NEAREST], axis=1)
            keys = near[:, choices] @ (PIVOTS ** np.arange(SHARED)[::-1]) + (sizes[:, None] * PIVOTS**SHARED)
            made = [pa.array(list(near), pa.list_(pa.int64())), pa.array(list(keys), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), *made], names=["node", "near", "keys"])

    filed = saved(usable.mapInArrow(file, "node bigint, near array<bigint>, keys array<bigint>"), "pivot-lists")
    lists = filed.select("node", F.explode("keys").alias("key"))
    counts = saved(lists.groupBy("key").count().where("count > 1"), "list-sizes")
    members = lists.join(counts.select("key"), "key").join(filed.select("node", "near"), "node").join(usable, "node")

    def compare(batches):
        for batch in batches:
            found = [np.empty((0, 3), np.int64)]
            for key, cross, cell in cells_of(batch):
                linked = links_in(cell["vector"], least)
                if cross:
                    linked &= cell["block"][:, None] != cell["block"]
                rows = np.flatnonzero(linked.any(1))
                if not len(rows):
                    continue
                node, linked = cell["node"][rows], linked[np.ix_(rows, rows)]
                has = (cell["near"][rows][:, :, None] == np.arange(key % PIVOTS + 1)).any(1).astype(np.float32)
                linked &= has @ has.T == SHARED
                degree = linked.sum(1)
                found.append(np.stack([node, node, degree], 1)[degree > 0])
                pairs = np.array(spanning_pairs(linked), np.int64).reshape(-1, 2)
                found.append(np.stack([node[pairs[:, 0]], node[pairs[:, 1]], np.zeros(len(pairs), np.int64)], 1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], names=["a", "b", "links"])

    found = saved(bucket_cells(members, counts).mapInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    degrees = found.where("a = b").groupBy(F.col("a").alias(id_col)).agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.where("a != b")).withColumnRenamed("node", id_col)
    result = vectors.select(id_col).join(degrees, id_col, "left").join(groups, id_col, "left")
    component = F.coalesce("component", id_col).alias("component_id")
    return result.select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), component).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id"))
    )


def corpus_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
