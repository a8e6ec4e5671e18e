"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are leaves in the order of their ids within a group.  ``FANOUT`` neighbours
make a parent, the digest of their digests one after the other.  An aligned
block of leaves is kept as one row that holds each of its levels as a single
string of hexadecimal digests: the parents are digests of substrings of fixed
width, and the siblings on the way up are the substrings on either side of a
node.  The tops of the blocks are the leaves of the next, smaller tree, up to the
root of the group; the roots of the groups are hashed alike to the root of all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.operators.ranking import global_positions
from tallyflow.workspace import table

#: Nodes that share a parent, and levels above the leaves that a block holds.
FANOUT, BLOCK_LEVELS = 8, 3
#: Length of a digest in hexadecimal.
WIDTH = 64

_SIDES = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _parents(level: Column) -> Column:
    """The level above one: a digest for every ``FANOUT`` nodes, the last of fewer if need be."""
    run = FANOUT * WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _sides(levels: Column, position: Column) -> Column:
    """For each level below the block's top, the siblings left and right of the node above ``position``."""

    def at(level: Column) -> Column:
        node = F.floor(position / F.pow(F.lit(FANOUT), level)).cast("int")
        first = node - F.pmod(node, F.lit(FANOUT))
        digests = F.get(levels, level)
        left = F.substring(digests, first * WIDTH + 1, (node - first) * WIDTH)
        return F.struct(left.alias("left"), F.substring(digests, (node + 1) * WIDTH + 1, (first + FANOUT - node - 1) * WIDTH).alias("right"))

    below = F.when(F.size(levels) > 1, F.sequence(F.lit(0), F.size(levels) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(below, at)


def prove(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``root`` of their ``tree`` and their ``sides``, the siblings from each up to it.

    ``nodes`` has ``tree``, ``place`` (from 0 without gaps), ``digest`` and
    ``row``, a struct of anything else, which stays.  A tree of one node has
    that node as its root and no siblings.
    """
    size = FANOUT**BLOCK_LEVELS
    member = F.struct("place", "digest", "row")
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    counts = nodes.groupBy("tree").agg(F.count("*").alias("n"))
    blocks = blocks.join(counts, "tree")
    height = F.lit(BLOCK_LEVELS)
    for levels in range(BLOCK_LEVELS - 1, -1, -1):
        height = F.when(F.col("n") <= FANOUT**levels, levels).otherwise(height)
    # One expression over the growing list, which computes each level once.
    rising = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    leaves = F.array(F.array_join("members.digest", ""))
    levels = F.aggregate(rising, leaves, lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))))
    blocks = saved(blocks.select("tree", "block", "n", "members.row", levels.alias("levels")), "digest-blocks")

    tops = blocks.select("tree", F.col("block").alias("place"), F.element_at("levels", -1).alias("digest"), F.struct("n").alias("row"))
    if tops.where(F.col("place") > 0).isEmpty():
        above = tops.select("tree", F.col("place").alias("block"), F.col("digest").alias("root"), F.lit(None).cast(_SIDES).alias("above"))
    else:
        above = prove(tops).select("tree", F.col("place").alias("block"), "root", F.col("sides").alias("above"))
    found = blocks.join(above, ["tree", "block"]).select("*", F.posexplode("row").alias("within", "own"))
    own = _sides(F.col("levels"), F.col("within"))
    return found.select(
        "tree",
        (F.col("block") * size + F.col("within")).alias("place"),
        F.substring(F.get("levels", F.lit(0)), F.col("within") * WIDTH + 1, F.lit(WIDTH)).alias("digest"),
        F.col("own").alias("row"),
        "root",
        F.concat(own, F.coalesce("above", F.array().cast(_SIDES))).alias("sides"),
    )


def folded(digest: Column, sides: Column) -> Column:
    """The root that a leaf's digest leads to with these siblings."""
    return F.aggregate(sides, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def dataset_manifest(leaves: DataFrame, group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Root digests of ``leaves`` and the proof of each.

    ``leaves`` has ``group_col``, ``id_col``, ``leaf`` (a digest) and any other
    columns.  Returns ``row`` (a struct of all these), ``subroot`` (of the
    group), ``root`` (of all groups, in order of their names, null first) and
    ``sides`` (the siblings from the leaf to the root).  Rows with the same id
    follow each other by digest; rows without an id come first.  An empty table
    has no root and gives no rows.
    """
    packed = saved(leaves.select(F.col(group_col).alias("name"), F.col(id_col).alias("id"), "leaf", F.struct("*").alias("row")), "leaves")
    ordered = global_positions(packed, [F.asc_nulls_first("name"), F.asc_nulls_first("id"), F.asc("leaf")])
    trees = ordered.groupBy("name").agg(F.min("pos").alias("tree")).withColumnRenamed("name", "tree_name")
    nodes = ordered.join(trees, F.col("name").eqNullSafe(F.col("tree_name")))
    proofs = prove(nodes.select("tree", (F.col("pos") - F.col("tree")).alias("place"), F.col("leaf").alias("digest"), "row"))

    roots = trees.join(proofs.where("place = 0").select("tree", "root"), "tree")
    tops = global_positions(roots.select("tree", "root"), [F.asc("tree")])
    tops = tops.select(F.lit(0).alias("tree"), (F.col("pos") - 1).alias("place"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    above = saved(prove(tops).select("row.tree", "root", F.col("sides").alias("above")), "group-proofs")
    joined = proofs.withColumnRenamed("root", "subroot").join(above, "tree")
    return joined.select("row", "subroot", "root", F.concat("sides", "above").alias("sides"))


#: Columns of a document that its leaf covers, in this order.
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def corpus_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and what it says of copies that were tampered with.

    A third of the documents, chosen by a checksum of their id, is checked with
    its text in lower case, the rest as it is: ``verified`` tells whether the
    checked copy leads to the root.
    """
    docs = table(spark, tables_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(3)) == 0
    copies = docs.withColumn("lower", F.when(chosen, lower))
    checked = F.when(F.col("lower").isNotNull(), row_digest([*DOCUMENT_COLUMNS[:-1], "lower"]))
    leaves = copies.select("doc_id", "lang", row_digest(DOCUMENT_COLUMNS).alias("leaf"), checked.alias("changed_leaf"))
    proofs = dataset_manifest(leaves)
    siblings = F.array_join(F.transform("sides", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("row.changed_leaf", "row.leaf"), F.col("sides")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
