"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept; its result is written as Parquet and read again for
the next one.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.llm.near_duplicates import near_duplicates
from tallyflow.llm.packing import pack_texts
from tallyflow.llm.passages import shared_passages
from tallyflow.llm.personal_data import fit_span_model, redact
from tallyflow.llm.quality import quality_verdicts
from tallyflow.llm.spans import replace_spans
from tallyflow.llm.tokens import default_rank_file
from tallyflow.workspace import table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, the same for every reader, and the name of its column.

    Document ids may be missing or repeated; decisions are made for and applied
    to rows.  A row of a Parquet table is told by its file and place there; other
    documents are saved first.
    """
    name = "row_id"
    while name in docs.columns:
        name += "_"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(f"{name}file"), F.col("_metadata.row_index").alias(f"{name}place"))
    except AnalysisException:
        return saved(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
    files = placed.select(f"{name}file").distinct()
    files = saved(files.withColumn(name, F.row_number().over(Window.orderBy(f"{name}file"))), "input-files")
    number = F.shiftleft(F.col(name).cast("bigint"), 40) + F.col(f"{name}place")
    return placed.join(F.broadcast(files), f"{name}file").select(*[docs[c] for c in docs.columns], number.alias(name)), name


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rows, row_id = _numbered(docs)
    rejected = quality_verdicts(rows, row_id).where("not kept")
    return rows.join(rejected.select(row_id), row_id, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    rows, row_id = _numbered(docs)
    groups = near_duplicates(rows, row_id).select(row_id, "component_id").join(rows.select(row_id, "doc_id"), row_id)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_id))[row_id].alias(row_id)
    return rows.join(groups.groupBy("component_id").agg(first).select(row_id), row_id, "left_semi").select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages out of all documents but the first that has them."""
    rows, row_id = _numbered(docs)
    return _counted(replace_spans(rows, shared_passages(rows, row_id), row_id)).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets by their kind in brackets."""
    rows, row_id = _numbered(docs)
    return _counted(redact(rows, fit_span_model(spark), row_id)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return pack_texts(docs, default_rank_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
