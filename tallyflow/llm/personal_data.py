"""Finding and redacting personal data with DataFrame operations alone.

Patterns propose spans.  Those of the base kinds are taken once their own test
holds: addresses of mail and machines, card numbers with a valid check digit,
international phone numbers.  Wider patterns propose further spans, which
gradient-boosted trees judge by format and context; a threshold set on examples
the trees have not seen selects them.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.llm.spans import replace_spans
from tallyflow.workspace import table

_LOCAL = "[A-Za-z0-9._%+-]"
#: Base kinds in the order in which they are listed.  The patterns never give back what a
#: repetition took, which changes no match but keeps long runs of characters cheap.
BASE_KINDS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns, whose matches the trees judge.
PROPOSED_KINDS = {
    "secret": r"(?i)\b(?:token|password|passwd|pwd|secret|api[_-]?key|access[_-]?key)[\x22' ]{0,3}[:=][\x22' ]{0,3}[^\s\x22']{6,}+",
    "number": r"(?:(?<![0-9().-])|\G)[(]?[0-9][0-9().\x20-]{4,}[0-9]",
}
_ADDRESS = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]"
#: Parts of a run of numbers, proposed next to the whole run: what lies between machine addresses, and each number alone.
#: The first takes digit after digit with the signs before it, so that it never has to go back over a long run.
NUMBER_PARTS = {
    "numbers between addresses": rf"(?:(?<![0-9().-])|\G)(?!{_ADDRESS})(?=[(]?[0-9][0-9().\x20-]{{4}})[(]?[0-9](?:(?:[().-]|\x20(?!{_ADDRESS}))*+[0-9])++",
    "single number": r"(?:(?<![0-9().-])|\G)[(]?[0-9][0-9().-]{4,}[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

CONTEXT_LENGTH = 24

#: Made-up examples to learn from: text before, format, and whether it is personal or secret.
#: In a format 9 stands for any digit, a for any letter and h for any hexadecimal digit.
EXAMPLES = [
    ("and the card ", "9999999999999999", 1), ("of the word ", "9999999999999999", 1), ("paid with ", "9999 9999 9999 9999", 1),
    ("number ", "999999999999999", 1), ("her line ", "(999) 999-9999", 1), ("call ", "999-999-9999", 1), ("tel. ", "999 999 9999", 1),
    ("reach me at ", "999.999.9999", 1), ("ssn ", "999-99-9999", 1), ("born with id ", "999-99-9999", 1), ("account ", "9999999999", 1),
    ("with ", "token = hhhhhhhhhhhhhhhhhhhhhhhhhhhh", 1), ("", "password=hhhhhhhhhhhhhhhh", 1), ("set ", "api_key: aa9aa9aaa99aaa9aaa", 1),
    ("the ", "secret=aaaa99aaaa99aaaa", 1), ("on ", "2019-99-99", 0), ("since ", "1999-2005", 0), ("of ", "1999 - 2019", 0), ("about ", "999999", 0),
    ("some $", "9999999.99", 0), ("costs ", "999 999.99", 0), ("version ", "9.99.999", 0), ("isbn ", "999-9-99-999999-9", 0), ("part ", "99-9999", 0),
    ("pi is ", "3.99999999", 0), ("rows ", "99 99 99 99", 0), ("page ", "999-999", 0), ("the ", "password: please", 0), ("a ", "token = string", 0),
    ("no ", "secret: nobody", 0), ("at ", "99.99.2019", 0), ("score ", "99-99 (9-9)", 0),
]
EXAMPLE_COPIES = 40

#: Words before a span that speak for personal data.
_PERSONAL_WORDS = r"(?i)\b(?:call|phone|tel|mobile|card|account|ssn|id|reach|contact|iban|number)\b"


def _count(text: Column, letters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, letters, ""))


def features(value: Column, before: Column) -> dict[str, Column]:
    """Format and context of a proposed span as numbers."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    made = {
        "length": F.length(value),
        "digits": F.length(digits),
        "letters": _count(value, "[A-Za-z]"),
        "breaks": _count(value, "[^A-Za-z0-9]"),
        "points": _count(value, "[.]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))),
        "assigned": value.rlike("[:=]"),
        "mixed": value.rlike("[0-9][a-zA-Z]|[a-zA-Z][0-9]"),
        "check_digit": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "like_date": value.rlike(r"^(?:(?:19|20)[0-9]{2}\b.{0,3}[0-9]{1,4}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2}$)"),
        "personal_word": before.rlike(_PERSONAL_WORDS),
        "after_amount": before.rlike(r"[$€£]\s?$"),
    }
    return {name: F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in made.items()}


@dataclass
class SpanModel:
    """Boosted trees over span features, and the score from which a span is selected."""

    trees: GBTClassificationModel
    threshold: float

    def score(self, spans: DataFrame) -> DataFrame:
        """Adds ``score`` to rows with ``value`` and ``before``."""
        return _scored(self.trees, spans)


def _with_features(spans: DataFrame) -> DataFrame:
    made = features(F.col("value"), F.col("before"))
    rows = spans.withColumns({f"_{name}": column for name, column in made.items()})
    return VectorAssembler(inputCols=[f"_{name}" for name in made], outputCol="_features").transform(rows).drop(*[f"_{name}" for name in made])


def _scored(trees: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    scored = trees.transform(_with_features(spans))
    return scored.withColumn("score", vector_to_array("_probability")[1]).drop("_features", "_raw", "_probability", "_prediction")


def fit_span_model(spark: SparkSession) -> SpanModel:
    """Learn from copies of the examples with random digits and letters.

    Every fourth copy is left out of the learning and sets the threshold: the
    least that no more than one in a hundred harmless ones reaches.
    """
    chance = random.Random(11)
    pools = {"9": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz", "h": "0123456789abcdef"}
    fill = lambda shape: "".join(chance.choice(pools[c]) if c in pools else c for c in shape)
    keyed = lambda shape: shape.partition("=") if "=" in shape else shape.partition(":")

    def example(shape: str, label: int) -> str:
        if not label and ("=" in shape or ":" in shape):
            return shape
        name, sign, rest = keyed(shape)
        return name + sign + fill(rest) if sign else fill(name)

    rows = [(before, example(shape, label), label, i % 4 == 0) for i in range(EXAMPLE_COPIES) for before, shape, label in EXAMPLES]
    examples = spark.createDataFrame(rows, "before string, value string, label int, aside boolean").coalesce(1)
    learner = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=10, maxDepth=3, seed=11)
    trees = learner.setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(_with_features(examples.where("not aside")))
    harmless = _scored(trees, examples.where("aside and label = 0"))
    return SpanModel(trees, max(0.5, harmless.agg(F.percentile("score", F.lit(0.99))).first()[0]))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern with the length and end of the text since the match before."""
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    rows = F.transform(
        F.array(both),
        lambda x: F.transform(
            x["found"],
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("place"),
                F.length(x["between"][i]).alias("gap"),
                F.substring(x["between"][i], -CONTEXT_LENGTH, CONTEXT_LENGTH).alias("before"),
                value.alias("value"),
            ),
        ),
    )
    return F.when(text.rlike(pattern), F.flatten(rows))


def _holds() -> Column:
    """Whether a match of a base kind passes the test of its kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )


def personal_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` by number, and the spans found in them.

    The first result has ``row`` and ``id_col`` for each row of ``docs``; the
    second ``row``, ``id_col``, ``kind``, ``start``, ``end`` (characters, end
    exclusive) and ``base``.  Null and empty texts have no spans; repeated rows
    have theirs each.  Spans may overlap; a proposed one is left out only if a
    base span holds all of it.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kinds = BASE_KINDS | PROPOSED_KINDS | NUMBER_PARTS
    found = [_matches(text, kind, pattern) for kind, pattern in kinds.items()]
    none = F.expr("cast(array() as array<struct<kind:string,place:int,gap:int,before:string,value:string>>)")
    hits = F.when(text.rlike("[0-9@:=]"), F.flatten(F.array(*[F.coalesce(f, none) for f in found]))).otherwise(none)
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col), hits.alias("hits")), "span-proposals")

    order = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = rows.select("row", id_col, F.inline("hits")).withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order))
    spans = spans.withColumn("start", F.col("end") - F.length("value"))
    base = spans.where(_holds()).select("row", id_col, "kind", "start", "end", F.lit(True).alias("base"))
    judged = model.score(spans.where(~F.col("kind").isin(*BASE_KINDS))).where(F.col("score") >= model.threshold)
    kind = F.when(F.col("kind").isin(*NUMBER_PARTS), "number").otherwise(F.col("kind")).alias("kind")
    more = judged.select("row", id_col, kind, "start", "end", F.lit(False).alias("base")).distinct()
    # A base span holds all of a proposed one if of those that start no later one ends no earlier.
    so_far = Window.partitionBy("row").orderBy("start", F.desc("base")).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max(F.when(F.col("base"), F.col("end"))).over(so_far)
    chosen = base.union(more).withColumn("reached", reached).where("base or reached is null or reached < end").drop("reached")
    return rows.select("row", id_col), saved(chosen, "personal-spans")


def describe_spans(rows: DataFrame, spans: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One line for each row: counts by base kind, a digest of the base spans, and all spans.

    Spans are written ``kind:start:end``, in order of kind and start, with commas between.
    """
    rank = F.array_position(F.array(*[F.lit(k) for k in BASE_KINDS | PROPOSED_KINDS]), F.col("kind"))
    listed = F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind", "base")))
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in BASE_KINDS]
    found = spans.groupBy("row").agg(*counts, listed.alias("listed"))
    write = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    listed = F.coalesce("listed", F.expr("cast(array() as array<struct<rank:bigint,start:bigint,end:bigint,kind:string,base:boolean>>)"))
    all_rows = rows.join(found, "row", "left").withColumn("listed", listed)
    return all_rows.select(
        id_col,
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(write(F.filter("listed", lambda s: s["base"])), 256).alias("base_sha256"),
        write(F.col("listed")).alias("spans"),
    )


def redact(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets."""
    _, spans = personal_spans(docs, model, id_col, text_col)
    return replace_spans(docs, spans, id_col, text_col, "concat('[', kind, ']')")


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return describe_spans(*personal_spans(table(spark, tables_dir, "documents"), fit_span_model(spark)))
