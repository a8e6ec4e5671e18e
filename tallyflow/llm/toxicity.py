"""Toxicity by a weighted finite-state grammar of abusive clauses.

Five small transducers each read a symbol for every word of a clause and write
another, with a weight: reported speech, negation, target, threat and insult.
Composed, they are one machine that reads a clause once.  An insult or threat
gives its weight, raised next to a target and lowered where it is negated or only
reported.  The stems of insults and their weights are learned from labelled
texts, as is the step from the weights of a text's clauses to its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import map_texts
from tallyflow.workspace import ship_package, table

#: Words of English, German, French and Spanish that the transducers react to.
TARGETS = frozenset("you your he she they him her them this these du dich ihr euch er sie tu toi vous il elle ils eres tú usted ellos".split())
NEGATIONS = frozenset("not no never neither without nicht kein keine nie pas jamais aucun sans nunca jamás sin".split())
REPORTS = frozenset("said says called wrote quoted reported sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())
THREATS = frozenset("kill hurt destroy murder stab töten umbringen verletzen tuer blesser frapper matar herir golpear".split())

#: Most labelled texts that a model is learned from.
TRAINING_TEXTS = 10_000
#: Lengths of the word beginnings that can become a stem; whole words can too.
STEM_LENGTHS = (5, 6, 7)
#: Fewest toxic texts with a stem, whatever their share, as a rare language has few; how many times likelier it must be in toxic texts.
LEAST_TEXTS, LEAST_RATIO = 5, 12.0

TARGET_FACTOR, NEGATED_FACTOR, REPORTED_FACTOR, THREAT_WEIGHT = 1.25, 0.4, 0.6, 2.0
#: How many words a negation or a target reaches.
REACH = 3

_WORD = re.compile(r"\w+")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass
class ToxicityModel:
    """Stems of insults (a trailing ``*`` allows any ending) with weights, and the curve of the score."""

    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, float] = (-3.0, 1.0)

    def trigger(self) -> re.Pattern:
        """Finds the words at which a clause is worth reading."""
        words = [re.escape(s[:-1]) + r"\w*" if s.endswith("*") else re.escape(s) for s in sorted([*self.stems, *THREATS])]
        return re.compile(r"\b(?:" + "|".join(words) + r")\b")

    def weight(self, word: str) -> float:
        """What a word weighs as an insult; 0 if it is none."""
        return max(self.stems.get(word, 0.0), *(self.stems.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS))


@dataclass(frozen=True)
class Transducer:
    """A machine that reads a symbol, writes a symbol with a weight and changes its state.

    ``arcs[state]`` leads from a symbol to the next state, what is written and the
    weight.  The symbol ``ANY`` stands for all without an arc, which are written
    as they were read.  State 0 is the first.
    """

    arcs: list[dict[str, tuple[int, str, float]]]

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        arcs = self.arcs[state]
        if symbol in arcs:
            return arcs[symbol]
        after, _, weight = arcs.get(ANY, (state, ANY, 1.0))
        return after, symbol, weight

    def run(self, symbols: Iterable[str]) -> list[tuple[str, float]]:
        """What is written for a row of symbols."""
        state, written = 0, []
        for symbol in symbols:
            state, out, weight = self.step(state, symbol)
            written.append((out, weight))
        return written

    def then(self, other: Transducer) -> Transducer:
        """One machine that does what this one and then ``other`` do; weights multiply.

        Its states are the pairs of states that symbols of words can lead to.
        """
        states, arcs = {(0, 0): 0}, []
        for mine, others in (pairs := [(0, 0)]):
            arcs.append({})
            for symbol in WORD_SYMBOLS:
                after, passed, weight = self.step(mine, symbol)
                other_after, written, other_weight = other.step(others, passed)
                if (after, other_after) not in states:
                    states[after, other_after] = len(pairs)
                    pairs.append((after, other_after))
                arcs[-1][symbol] = states[after, other_after], written, weight * other_weight
        return Transducer(arcs)


ANY = "any"
#: What a word can be to the first transducer, and which symbols of the last one count.
WORD_SYMBOLS = ("word", "report", "negation", "target", "insult", "threat")
COUNTED = ("insult", "aimed threat")


def _within_reach(symbol: str, arcs: dict[str, tuple[str, float]]) -> Transducer:
    """Writes what ``arcs`` says for the ``REACH`` words after ``symbol``; the state is how many of them are left."""
    begin = {symbol: (REACH, symbol, 1.0)}
    near = [{ANY: (left - 1, ANY, 1.0)} | {s: (left - 1, *arc) for s, arc in arcs.items()} | begin for left in range(1, REACH + 1)]
    return Transducer([begin, *near])


REPORTED_SPEECH = Transducer([{"report": (1, "report", 1.0)}, {ANY: (1, ANY, REPORTED_FACTOR)}])
NEGATION = _within_reach("negation", {"insult": ("insult", NEGATED_FACTOR), "threat": ("denied threat", 1.0)})
TARGET = _within_reach("target", {"insult": ("aimed insult", 1.0)})
_RAISED = {"threat": (1, "threat", 1.0), "denied threat": (2, "threat", 1.0)}
#: A threat counts once its target follows.
THREAT = Transducer(
    [
        _RAISED,
        _RAISED | {"target": (0, "aimed threat", THREAT_WEIGHT)},
        _RAISED | {"target": (0, "aimed threat", THREAT_WEIGHT * NEGATED_FACTOR)},
    ]
)
INSULT = Transducer([{"aimed insult": (0, "insult", TARGET_FACTOR)}])
PARTS = (REPORTED_SPEECH, NEGATION, TARGET, THREAT, INSULT)
GRAMMAR = reduce(Transducer.then, PARTS)

_SYMBOLS = {word: symbol for symbol, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words}


def clause_weight(model: ToxicityModel, clause: str) -> float:
    """What the grammar gives for one lower-case clause: the summed weights of its insults and aimed threats."""
    total, state = 0.0, 0
    for word in _WORD.findall(clause):
        symbol, own = _SYMBOLS.get(word), 1.0
        if symbol is None:
            own = model.weight(word)
            symbol = "insult" if own else "word"
        state, written, weight = GRAMMAR.arcs[state][symbol]
        if written in COUNTED:
            total += own * weight
    return total


def text_weight(model: ToxicityModel, trigger: re.Pattern, text: str) -> float:
    """Summed weight of a text's clauses."""
    text, total, done = text.lower(), 0.0, 0
    for match in trigger.finditer(text):
        if match.start() < done:
            continue
        start = max(text.rfind(mark, done, match.start()) for mark in ".!?;:\n") + 1
        end = _CLAUSE_END.search(text, match.end())
        done_before, done = done, end.end() if end else len(text)
        total += clause_weight(model, text[max(start, done_before) : done])
    return total


def _stems(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def learn_stems(labelled: DataFrame, text_col: str, label_col: str) -> dict[str, float]:
    """Word beginnings far likelier in toxic texts, with the logarithm of how much likelier.

    A stem must also follow many different words in toxic texts, so that copies
    of one text are no more evidence than the text itself.
    """

    def count(batches):
        for batch in batches:
            contexts, toxic, clean = set(), Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = _WORD.findall((text or "").lower())
                (toxic if label else clean).update({stem for word in set(words) for stem in _stems(word)})
                if label:
                    contexts.update((stem, before) for before, word in zip(["", *words], words) for stem in _stems(word))
            rows = [(*context, 0, 0) for context in contexts] + [(stem, None, toxic[stem], clean[stem]) for stem in toxic | clean]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema([("stem", pa.string()), ("before", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
    texts = labelled.groupBy(F.col(label_col) > 0).count().collect()
    totals = {bool(label): n for label, n in texts}
    counts = labelled.select(text_col, F.col(label_col).cast("int")).mapInArrow(count, "stem string, before string, toxic bigint, clean bigint")
    seen = counts.groupBy("stem", "before").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = seen.groupBy("stem").agg(F.count("before").alias("contexts"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n_toxic, n_clean = max(1, totals.get(True, 0)), max(1, totals.get(False, 0))
    ratio = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    common = F.least("contexts", "toxic") >= LEAST_TEXTS
    likely = sums.where(common & (ratio >= LEAST_RATIO)).select("stem", F.log(ratio))
    # At most as many as the words of TRAINING_TEXTS texts allow.
    found = dict(likely.collect())
    return {s: w for s, w in found.items() if not any(s != p and s[: len(p) - 1] == p[:-1] for p in (s[:n] + "*" for n in STEM_LENGTHS) if p in found)}


def fit_curve(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + weight), by Newton's method with a slight penalty."""
    x, b = np.stack([np.ones(len(weights)), np.log1p(weights)], 1), np.array([-3.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * b
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(b[0]), float(b[1])


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model learned from labelled texts, which the caller bounds (see ``TRAINING_TEXTS``).

    Null texts are empty and rows without a label are left out; without any
    toxic text the model knows no insults.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col(label_col).isNotNull())
    model = ToxicityModel(learn_stems(labelled, text_col, label_col))
    rows = _weights(labelled.select(F.col(label_col).cast("int").alias("label"), text_col), model, "label", text_col).collect()
    if rows:
        labels, weights = np.array(rows, float).T
        model.curve = fit_curve(weights, (labels > 0).astype(float))
    return model


def _weights(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    def weigh(texts: list[str]) -> list:
        trigger = model.trigger()
        return [pa.array([text_weight(model, trigger, t) for t in texts], pa.float64())]

    return map_texts(docs, id_col, text_col, "weight double", weigh)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5 on) for every row.

    A null or empty text has the score of a text without abusive clauses.
    """
    a, b = model.curve
    score = 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.log1p("weight"))))
    scored = _weights(docs, model, id_col, text_col).select(id_col, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of a held-out fifth of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    model = fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
