"""Quality rules: how far a text's make-up is from that of its language.

Each text gives two histograms, one of character classes and one of common
words.  Summed over the corpus by language they form the references; a text
whose Jensen-Shannon distance to those of its own and of the frequent languages
is large is rejected; the limits are wider for short texts, whose make-up varies
by chance.  Common words say nothing about languages that hardly use the listed
ones, or of which there are few other texts.  Texts under
a minimum length, and texts made mostly of repeated word triples, are rejected
without it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import map_texts, saved, window_hashes, word_hashes, words_of
from tallyflow.workspace import table

#: Common function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was with as on be by this are from or "
    "der die und das ist ein eine nicht mit von zu den dem sich auf für im des "
    "le la les et des est un une que dans pour qui pas sur par au avec du "
    "el los las que y una por con para del se no su al lo como más"
).split()

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Classes of characters: lower case, capitals, digits, white space, symbols, other ASCII, the rest.
N_CLASSES = 7

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest distances of an endless text, and what the chance make-up of n words adds: the second number / sqrt(n).
CLASS_LIMIT = (0.14, 1.2)
COMMON_LIMIT = (0.2, 5.0)
#: Share of all texts from which a language counts as frequent; there are at most a hundred such languages.
FREQUENT = 0.01
#: Least share of common words in a language, and words of its other texts, for common words to be judged.
LEAST_COMMON, REFERENCE_WORDS = 0.1, 10_000

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _class_of_bytes() -> np.ndarray:
    """The class of each byte; bytes that continue a character have none."""
    kinds = np.full(256, 5)
    kinds[128:192] = N_CLASSES
    kinds[192:] = 6
    for members, kind in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (WHITE_SPACE, 3), (SYMBOLS, 4)):
        kinds[list(members)] = kind
    return kinds


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that the text has more than once."""
    windows = window_hashes(words, size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every text (null: an empty one) and its ``profile``.

    The profile holds the number of characters of each class, then the number
    of times that each common word occurs.
    """
    kinds = _class_of_bytes()
    common = np.concatenate([word_hashes(w) for w in dict.fromkeys(COMMON_WORDS)])
    order = np.argsort(common)

    def measure(texts: list[str]) -> list:
        counts, profiles = [], []
        for text in texts:
            data = text.encode("utf-8", "surrogatepass")
            in_bytes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            classes = np.bincount(kinds, in_bytes, N_CLASSES + 1)[:N_CLASSES]
            words, folded = words_of(data)[0], words_of(data, lower=True)[0]
            place = order[np.searchsorted(common, folded, sorter=order).clip(max=len(common) - 1)]
            uses = np.bincount(place[common[place] == folded], minlength=len(common))
            counts.append((len(words), classes.sum() - classes[3], classes[4], repeated_lines(text), repeated_words(words)))
            profiles.append(np.concatenate([classes, uses]).astype(np.int64))
        columns = np.array(counts, np.int64).reshape(-1, 5).T
        return [pa.array(c) for c in columns] + [pa.array(profiles, pa.list_(pa.int64()))]

    return map_texts(docs, id_col, text_col, f"{COUNTS}, profile array<bigint>", measure)


def language_profiles(measured: DataFrame) -> DataFrame:
    """Texts, words and summed profile of every ``lang``, and whether it uses the common words."""
    size = N_CLASSES + len(dict.fromkeys(COMMON_WORDS))
    sums = F.array(*[F.sum(F.col("profile")[i]) for i in range(size)])
    found = measured.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("n_words").alias("words"), sums.alias("sums"))
    uses = F.aggregate(F.slice("sums", N_CLASSES + 1, size), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.withColumn("uses_common", uses >= LEAST_COMMON * F.col("words"))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of the counts along the last axis.

    Counts that are all zero are at distance 1.
    """
    share = lambda a: a / np.maximum(a.sum(-1, keepdims=True), 1)
    a, b = share(p), share(q)
    middle = (a + b) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)
    empty = (p.sum(-1) == 0) | (q.sum(-1) == 0)
    return np.where(empty, 1.0, np.sqrt(np.clip((part(a) + part(b)) / 2, 0, 1)))


def with_references(measured: DataFrame, lang: Column) -> tuple[DataFrame, np.ndarray]:
    """``measured`` with what its texts are compared with, and the profiles of the frequent languages.

    Adds ``others``, the profile of all other texts in the language if that is
    not a frequent one, and ``by_common``, whether common words are judged.
    """
    languages = saved(language_profiles(measured.select(lang.alias("lang"), "n_words", "profile")), "language-profiles")
    frequent = languages.where(F.col("texts") >= FREQUENT * F.lit(measured.count())).collect()
    among = lambda rows: F.coalesce(lang.isin([r.lang for r in rows if r.lang is not None]), F.lit(any(r.lang is None for r in rows)))
    usual = measured.where(among(frequent)).withColumns(
        {"others": F.lit(None).cast("array<bigint>"), "by_common": among([r for r in frequent if r.uses_common])}
    )
    # Only texts of rare languages are joined, so no language fills a task.
    rare = measured.where(~among(frequent)).join(languages, lang.eqNullSafe(F.col("lang")))
    enough = F.col("uses_common") & (F.col("words") - F.col("n_words") >= REFERENCE_WORDS)
    others = F.zip_with("sums", "profile", lambda a, b: a - b)
    rare = rare.select(*measured.columns, others.alias("others"), enough.alias("by_common"))
    return usual.union(rare), np.array([r.sums for r in frequent], float)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances to the nearest language and the verdict on every text.

    Returns ``id_col``, the counts of :func:`text_measures`, ``base_failed``
    (too few words, or too many of them in repeated word triples),
    ``class_distance``, ``common_distance`` and ``kept``.  One row comes out for
    each row that goes in: a null text counts as empty, a repeated row is judged
    twice, and an empty table gives an empty one.  ``common_distance`` does not
    count where common words say nothing about the language.
    """
    languages = docs.select(F.struct(F.col(id_col), F.col(lang_col)).alias("key"), F.col(text_col).alias("text"))
    measured = saved(text_measures(languages, "key", "text"), "text-profiles")
    compared, known = with_references(measured, F.col("key")[lang_col])

    def judge(batches):
        for batch in batches:
            rows, others = (batch.column(c).to_pylist() for c in ("profile", "others"))
            own = np.array([i for i, o in enumerate(others) if o is not None], int)
            rows, near = np.array(rows, float), []
            for part in (slice(0, N_CLASSES), slice(N_CLASSES, None)) if len(rows) else ():
                distance = np.ones(len(rows))
                if len(known):
                    distance = jensen_shannon(rows[:, None, part], known[None, :, part]).min(1)
                if len(own):
                    rest = np.array([others[i] for i in own], float)
                    distance[own] = np.minimum(distance[own], jensen_shannon(rows[own, part], rest[:, part]))
                near.append(distance)
            near = near or [np.empty(0)] * 2
            kept = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, near)], names=[*batch.schema.names[:-2], "class_distance", "common_distance"])

    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    names = [c.split()[0] for c in COUNTS.split(", ")]
    counts = compared.select(F.col("key")[id_col].alias(id_col), *names, "by_common", "profile", "others")
    judged = counts.mapInArrow(judge, f"`{id_col}` {id_type}, {COUNTS}, by_common boolean, class_distance double, common_distance double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    limit = lambda of: of[0] + of[1] / F.sqrt("n_words")
    odd = (F.col("class_distance") > limit(CLASS_LIMIT)) | (F.col("by_common") & (F.col("common_distance") > limit(COMMON_LIMIT)))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~odd}).drop("by_common")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document of the corpus."""
    return quality_verdicts(table(spark, tables_dir, "documents"))
