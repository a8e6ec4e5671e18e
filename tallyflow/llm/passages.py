"""Passages that texts share, found by chaining common word runs.

Every text gives seeds: hashes of ``SEED_WORDS`` words, of which only the least
in each window of neighbours is kept, so that two texts with the same passage
keep the same seeds in it.  A seed is joined to its first occurrence in the
corpus rather than to all of them, so a passage that many texts share costs each
of them one match per seed.  For each pair of texts the matches that keep their
order are chained at the least gap cost with a Fenwick tree, and the chains are
aligned word by word, which finds passages with changed, lost or added words.
An alignment is divided where the texts have words of their own between passages.
Where matches lead to several texts that each have only part of a passage, longer
word runs then find an earlier text that has all of it.
"""

from __future__ import annotations

import bisect
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import batches_of, distinct, map_texts, saved, window_hashes, words_of
from tallyflow.operators.joins import bounded_broadcast
from tallyflow.workspace import table

SEED_WORDS, SEED_WINDOW = 6, 10
#: Texts looked at for frequent seeds, and over how many tasks such a seed is dealt.
SAMPLED_TEXTS, SALTS = 2000, 64
#: Fewest words of a passage, and least share of them that must agree.
PASSAGE_WORDS, LEAST_AGREEMENT = 50, 0.8
#: Words that differ in a row before two passages are better than one across them.
DIVIDING_WORDS = 5
#: Widest gap between chained seeds, in words of both texts together, and what a word of a gap costs in matched seeds.
MAX_GAP, GAP_COST = 120, 0.02
#: Chains to one source that a task compares.
CHAINS_AT_ONCE = 1000
#: Rows of whole texts, or of lists of matches, that a task holds at once.
ROWS_AT_ONCE = 200
#: Words of the source read on either side of a chain, and how far an alignment looks ahead.
REACH, LOOKAHEAD = 96, 8


def seeds_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds: the least hash of each window."""
    hashes = window_hashes(words_of(data, lower=True)[0], SEED_WORDS)
    if len(hashes) <= SEED_WINDOW:
        at = np.array([hashes.argmin()]) if len(hashes) else np.empty(0, np.int64)
        return hashes[at], at
    windows = np.lib.stride_tricks.sliding_window_view(hashes, SEED_WINDOW)
    at = windows.argmin(1) + np.arange(len(windows))  # never falls from one window to the next
    at = at[np.concatenate([[True], at[1:] != at[:-1]])]
    return hashes[at], at


class PrefixMaximum:
    """A Fenwick tree: the best (score, item) among all positions up to one."""

    def __init__(self, size: int):
        self.best = [(-1e18, -1)] * (size + 1)

    def update(self, at: int, value: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            if value > self.best[at]:
                self.best[at] = value
            at += at & -at

    def query(self, at: int) -> tuple[float, int]:
        at, best = at + 1, (-1e18, -1)
        while at > 0:
            best = max(best, self.best[at])
            at -= at & -at
        return best


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of (position, other position) matches that rise in both texts.

    A chain scores one for each match less the cost of the words between them;
    the cost of a gap is a difference of position sums, so the best predecessor
    is a prefix maximum over the other text's positions.  As a predecessor no
    chain counts for more than a gap of ``MAX_GAP`` costs, so one out of reach
    never wins over a nearer one, however long it is.  The longest chains come first.
    """
    matches = sorted(set(matches))
    ranks = {p: i for i, p in enumerate(sorted({other for _, other in matches}))}
    tree, scores, lengths, links, waiting = PrefixMaximum(len(ranks)), [], [], [], deque()
    for i, (at, other) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < at:
            j = waiting.popleft()
            tree.update(ranks[matches[j][1]], (min(scores[j], GAP_COST * MAX_GAP) + GAP_COST * sum(matches[j]), j))
        value, j = tree.query(ranks[other] - 1)
        gain = value - GAP_COST * (at + other)
        near = j >= 0 and gain > 0
        scores.append(1 + (gain if near else 0.0))
        lengths.append(1 + (lengths[j] if near else 0))
        links.append(j if near else -1)
        waiting.append(i)
    chains, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -lengths[i]):
        found = []
        while i >= 0 and i not in used:
            used.add(i)
            found.append(matches[i])
            i = links[i]
        if found:
            chains.append(found[::-1])
    return chains


def accompanied(matches: list[dict]) -> list[dict]:
    """Matches of one text with another seed that some text shares within a passage's length.

    A passage leaves several seeds, though not always with the same source; a
    lone one is a phrase that two texts have by chance.
    """
    matches = sorted(matches, key=lambda m: m["at"])
    places = [m["at"] for m in matches]
    gaps = [PASSAGE_WORDS + 1, *(b - a for a, b in zip(places, places[1:])), PASSAGE_WORDS + 1]
    return [m for i, m in enumerate(matches) if min(gaps[i], gaps[i + 1]) <= PASSAGE_WORDS]


def uncovered(chains: list[tuple[list, int]]) -> list[tuple[list, int]]:
    """Chains of one text, longest first, without those inside the reach of a longer one.

    The alignment of the longer chain passes over the same words.
    """
    kept, reach = [], SEED_WORDS + SEED_WINDOW
    taken: list[tuple[int, int]] = []
    for found, source in sorted(chains, key=lambda c: (-len(c[0]), c[1])):
        start, end = found[0][0], found[-1][0]
        at = bisect.bisect_right(taken, (start, 1 << 60))
        if at and taken[at - 1][1] >= end:
            continue
        kept.append((found, source))
        start, end = start - reach, end + reach
        low = bisect.bisect_left(taken, (start, -1))
        low -= bool(low and taken[low - 1][1] >= start)
        high = bisect.bisect_right(taken, (end, 1 << 60))
        joined = [(start, end), *taken[low:high]]
        taken[low:high] = [(min(a for a, _ in joined), max(b for _, b in joined))]
    return kept


_SKIPS = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2))


def _extend(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words from the start of two word lists: where in each, and how many.

    One or two changed, lost or added words are passed over if most of the next words agree.
    """
    i = j = 0
    runs = []
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(differ[0]) if len(differ) else n
        if run:
            runs.append((i, j, run))
        i, j = i + run, j + run
        if run == n:
            return runs
        for skip_a, skip_b in _SKIPS:
            x, y = a[i + skip_a : i + skip_a + 6], b[j + skip_b : j + skip_b + 6]
            n = min(len(x), len(y))
            if n >= 3 and x[0] == y[0] and np.count_nonzero(x[:n] == y[:n]) >= n - 2:
                i, j = i + skip_a, j + skip_b
                break
        else:
            return runs


def _common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short word lists."""
    row = np.zeros(len(b) + 1, int)
    for word in a:
        new = np.maximum(row[1:], row[:-1] + (b == word))
        row[1:] = np.maximum.accumulate(new)
    return int(row[-1])


def align(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> np.ndarray:
    """Align two word lists along chained anchors.

    Returns a row for each run of equal words: where it starts in each list, its
    length, and how many words agree between the run before and this one.
    """
    runs: list[tuple[int, int, int, int]] = []
    i = j = 0
    for x, y in anchors:
        if x < i or y < j:
            continue
        before = [(x - p - n, y - q - n, n) for p, q, n in _extend(a[i:x][::-1], b[j:y][::-1])][::-1]
        for p, q, n in before + [(x + p, y + q, n) for p, q, n in _extend(a[x:], b[y:])]:
            edited = runs and min(p - i, q - j) > 2
            runs.append((p, q, n, _common_words(a[i:p], b[j:q]) if edited else 0))
            i, j = p + n, q + n
    return np.array(runs, np.int64).reshape(-1, 4)


def passages_in(runs: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """The passages of an alignment: both spans and the share of words that agree.

    Of all ways to join neighbouring runs to passages of enough words and
    agreement, this takes the one with the most equal words less those that
    differ, each passage costing ``DIVIDING_WORDS``.
    """
    starts, ends = runs[:, :2], runs[:, :2] + runs[:, 2:3]
    until = np.cumsum(runs[:, 2] + runs[:, 3])
    since = until - runs[:, 2]
    best, choice = np.zeros(len(runs) + 1), np.full(len(runs), -1)
    for k in range(len(runs)):
        lengths, equal = ends[k] - starts[: k + 1], until[k] - since[: k + 1]
        longer = lengths.max(1)
        holds = (lengths[:, 0] >= PASSAGE_WORDS) & (equal >= LEAST_AGREEMENT * longer)
        worth = np.where(holds, best[: k + 1] + 2 * equal - longer - DIVIDING_WORDS, -1)
        first = int(worth.argmax())
        best[k + 1] = best[k]
        if worth[first] > best[k]:
            best[k + 1], choice[k] = worth[first], first
    found, k = [], len(runs) - 1
    while k >= 0:
        first = int(choice[k])
        if first >= 0:
            (a0, b0), (a1, b1) = starts[first].tolist(), ends[k].tolist()
            found.append((a0, a1, b0, b1, float(until[k] - since[first]) / max(a1 - a0, b1 - b0)))
            k = first
        k -= 1
    return found[::-1]


def _characters(data: bytes) -> int:
    """Characters of UTF-8 text: the bytes that don't continue one."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ids ``wanted`` has; the others are left out before a shuffle where the ids are few enough to broadcast."""
    ids = saved(wanted.select("id").distinct(), "wanted-ids")
    return docs.join(bounded_broadcast(ids), "id", "left_semi")


def source_pieces(chains: DataFrame, docs: DataFrame, reach: int | None) -> DataFrame:
    """``chains`` with the words of the source around each: up to ``reach`` more on either side, or all.

    Adds ``piece``, the word and the character where it starts, and whether
    the source goes on after it.  A much quoted source is read by several tasks.
    """

    def cut(batches):
        for batch in batches:
            last, columns = None, [[], [], [], []]
            for i in range(batch.num_rows):
                source, anchors = batch.column(1)[i].as_py(), batch.column(2)[i].as_py()
                if source != last:
                    last, data = source, batch.column(3)[i].as_py().encode("utf-8", "surrogatepass")
                    _, starts, ends = words_of(data)
                first = 0 if reach is None else max(anchors[1] - reach, 0)
                stop = len(starts) if reach is None else min(anchors[-1] + SEED_WORDS + reach, len(starts))
                piece = data[starts[first] : ends[stop - 1]]
                row = piece.decode("utf-8", "surrogatepass"), first, _characters(data[: starts[first]]), stop < len(starts)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            made = [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], names=names)

    names = ["id", "source", "anchors", "piece", "first_word", "first_character", "goes_on"]
    copies = F.ceil(F.count("*") / CHAINS_AT_ONCE).cast("int").alias("copies")
    wanted = saved(chains.groupBy(F.col("source").alias("id")).agg(copies), "sources")
    dealt = chains.join(wanted.withColumnRenamed("id", "source"), "source").withColumn("copy", F.pmod(F.xxhash64("id"), "copies"))
    texts = docs.join(bounded_broadcast(wanted), "id").dropDuplicates(["id"]).select(F.col("id").alias("source"), "text", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    joined = dealt.join(texts.withColumn("copy", F.col("copy").cast("bigint")), ["source", "copy"]).select("id", "source", "anchors", "text")
    ddl = "piece string, first_word int, first_character bigint, goes_on boolean"
    return joined.mapInArrow(cut, f"id bigint, source bigint, anchors array<int>, {ddl}")


def aligned_chains(docs: DataFrame, chains: DataFrame, reach: int | None) -> DataFrame:
    """The spans, length and agreement of the passages in each chain's alignment.

    Only the source's words within ``reach`` of a chain travel to the other
    text.  An alignment that comes near the end of them is ``unfinished`` and
    has to be done again on the whole source (``reach`` of None).
    """

    def compare(batches):
        for batch in batches:
            rows, last = [], None
            for i in range(batch.num_rows):
                text, source, anchors, piece, first, before, goes_on = (batch.column(c)[i].as_py() for c in range(7))
                if text != last:
                    last, a = text, batch.column(7)[i].as_py().encode("utf-8", "surrogatepass")
                    words_a, starts_a, ends_a = words_of(a, lower=True)
                b = piece.encode("utf-8", "surrogatepass")
                words_b, starts_b, ends_b = words_of(b, lower=True)
                pairs = [(x, y - first) for x, y in zip(anchors[::2], anchors[1::2], strict=True)]
                runs = align(words_a, words_b, pairs)
                if not len(runs):
                    continue
                low, high = runs[0, 1], runs[-1, 1] + runs[-1, 2]
                if (first > 0 and low < LOOKAHEAD) or (goes_on and high > len(words_b) - LOOKAHEAD):
                    rows.append({"id": text, "source": source, "unfinished": True, "anchors": anchors})
                    continue
                for a0, a1, b0, b1, agreement in passages_in(runs):
                    start, source_start = _characters(a[: starts_a[a0]]), _characters(b[: starts_b[b0]]) + before
                    end = start + _characters(a[starts_a[a0] : ends_a[a1 - 1]])
                    source_end = source_start + _characters(b[starts_b[b0] : ends_b[b1 - 1]])
                    found = text, source, start, end, source_start, source_end, a1 - a0, a0, agreement, False, None
                    rows.append(dict(zip(schema.names, found, strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = ["id", "source", "start", "end", "source_start", "source_end", "n_words", "first_word"]
    more = [("agreement", pa.float64()), ("unfinished", pa.bool_()), ("anchors", pa.list_(pa.int32()))]
    schema = pa.schema([*[(n, pa.int64()) for n in names], *more])
    ddl = ", ".join(f"`{n}` bigint" for n in names) + ", agreement double, unfinished boolean, anchors array<int>"
    own = with_ids(docs, chains).dropDuplicates(["id"])
    pairs = source_pieces(chains, docs, reach).join(own, "id")
    columns = "id", "source", "anchors", "piece", "first_word", "first_character", "goes_on", "text"
    return pairs.select(*columns).mapInArrow(compare, ddl)


def frequent_seeds(docs: DataFrame) -> np.ndarray:
    """Seeds that at least one in a hundred of up to about ``SAMPLED_TEXTS`` texts has.

    They only decide how the seeds are dealt over tasks, not what is found.
    """
    share = SAMPLED_TEXTS / max(docs.count(), 1)
    sample = docs if share >= 1 else docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def sow(texts: list[str]) -> list:
        return [pa.array([distinct(seeds_of(t.encode("utf-8", "surrogatepass"))[0]).view(np.int64) for t in texts], pa.list_(pa.int64()))]

    counts = map_texts(sample, "id", "text", "seeds array<bigint>", sow).select(F.explode("seeds").alias("seed")).groupBy("seed").count()
    return np.array([r.seed for r in counts.where(F.col("count") >= SAMPLED_TEXTS / 100).collect()], np.int64)


def seed_matches(docs: DataFrame) -> DataFrame:
    """``id`` and ``at`` of every seed that a text with a smaller id has, with its first occurrence ``source`` and ``source_at``.

    The seeds are shuffled once, and only those with a match go on.  Frequent
    ones are dealt over ``SALTS`` tasks each, whose first occurrences are then compared.
    """
    frequent = frequent_seeds(docs)

    def sow(texts: list[str]) -> list:
        found = [seeds_of(t.encode("utf-8", "surrogatepass")) for t in texts]
        seeds = [s.view(np.int64) for s, _ in found]
        often = [np.isin(s, frequent) for s in seeds]
        kinds = pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_())
        return [pa.array(c, kind) for c, kind in zip((seeds, [at.astype(np.int32) for _, at in found], often), kinds, strict=True)]

    sown = map_texts(docs, "id", "text", "seeds array<bigint>, places array<int>, often array<boolean>", sow)
    seeds = sown.select("id", F.inline(F.arrays_zip("seeds", "places", "often"))).toDF("id", "seed", "at", "often")
    salt = F.when(F.col("often"), F.pmod(F.xxhash64("id"), F.lit(SALTS))).otherwise(0).cast("int")
    earlier = Window.partitionBy("seed", "salt").orderBy("id", "at").rowsBetween(Window.unboundedPreceding, 0)
    met = seeds.withColumn("salt", salt).withColumn("first", F.first(F.struct("id", "at")).over(earlier))
    met = met.where(F.col("often") | (F.col("id") > F.col("first.id")))
    met = met.select("id", "at", F.when(F.col("often"), F.col("seed")).alias("often"), F.col("first.id").alias("source"), F.col("first.at").alias("source_at"))
    if not len(frequent):
        return met.drop("often")
    met = saved(met, "seed-matches")
    firsts = met.where("often is not null").groupBy("often").agg(F.min(F.struct("source", "source_at")).alias("first"))
    known = met.join(F.broadcast(firsts), "often", "left")
    source, place = (F.coalesce(f"first.{c}", c).alias(c) for c in ("source", "source_at"))
    return known.select("id", "at", source, place).where("id > source")


def linked_chains(matches: DataFrame) -> DataFrame:
    """Chains ``id``, ``source``, ``anchors`` of each text's matches; in a row without a source, where all its matches are."""
    matched = matches.groupBy("id").agg(F.collect_list(F.struct("source", "at", "source_at")).alias("matches"))
    schema = pa.schema([("id", pa.int64()), ("source", pa.int64()), ("anchors", pa.list_(pa.int32()))])

    def link(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found, sources = accompanied(found), {}
                for m in found:
                    sources.setdefault(m["source"], []).append((m["at"], m["source_at"]))
                chains = [(c, source) for source, pairs in sources.items() for c in chain(pairs)]
                rows += [{"id": text, "source": source, "anchors": [x for pair in c for x in pair]} for c, source in uncovered(chains)]
                if found:
                    rows.append({"id": text, "source": None, "anchors": [m["at"] for m in found]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return matched.mapInArrow(link, "id bigint, source bigint, anchors array<int>")


def passages_along(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """The passages that aligning the texts along these chains gives."""
    near = saved(aligned_chains(docs, chains, REACH), "aligned")
    far = aligned_chains(docs, near.where("unfinished").select("id", "source", "anchors"), None)
    return near.where("not unfinished").union(far).drop("unfinished", "anchors")


def open_stretches(places: list[int], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word spans with matches throughout, long enough for a passage, that no found passage covers."""
    slack, runs = SEED_WORDS + SEED_WINDOW, []
    for at in sorted(places):
        if any(a <= at < b for a, b in taken):
            continue
        if runs and at - runs[-1][1] <= slack:
            runs[-1][1] = at
        else:
            runs.append([at, at])
    return [(max(a - slack, 0), b + slack) for a, b in runs if b - a >= PASSAGE_WORDS // 2 - SEED_WORDS]


def composed_matches(docs: DataFrame, chains: DataFrame, found: DataFrame) -> DataFrame:
    """Matches of longer runs of words in stretches that were matched but gave no passage.

    If earlier texts quote a passage in parts, the seeds of later texts that
    have all of it lead to those.  A run of ``PASSAGE_WORDS`` leads to a text that
    has it whole; one of half as many copes with changed words.
    """
    taken = found.groupBy("id").agg(F.collect_list(F.struct(F.col("first_word").alias("a"), (F.col("first_word") + F.col("n_words")).alias("b"))).alias("taken"))
    matched = chains.where("source is null").join(taken, "id", "left").select("id", "anchors", "taken")

    def stretch(batches):
        for batch in batches:
            spans = [open_stretches(p, [(t["a"], t["b"]) for t in taken or ()]) for p, taken in zip(*(batch.column(c).to_pylist() for c in (1, 2)))]
            flat = pa.array([[x for span in found for x in span] for found in spans], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), flat], names=["id", "spans"])

    spans = saved(matched.mapInArrow(stretch, "id bigint, spans array<int>").where(F.size("spans") > 0), "open-stretches")

    def sow(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                text, flat, data = (batch.column(c)[i].as_py() for c in range(3))
                words = words_of((data or "").encode("utf-8", "surrogatepass"), lower=True)[0]
                for size in (PASSAGE_WORDS // 2, PASSAGE_WORDS):
                    hashes = window_hashes(words, size).view(np.int64)
                    places = np.unique(np.concatenate([np.arange(a, min(b + SEED_WORDS - size + 1, len(hashes))) for a, b in zip(flat[::2], flat[1::2])] + [np.empty(0, int)]))
                    places = places.astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), text)), pa.array(hashes[places]), pa.array(places)], names=["id", "seed", "at"])

    texts = spans.join(with_ids(docs, spans), "id").dropDuplicates(["id"]).select("id", "spans", "text")
    runs = saved(texts.mapInArrow(sow, "id bigint, seed bigint, at int"), "word-runs")
    first = runs.groupBy("seed").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    first = first.select("seed", F.col("first.id").alias("source"), F.col("first.at").alias("source_at"))
    return runs.join(first, "seed").where("id > source").select("id", "at", "source", "source_at")


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that an earlier text has too.

    Returns ``id_col``, ``start`` and ``end`` (characters of the text, end
    exclusive), ``source_id``, ``source_start``, ``source_end`` (the same
    passage in the text with a smaller id), ``n_words`` and ``agreement``.  The
    text with the smallest id keeps its passage and has no row for it.  Ids are
    whole numbers.  Null, empty and short texts have no passages, nor have rows
    without an id; of rows with the same id one counts.  An empty table gives no rows.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    with batches_of(docs.sparkSession, ROWS_AT_ONCE):
        chains = saved(linked_chains(seed_matches(docs)), "chains")
        found = saved(passages_along(docs, chains.where("source is not null")), "passages")
        further = saved(linked_chains(composed_matches(docs, chains, found)).where("source is not null"), "further-chains")
        if not further.isEmpty():
            found = found.union(saved(passages_along(docs, further), "further-passages"))
    names = ["start", "end", "source_start", "source_end", "n_words", "agreement"]
    found = found.select("id", *names[:2], F.col("source").alias("source_id"), *names[2:])
    return found.distinct().withColumnRenamed("id", id_col)


def corpus_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents of the corpus repeat from earlier ones."""
    return shared_passages(table(spark, tables_dir, "documents"))
