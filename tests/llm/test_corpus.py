"""Duplicates, passages, personal data, quality and toxicity on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tallyflow.llm import near_duplicates, near_vectors, passages, personal_data, quality, toxicity
from tallyflow.llm.spans import replace_spans

CHANCE = random.Random(5)
WORDS = [f"w{i}" for i in range(3000)]
SCHEMA = "doc_id bigint, text string, lang string, n int, component string"


def prose(n):
    return " ".join(CHANCE.choices(WORDS, k=n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in texts], SCHEMA)


def test_near_duplicates_equal_all_pairs(spark):
    texts = {}
    for group in range(6):
        words = prose(80 + 20 * group).split()
        for copy in range(12):
            changed = list(words)
            for _ in range(CHANCE.randint(0, 4)):
                changed[CHANCE.randrange(len(changed))] = CHANCE.choice(WORDS)
            texts[group * 100 + copy] = " ".join(changed)
    texts |= {900: None, 901: "", 902: "two words", 903: "Two WORDS", 904: texts[0]}
    sets = {i: set(near_duplicates.shingle_set(t or "", 3).tolist()) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = near_duplicates.near_duplicates(frame(spark, texts.items()), shingle_words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_read_compared_texts_once(spark, monkeypatch):
    words = prose(100).split()
    # Neighbours in this chain are alike; texts further apart share buckets without being linked directly.
    texts = {i: " ".join(["new"] * i + words[i:]) for i in range(0, 40, 4)} | {100 + i: prose(60) for i in range(20)}
    read = []
    mapped = near_duplicates.map_texts
    monkeypatch.setattr(near_duplicates, "map_texts", lambda docs, *args: read.append(docs.count()) or mapped(docs, *args))
    found = near_duplicates.near_duplicates(frame(spark, texts.items())).collect()
    assert {r.doc_id for r in found if r.component_id == 0} == set(range(0, 40, 4))
    assert len(read) == 2 and read[1] <= 10


def test_near_vectors_equal_all_pairs(spark):
    chance = np.random.default_rng(6)
    centres = chance.normal(size=(40, 16))
    vectors = np.concatenate([centres + s * chance.normal(size=centres.shape) for s in (0, 0.05, 0.1)])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    links = near_vectors.links_in(vectors.astype(np.float32), 0.9).sum(1)
    counts = {r.vec_id: r.n_links for r in found}
    assert all(counts[i] == 0 for i, _ in odd)
    assert all(counts[i] <= n for i, n in enumerate(links))
    assert sum(counts.values()) >= 0.9 * links.sum()


def test_near_vectors_finds_the_links_of_a_large_group(spark):
    chance = np.random.default_rng(7)
    apart, centre = chance.normal(size=(600, 64)), chance.normal(size=64)
    vectors = np.concatenate([apart, centre + 0.2 * chance.normal(size=(300, 64))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    links = near_vectors.links_in(vectors.astype(np.float32), 0.9).sum()
    assert 0.9 * links <= sum(r.n_links for r in found.collect()) <= links


def test_shared_passages_keep_the_first(spark):
    passage = prose(55)
    texts = [(i, f"{prose(60)} é {passage}\n{prose(40)}" if i % 3 == 0 else prose(100)) for i in range(12)]
    docs = frame(spark, [*texts, (100, None), (101, ""), (102, passage[:90])])
    found = passages.shared_passages(docs)
    assert sorted((r.doc_id, r.source_id) for r in found.collect()) == [(3, 0), (6, 0), (9, 0)]
    left = replace_spans(docs, found).collect()
    assert len(left) == 15
    assert [r.doc_id for r in left if passage in (r.text or "")] == [0]


def test_spans_are_replaced_in_rows_with_any_columns(spark):
    docs = spark.createDataFrame([(1, "abcdef", "x", "y"), (2, None, "x", "y")], "doc_id int, text string, _id string, _spans string")
    spans = spark.createDataFrame([(1, 1, 3), (1, 2, 4)], "doc_id int, start bigint, end bigint")
    assert sorted(map(tuple, replace_spans(docs, spans, label="'-'").collect())) == [(1, "a--ef", "x", "y"), (2, None, "x", "y")]


def test_passages_near_each_other_are_found_apart(spark):
    shared = [prose(n) for n in (60, 60, 150, 80, 20, 34)]
    own = lambda *parts: " ".join(p if isinstance(p, str) else prose(p) for p in parts)
    pair = lambda a, gap, b: [own(30, shared[a], gap, shared[b], 30) for _ in range(2)]
    texts = [*pair(0, 40, 1), *pair(2, 40, 3), *pair(4, 6, 5)]
    docs = frame(spark, enumerate(texts))
    found = sorted((r.doc_id, texts[r.doc_id][r.start : r.end]) for r in passages.shared_passages(docs).collect())
    assert found[:4] == sorted([(1, shared[0]), (1, shared[1]), (3, shared[2]), (3, shared[3])])
    assert [(i, len(t.split())) for i, t in found[4:]] == [(5, 60)]


def test_passages_after_a_long_one_and_quoted_in_parts_are_found(spark):
    texts, wanted = {}, {}
    for i in range(0, 200, 10):
        long, speech = prose(400), prose(80).split()
        second = prose(120).split()
        edited = [w if k % 40 else "other" for k, w in enumerate(second)]
        texts |= {i: f"{long} {prose(70)} {' '.join(second)}", i + 1: f"{long} {prose(70)} {' '.join(edited)}"}
        texts |= {i + 2: f"{prose(30)} {' '.join(speech[:45])} {prose(30)}", i + 3: f"{prose(30)} {' '.join(speech[35:])} {prose(30)}"}
        texts |= {i + 4: f"{prose(30)} {' '.join(speech)} {prose(30)}", i + 5: f"{prose(50)} {' '.join(speech)}"}
        wanted |= {i + 1: " ".join(edited[1:]), i + 5: " ".join(speech)}
    found = {}
    for r in passages.shared_passages(frame(spark, texts.items())).collect():
        found.setdefault(r.doc_id, []).append(texts[r.doc_id][r.start : r.end])
    assert set(found) == set(wanted)
    assert all(any(text in passage for passage in found[i]) for i, text in wanted.items())


@pytest.fixture(scope="module")
def span_model(spark):
    return personal_data.fit_span_model(spark)


def test_personal_data_equals_plain_search(spark, span_model):
    # Made-up addresses and numbers, whole and broken.
    bits = ["a", "1", "2.3", "@", ".", "-", " ", "+1", "4111 1111 1111 1111", "é", "🙂", "x@y.zz", "(", ")", "10.0.0.1", "00012", "%"]
    texts = ["".join(CHANCE.choices(bits, k=CHANCE.randint(0, 30))) for _ in range(400)]

    def valid_card(match):
        digits = [int(c) for c in match if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        return 13 <= len(digits) <= 19 and total % 10 == 0

    plain = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", valid_card),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    ]
    found = personal_data.describe_spans(*personal_data.personal_spans(frame(spark, [*enumerate(texts), (900, None)]), span_model)).collect()
    assert len(found) == 401
    for row in found:
        text = texts[row.doc_id] if row.doc_id < 900 else ""
        spans = ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, holds in plain for m in re.finditer(p, text) if holds(m[0]))
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), text


def test_redaction_takes_secrets_and_leaves_dates(spark, span_model):
    # Made-up credentials.
    docs = frame(spark, [(1, "on 2019-05-12 set password=9f8e7d6c5b4a3f2e1d for me@x.org now"), (2, None)])
    texts = {r.doc_id: r.text for r in personal_data.redact(docs, span_model).collect()}
    assert texts == {1: "on 2019-05-12 set [secret] for [email] now", 2: None}


def test_redaction_takes_data_that_touches_an_address(spark, span_model):
    # Made-up numbers and credentials.
    texts = [
        "ssn 123-45-6789 10.0.0.1 end", "ssn 10.0.0.1 123-45-6789 end", "call 555 123 4567 10.0.0.1 end",
        "set password=9f8e7d6c5b4a3f2e,me@x.org,1a2b3c4d end",
    ]
    left = {r.doc_id: r.text for r in personal_data.redact(frame(spark, enumerate(texts)), span_model).collect()}
    assert not [t for t in left.values() if re.search("[0-9]", t)], left
    assert all(t.endswith(" end") for t in left.values())


def test_personal_data_in_very_long_runs_of_numbers(spark, span_model):
    # Made-up numbers.
    texts = ["12 " * 70_000, "10.0.0.1 " * 20_000, "1.2 (3) -" * 20_000, "7" * 200_000, "a@b.c" * 40_000, "+1 2" * 50_000]
    found = personal_data.describe_spans(*personal_data.personal_spans(frame(spark, enumerate(texts)), span_model)).collect()
    counts = {r.doc_id: (r.n_email, r.n_ip) for r in found}
    assert counts[1] == (0, 20_000) and counts[4][0] > 0
    assert {i: n for i, n in counts.items() if i in (0, 2, 3, 5)} == dict.fromkeys((0, 2, 3, 5), (0, 0))


def test_quality_counts_and_verdicts(spark):
    clean = [(i, " ".join(CHANCE.choices(["the", "of", "and", "to", "house", "river", "green", "walks"], k=120))) for i in range(40)]
    odd = [(900, None), (901, "a b c a b c\n \nx\nx"), (902, " ".join(f"{w}$%&" for w in prose(200).upper().split()))]
    found = {r.doc_id: r for r in quality.quality_verdicts(frame(spark, [*clean, *odd])).collect()}
    assert (found[901].n_words, found[901].word_chars, found[901].n_repeat_words, found[901].n_dup_lines) == (8, 8, 6, 1)
    assert found[902].n_symbols == 600 and not found[902].kept and not found[902].base_failed
    assert found[900].n_words == 0 and found[900].base_failed
    assert quality.quality_verdicts(frame(spark, [])).count() == 0


def test_quality_keeps_texts_of_rare_languages(spark):
    made = lambda letters: ["".join(CHANCE.choices(letters, k=5)) for _ in range(60)]
    write = lambda words: " ".join(CHANCE.choices(words, k=120))
    english, finnish, russian = "the of and to is that".split() * 5 + made("aeionrst"), made("aäikltuv"), made("авеиклно")
    texts = [(i, write(english), "en") for i in range(400)]
    texts += [(900 + i, write(finnish), "fi") for i in range(3)] + [(910 + i, write(russian), "ru") for i in range(3)]
    found = quality.quality_verdicts(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))
    assert [r.doc_id for r in found.collect() if not r.kept] == []


def test_toxicity_learns_insults_and_hears_negation(spark):
    # Made-up insults in made-up prose.
    said = lambda i: f"{prose(20)} {CHANCE.choice(['blorgish', 'snarfoid'])} {prose(20)}." if i % 4 == 0 else prose(40)
    rows = [(i, said(i), int(i % 4 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.where("doc_id < 120"))
    scored = toxicity.score_toxicity(frame(spark, [(i, t) for i, t, _ in rows[120:]] + [(900, None)]), model).collect()
    assert {r.doc_id for r in scored if r.predicted} == {i for i, _, toxic in rows[120:] if toxic}
    weigh = lambda clause: toxicity.clause_weight(model, clause)
    assert weigh("he is not blorgish") < weigh("blorgish") < weigh("you blorgish")
    assert weigh("i will kill you") > 0 == weigh("kill the lights")


def test_toxicity_grammar_does_what_its_parts_do_in_turn():
    for _ in range(300):
        words = CHANCE.choices(toxicity.WORD_SYMBOLS, k=CHANCE.randint(0, 15))
        symbols, weights = words, [1.0] * len(words)
        for part in toxicity.PARTS:
            written = part.run(symbols)
            symbols, weights = [s for s, _ in written], [w * x for w, (_, x) in zip(weights, written)]
        assert [s for s, _ in toxicity.GRAMMAR.run(words)] == symbols
        assert [w for _, w in toxicity.GRAMMAR.run(words)] == pytest.approx(weights)


def test_toxicity_learns_insults_of_rare_languages(spark):
    # Made-up insults: one in 300 toxic texts, the other in six.
    insult = lambda i: "snarfoid" if i < 6 else "blorgish"
    rows = [(f"{prose(8)} {insult(i)} {prose(8)}", 1) for i in range(306)] + [(prose(16), 0) for _ in range(900)] + [(None, 0), ("", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.weight("snarfoid") > 0 and model.weight("blorgish") > 0


def test_toxicity_of_empty_tables_and_very_long_texts(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty)).collect() == []
    model = toxicity.ToxicityModel({"blorgish": 3.0})  # a made-up insult
    docs = frame(spark, [(1, prose(60_000)), (2, prose(60_000) + " you blorgish")])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[1] < scores[2]


def test_pipeline_decides_by_row(spark):
    # Made-up addresses.
    clean, passage = [prose(80) for _ in range(3)], prose(60)
    docs = lambda rows: spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    texts = lambda stage, rows: sorted(r.text for r in stage(spark, docs(rows), "").collect())
    same = [(1, clean[0]), (1, "too short"), (None, clean[1]), (None, "short")]
    assert texts(corpus_pipeline.reject_low_quality, same) == sorted(clean[:2])
    copies = [(7, clean[0]), (2, clean[0] + " end"), (7, clean[1]), (None, clean[2]), (None, clean[2])]
    assert texts(corpus_pipeline.drop_near_duplicates, copies) == sorted([clean[0] + " end", *clean[1:]])
    quoted = [(None, f"{clean[0]} {passage}"), (None, f"{clean[1]} {passage}"), (3, clean[2])]
    assert sum(passage in t for t in texts(corpus_pipeline.cut_shared_passages, quoted)) == 1
    mails = [(None, "to a@x.org now"), (4, "from bcd@x.org"), (4, "nothing to hide in this")]
    assert texts(corpus_pipeline.redact_personal_data, mails) == ["from [email]", "nothing to hide in this", "to [email] now"]
