"""Manifest, source mixing and whitening against brute-force versions on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import manifest, mixing, whitening

CHANCE = random.Random(8)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and for each the siblings left and right of its path."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            first = at // 8 * 8
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        own = [at // 8 for at in own]
    return nodes[0], paths


def test_manifest_equals_plain_tree(spark):
    sizes = {None: 3, "": 1, "de": 8, "en": 1100, "fr": 513, "é": 9}
    rows = [(i, lang, digest(f"{lang}{i}"), "x") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "de", digest("no id"), "x"), (4, "de", digest("same id"), "x")]
    CHANCE.shuffle(rows)
    made = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, root string")
    found = {r.row.leaf: r for r in manifest.dataset_manifest(made).collect()}
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = [[r[2] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])) if r[1] == lang] for lang in langs]
    roots, paths = zip(*map(climb, leaves))
    root, above = climb(list(roots))
    assert len(found) == len(rows)
    for subroot, own, path, up in zip(roots, leaves, paths, above):
        for leaf, sides in zip(own, path):
            row = found[leaf]
            assert (row.subroot, row.root) == (subroot, root)
            assert [tuple(s) for s in row.sides] == sides + up
    checked = manifest.dataset_manifest(made).select(manifest.folded(F.col("row.leaf"), F.col("sides")).alias("root"))
    assert {r.root for r in checked.collect()} == {root}


def test_manifest_of_no_and_one_row(spark):
    schema = "doc_id bigint, lang string, leaf string"
    assert manifest.dataset_manifest(spark.createDataFrame([], schema)).count() == 0
    (row,) = manifest.dataset_manifest(spark.createDataFrame([(1, None, "ab")], schema)).collect()
    assert (row.subroot, row.root, row.sides) == ("ab", "ab", [])


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([("é", None), ("-", "")], "a string, b string")
    assert [r[0] for r in rows.select(manifest.row_digest(["a", "b"])).collect()] == [digest("2:é-"), digest("1:-0:")]


def test_seats_go_to_the_highest_quotients(spark):
    claims = {f"s{i}": float(c) for i, c in enumerate([0, 1, 5, 5, 40, 333, 1000, 7, 7, 7])}
    rows = spark.createDataFrame(list(claims.items()), "name string, claim double")
    for seats in (0, 1, 4, 17, 250):
        plain = Counter()
        for _ in range(seats):
            plain[max(claims, key=lambda s: (claims[s] / (2 * plain[s] + 1), [-ord(c) for c in s]))] += 1
        found = {r.name: r.seats for r in mixing.apportioned(rows, seats).collect()}
        assert found == {s: plain[s] for s in claims}, seats


def test_mix_meets_its_targets(spark):
    sizes = {"a": [900, 40] * 20, "b": [10] * 30, "c": [0, 0], "d": [7000], None: [50] * 100}
    rows = [(i, s, n, n) for i, (s, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, length int, taken int")
    found = mixing.mix_sources(docs, F.col("length")).collect()
    again = mixing.mix_sources(docs.orderBy(F.desc("length")).repartition(5), F.col("length")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    source, taken, target = {i: s for i, s, *_ in rows}, Counter(), {}
    for r in found:
        assert r.size == rows[r.doc_id][2] and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    # By weight 5, 2, 1, 5, 2; b stops at 900 and leaves the rest to the others.
    total = sum(map(sum, sizes.values()))
    share = (total - 900) / (5 + 5 + 2)
    assert target == pytest.approx({"a": 5 * share, "b": 900, "c": 0, "d": 5 * share, None: 2 * share})
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert mixing.mix_sources(docs.where("doc_id < 0"), F.col("length")).count() == 0


def whitened_by_hand(vectors):
    steps = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return n, ((n * steps - sums) ** 2).sum(1), values[::-1], ((steps - sums / n) @ directions / np.sqrt(values))[:, ::-1]


def test_whitening_equals_eigenvectors(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.normal(size=(300, 20)) * np.linspace(1, 9, 20)).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:50]])
    odd = [(900, None), (901, [float("nan")] * 20), (902, [None] * 20), (903, [1.0]), (904, [])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")
    found = whitening.whiten(rows).toPandas().sort_values(["vec_id", "component"])
    n, deviation, values, plain = whitened_by_hand(vectors)
    assert list(found.component) == list(range(1, 17)) * 350
    assert set(found.n) == {n} == {300} and (found.deviation == np.repeat(deviation, 16)).all()
    made = found.whitened.to_numpy().reshape(-1, 16)
    signs = np.sign((made * plain[:, :16]).sum(0))
    assert np.allclose(made * signs, plain[:, :16], atol=1e-8)
    assert np.allclose(found.explained[:16], values[:16] / values.sum()) and found.identity_error.max() < 1e-9


def test_whitening_of_equal_deviations_and_few_dimensions(spark):
    frame = lambda vectors: spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    corners = [[a, b, c, 1.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    found = whitening.whiten(frame(corners)).toPandas()
    assert set(found.component) == {1, 2, 3} and np.allclose(found.explained, 1 / 3) and found.identity_error.max() < 1e-9
    assert whitening.whiten(frame([[1.0, 2.0]] * 3)).count() == whitening.whiten(frame([])).count() == 0
    far = whitening.whiten(frame([[3e38, 0.0], [0.0, 1.0], [-3e38, 0.5]])).toPandas()
    assert list(far.component) == [1, 1, 1] and far.deviation.isna().any()
