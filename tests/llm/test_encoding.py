"""Token encoding, token files, packing and chat formatting."""

import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from tallyflow.llm import chat, packing, token_files
from tallyflow.llm.bpe import decode_ids, encode_texts, prefix_encoder
from tallyflow.llm.tokens import SPLIT_PATTERN, default_rank_file

#: Made-up bits that odd texts are put together from.
BITS = ["a", "the", "ing", " ", "  ", "\n", "\0", "'s", "9", "é", "🙂", "!!", "<|endoftext|>", "\x1c", "\xa0", "----"]


@pytest.fixture(scope="module")
def rank_file():
    return default_rank_file()


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(1)
    made = ["".join(chance.choices(BITS, k=chance.randint(0, 25))) for _ in range(2000)]
    return [*made, "a" * 5000, " " * 3000 + "x", "ab " * 20000]


@pytest.fixture(scope="module")
def odd_docs(spark, texts):
    rows = [(i, t, 1) for i, t in enumerate(texts[:200] + texts[-3:])] + [(3, texts[3], 1), (900, None, 1), (None, "no id", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids int")


def test_prefix_encoding_equals_the_library(rank_file, texts):
    encoder, prefixes = prefix_encoder(rank_file)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=prefixes.ranks, special_tokens={})
    assert [np.frombuffer(p, "<u4").tolist() for p in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_edits_and_appends_equal_a_new_encoding(rank_file):
    _, prefixes = prefix_encoder(rank_file)
    chance = random.Random(2)
    some = lambda n: bytes(chance.choices(b"abthe in", k=chance.randint(0, n)))
    for _ in range(300):
        data, new = some(300), some(9)
        start = chance.randint(0, len(data))
        end = chance.randint(start, len(data))
        edited, last = prefixes.edit(data, prefixes.extend(data, []), start, end, new)
        assert last == prefixes.extend(edited, [])
        assert prefixes.decode(prefixes.ids(last)) == edited


def test_round_trip_of_odd_rows(odd_docs, rank_file):
    rows = decode_ids(encode_texts(odd_docs, rank_file), rank_file).collect()
    assert sorted((r.doc_id or -1, bytes(r.decoded).decode()) for r in rows) == sorted((r.doc_id or -1, r.text or "") for r in odd_docs.collect())


def test_token_files_count_over_all_files(spark, odd_docs, rank_file, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(odd_docs, path, rank_file)
    rows = token_files.with_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert len(rows) == odd_docs.count()
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_packing_is_gapless_and_tight(odd_docs, rank_file):
    pieces = packing.pack_texts(odd_docs, rank_file, capacity=64).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.02 * sum(p.length for p in pieces) / 64 + 1


def test_plan_equals_best_fit_one_by_one():
    chance = random.Random(3)
    for _ in range(300):
        capacity = chance.choice([7, 20, 64])
        counts = {n: chance.randint(1, 30) for n in chance.sample(range(1, capacity + 1), 5)}
        gaps = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [g for g in gaps if g >= length]
                gap = min(fits, default=capacity)
                if fits:
                    gaps.remove(gap)
                gaps.append(gap - length)
        plan = packing.plan_runs(counts, capacity)
        ends = {length: rank for length, rank in counts.items()}
        used = 0
        for length, rank, first, _, each in plan:
            later = [r for n, r, *_ in plan if n == length and r > rank]
            used = max(used, first - (rank - min(later, default=ends[length])) // each)
        assert used <= len(gaps) + 1


def test_turns_with_marks_read_back():
    chance = random.Random(4)
    for _ in range(3000):
        text = "".join(chance.choices(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "a"], k=chance.randint(0, 8)))
        role = "".join(chance.choices("<\\nl\na", k=chance.randint(0, 4)))
        rendered, start, end = chat.render_turn(role, text)
        assert chat.parse(rendered * 2) == [(role, text)] * 2
        assert chat.unescape_text(rendered[start:end]) == text


def test_conversations_of_odd_rows(spark):
    # Made-up turns: without number, role or text, repeated, and one conversation over several parts.
    rows = [(1, None, "user", "hi"), (1, 0, None, None), (1, 0, None, None), *[(2, i, "assistant", "x" * 30000) for i in range(6)]]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_round_trip(turns).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (3, 0, 6, 180000)
    assert chat.conversation_round_trip(turns.limit(0)).count() == 0
