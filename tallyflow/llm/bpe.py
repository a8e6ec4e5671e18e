"""Byte-level BPE by prefix dynamic programming, and its inverse.

The encoding of a byte string ends in one token only, and so does that of each
of its prefixes.  Keeping this last token for every prefix gives the encoding
by walking back from the end, extends it exactly when bytes are appended, and
confines the work after an edit to the bytes near it.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.batches import map_texts
from tallyflow.llm.tokens import SPLIT_PATTERN, TextEncoder, default_rank_file, id_lists, read_ranks
from tallyflow.workspace import table

_PIECES = regex.compile(SPLIT_PATTERN)


class PrefixEncoder:
    """Encodes byte strings with the merges that token ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self._stays: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                pair = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if max(pair) < rank and self._is_stable(*pair):
                    self.halves[rank] = pair
                    self.merged[pair] = rank
                    break

    def _is_stable(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens in order of rank ends in just these two.

        It does unless some merge across the border comes before the merges
        that form the tokens; undoing those, latest first, finds any such merge.
        """
        before = len(self.ranks) + len(self.tokens)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            inner_left, inner_right = self.halves.get(left), self.halves.get(right)
            if not inner_left and not inner_right:
                return True
            # Of two equal ranks the one on the left is merged first.
            if inner_left and (not inner_right or left > right):
                before, left = left, inner_left[1]
            elif inner_right:
                before, right = right + 1, inner_right[0]

    def extend(self, data: bytes, last: list[int], old: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``, given those of the first ones.

        ``last[i]`` belongs to ``data[: i + 1]``.  ``old`` may hold what the
        remaining prefixes had before an edit in front of them: once as many
        in a row come out the same as the longest token has bytes, the others
        do too.
        """
        ranks, stays, same = self.ranks, self._stays, 0
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = ranks.get(data[start:end])
                if token is None:
                    continue
                if start == 0:
                    break
                pair = last[start - 1], token
                fits = stays.get(pair)
                if fits is None:
                    if len(stays) > 2_000_000:
                        stays.clear()
                    fits = stays[pair] = self._is_stable(*pair)
                if fits:
                    break
            last.append(token)
            if old is not None:
                before = old[end - 1 - len(data)] if len(data) - end < len(old) else None
                same = same + 1 if before == token else 0
                if same >= self.longest:
                    return last + old[len(old) - (len(data) - end) :] if end < len(data) else last
        return last

    def edit(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:end]`` by ``new``; the bytes and last tokens afterwards."""
        edited = data[:start] + new + data[end:]
        return edited, self.extend(edited, last[:start], last[end:])

    def ids(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        token = self.ranks.get(data)
        return self.ids(self.extend(data, [])) if token is None else [token]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


    def encode_sorted(self, pieces: list[bytes]) -> list[list[int]]:
        """Encodings of sorted byte strings; each starts from what it shares with the one before."""
        found, before, last = [], b"", []
        for piece in pieces:
            shared = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                shared += 1
            before, last = piece, self.extend(piece, last[:shared])
            found.append(self.ids(last))
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of words, each piece of the split pattern encoded for itself."""
        pieces = [_PIECES.findall(w) for w in words]
        distinct = sorted({p.encode() for found in pieces for p in found})
        ids = {p.decode(): array("I", i).tobytes() for p, i in zip(distinct, self.encode_sorted(distinct), strict=True)}
        return [b"".join(map(ids.__getitem__, found)) for found in pieces]


@lru_cache(maxsize=2)
def prefix_encoder(rank_file: str) -> tuple[TextEncoder, PrefixEncoder]:
    """One encoder for each rank file and Python worker."""
    encoder = PrefixEncoder(read_ranks(rank_file))
    return TextEncoder(encoder.encode_words), encoder


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text.

    ``rank_file`` has a base64 token and its rank on each line and must exist on
    every machine.  A null text is empty and gives no ids; special tokens have no
    meaning.  Repeated rows are encoded each for itself.
    """

    def encode(texts: list[str]) -> list:
        return [id_lists(prefix_encoder(rank_file)[0].encode(texts))]

    return map_texts(docs, id_col, text_col, "ids array<int>", encode)


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds the bytes that the token ids stand for, in the binary column ``to``."""
    columns = encoded.columns

    def run(batches):
        decode = prefix_encoder(rank_file)[1].decode
        for batch in batches:
            texts = pa.array([None if ids is None else decode(ids) for ids in batch.column(ids_col).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*columns, to])

    return encoded.mapInArrow(run, f"{encoded.schema.simpleString()[7:-1]}, {to}: binary")


def corpus_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both.

    ``ids_sha256`` is that of the ids as little-endian unsigned 32-bit integers.
    """
    path = rank_file or default_rank_file()

    def digests(texts: list[str]) -> list:
        encoder, decoder = prefix_encoder(path)
        packed = encoder.encode(texts)
        of = lambda parts: pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string())
        decoded = (decoder.decode(np.frombuffer(p, "<u4").tolist()) for p in packed)
        return [pa.array([len(p) // 4 for p in packed], pa.int64()), of(packed), of(decoded)]

    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(table(spark, tables_dir, "documents"), "doc_id", "text", columns, digests)
