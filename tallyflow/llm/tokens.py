"""Token ids of texts, with the ids of frequent words remembered."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Most distinct words whose ids a worker remembers, and most characters of such a word.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 64

_ODD_SPACE = regex.compile(r" \s| $")
_BEFORE_WORD = regex.compile(r"(?= \S)")


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_at_spaces(text: str) -> list[str]:
    """Cut a text at every space that a word follows.

    No piece of the split pattern reaches over such a place, so the parts can be
    encoded separately.  The first part is led by a space, to tell it from the
    others, which have lost theirs: only a part without one stood after a space.
    """
    if _ODD_SPACE.search(text):
        first, *others = _BEFORE_WORD.split(text)
        return [" " + first, *[word[1:] for word in others]]
    words = text.split(" ")
    words[0] = " " + words[0]
    return words


class TextEncoder:
    """Encodes texts word by word through ``encode_words``, asked once for each new word.

    ``encode_words`` takes a list of words and returns their ids packed as
    little-endian 32-bit integers.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, new, found = self.known, set(), []
        for text in texts:
            words = split_at_spaces(text)
            ids = list(map(known.get, words))
            gaps = [i for i, x in enumerate(ids) if x is None] if None in ids else []
            new.update(words[i] for i in gaps)
            found.append((ids, [(i, words[i]) for i in gaps]))
        parts = list(new)
        known.update(zip(parts, self.encode_words([p[1:] if p[0] == " " else " " + p for p in parts]), strict=True))
        for ids, gaps in found:
            for i, word in gaps:
                ids[i] = known[word]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return [b"".join(ids) for ids, _ in found]


@lru_cache(maxsize=2)
def library_encoder(rank_file: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to arrays of ids by the tiktoken library; one for each file and Python worker."""
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    return lambda texts: [np.array(library.encode_ordinary(t), "<u4") for t in texts]


def id_lists(packed: list[bytes]) -> pa.Array:
    """An Arrow list array over packed ids."""
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
