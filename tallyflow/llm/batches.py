"""Running a function on Arrow batches of texts, and the words it works on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.workspace import new_folder, ship_package

#: Texts handed to a function at once; bounds what a task holds besides Spark's own batch.
TEXTS_AT_ONCE = 1000


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand Python functions at most ``rows`` rows at once.

    Spark's default of 10,000 is too many for rows with whole texts or long
    lists.  Only the memory of a task depends on it, not the result.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows if int(before) <= 0 else min(rows, int(before)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, columns: str, function: Callable[[list[str]], list]
) -> DataFrame:
    """``function(texts)`` on every text: one output row per input row, led by its id.

    ``columns`` is the DDL of what the function returns, one array per column.
    Null texts arrive as empty strings.  Rows keep their order and place.
    """
    ship_package(docs.sparkSession)
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                made = function([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names=names)

    schema = f"`{id_col}` {id_type}, {columns}"
    names = docs.sparkSession.createDataFrame([], schema).columns
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_CODES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
#: An odd number and its inverse modulo 2**64.
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)

#: A text is hashed in stretches of about this many bytes, cut at white space.
_STRETCH = 1 << 18
_GAP = re.compile(rb"[ \t\n\v\f\r]")


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    ones = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([ones, np.full(size, b, np.uint64)])) for b in (_BASE, _INVERSE))


def words_of(data: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of UTF-8 text, and the bytes where they start and end.

    A word is a run of anything but ASCII white space.  ``lower`` folds A to Z
    only.  The hash of a word is a polynomial of its bytes, taken as the
    difference of two running sums over the text.
    """
    found, at = [], 0
    while at < len(data) or not found:
        gap = _GAP.search(data, at + _STRETCH)
        end = gap.start() if gap else len(data)
        raw = np.frombuffer(data, np.uint8, end - at, at) if end > at else np.empty(0, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = ~_WHITE[raw]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(_STRETCH if len(raw) <= _STRETCH else 1 << len(raw).bit_length())
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_FOLDED_CODES if lower else _BYTE_CODES)[raw] * powers[: len(raw)], out=sums[1:])
        found.append(((sums[ends] - sums[starts]) * inverses[starts], starts + at, ends + at))
        at = max(end, at + 1)
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found, strict=True)))


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """The hashes of :func:`words_of` for a string."""
    return words_of(text.encode("utf-8", "surrogatepass"), lower)[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later jobs then start from the files, whichever executors are lost meanwhile.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
