"""User-written state updates for ``applyInPandasWithState``."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = T.StructType([T.StructField("total_bytes", T.LongType()), T.StructField("lines", T.LongType())])
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)


def sum_per_status(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``status``, ``bytes`` and ``lines`` summed within a task: one row for each status it has.

    However many lines a status has, the task that keeps its state gets one row
    from each task before it.
    """
    sums: dict[str, list[int]] = {}
    for chunk in chunks:
        for status, added, lines in chunk.groupby("status")["bytes"].agg(["sum", "size"]).itertuples():
            total = sums.setdefault(status, [0, 0])
            total[0] += int(added)
            total[1] += int(lines)
    yield pd.DataFrame([(status, *total) for status, total in sums.items()], columns=["status", "bytes", "lines"])


def add_bytes(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, idle_ms: int | None = None) -> Iterator[pd.DataFrame]:
    """New state = old totals + the sums of bytes and lines of the new lines.

    With ``idle_ms`` a status without new lines for so long is forgotten and
    starts from zero when it comes again; its last totals stay in the output.
    """
    if state.hasTimedOut:
        state.remove()
        return
    total, lines = state.get if state.exists else (0, 0)
    for chunk in chunks:
        total += int(chunk["bytes"].sum())
        lines += int(chunk["lines"].sum())
    state.update((total, lines))
    if idle_ms is not None:
        state.setTimeoutDuration(idle_ms)
    yield pd.DataFrame({"status": [key[0]], "total_bytes": [total], "lines": [lines]})
