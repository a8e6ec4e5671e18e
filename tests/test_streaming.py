"""Stream jobs on small logs written by the tests (made-up records)."""

import datetime as dt
import uuid
from unittest import mock

import pandas as pd
import pytest
from tallyflow.streaming import jobs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MARK = "<<<!>>>"
SEP = "<<<!>>>,<<<!>>>"


def gateway(fields):
    return MARK + SEP.join(fields) + MARK


FIFTEEN = [f"f{i}" for i in range(15)]


def log_rows(topic, values, start_offset=0, partition=0, seconds=1):
    return [
        (topic, partition, start_offset + i, T0 + dt.timedelta(seconds=seconds * (start_offset + i)), None, v)
        for i, v in enumerate(values)
    ]


def test_running_bytes_get_one_row_per_status_and_task():
    from tallyflow.streaming.state import sum_per_status

    chunks = [pd.DataFrame({"status": ["200"] * 5 + ["404"], "bytes": range(6)}), pd.DataFrame({"status": ["200"], "bytes": [7]})]
    (sums,) = sum_per_status(iter(chunks))
    assert sorted(sums.itertuples(index=False, name=None)) == [("200", 17, 6), ("404", 5, 1)]
    (none,) = sum_per_status(iter([]))
    assert none.empty


def test_running_bytes_forget_idle_statuses():
    from tallyflow.streaming.state import add_bytes

    state = mock.Mock(hasTimedOut=False, exists=True, get=(10, 1))
    (totals,) = add_bytes(("200",), iter([pd.DataFrame({"bytes": [5, 6], "lines": [1, 2]})]), state, 60_000)
    assert totals.iloc[0].tolist() == ["200", 21, 4]
    state.update.assert_called_once_with((21, 4))
    state.setTimeoutDuration.assert_called_once_with(60_000)
    state.hasTimedOut = True
    assert list(add_bytes(("200",), iter([]), state, 60_000)) == []
    state.remove.assert_called_once_with()
