import pytest

from tallyflow.plans import cells


def test_rows_without_the_wanted_cells_stay(spark):
    from tallyflow.sources.widecol import rows_from_cells

    # made-up cells
    cells = [("p1", "cf1", "name", b"old", 1), ("p1", "cf1", "name", b"new", 2), ("p2", "cf2", "other", b"x", 1)]
    rows = rows_from_cells(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value binary, version bigint"), {"name": "cf1:name"})
    assert sorted(map(tuple, rows.collect())) == [("p1", "new"), ("p2", None)]


def test_signal_scan_finds_every_salt_inside_the_range(spark):
    from tallyflow.plans.cells import signal_salted_range_scan
    from tallyflow.sources.widecol import put_cells
    from tallyflow.workspace import new_folder

    # made-up keys: salt, system, message, time, sequence
    key = lambda salt, time, system="04", message="112": f"{salt:02d}{system}{message}{time}{salt:09d}"
    first, last = "20260101000000000", "20260401000000000"
    wanted = [key(s, f"202602{s % 28 + 1:02d}120000{s:03d}") for s in range(76)] + [key(1, "20260101000000001"), key(2, "20260331235959999")]
    others = [key(3, first), key(4, last), key(5, "20260201000000000", system="05"), key(6, "20260201000000000", message="113")]
    cells = [("signal", k, "f", q, v, 1) for k in wanted + others for q, v in (("sink", b"6"), ("source", b"3"), ("station", b"s"))]
    cells += [("signal", wanted[0], "f", "sink", b"7", 2), ("signal", wanted[1], "f", "source", b"9", 0)]
    folder = new_folder(spark, "cells")
    schema = "tbl string, row_key string, family string, qualifier string, value binary, version bigint"
    put_cells(spark.createDataFrame(cells, schema), f"{folder}/cell_store.parquet")
    found = signal_salted_range_scan(spark, folder).collect()
    assert sorted(r.row_key for r in found) == sorted(wanted[1:])
