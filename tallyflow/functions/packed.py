"""Packed counter strings: ``'name -> n'`` entries joined by ``'|'``.

Entries are parsed into arrays of ``(name, value)`` structs, so duplicate
names are handled explicitly (the last one wins) instead of failing as a
map with duplicate keys would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_SEPARATOR = "|"
NAME_VALUE_SEPARATOR = " -> "


def pack(entries: Column) -> Column:
    """Join an array of ``(name, value)`` structs, sorted by name."""
    sorted_entries = F.array_sort(entries, lambda a, b: _compare(a["name"], b["name"]))
    texts = F.transform(
        sorted_entries, lambda e: F.concat(e["name"], F.lit(NAME_VALUE_SEPARATOR), e["value"].cast("string"))
    )
    return F.array_join(texts, ENTRY_SEPARATOR)


def _compare(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))


def unpack(packed: Column) -> Column:
    """Array of ``(name, value)`` structs with the text parts trimmed."""
    pieces = F.filter(F.split(packed, r"\|"), lambda s: F.trim(s) != F.lit(""))
    return F.transform(
        pieces,
        lambda s: F.struct(
            F.trim(F.get(F.split(s, "->", 2), 0)).alias("name"),
            F.trim(F.get(F.split(s, "->", 2), 1)).alias("value"),
        ),
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def packed_get(packed: Column, field: Column) -> Column:
    """Value text of ``field``: the last entry of that name, ``''`` when absent.

    Null when the packed string or the field name is empty or null.
    """
    matches = F.filter(unpack(packed), lambda e: e["name"] == field)
    last = F.try_element_at(matches, F.lit(-1))
    return F.when(_blank(packed) | _blank(field), F.lit(None).cast("string")).otherwise(
        F.coalesce(last["value"], F.lit(""))
    )


def packed_add(packed: Column, field: Column, amount: Column) -> Column:
    """Add ``amount`` to ``field`` (creating it), entries sorted by name.

    Duplicate names keep their last entry before the addition; an empty
    packed string or field name leaves the input unchanged.
    """
    entries = F.transform(unpack(packed), lambda e, i: F.struct(e["name"].alias("name"), e["value"].alias("value"), i.alias("i")))
    last_only = F.filter(
        entries, lambda e: ~F.exists(entries, lambda o: (o["name"] == e["name"]) & (o["i"] > e["i"]))
    )
    has = F.exists(last_only, lambda e: e["name"] == field)
    bumped = F.transform(
        last_only,
        lambda e: F.struct(
            e["name"].alias("name"),
            F.when(e["name"] == field, (e["value"].try_cast("bigint") + amount).cast("string"))
            .otherwise(e["value"])
            .alias("value"),
        ),
    )
    added = F.when(
        has, bumped
    ).otherwise(
        F.concat(bumped, F.array(F.struct(field.alias("name"), amount.cast("string").alias("value"))))
    )
    return F.when(_blank(packed) | _blank(field), packed).otherwise(pack(added))
