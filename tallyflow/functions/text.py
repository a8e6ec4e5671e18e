"""Column expressions over text: tokens, fields of delimited lines, titles.

All of these are native Spark expressions, so they run inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, newline, carriage return,
# vertical tab and form feed.  The regex class \s of Java matches exactly these.
WHITE_SPACE = " \t\n\r\x0b\f"
WS_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space (the six ASCII characters) at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def tokens(text: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters.

    Case, punctuation and Unicode stay as written; empty pieces never appear;
    null text gives a null array, which ``explode`` turns into no rows.
    """
    return F.filter(F.split(_col(text), WS_RUN), lambda t: t != F.lit(""))


def fields_ws(line: Column | str) -> Column:
    """Trim, then split on runs of white space; an empty line gives ``[]``."""
    t = trim_ws(line)
    empty = F.array().cast("array<string>")
    return F.when(t == F.lit(""), empty).otherwise(F.split(t, WS_RUN))


def fields_literal(line: Column | str, delimiter: str, limit: int = -1) -> Column:
    """Split on a literal delimiter, keeping empty pieces."""
    return F.split(_col(line), F.lit(_quote_regex(delimiter)), limit)


def _quote_regex(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def digits_to_int(text: Column) -> Column:
    """Integer value of a text made of ASCII digits only, else null."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def whole_number(text: Column) -> Column:
    """A bigint for an optionally signed run of digits, else null."""
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))


# --- film titles ------------------------------------------------------------

def title_year(title: Column | str) -> Column:
    """The integer inside the last pair of parentheses of the trimmed title.

    The pair is the last ')' and the nearest '(' before it; null when there
    is no such pair or its text is not an integer.
    """
    t = trim_ws(title)
    inner = trim_ws(F.regexp_extract(t, r"\(([^()]*)\)[^)]*$", 1))
    has_pair = t.rlike(r"\([^()]*\)")
    return F.when(has_pair & inner.rlike("^[+-]?[0-9]+$"), inner.try_cast("int"))


def title_name(title: Column | str) -> Column:
    """The trimmed text before the last '(' of the trimmed title, or the title."""
    t = trim_ws(title)
    before = F.regexp_extract(t, r"(?s)^(.*)\(", 1)
    return F.when(F.instr(t, "(") > 0, trim_ws(before)).otherwise(t)


def genre_items(genres: Column | str) -> Column:
    """Non-empty items of a '|'-joined genre list, as written."""
    return F.filter(F.split(_col(genres), r"\|"), lambda g: g != F.lit(""))


# --- score lines --------------------------------------------------------------

def score_fields(df, parts_col: str):
    """``(course, name, score, ok)`` from a column of split line fields.

    The split is computed once, in its own projection, and every field is
    taken from it.
    """
    parts = F.col(parts_col)
    score = digits_to_int(F.get(parts, 2))
    ok = F.coalesce((F.size(parts) == 3) & score.isNotNull(), F.lit(False))
    return df.select(
        F.get(parts, 0).alias("course"),
        F.get(parts, 1).alias("name"),
        score.alias("score"),
        ok.alias("ok"),
    )


# --- message-log records ------------------------------------------------------

GATEWAY_MARK = "<<<!>>>"
GATEWAY_SEPARATOR = "<<<!>>>,<<<!>>>"
GATEWAY_FIELDS = 15


def gateway_pieces(value: Column | str) -> Column:
    """The 15 pieces of a wrapped gateway record, marks included.

    Trailing separators are removed first; a record with other than 15 pieces,
    or a null value, gives null.
    """
    sep = _quote_regex(GATEWAY_SEPARATOR)
    p = F.split(F.regexp_replace(_col(value), f"(?:{sep})+$", ""), F.lit(sep), -1)
    return F.when(F.size(p) == GATEWAY_FIELDS, p)


def gateway_line(value: Column | str) -> Column:
    """Rewrite a wrapped gateway record as seven '|'-joined fields.

    The output is ``p0|p1|p2|p3:p5|p4:p6|p13|p14`` with the marks removed from
    p0 and p14; null where :func:`gateway_pieces` gives null.
    """
    p = gateway_pieces(value)
    mark = _quote_regex(GATEWAY_MARK)
    line = F.concat_ws(
        "|",
        F.regexp_replace(F.get(p, 0), mark, ""),
        F.get(p, 1),
        F.get(p, 2),
        F.concat(F.get(p, 3), F.lit(":"), F.get(p, 5)),
        F.concat(F.get(p, 4), F.lit(":"), F.get(p, 6)),
        F.get(p, 13),
        F.regexp_replace(F.get(p, 14), mark, ""),
    )
    return F.when(p.isNotNull(), line)


def access_fields(value: Column | str) -> Column:
    """Fields of an access line ``ip##time##request##status##bytes``."""
    return fields_literal(trim_ws(value), "##")


def utc_time(text: Column, pattern: str) -> Column:
    """Parse a time written without zone as UTC, whatever the session zone.

    Null when the text does not match ``pattern``.
    """
    return F.try_to_timestamp(
        F.concat(text, F.lit("+0000")), F.lit(pattern + "Z")
    )


def utc_compact_millis(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmssSSS`` (17 digits, UTC) to a timestamp, else null."""
    seconds = utc_time(F.substring(text, 1, 14), "yyyyMMddHHmmss")
    millis = F.substring(text, 15, 3)
    ok = text.rlike("^[0-9]{17}$")
    return F.when(
        ok, F.timestamp_micros(F.unix_micros(seconds) + millis.cast("bigint") * F.lit(1000))
    )


def split_first(value: Column | str, delimiter: str) -> Column:
    """Head and remainder around the first delimiter; null without one."""
    parts = fields_literal(value, delimiter, 2)
    return F.when(
        F.size(parts) == 2,
        F.struct(F.get(parts, 0).alias("head"), F.get(parts, 1).alias("rest")),
    )
