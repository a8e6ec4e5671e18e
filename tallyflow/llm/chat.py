r"""Conversations as text with marked turns, and back.

Grammar of the text::

    conversation = turn*
    turn         = "<|im_start|>" role "\n" body "<|im_end|>" "\n"
    role         = characters but "<" and line feeds; "\l", "\n" and "\\" stand for "<", a line feed and "\"
    body         = characters without "<|"; between "<" and "|" one backslash is dropped

Each turn is written as it stands and parsed again.  Where that does not give
back the role and text, the conflicting part is escaped and the turn is parsed
once more, so that only turns that read back unchanged are let through.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.workspace import ship_package

START, END = "<|im_start|>", "<|im_end|>"

#: A formatted conversation is stored in parts of about this many characters.
PART_LENGTH = 1 << 16

_TURN = re.compile(re.escape(START) + r"([^<\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)
_MARK = re.compile(r"<(\\*)\|")
_HIDDEN_MARK = re.compile(r"<(\\*)\\\|")
_ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
_ROLE_MEANINGS = {escaped: plain for plain, escaped in _ROLE_ESCAPES.items()}


def escape_text(text: str) -> str:
    return _MARK.sub(r"<\1\\|", text)


def unescape_text(body: str) -> str:
    return _HIDDEN_MARK.sub(r"<\1|", body)


def escape_role(role: str) -> str:
    return re.sub(r"[\\\n<]", lambda m: _ROLE_ESCAPES[m[0]], role)


def unescape_role(role: str) -> str:
    return re.sub(r"\\[\\nl]", lambda m: _ROLE_MEANINGS[m[0]], role)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; ValueError if it is none."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn or "<|" in turn[2]:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(turn[1]), unescape_text(turn[2])))
        at = turn.end()
    return turns


def reads_back(rendered: str, role: str, text: str) -> bool:
    try:
        return parse(rendered) == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as text, and where its body starts and ends in it."""
    for written_role, body in ((role, text), (role, escape_text(text)), (escape_role(role), escape_text(text))):
        head = f"{START}{written_role}\n"
        rendered = f"{head}{body}{END}\n"
        if reads_back(rendered, role, text):
            return rendered, len(head), len(head) + len(body)
    raise AssertionError("an escaped turn did not read back")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn_from: str = "assistant"
) -> DataFrame:
    """Every conversation as text, its turns in order, with the spans to learn from.

    Returns ``id_col``, ``part`` and ``place`` (the order of its parts),
    ``formatted`` and ``loss``, the spans (characters of the part) of the bodies
    whose role is ``learn_from``.  Parts end with a turn, so that a conversation
    of any size is spread over rows and tasks.  Null roles and texts are empty;
    turns with the same or no number are ordered by role and text, repeated ones
    stay; an empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ordered = turns.select(F.col(id_col), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    keys = [id_col, "turn", "role", "text"]
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        last, written, spans, length = None, [], [], 0

        def row() -> dict:
            return {id_col: last, "part": part, "place": place, "formatted": "".join(written), "loss": spans}

        for batch in batches:
            rows = []
            for conversation, role, said in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if written and (conversation != last or length > PART_LENGTH):
                    rows.append(row())
                    place, written, spans, length = place + 1, [], [], 0
                last = conversation
                rendered, start, end = render_turn(role, said)
                if role == learn_from:
                    spans.append({"start": length + start, "end": length + end})
                written.append(rendered)
                length += len(rendered)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if written:
            yield pa.RecordBatch.from_pylist([row()], schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    id_field = turns.select(id_col).limit(0).toArrow().schema.field(0)
    schema = pa.schema([id_field, ("part", pa.int32()), ("place", pa.int32()), ("formatted", pa.string()), ("loss", pa.list_(span))])
    id_type = ordered.schema[0].dataType.simpleString()
    return ordered.mapInArrow(run, f"`{id_col}` {id_type}, part int, place int, formatted string, loss array<struct<start:bigint,end:bigint>>")


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Parse formatted conversations and describe what they say.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed of each
    turn); ``loss_chars`` and ``loss_sha256`` of all text under the loss spans;
    ``formatted_chars``.  Parts are read one after the other, so a conversation
    never has to fit in memory.
    """
    ordered = formatted.repartition(F.col(id_col)).sortWithinPartitions(id_col, "part", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, None

        def row() -> dict:
            n, said, chars, learnt, total = seen
            return dict(zip(schema.names, (last, n, said.hexdigest(), chars, learnt.hexdigest(), total), strict=True))

        for batch in batches:
            rows = []
            for conversation, text, spans in zip(*(batch.column(c).to_pylist() for c in (id_col, "formatted", "loss")), strict=True):
                if seen and conversation != last:
                    rows.append(row())
                    seen = None
                last = conversation
                n, said, chars, learnt, total = seen or (0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                turns = parse(text)
                said.update("".join(f"{role}\n{body}\n" for role, body in turns).encode())
                under_loss = "".join(unescape_text(text[s["start"] : s["end"]]) for s in spans)
                learnt.update(under_loss.encode())
                seen = n + len(turns), said, chars + len(under_loss), learnt, total + len(text)
            yield pa.RecordBatch.from_pylist(rows, schema)
        if seen:
            yield pa.RecordBatch.from_pylist([row()], schema)

    id_field = formatted.select(id_col).limit(0).toArrow().schema.field(0)
    columns = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    schema = pa.schema([id_field, *columns])
    id_type = formatted.select(id_col).schema[0].dataType.simpleString()
    return ordered.mapInArrow(run, f"`{id_col}` {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, store them, and describe them as read back."""
    return conversation_digests(saved(format_conversations(turns), "conversations"))
