"""Conversations as training text, checked by reading the text back.

Each turn stands between marks that name its role: ``[INST]...[/INST]`` for users,
``<s>...</s>`` for assistants, ``<<SYS>>...<</SYS>>`` for systems, and ``<<ROLE>>...<</ROLE>>``
with the role as JSON on a line of its own for any other.  A text may hold such marks itself.
So every rendered turn is parsed again by the grammar of the marks and compared with its source;
while they differ, the control strings in it are escaped by a backslash after the first bracket
(``[\\/INST]``), which the parser takes out again.  Plain texts stay as they are.

The text of a conversation is one row, or several if it is longer than ``PART_CHARS``; a turn is
never cut.  ``loss`` marks what a model should learn: the assistants' texts, as code point offsets.

Defined results for odd input: null texts are empty, a null role is a role of its own; turns with
equal numbers go by role and text, those without a number come first; repeated rows are turns of
their own; rows without a ``conv_id`` form one conversation; an empty table gives an empty
result; very long texts and conversations are read turn by turn; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

PART_CHARS = 1 << 20
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("<<ROLE>>", "<</ROLE>>")
ROLES = {marks: role for role, marks in MARKS.items()}

MARK = re.compile(r"(</?s>|\[/?INST\]|<</?(?:SYS|ROLE)>>)")
#: The first bracket of a control string that has any number of backslashes, or at least one.
CONTROL = re.compile(r"(<(?=\\*/?s>)|\[(?=\\*/?INST\])|<<(?=\\*/?(?:SYS|ROLE)>>))")
ESCAPED = re.compile(r"(<(?=\\+/?s>)|\[(?=\\+/?INST\])|<<(?=\\+/?(?:SYS|ROLE)>>))\\")

Turn = tuple[str | None, str]
PART = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))])
DIGEST = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse(text: str) -> list[Turn] | None:
    """The turns of a formatted text; None if it isn't a sequence of marked turns."""
    pieces = MARK.split(text)
    if len(pieces) % 4 != 1 or any(pieces[::4]):
        return None
    turns = []
    for opening, body, closing in zip(pieces[1::4], pieces[2::4], pieces[3::4]):
        body = unescape(body)
        if (opening, closing) == OTHER:
            role, line_end, body = body.partition("\n")
            if not line_end:
                return None
            turns.append((json.loads(role), body))
        elif (opening, closing) in ROLES:
            turns.append((ROLES[opening, closing], body))
        else:
            return None
    return turns


def render(turn: Turn) -> str:
    """One turn between its marks, escaped as far as its reading back needs it."""
    role, text = turn
    opening, closing = MARKS.get(role, OTHER)
    body = text if role in MARKS else f"{json.dumps(role)}\n{text}"
    while parse(found := opening + body + closing) != [turn]:
        body = escape(body)
    return found


def _parts(turns: Iterable[Turn]) -> Iterator[tuple[str, list[dict]]]:
    """The text of a conversation and its loss mask, in parts of bounded size."""
    held, loss, size = [], [], 0
    for turn in turns:
        piece = render(turn)
        if held and size + len(piece) > PART_CHARS:
            yield "".join(held), loss
            held, loss, size = [], [], 0
        if turn[0] == "assistant":
            opening, closing = MARKS["assistant"]
            loss.append({"first": size + len(opening), "end": size + len(piece) - len(closing)})
        held.append(piece)
        size += len(piece)
    if held:
        yield "".join(held), loss


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(k, 256).columns))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 64):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, text, loss)`` of all conversations, from one row per turn with
    ``conv_id, turn, role, text``."""

    def formatted(rows: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, turns in groupby(rows, lambda row: row[0]):
            for part, (text, loss) in enumerate(_parts((role, text) for _, role, text in turns)):
                yield {"conv_id": conv_id, "part": part, "text": text, "loss": loss}

    rows = turns.select("conv_id", "turn", "role", F.coalesce(turns["text"], F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        lambda batches: _batches(formatted(_rows(batches)), PART), from_arrow_schema(PART))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back, one row for each.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn, ``loss_sha256`` the
    text under the loss mask; ``loss_chars`` and ``formatted_chars`` are lengths in code points."""

    def digests(rows: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, lambda row: row[0]):
            all_turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, loss in parts:
                for role, said in parse(text):
                    all_turns.update(f"{role or ''}\n{said}\n".encode())
                    n_turns += 1
                for span in loss:
                    said = unescape(text[span["first"]:span["end"]])
                    learned.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": all_turns.hexdigest(),
                   "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(), "formatted_chars": chars}

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text", "loss").mapInArrow(
        lambda batches: _batches(digests(_rows(batches)), DIGEST), from_arrow_schema(DIGEST))
