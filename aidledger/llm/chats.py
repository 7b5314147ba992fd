"""Conversations as training text, with a mask over what a model should learn to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.storage import limit_batches
from aidledger.llm.templates import Template

CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | label }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Puts ``~`` into every ``<|`` so that no control string is left; ``<~|`` gets another one."""
    return re.sub(r"<(~*)\|", r"<~\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def label(role: str) -> str:
    """A role on one line, escaped like a text."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def role_of(name: str) -> str:
    """The role that :func:`label` was given."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(name))


FORMATTED = "conv_id bigint, place bigint, formatted string, loss_start bigint, loss_end bigint"
DIGEST = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[tuple], names: str, size: int = 500) -> Iterator[pa.RecordBatch]:
    fields = [part.split() for part in names.split(", ")]
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in fields])
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def format_conversations(messages: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per turn: its part of the formatted conversation and the span of it under the loss mask.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns come
    in order of ``turn``, ties by role and text, nulls first; repeated rows are
    repeated turns; null roles and texts count as empty; rows without a
    ``conv_id`` form one conversation.  The parts of a conversation, joined by
    ``place``, are its text; spans count code points within the part and are
    null where nothing is under the mask.  Turns are sorted by Spark and
    rendered one by one, so a conversation of any length fits.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, {"escape": escape, "label": label})

        def parts() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=lambda row: row["conv_id"]):
                begun = 0

                def feed():
                    nonlocal begun
                    for turn in turns:
                        begun += 1
                        yield {"role": turn["role"] or "", "text": turn["text"] or ""}

                for place, pieces in groupby(compiled.render(messages=feed()), key=lambda _: begun):
                    text, start, end = "", None, None
                    for piece, learned in pieces:
                        if learned:
                            start, end = len(text) if start is None else start, len(text) + len(piece)
                        text += piece
                    yield conv_id, place, text, start, end

        return _batches(parts(), FORMATTED)

    order = ["conv_id", "turn", "role", "text"]
    rows = limit_batches(messages).select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(render, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from the rows of :func:`format_conversations`.

    Checksums of all turns (role, line feed, text, line feed) and of the
    unescaped text under the loss mask, with their lengths.  The rows are read
    in the order in which they were written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, parts in groupby(_rows(batches), key=lambda row: row["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                count = loss_chars = chars = 0
                for part in parts:
                    role, text = TURN.fullmatch(part["formatted"]).groups()
                    turns.update(f"{role_of(role)}\n{unescape(text)}\n".encode())
                    count, chars = count + 1, chars + len(part["formatted"])
                    if part["loss_start"] is not None:
                        learned = unescape(part["formatted"][part["loss_start"] : part["loss_end"]])
                        loss.update(learned.encode())
                        loss_chars += len(learned)
                yield conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        return _batches(digests(), DIGEST)

    return formatted.mapInArrow(read, DIGEST)
