"""Rows in and out of Arrow batches, for operators that go through them one by one."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Every row of the batches, as a dictionary."""
    for batch in batches:
        yield from batch.to_pylist()


def batches_of(
    rows: Iterator[tuple], columns: str, max_rows: int = 2000, max_characters: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """The rows in batches; ``columns`` names them with their types, as Spark writes a schema.

    A batch ends after ``max_rows`` rows or once its texts exceed ``max_characters``.
    """
    schema = pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])
    texts = [place for place, field in enumerate(schema) if field.type == pa.string()]
    waiting: list[tuple] = []
    characters = 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        characters += sum(len(row[place] or "") for place in texts)
        if len(waiting) >= max_rows or characters > max_characters:
            yield batch()
            waiting, characters = [], 0
    if waiting:
        yield batch()
