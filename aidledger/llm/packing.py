"""Packing documents into fixed-length training sequences, best fit first.

Documents become token ids, those longer than a sequence are cut, and the
pieces are packed by best-fit decreasing: longest first, each into the open
sequence with the least room that still takes it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.storage import limit_batches, release_memory
from aidledger.llm.tokens import word_tokenizer
from aidledger.sources.tables import stored

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"
END_OF_DOCUMENT = b"\0\0\0\0"


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """The pieces of every document: place, length and checksum of their token ids.

    A document's ids are those of its whole ``text`` (null counts as empty)
    followed by id 0; ids beyond ``max_tokens`` start further pieces.  Only
    ``doc_id`` and ``text`` are read, so other columns can't clash; repeated
    rows give repeated pieces and an empty table gives none.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    width = 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        release_memory()

    return limit_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


class OpenSequences:
    """Open sequences by the room they have left.

    A segment tree over the possible amounts of room counts the sequences in
    each range, which finds the tightest fit in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.numbers: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, number: int) -> None:
        self.numbers[room].append(number)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Room and number of the tightest sequence with room for ``length``, taken out."""
        count, node = self.count, length + self.leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not count[node]:
                    node += 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.numbers[room].pop()


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence number and offset for each of ``lengths``, which must be in descending order."""
    open_sequences, places, used = OpenSequences(capacity), [], 0
    for length in lengths:
        found = open_sequences.take(length)
        if found is None:
            found = capacity, used
            used += 1
        room, number = found
        places.append((number, capacity - room))
        if room > length:
            open_sequences.put(room - length, number)
    return places


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048, group_rows: int = 200_000) -> DataFrame:
    """``pieces`` with the sequence each goes to and its gapless offset there.

    Full pieces are sequences of their own.  The others are dealt by a hash
    into as many equal groups as keep each near ``group_rows`` rows, and each
    group is packed by itself: memory is bounded, and a group leaves at most
    a few sequences partly filled among tens of thousands.
    """
    full = F.col("length") >= max_tokens
    alone = pieces.where(full).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    rest = pieces.where(~full)
    groups = max(1, -(-rest.count() // group_rows))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        places = best_fit(group["length"].tolist(), max_tokens)
        group["sequence_id"] = [(key[0] << 32) + number for number, _ in places]
        group["offset"] = [offset for _, offset in places]
        return group.drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return rest.withColumn("part", part).groupBy("part").applyInPandas(pack, PACKED).unionByName(alone)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 2048, group_rows: int = 200_000
) -> DataFrame:
    """Every document's pieces packed into sequences of at most ``max_tokens`` tokens."""
    pieces = stored(token_pieces(docs, tokenizer_path, max_tokens), "token-pieces")
    return pack_pieces(pieces, max_tokens, group_rows)
