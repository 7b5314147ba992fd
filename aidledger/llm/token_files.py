"""A corpus as flat files of token ids, for training jobs that map them into memory.

``write_token_files`` leaves, below one folder and for each range of documents:

* ``<name>.tokens``: the ids of its documents, one after the other, as unsigned
  integers of 2 bytes (4 for vocabularies of more than 65,536 ids);
* ``<name>.offsets``: where each document starts in that file, and where the
  last one ends, as 64-bit integers that count ids;
* ``<name>.documents``: the documents' numbers, as 64-bit integers.

All are little-endian.  The Parquet table ``parts`` lists the files in the order
of the documents, with the number of documents and of ids before each.
"""

from __future__ import annotations

import os
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.llm.rows import batches_of, rows_of
from aidledger.llm.storage import limit_batches
from aidledger.llm.tokens import word_tokenizer

WRITTEN = "part int, name string, width int, n_documents bigint, n_tokens bigint"
DIGESTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
#: Stands in the files for a document without a number.
NO_NUMBER = -(2**63)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the ids of every ``text`` of ``docs``, each followed by ``end_id``; returns the table of the files.

    Documents stand in ascending order of ``doc_id``, those without one first;
    rows that repeat an id are documents of their own.  Null texts count as
    empty, an empty table gives no files, and other columns aren't read.
    ``folder`` must be new and reachable from every executor.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.

    Spark sorts the documents into ranges, and each task writes one range as it
    reads it.  A task that runs again takes new file names, and only files of
    tasks that finished are listed.
    """
    vocabulary = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        tokenizer = word_tokenizer(vocabulary)
        width = 2 if max(len(tokenizer.ends_word), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        name, n_documents, n_tokens = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        files, path = FileSystem.from_uri(folder)
        with ExitStack() as stack:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if not n_documents:
                    tokens, offsets, documents = (
                        stack.enter_context(files.open_output_stream(f"{path}/{name}.{kind}"))
                        for kind in ("tokens", "offsets", "documents")
                    )
                    offsets.write(np.zeros(1, dtype="<i8").tobytes())
                ids = [some + end for some in tokenizer.encode(batch["text"].to_pylist())]
                ends = n_tokens + np.cumsum([len(some) // 4 for some in ids], dtype="<i8")
                tokens.write(np.frombuffer(b"".join(ids), dtype="<u4").astype(f"<u{width}").tobytes())
                offsets.write(ends.tobytes())
                documents.write(batch["doc_id"].to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_documents, n_tokens = n_documents + batch.num_rows, int(ends[-1])
        if n_documents:
            yield from batches_of(iter([(part, name, width, n_documents, n_tokens)]), WRITTEN)

    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_NUMBER)).alias("doc_id")
    # Equal numbers are told apart by their texts, so that many of them can't fill one range.
    order = ["doc_id", F.xxhash64("text")]
    ranges = limit_batches(docs).select(number, "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.mapInArrow(write, WRITTEN).write.parquet(f"{folder}/written")
    spark = docs.sparkSession
    # One row per file, so one task can sum them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = [
        F.coalesce(F.sum(count).over(before), F.lit(0)).alias(name)
        for name, count in (("first_document", "n_documents"), ("first_token", "n_tokens"))
    ]
    spark.read.schema(WRITTEN).parquet(f"{folder}/written").select("*", *sums).write.parquet(f"{folder}/parts")
    return token_parts(spark, folder)


def token_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The table of the files that :func:`write_token_files` left in ``folder``."""
    return spark.read.schema(f"{WRITTEN}, first_document bigint, first_token bigint").parquet(f"{folder}/parts")


def _opened(folder: str, name: str, position: int) -> pa.NativeFile:
    """The file from byte ``position`` on, mapped into memory where the file system is local."""
    files, path = FileSystem.from_uri(folder)
    if isinstance(files, LocalFileSystem):
        file = pa.memory_map(f"{path}/{name}")
        file.seek(position)
        return file
    file = files.open_input_file(f"{path}/{name}")
    file.seek(position)
    return pa.BufferedInputStream(file, 1 << 22)


def _read(folder: str, name: str, dtype: str, first: int, count: int) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    with _opened(folder, name, first * width) as file:
        return np.frombuffer(file.read_buffer(count * width), dtype=dtype)


def document_digests(spark: SparkSession, folder: str, documents_per_task: int = 50_000) -> DataFrame:
    """Per document in the files: its number, the ids before it, its own ids and their checksum.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for row in rows_of(batches):
                name, width = row["name"], row["width"]
                count = min(documents_per_task, row["n_documents"] - row["first"])
                numbers = _read(folder, f"{name}.documents", "<i8", row["first"], count).tolist()
                offsets = _read(folder, f"{name}.offsets", "<i8", row["first"], count + 1).tolist()
                with _opened(folder, f"{name}.tokens", offsets[0] * width) as tokens:
                    for number, start, end in zip(numbers, offsets, offsets[1:]):
                        ids = np.frombuffer(tokens.read_buffer((end - start) * width), dtype=f"<u{width}")
                        checksum = zlib.crc32(ids.astype("<u4"))
                        yield None if number == NO_NUMBER else number, row["first_token"] + start, end - start, checksum

        return batches_of(digests(), DIGESTS, max_rows=20_000)

    firsts = F.sequence(F.lit(0).cast("bigint"), F.col("n_documents") - 1, F.lit(documents_per_task).cast("bigint"))
    pieces = token_parts(spark, folder).select("*", F.explode(firsts).alias("first"))
    return pieces.repartition("name", "first").mapInArrow(read, DIGESTS)


class TokenFiles:
    """The documents of a folder of token files by their place, for a training job's data loader.

    ``parts`` are the rows of the folder's table ``parts``.
    """

    def __init__(self, folder: str, parts: list[dict]):
        self.folder = folder
        self.parts = sorted(parts, key=lambda part: part["first_document"])
        self.firsts = [part["first_document"] for part in self.parts]

    def __len__(self) -> int:
        return self.firsts[-1] + self.parts[-1]["n_documents"] if self.parts else 0

    def __getitem__(self, place: int) -> np.ndarray:
        """The ids of one document; places count from 0 in the order of the documents' numbers."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        part = self.parts[bisect_right(self.firsts, place) - 1]
        start, end = _read(self.folder, f"{part['name']}.offsets", "<i8", place - part["first_document"], 2).tolist()
        return _read(self.folder, f"{part['name']}.tokens", f"<u{part['width']}", start, end - start)
