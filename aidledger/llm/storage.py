"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's default for the size of an Arrow batch.
UNLIMITED = str(2**31 - 1)


def limit_batches(df: DataFrame, megabytes: int = 4) -> DataFrame:
    """``df``, after limiting the session's Arrow batches to about ``megabytes``.

    Batches are cut by row count alone otherwise, and rows of very long texts
    could then fill a Python worker.  A limit that the session already has stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf = df.sparkSession.conf
    if conf.get(key).rstrip("bB") == UNLIMITED:
        conf.set(key, str(megabytes << 20))
    return df


#: Ids that are broadcast at most: about 100 MB as a hash table.
MOST_BROADCAST_IDS = 2_000_000


def _sized(ids: DataFrame) -> DataFrame:
    """``ids``, to be broadcast if there are few enough; a stored table, so counting is cheap."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``, a stored table of ``doc_id``."""
    return docs.join(_sized(ids), "doc_id", "left_anti")


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, a stored table of ``doc_id``."""
    return docs.join(_sized(ids), "doc_id", "left_semi")


def release_memory() -> None:
    """Gives the memory that this Python process has freed back to the system.

    Python workers live on after a task.  Those that worked on large arrays
    would otherwise keep what they took while the next stage needs it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
