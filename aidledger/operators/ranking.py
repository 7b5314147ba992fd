"""Global orderings, numbered places and top-k selections.

``number_rows`` gives every row its 1-based place in a total order without a
window over the whole table (which Spark runs as a single task).  The rows are
range-partitioned into a fixed number of partitions and sorted inside each;
each row's id from ``monotonically_increasing_id`` encodes its partition and
its index inside the partition.  A per-partition row count, one row per partition and so
bounded by the shuffle width, is turned into start offsets and broadcast back.
Both uses of the sorted rows share one range exchange, which needs both to
read the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition << 33 | row index
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def descending_totals_order(total: str, key: str) -> list[Column]:
    """Total descending with NULL totals last; ties by key ascending, NULL key last."""
    return [F.col(total).desc_nulls_last(), F.col(key).asc_nulls_last()]


def ascending_totals_order(total: str, key: str) -> list[Column]:
    """NULL totals first, then total ascending; ties by key ascending, NULL key last."""
    return [F.col(total).asc_nulls_first(), F.col(key).asc_nulls_last()]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` (INT), the 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key), so the places
    are deterministic.  The rows stay in their sorted partitions (the
    broadcast join keeps the order of its streamed side), so no second sort
    is spent here; sort by ``name`` where an ordered result is required.
    """
    order = list(order)
    row_id = "__row_id"
    part = "__part"
    start = "__start"
    # An explicit partition count: adaptive execution leaves such a shuffle
    # as it is, so both readers of it see the same partitions and ids.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(max(1, n_parts), *order)
        .sortWithinPartitions(*order)
        .withColumn(row_id, F.monotonically_increasing_id())
    )
    with_part = ordered.withColumn(part, F.shiftright(F.col(row_id), _PARTITION_SHIFT))
    # The counts read every column too: with fewer, Spark would plan a second
    # range exchange for them, whose sampled boundaries could differ.
    every = F.max(F.xxhash64(*[F.col(f"`{column}`") for column in df.columns]))
    counts = with_part.groupBy(part).agg(F.count(F.lit(1)).alias("__n"), every.alias("__every"))
    counts = counts.where(F.col("__every").isNotNull())
    # One row per sort partition: the window below is over a bounded table.
    offsets = counts.select(
        part,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(start),
    )
    local = F.col(row_id).bitwiseAND(F.lit(_ROW_MASK))
    numbered = with_part.join(F.broadcast(offsets), part).withColumn(
        name, (F.col(start) + local + F.lit(1)).cast("int")
    )
    return numbered.drop(row_id, part, start)


def ranked(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based place in ``order`` (see :func:`number_rows`)."""
    return number_rows(df, order, name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with places 1..k.

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-k and a merge of
    at most ``k`` rows per partition, so nothing is fully sorted.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = list(order)
    head = df.orderBy(*order).limit(k)
    # The window covers at most k rows.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(
        name
    )


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """At most one row: the first in ``order``; empty input gives zero rows."""
    return df.orderBy(*list(order)).limit(1)


def highest(df: DataFrame, total: str, key: str) -> DataFrame:
    """At most one row: the largest total (NULL totals last), ties by key."""
    return first_row(df, descending_totals_order(total, key))


def lowest(df: DataFrame, total: str, key: str, skip_null: bool = False) -> DataFrame:
    """At most one row: the first in ascending order of total, NULL totals first.

    With ``skip_null`` a NULL total is never chosen.
    """
    if skip_null:
        df = df.where(F.col(total).isNotNull())
    return first_row(df, ascending_totals_order(total, key))
