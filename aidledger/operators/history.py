"""Versions of keyed records over time, and checks of what a topic delivered.

Both compare each row with those before it.  A key or topic partition can hold a
large share of all messages, so its rows are cut into slices (of time, or of
offsets) that are compared on their own.  One row per slice then carries on what
the next slice must know about the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger.operators.keyed import MESSAGE_ORDER, RECORD

#: Slice of the rows that come before every message.
BEFORE_ALL = -(2**63)


def record_history(records: DataFrame, accepted: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row per key and version: ``version`` from 1, the record's fields, ``valid_from`` and ``valid_to``.

    The states of a key are its row in ``records``, if any, then its
    ``accepted`` messages by time stamp, topic, partition and offset.  A state
    that equals the one before it (nulls equal, NaNs equal) starts no version.
    ``valid_from`` is the time of the message that started the version, null
    for a row of ``records``; ``valid_to`` is that of the next version, null for
    the last.

    Messages of a key are compared within ``slice_seconds`` of their time
    stamps, so a key that gets many messages is spread over many tasks.
    """
    fields = RECORD[1:]
    types = {field.name: field.dataType for field in accepted.schema.fields}
    no_order = [F.lit(None).cast(types[name]).alias(name) for name in MESSAGE_ORDER]
    number = F.floor(F.unix_micros("msg_ts") / F.lit(slice_seconds * 1_000_000)).cast("bigint")
    states = (
        records.select(*RECORD, F.lit(0).alias("source"), *no_order)
        .unionByName(accepted.select(*RECORD, F.lit(1).alias("source"), *MESSAGE_ORDER))
        .select("key", "source", *MESSAGE_ORDER, F.struct(*fields).alias("state"), F.coalesce(number, F.lit(BEFORE_ALL)).alias("slice"))
    )
    in_slice = Window.partitionBy("key", "slice").orderBy("source", *MESSAGE_ORDER)
    first = F.row_number().over(in_slice) == 1
    changed = ~F.lag("state").over(in_slice).eqNullSafe(F.col("state"))
    # What is left are the first state of each slice and every change within it.
    points = states.withColumns({"first": first, "changed": changed}).where("first OR changed")
    points = points.withColumns({
        "changes": F.sum(F.when(F.col("first"), 0).otherwise(1)).over(in_slice),
        "next_ts": F.lead("msg_ts").over(in_slice),
    })
    slices = points.groupBy("key", "slice").agg(
        F.max("changes").alias("all_changes"),
        F.max_by("state", "changes").alias("last_state"),
        F.min_by("state", "changes").alias("first_state"),
        F.max(F.when(F.col("changes") == 0, F.col("msg_ts"))).alias("first_ts"),
        F.max(F.when(F.col("changes") == 1, F.col("msg_ts"))).alias("change_ts"),
    )
    by_key = Window.partitionBy("key").orderBy("slice")
    starts = (~F.lag("last_state").over(by_key).eqNullSafe(F.col("first_state")) | (F.row_number().over(by_key) == 1)).cast("int")
    slices = slices.withColumn("starts", starts)
    earlier, later = by_key.rowsBetween(Window.unboundedPreceding, -1), by_key.rowsBetween(1, Window.unboundedFollowing)
    start_ts = F.when(F.col("starts") == 1, F.col("first_ts")).otherwise(F.col("change_ts"))
    slices = slices.select(
        "key", "slice", "starts",
        F.coalesce(F.sum(F.col("starts") + F.col("all_changes")).over(earlier), F.lit(0)).alias("versions"),
        F.first(start_ts, ignorenulls=True).over(later).alias("later_ts"),
    )
    return (
        points.join(slices, ["key", "slice"])
        .where("changes > 0 OR starts = 1")
        .select(
            "key",
            (F.col("versions") + F.col("starts") + F.col("changes")).cast("int").alias("version"),
            *(F.col(f"state.{name}").alias(name) for name in fields),
            F.col("msg_ts").alias("valid_from"),
            F.coalesce("next_ts", "later_ts").alias("valid_to"),
        )
    )


def reverted_records(accepted: DataFrame) -> DataFrame:
    """Records whose last message is a copy that brought back an older state.

    ``accepted`` messages carry their ``value``.  The state due is that of the
    last message that wasn't re-sent.  Messages of one value share their
    record, so each value's first and last places are all that is needed.
    """
    fields = RECORD[1:]
    order = F.struct(*MESSAGE_ORDER)
    values = accepted.groupBy("value").agg(
        F.first("key").alias("key"), F.first(F.struct(*fields)).alias("state"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    states = values.groupBy("key").agg(
        F.max_by("state", "last").alias("now"), F.max_by("state", "first").alias("due"), F.max("last").alias("last")
    )
    return states.where(~F.col("now").eqNullSafe(F.col("due"))).select(
        "key",
        *(F.col(f"now.{name}").alias(name) for name in fields),
        *(F.col(f"due.{name}").alias(f"due_{name}") for name in fields),
        F.col("last.msg_ts").alias("resent_at"),
    )


def delivery_report(messages: DataFrame, slice_offsets: int = 1_000_000) -> DataFrame:
    """Per topic and partition: messages, first and last offset, missing offsets, re-sent and late messages.

    A message is re-sent if an earlier one (by time stamp, topic, partition and
    offset), in any topic, has the same value; null values don't count.  It is
    late if one with a smaller offset in its partition has a later time stamp.

    A partition's messages are compared within slices of ``slice_offsets``
    offsets and with the latest time stamp of the slices before.
    """
    place = ["topic", "topic_partition"]
    sliced = messages.select(*place, "msg_offset", "msg_ts", F.floor(F.col("msg_offset") / slice_offsets).alias("slice"))
    slices = sliced.groupBy(*place, "slice").agg(F.max("msg_ts").alias("latest"))
    before = F.max("latest").over(Window.partitionBy(*place).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(*place, "slice", before.alias("latest_before"))
    in_slice = Window.partitionBy(*place, "slice").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("msg_ts").over(in_slice), "latest_before")
    late = sliced.join(slices, [*place, "slice"]).withColumn("late", F.col("msg_ts") < latest)
    offsets = late.groupBy(*place).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if("late").alias("n_late"),
    )
    # Of the messages with one value all but the first are re-sent, so each partition's share
    # is its messages less the values that it was the first to deliver.
    order = F.struct(*MESSAGE_ORDER)
    values = messages.where(F.col("value").isNotNull()).groupBy("value").agg(F.min(order).alias("first"))
    firsts = values.groupBy("first.topic", "first.topic_partition").agg(F.count(F.lit(1)).alias("n_first"))
    valued = messages.groupBy(*place).agg(F.count("value").alias("n_valued"))
    return (
        offsets.join(valued, place).join(firsts, place, "left")
        .select(
            *place, "n_messages", "first_offset", "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("n_missing"),
            (F.col("n_valued") - F.coalesce("n_first", F.lit(0))).alias("n_resent"),
            "n_late",
        )
    )
