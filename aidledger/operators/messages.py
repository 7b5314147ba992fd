"""Decode topic messages into keyed records, split out rejects, and encode records.

Message tables carry the topic position of every message:
``topic, topic_partition, msg_offset, msg_ts, value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.functions.amounts import trim_space
from aidledger.functions.columns import regex_literal
from aidledger.functions.messages import (
    PRODUCER_ORDER,
    PRODUCER_SEPARATOR,
    STREAM_ORDER,
    STREAM_SEPARATOR,
    encode_message,
    is_encodable,
    message_error,
    message_field,
    message_parts,
)
from aidledger.operators.filters import require_key

POSITION = ("topic", "topic_partition", "msg_offset")

KEEP = "keep"
DROP = "drop"
FAIL = "fail"
RECORD = ("key", "commune", "amount", "beneficiary")


def decode_messages(
    messages: DataFrame,
    value: str = "value",
    separator: str = STREAM_SEPARATOR,
    order: Sequence[str] = STREAM_ORDER,
    keep: Sequence[str] = POSITION,
    on_error: str = KEEP,
) -> DataFrame:
    """Every message with its decoded record fields and ``error`` class (NULL when decoded).

    ``on_error`` says what happens to a message that cannot be decoded:
    ``keep`` it with its error class (the default), ``drop`` it, or ``fail``
    the job when the first such message is met (the check is part of the
    plan, so it costs no extra pass).

    Three projections: the split, then the error class, then the fields.
    Each step's result is a column the next one reads, so the split and the
    number test run once per message rather than once per field.
    """
    if on_error not in (KEEP, DROP, FAIL):
        raise ValueError(f"unknown on_error {on_error!r}")
    kept = [F.col(c) for c in keep]
    split = messages.select(
        *kept,
        F.col(value).alias("__value"),
        message_parts(value, separator, len(order)).alias("__parts"),
    )
    checked = split.select(
        *kept, "__parts", message_error("__value", "__parts", order).alias("__error")
    )
    if on_error == DROP:
        checked = checked.where(F.col("__error").isNull())
    elif on_error == FAIL:
        failure = F.raise_error(
            F.concat(F.lit("message cannot be decoded: "), F.col("__error"))
        )
        checked = checked.withColumn(
            "__error", F.when(F.col("__error").isNotNull(), failure.cast("string"))
        )
    return checked.select(
        *kept,
        *[message_field("__parts", "__error", name, order).alias(name) for name in RECORD],
        F.col("__error").alias("error"),
    )


def message_rejects(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages that cannot be decoded: their position, timestamp, value and first error class."""
    split = messages.select("*", message_parts(value).alias("__parts"))
    with_error = split.select("*", message_error(value, "__parts").alias("error"))
    return with_error.where(F.col("error").isNotNull()).select(
        *POSITION, "msg_ts", value, "error"
    )


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Decoded messages with no error and a non-NULL key (empty keys pass)."""
    return require_key(decoded.where(F.col("error").isNull())).drop("error")


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Decoded messages a keyed table can hold: no error and a non-empty key."""
    return decoded.where(F.col("error").isNull() & (F.col("key") != "")).drop("error")


def encode_records(
    records: DataFrame,
    separator: str = STREAM_SEPARATOR,
    order: Sequence[str] = STREAM_ORDER,
) -> DataFrame:
    """``key, value`` messages for the records that can be encoded; others are left out."""
    args = [F.col(c) for c in RECORD]
    return records.where(is_encodable(*args, separator=separator, order=order)).select(
        "key", encode_message(*args, separator=separator, order=order).alias("value")
    )


def encoding_rejects(
    records: DataFrame,
    separator: str = STREAM_SEPARATOR,
    order: Sequence[str] = STREAM_ORDER,
) -> DataFrame:
    """The records that cannot be written as messages in the given layout."""
    args = [F.col(c) for c in RECORD]
    return records.where(~is_encodable(*args, separator=separator, order=order))


#: An amount as people write it: like a decimal number, but a comma may stand for the point.
WRITTEN_AMOUNT = r"^([+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def repaired_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with a ``record`` read by whichever layout fits, and whether it is ``repaired``.

    The stream's own layout goes first, then the producer's.  A message that
    needs the latter, or has a comma in its amount, is repaired.  ``record`` is
    NULL where neither fits: a field is missing, the key is empty or the amount
    isn't a number.
    """

    def read(separator: str, order: Sequence[str], other_layout: bool) -> Column:
        parts = F.split("value", regex_literal(separator), 4)
        fields = {name: F.get(parts, place) for place, name in enumerate(order)}
        amount = trim_space(fields["amount"])
        fits = (F.size(parts) == 4) & (fields["key"] != "") & amount.rlike(WRITTEN_AMOUNT)
        number = F.translate(amount, ",", ".").try_cast("double").alias("amount")
        others = {name: fields[name].alias(name) for name in ("key", "commune", "beneficiary")}
        repaired = (F.lit(other_layout) | amount.contains(",")).alias("repaired")
        return F.when(fits, F.struct(others["key"], others["commune"], number, others["beneficiary"], repaired))

    record = F.coalesce(read(STREAM_SEPARATOR, STREAM_ORDER, False), read(PRODUCER_SEPARATOR, PRODUCER_ORDER, True))
    return messages.withColumn("record", record)
