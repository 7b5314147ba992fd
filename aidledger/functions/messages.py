"""Column expressions that decode and encode payment-record messages.

The streaming job reads messages laid out as ``key:commune:amount:beneficiary``.
A value is split at its first three separators; the last field keeps any
further separators.  The separator and the field order are parameters, so the
same code reads and writes the alternative ``key_amount_commune_beneficiary``
layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidledger.functions.amounts import amount_text, is_decimal_number
from aidledger.functions.columns import as_column, regex_literal

RECORD_FIELDS = ("key", "commune", "amount", "beneficiary")

# The layout the streaming job reads.
STREAM_SEPARATOR = ":"
STREAM_ORDER = ("key", "commune", "amount", "beneficiary")

# The alternative layout some producers write: key_amount_commune_beneficiary.
PRODUCER_SEPARATOR = "_"
PRODUCER_ORDER = ("key", "amount", "commune", "beneficiary")

# Error classes, in the order they are tested.
NULL_MESSAGE = "null_message"
FIELD_COUNT = "field_count"
BAD_AMOUNT = "bad_amount"


def _check_order(order: Sequence[str]) -> tuple[str, ...]:
    order = tuple(order)
    if sorted(order) != sorted(RECORD_FIELDS):
        raise ValueError(f"field order must name {RECORD_FIELDS} once each, got {order}")
    return order


def message_parts(value: Column | str, separator: str = STREAM_SEPARATOR, n: int = 4) -> Column:
    """ARRAY<STRING>: the value split at its first ``n - 1`` separators."""
    if not separator:
        raise ValueError("separator must not be empty")
    return F.split(as_column(value), regex_literal(separator), n)


def message_error(
    value: Column | str, parts: Column | str, order: Sequence[str] = STREAM_ORDER
) -> Column:
    """The first error class of a message given its split ``parts``, or NULL.

    ``null_message`` for a NULL value, else ``field_count`` for fewer than
    three separators, else ``bad_amount`` unless the amount text, trimmed of
    white space, is a decimal number.
    """
    order = _check_order(order)
    parts = as_column(parts)
    return (
        F.when(as_column(value).isNull(), F.lit(NULL_MESSAGE))
        .when(F.size(parts) < len(order), F.lit(FIELD_COUNT))
        .when(~is_decimal_number(F.get(parts, order.index("amount"))), F.lit(BAD_AMOUNT))
    )


def message_field(
    parts: Column | str, error: Column | str, name: str, order: Sequence[str] = STREAM_ORDER
) -> Column:
    """One decoded field (``amount`` as DOUBLE); NULL when the message has an error."""
    order = _check_order(order)
    field = F.get(as_column(parts), order.index(name))
    if name == "amount":
        field = field.try_cast("double")
    return F.when(as_column(error).isNull(), field)


def decode_message(
    value: Column | str,
    separator: str = STREAM_SEPARATOR,
    order: Sequence[str] = STREAM_ORDER,
) -> Column:
    """Decode a message value into a struct of the record fields and ``error``.

    ``error`` is ``null_message`` for a NULL value, else ``field_count`` for
    fewer than three separators, else ``bad_amount`` unless the amount text,
    trimmed of white space, is a decimal number; otherwise NULL.  Rows with an
    error carry NULL fields.  Other fields are kept exactly, empty text included.

    A single expression for use anywhere; over tables,
    :func:`aidledger.operators.messages.decode_messages` computes the split
    and the error class once per row.
    """
    order = _check_order(order)
    parts = message_parts(value, separator, len(order))
    error = message_error(value, parts, order)
    return F.struct(
        *[message_field(parts, error, name, order).alias(name) for name in RECORD_FIELDS],
        error.alias("error"),
    )


def is_encodable(
    key: Column | str,
    commune: Column | str,
    amount: Column | str,
    beneficiary: Column | str,
    separator: str = STREAM_SEPARATOR,
    order: Sequence[str] = STREAM_ORDER,
) -> Column:
    """True when a record can be written as a message that decodes back to it.

    No field may be NULL, and no field but the last may hold the separator.
    """
    order = _check_order(order)
    texts = {
        "key": as_column(key),
        "commune": as_column(commune),
        "amount": amount_text(amount),
        "beneficiary": as_column(beneficiary),
    }
    condition = F.lit(True)
    for name in order:
        condition = condition & texts[name].isNotNull()
    for name in order[:-1]:
        condition = condition & ~F.contains(texts[name], F.lit(separator))
    return condition


def encode_message(
    key: Column | str,
    commune: Column | str,
    amount: Column | str,
    beneficiary: Column | str,
    separator: str = STREAM_SEPARATOR,
    order: Sequence[str] = STREAM_ORDER,
) -> Column:
    """The message text of a record; NULL when :func:`is_encodable` is false."""
    order = _check_order(order)
    texts = {
        "key": as_column(key),
        "commune": as_column(commune),
        "amount": amount_text(amount),
        "beneficiary": as_column(beneficiary),
    }
    encodable = is_encodable(key, commune, amount, beneficiary, separator, order)
    return F.when(encodable, F.concat_ws(separator, *[texts[name] for name in order]))

