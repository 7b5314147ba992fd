"""Column expressions that read payment amounts written as text.

Export files carry amounts as free text (``850``, ``12.5``, ``1 234,56``,
``2.500E+03``, ``n/a`` ...).  Everything here is a built-in Spark expression,
so it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidledger.functions.columns import as_column

# Text accepted as a whole-euro amount: optional sign, then digits with an
# optional fraction, or a fraction alone (a bare "." counts as zero).
# No spaces, decimal commas or exponents.
WHOLE_UNITS_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)\z"

# Text accepted as an exact amount in cents: at most 20 digits before the
# point and 4 after it, no spaces, commas or exponents.
EXACT_AMOUNT_PATTERN = r"^[+-]?([0-9]{1,20}(\.[0-9]{0,4})?|\.[0-9]{1,4})\z"

# A decimal number as printed by a producing service: optional sign, digits
# with an optional fraction or a fraction alone, optional exponent; also NaN
# and signed or unsigned Infinity.  White space around it is allowed, so one
# match tests the trimmed text without first building a trimmed copy.
PADDED_DECIMAL_NUMBER_PATTERN = (
    r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*\z"
)

# The same without NaN and Infinity, for profiling text columns.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

EXACT_AMOUNT_TYPE = "decimal(24,4)"


def trim_space(text: Column | str) -> Column:
    """Strip leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(as_column(text), r"^\s+|\s+\z", "")


def whole_units(amount: Column | str) -> Column:
    """Whole euros of an amount text as INT, truncated toward zero.

    NULL unless the text matches :data:`WHOLE_UNITS_PATTERN`; otherwise the
    signed digits before the point (none means 0), and NULL outside the 32-bit
    signed range.  ``12.99`` gives 12, ``-12.99`` gives -12, ``.5`` gives 0,
    ``2147483648``, ``12,5``, ``1e3`` and `` 7 `` give NULL.
    """
    text = as_column(amount)
    # Once the pattern holds, the whole part is the text before the point.
    integer_part = F.substring_index(text, ".", 1)
    units = F.when(integer_part.isin("", "+", "-"), F.lit(0)).otherwise(
        integer_part.try_cast("int")
    )
    return F.when(text.rlike(WHOLE_UNITS_PATTERN), units).cast("int")


def exact_amount(amount: Column | str) -> Column:
    """Exact decimal value of an amount text, cents kept, as DECIMAL(24,4).

    NULL unless the text matches :data:`EXACT_AMOUNT_PATTERN`.
    """
    text = as_column(amount)
    return F.when(text.rlike(EXACT_AMOUNT_PATTERN), text.try_cast(EXACT_AMOUNT_TYPE))


def is_decimal_number(text: Column | str) -> Column:
    """True when the trimmed text is a decimal number, NaN or [+-]Infinity."""
    return as_column(text).rlike(PADDED_DECIMAL_NUMBER_PATTERN)


def parse_decimal_number(text: Column | str) -> Column:
    """The trimmed text read as DOUBLE when :func:`is_decimal_number` holds, else NULL.

    Spark's cast to DOUBLE trims white space itself.
    """
    text = as_column(text)
    return F.when(text.rlike(PADDED_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def plain_number(text: Column | str) -> Column:
    """The trimmed text read as DOUBLE when it is a plain decimal number (no NaN/Infinity)."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast("double"))


def amount_text(amount: Column | str) -> Column:
    """A DOUBLE amount as the shortest decimal that reads back to the same value.

    The form is the JVM's: ``56.0``, ``1234.56``, ``1.2345678E7``, ``-0.5``.
    """
    return as_column(amount).cast("double").cast("string")


def written_units(amount: Column | str) -> Column:
    """Whole euros of an amount text in any usual notation, as DECIMAL(38,0).

    Spaces part thousands, as does whichever of ``.`` and ``,`` comes first
    where there are both; a comma left is the decimal point.  Exponents are
    read.  ``1 234,56``, ``1,234.56`` and ``1.234,56E0`` give 1234.  What isn't
    a number then, or isn't below 10^18 in size, gives NULL.
    """
    text = F.translate(as_column(amount), " \u00a0\u202f", "")
    point_last = F.length(F.substring_index(text, ".", -1)) < F.length(F.substring_index(text, ",", -1))
    both = text.contains(".") & text.contains(",")
    one_kind = F.when(both & point_last, F.translate(text, ",", "")).when(both, F.translate(text, ".", "")).otherwise(text)
    number = F.translate(one_kind, ",", ".")
    value = F.when(number.rlike(PLAIN_NUMBER_PATTERN), number.try_cast("decimal(38,19)"))
    whole = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).cast("decimal(38,0)")
    return F.when(F.abs(whole) < F.lit(10**18), whole)
