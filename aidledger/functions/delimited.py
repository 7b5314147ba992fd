"""Column expressions that split one delimited line into its fields.

The export files are ``;``-delimited with double-quote quoting.  A field that
starts with ``"`` is quoted: it runs to the next lone ``"`` (or the end of the
line), may hold the separator, and ``""`` inside it stands for ``"``; any text
after the closing quote is kept as plain text.  Quotes elsewhere are plain
characters.  An empty unquoted field is NULL, while ``""`` is empty text.

The split is one regular-expression scan per line (``regexp_extract_all``)
plus a ``transform`` over the resulting array, so it runs in the JVM and in
linear time in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidledger.functions.columns import as_column

BYTE_ORDER_MARK = "\ufeff"


def _field_pattern(separator: str) -> str:
    if len(separator) != 1:
        raise ValueError("the separator must be one character")
    sep = f"\\x{{{ord(separator):x}}}"
    # Each match is a separator and the field after it (the line is scanned
    # with one separator put in front).  The quoted form is tried first; its
    # body is possessive, so nothing backtracks, and a separator inside quotes
    # is consumed with the field, never taken for a field start.
    return f'(?s){sep}("(?:[^"]|"")*+(?:"|\\z)[^{sep}]*|[^{sep}]*)'


def strip_line_end(line: Column | str) -> Column:
    """Remove one final carriage return."""
    return F.regexp_replace(as_column(line), "\\r\\z", "")


def strip_byte_order_mark(line: Column | str) -> Column:
    """Remove a leading U+FEFF."""
    return F.regexp_replace(as_column(line), "^" + BYTE_ORDER_MARK, "")


def raw_fields(line: Column | str, separator: str = ";") -> Column:
    """ARRAY<STRING> of the raw field texts of a line, quotes still in place."""
    pattern = _field_pattern(separator)
    return F.regexp_extract_all(F.concat(F.lit(separator), as_column(line)), F.lit(pattern), 1)


def unquote_field(field: Column) -> Column:
    """Value of one raw field: unquoted and unescaped; empty unquoted text is NULL."""
    body = F.regexp_extract(field, '(?s)^"((?:[^"]|"")*+)"?(.*)\\z', 1)
    rest = F.regexp_extract(field, '(?s)^"((?:[^"]|"")*+)"?(.*)\\z', 2)
    quoted = F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)
    return (
        F.when(field.startswith('"'), quoted)
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def split_fields(line: Column | str, separator: str = ";") -> Column:
    """ARRAY<STRING> of the field values of a delimited line (see module doc)."""
    return F.transform(raw_fields(line, separator), unquote_field)
