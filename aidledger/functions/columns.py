"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Accept a column name or a Column."""
    return value if isinstance(value, Column) else F.col(value)


_REGEX_META = ".$|()[{^?*+\\"


def regex_literal(text: str) -> str:
    """Quote ``text`` so a Java regular expression matches it literally.

    A single character is given as itself (or backslash-escaped when it is a
    regex metacharacter), the form for which the JVM's ``String.split`` skips
    compiling a pattern on every row.
    """
    if len(text) == 1 and not text.isalnum():
        return "\\" + text if text in _REGEX_META else text
    if len(text) == 1:
        return text
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
