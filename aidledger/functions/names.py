"""Comparing names that differ only in how they are written."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def common_text(text: str) -> str:
    """``text`` without outer spaces, in lower case and canonically composed."""
    return unicodedata.normalize("NFC", text.strip(" ").lower())


def common_form(text: Column | str) -> Column:
    """:func:`common_text` of a text column; NULL stays NULL.

    Spark can't compose characters, so this runs in Python; apply it to distinct texts.
    """

    @F.pandas_udf("string")
    def formed(texts: pd.Series) -> pd.Series:
        return texts.map(common_text, na_action="ignore")

    return formed(text)
