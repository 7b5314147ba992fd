"""The word tokenizer used on beneficiary names, commune names and documents.

A separator is any character other than an ASCII letter, digit or ``_``
(so accented letters separate words: ``Prémont`` gives ``Pr`` and ``mont``).
The run of separators at the end of the text is removed, then the rest is
split at every single separator, so adjacent or leading separators give empty
tokens.  Empty text gives one empty token; text made only of separators, and
NULL, give none.  Case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidledger.functions.columns import as_column

SEPARATOR = "[^A-Za-z0-9_]"
WORD_RUN = "[A-Za-z0-9_]+"

# Everything up to the last word character.  ".*" runs to the end and backs
# off over the final separators only, so the cost is linear in the text.
_BODY = "(?s)^(.*[A-Za-z0-9_])"
_ONLY_SEPARATORS = "^[^A-Za-z0-9_]+\\z"


def word_tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``text``; NULL text gives an empty array.

    Each branch evaluates its own expression once: the cheap all-separator
    test fails at the first word character, and the body is extracted only
    for text that has one.
    """
    text = as_column(text)
    empty = F.array().cast("array<string>")
    body = F.regexp_extract(text, _BODY, 1)
    return (
        F.when(text.isNull(), empty)
        .when(text == "", F.array(F.lit("")))
        .when(text.rlike(_ONLY_SEPARATORS), empty)
        .otherwise(F.split(body, SEPARATOR, -1))
    )


def word_runs(text: Column | str) -> Column:
    """ARRAY<STRING> of the non-empty tokens of ``text``, in order.

    The non-empty tokens of :func:`word_tokens` are exactly the maximal runs
    of word characters, so counts of non-empty tokens need no split and no
    trailing-separator pass: one scan per text.
    """
    return F.regexp_extract_all(as_column(text), F.lit(WORD_RUN), 0)
