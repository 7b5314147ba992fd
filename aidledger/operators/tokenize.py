"""One row per word token of a text column, and token frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.functions.tokens import word_runs, word_tokens


def tokenize(
    df: DataFrame,
    text: str,
    keep: Sequence[str] = (),
    position: str = "token_no",
    token: str = "token",
    keep_empty: bool = True,
) -> DataFrame:
    """Expand ``text`` into one row per token, with its 1-based ``position``.

    ``keep`` names the columns carried to every token row.  With
    ``keep_empty=False`` empty tokens are dropped (positions are unchanged).
    """
    exploded = df.select(
        *[F.col(c) for c in keep],
        F.posexplode(word_tokens(text)).alias("__pos", token),
    )
    out = exploded.select(
        *[F.col(c) for c in keep],
        (F.col("__pos") + 1).cast("int").alias(position),
        F.col(token),
    )
    return out if keep_empty else out.where(F.col(token) != "")


def token_counts(df: DataFrame, text: str, name: str = "n") -> DataFrame:
    """Occurrences of each non-empty token over all rows (case matters)."""
    tokens = df.select(F.explode(word_runs(text)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias(name))


def token_document_counts(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per non-empty token: occurrences ``n`` and documents containing it ``n_docs``.

    ``doc_id`` must be unique.  Each document gives all its tokens, then each
    distinct one again, so a single aggregation by token, already combined
    inside each task, yields both counts.
    """
    runs = df.select(word_runs(text).alias("__runs"))
    lists = runs.select(F.inline(F.array(
        F.struct(F.lit(False).alias("__distinct"), F.col("__runs").alias("__tokens")),
        F.struct(F.lit(True).alias("__distinct"), F.array_distinct("__runs").alias("__tokens")),
    )))
    # Bare tokens are cheaper to unfold than pairs of a token and its mark.
    tokens = lists.select("__distinct", F.explode("__tokens").alias("token"))
    return tokens.groupBy("token").agg(F.count_if(~F.col("__distinct")).alias("n"), F.count_if("__distinct").alias("n_docs"))
