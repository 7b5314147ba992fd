"""Exact duplicates by sorting the contents.

Texts are normalised and range-partitioned at sampled splitters, sorted inside
each partition so that equal texts stand next to each other, and neighbours
are compared in full.  Every step is a built-in Spark operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.storage import without_ids
from aidledger.sources.tables import stored

#: A text is frequent when more than one row in this many holds it, so there
#: are fewer frequent texts than this.
FREQUENT_SHARE = 1000
SALTS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Columns: ``doc_id``; ``keep_id``, the smallest id among equal texts;
    ``group_size``, the number of rows with that text; ``kept``, true for the
    one row that stays; and ``text_sha256`` of the normalised text.  Rows that
    repeat an id and its text count as copies of which one stays; null ids
    come last.  An empty table gives no rows.  Other columns aren't read.

    The splitters are sampled from each text's first bytes and a checksum, so
    they stay small; the comparison that decides is on the full text.  A text
    that a large share of the rows hold is sorted in ``SALTS`` runs, whose
    first rows are then compared in full.
    """
    body = normalised(F.col("text"))
    frequent = _frequent_texts(docs.select(F.xxhash64(body).alias("digest")))
    salt = F.lit(0).cast("bigint")
    if frequent:
        salt = F.when(F.col("digest").isin(frequent), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(salt)
    rows = (
        docs.select("doc_id", body.alias("body"))
        .select("*", F.substring("body", 1, 16).alias("lead"), F.xxhash64("body").alias("digest"))
        .withColumn("salt", salt)
        .repartitionByRange("lead", "digest", "salt")
    )
    equal = Window.partitionBy("lead", "digest", "salt", "body")
    runs = rows.select(
        "doc_id", "body", "digest", "salt",
        F.min("doc_id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        F.row_number().over(equal.orderBy(F.col("doc_id").asc_nulls_last())).alias("place"),
    )
    first = F.col("place") == 1
    if not frequent:
        return runs.select("doc_id", "keep_id", "group_size", first.alias("kept"), F.sha2("body", 256).alias("text_sha256"))
    return _merge_runs(runs, first & F.col("digest").isin(frequent))


def _frequent_texts(digests: DataFrame) -> list[int]:
    """Checksums of the texts that more than one row in ``FREQUENT_SHARE`` holds."""
    least = max(digests.count() / FREQUENT_SHARE, SALTS)
    return [row["digest"] for row in digests.groupBy("digest").count().where(F.col("count") > least).collect()]


def _merge_runs(runs: DataFrame, leads_frequent: Column) -> DataFrame:
    """Joins the runs of each frequent text; there are at most ``FREQUENT_SHARE * SALTS`` runs."""
    runs = stored(
        runs.select(
            "doc_id", "keep_id", "group_size", "place", "digest", "salt",
            F.sha2("body", 256).alias("text_sha256"),
            F.when(leads_frequent, F.col("body")).alias("body"),
        ),
        "text-runs",
    )
    leads = runs.where(F.col("body").isNotNull())
    whole = leads.groupBy("body").agg(
        F.min("keep_id").alias("first_id"), F.sum("group_size").alias("rows"), F.first("text_sha256").alias("text_sha256")
    )
    merged = runs.drop("body").join(F.broadcast(whole.drop("body")), "text_sha256", "left")
    keep_id = F.coalesce("first_id", "keep_id")
    return merged.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("rows", "group_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("keep_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the smallest id, and all its columns.

    ``doc_id`` must name one text; rows that repeat an id and its text become one.
    Rows without an id can't be told apart by it, so all of them stay.
    """
    copies = stored(find_copies(docs).where(~F.col("kept")).select("doc_id", "keep_id"), "text-copies")
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if copies.where(same_id).head(1):
        docs = docs.dropDuplicates(["doc_id", "text"])
    return without_ids(docs, copies.where(~same_id).select("doc_id"))
