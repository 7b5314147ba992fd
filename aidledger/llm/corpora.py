"""The corpus jobs: each applies one operator to whole tables.

Every job takes a session and the folder that holds the tables and returns one
digest row per document, page, conversation or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.llm import (
    chats,
    conversation_repair,
    exact_duplicates,
    language,
    licenses,
    near_duplicates,
    packing,
    page_text,
    periodic_runs,
    personal_data,
    pieces,
    token_files,
    vector_search,
)
from aidledger.llm.storage import limit_batches
from aidledger.sources.tables import DOCUMENTS, new_work_dir, read_table, stored

#: Documents whose id falls into this remainder are held out when languages are learned.
HELD_OUT = "pmod(crc32(cast(cast(doc_id AS string) AS binary)), 4) = 2"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their sequence of at most 2048 tokens and place in it."""
    return packing.pack_documents(read_table(spark, tables_dir, DOCUMENTS))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents take no part in learning."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    model = language.learn_dictionaries(docs.where(f"NOT ({HELD_OUT})"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    return exact_duplicates.find_copies(read_table(spark, tables_dir, DOCUMENTS))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near duplicates."""
    return near_duplicates.find_near_duplicates(read_table(spark, tables_dir, DOCUMENTS))


#: A struct of ``kind``, ``start`` and ``end`` as text.
SPAN_TEXT = "concat_ws(':', s.kind, s.start, s.end)"


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data: counts and checksum of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    found = personal_data.find_personal_data(docs).withColumn("base", F.expr("filter(personal_data, s -> NOT s.added)"))
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    joined = F.expr(f"array_join(transform(base, s -> {SPAN_TEXT}), ',')")
    every = F.expr(f"array_join(transform(personal_data, s -> {SPAN_TEXT}), ',')")
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), every.alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others of highest inner product in steps of 1/64."""
    rows = read_table(spark, tables_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's piece ids, counted and summed up, and whether they decode to the same text."""
    docs = limit_batches(read_table(spark, tables_dir, DOCUMENTS)).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.withColumn("coded", pieces.round_trip(F.col("text"))).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_ids"),
        F.xxhash64("coded.ids").alias("ids_hash"),
        (F.col("coded.decoded") == F.col("text")).alias("same_text"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's licence phrases and notices."""
    return licenses.scan_licenses(read_table(spark, tables_dir, DOCUMENTS))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted for training, as checksums of what is read back from it."""
    return chats.conversation_digests(chats.format_conversations(conversations))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's main text and its length."""
    pages = page_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's faults, the cost and edits of its cheapest repair, and a checksum of the repaired turns.

    ``conversations`` has the ``conv_id`` of all that are to be reported on.
    Those without any turn left have nothing to repair.
    """
    audits = stored(conversation_repair.audit_conversations(turns), "conversation-audits")
    digests = conversation_repair.turn_digests(conversation_repair.repair_conversations(turns, audits))
    nothing = {name: 0 for name in audits.columns[1:-1]} | {"audit": ""}
    found = conversations.join(audits, "conv_id", "left").fillna(nothing).join(digests, "conv_id", "left")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))


#: The run of the greatest length for its period; of equal ones the first.
LONGEST_RUN = """reduce(runs, cast(null AS struct<start: bigint, length: bigint, period: bigint>),
    (best, r) -> if(best IS NULL OR r.length * best.period > best.length * r.period, r, best))"""


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: their number, the most repetitive one, and checksums of
    all runs and of the text without the repetitions."""
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')"
    found = periodic_runs.collapse_runs(docs).withColumn("longest", F.expr(LONGEST_RUN))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' token ids written as flat files, and each document's place and checksum there."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, DOCUMENTS), folder)
    return token_files.document_digests(spark, folder)
