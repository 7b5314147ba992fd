"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes all that the one before kept.  Documents without a clear
language go, then copies, then near copies; personal data is masked; what is
left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidledger.llm import exact_duplicates, language, near_duplicates, packing, personal_data
from aidledger.sources.tables import DOCUMENTS, read_table, stored


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.keep_identified(docs, language.learn_dictionaries(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_duplicates.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with personal data masked."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces with their training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
