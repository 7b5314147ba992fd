"""The word tokenizer over a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidledger.operators import tokenize
from aidledger.sources.tables import DOCUMENTS, read_table


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document token: doc_id, the token's 1-based place and the token."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    return tokenize.tokenize(docs, "text", keep=["doc_id"])


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty token: occurrences and number of documents containing it."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    return tokenize.token_document_counts(docs, "doc_id", "text")


DOCUMENT_TOKEN_COUNTS_SQL = r"""
SELECT token, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, unnest(string_split_regex(body, '[^A-Za-z0-9_]')) AS token
      FROM (SELECT doc_id, text, regexp_replace(text, '[^A-Za-z0-9_]+$', '') AS body
            FROM documents WHERE text IS NOT NULL)
      WHERE text = '' OR body <> '')
WHERE token <> '' GROUP BY token
"""

TOKENIZE_DOCUMENTS_SQL = r"""
WITH t AS (
  SELECT doc_id,
         CASE WHEN text IS NULL THEN []
              WHEN text = '' THEN ['']
              WHEN regexp_replace(text, '[^A-Za-z0-9_]+$', '') = '' THEN []
              ELSE string_split_regex(regexp_replace(text, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]')
         END AS toks
  FROM documents)
SELECT doc_id, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS token_no, unnest(toks) AS token
FROM t
"""
