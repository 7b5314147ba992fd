"""Jobs over the tables: SQL-stated results in DuckDB, the rest against plain Python."""

import collections
import math
import os

import duckdb
import pandas as pd
import pytest

from aidledger.plans import comparisons, documents, exports, messages, payments, ranking_job, streams
from tests import brute_force

SQL_QUERIES = [
    (payments, name, name.upper() + "_SQL")
    for name in [
        "commune_totals", "sorted_commune_totals", "aid_scheme_totals", "top_communes", "bottom_communes",
        "highest_total_commune", "lowest_total_commune", "large_payments",
        "large_payments_by_commune", "payments_above_threshold", "whole_unit_amounts",
        "distinct_payment_rows", "repeated_payment_rows", "payment_table_counts",
        "commune_totals_exact_cents", "postal_code_totals", "commune_postal_totals",
        "beneficiary_totals", "unreadable_amounts_by_commune", "payment_validation",
        "beneficiary_token_counts", "commune_token_counts", "tokenize_beneficiaries",
        "describe_payment_columns", "project_payment_columns",
    ]
] + [
    (comparisons, name, name.upper() + "_SQL")
    for name in [
        "beneficiary_aid_concentration", "commune_total_reconciliation", "commune_name_variants", "unusual_payments",
        "records_reverted_by_resends", "unread_amount_impact", "record_payment_matches",
    ]
] + [
    (documents, "document_token_counts", "DOCUMENT_TOKEN_COUNTS_SQL"),
    (documents, "tokenize_documents", "TOKENIZE_DOCUMENTS_SQL"),
    (messages, "decode_messages", "DECODE_MESSAGES_SQL"),
    (messages, "decoded_with_key", "DECODED_WITH_KEY_SQL"),
    (messages, "keyed_upsert_overwrite", "KEYED_UPSERT_OVERWRITE_SQL"),
    (messages, "keyed_batch_upsert", "KEYED_BATCH_UPSERT_SQL"),
    (messages, "keyed_commune_totals", "KEYED_COMMUNE_TOTALS_SQL"),
    (messages, "keyed_record_history", "KEYED_RECORD_HISTORY_SQL"),
    (messages, "topic_delivery_report", "TOPIC_DELIVERY_REPORT_SQL"),
    (messages, "decode_alternate_layout", "DECODE_ALTERNATE_LAYOUT_SQL"),
    (messages, "keyed_table_scan", "KEYED_TABLE_SCAN_SQL"),
    (messages, "keyed_store_roundtrip", "KEYED_STORE_ROUNDTRIP_SQL"),
    (messages, "cells_to_records", "CELLS_TO_RECORDS_SQL"),
    (messages, "keyed_write_by_mapping", "KEYED_WRITE_BY_MAPPING_SQL"),
    (messages, "message_roundtrip", "MESSAGE_ROUNDTRIP_SQL"),
    (messages, "catalog_table_roundtrip", "KEYED_TABLE_SCAN_SQL"),
    (messages, "payments_table_scan", "PAYMENTS_SCAN_SQL"),
    (messages, "payments_folder_export", "PAYMENTS_SCAN_SQL"),
    (streams, "keyed_stream_ingest", "KEYED_BATCH_UPSERT_SQL"),
    (streams, "micro_batch_decode_sink", "ACCEPTED_MESSAGES_SQL"),
    (streams, "stream_commune_totals", "STREAM_COMMUNE_TOTALS_SQL"),
    (streams, "stream_ingest_counts", "STREAM_INGEST_COUNTS_SQL"),
]


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "as_tuple"):
        return round(float(value), 4)
    if isinstance(value, pd.Timestamp) or hasattr(value, "tzinfo"):
        return pd.Timestamp(value).tz_localize(None) if pd.Timestamp(value).tzinfo else pd.Timestamp(value)
    return value


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for table in ["aid_payments", "aid_messages", "aid_records", "aid_export_lines", "documents"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return con


@pytest.mark.parametrize("module,name,sql", SQL_QUERIES, ids=[n for _, n, _ in SQL_QUERIES])
def test_query_matches_sql(spark, tables_dir, duck, module, name, sql):
    got = getattr(module, name)(spark, tables_dir).collect()
    statement = getattr(module, sql, None) or getattr(messages, sql)
    expected = duck.execute(statement).fetchall()
    assert _bag(got) == _bag(expected)


def test_ranking_job_reads_csv_and_writes_one_ordered_file(spark, tables_dir, work_dir):
    import glob
    import os

    from pyspark.sql import functions as F

    payments_df = payments.payments(spark, tables_dir)
    source = os.path.join(work_dir, "exports")
    renamed = payments_df.select(
        F.col("postal_code").alias("Code postal de la commune de residence"),
        F.col("beneficiary").alias("NOM PRENOM OU RAISON SOCIALE"),
        F.col("commune").alias("Libelle De La Commune De Residence"),
        F.col("amount").alias("MONTANT TOTAL"),
    )
    renamed.write.options(sep=";", header="true", quote='"', escape='"', emptyValue='""',
                          ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(source)
    out = os.path.join(work_dir, "ranking_csv")
    result = ranking_job.run_commune_ranking(spark, source, out, work_dir=work_dir)
    expected = payments.sorted_commune_totals(spark, tables_dir).collect()
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, expected), key=repr)
    (part,) = glob.glob(os.path.join(out, "part-*"))
    back = spark.read.schema("commune string, total bigint").options(
        quote='"', escape='"', emptyValue="\u0000").csv(part).collect()
    ordered = [(r.commune, r.total) for r in sorted(expected, key=lambda r: r.position)]
    assert [("" if c == "\u0000" else c, t) for c, t in back] == ordered
    with pytest.raises(ValueError):
        ranking_job.run_commune_ranking(spark, source, "")


def test_ranking_from_exports_matches_scan(spark, tables_dir):
    ranked = exports.commune_aid_ranking_from_exports(spark, tables_dir).collect()
    rows = exports.export_csv_scan(spark, tables_dir).collect()
    totals = collections.defaultdict(lambda: None)
    seen = set()
    for r in rows:
        seen.add(r.commune)
        units = brute_force.whole_units(r.amount)
        if units is not None:
            totals[r.commune] = (totals[r.commune] or 0) + units
    assert {r.commune: r.total for r in ranked} == {c: totals[c] for c in seen}
    assert sorted(r.position for r in ranked) == list(range(1, len(seen) + 1))


def test_decode_messages_matches_rule(spark, small_tables_dir):
    got = messages.decode_messages(spark, small_tables_dir).collect()
    table = pd.read_parquet(f"{small_tables_dir}/aid_messages.parquet")
    expected = []
    for r in table.itertuples():
        value = None if r.value is None or (isinstance(r.value, float) and math.isnan(r.value)) else r.value
        fields, error = brute_force.decode(value)
        decoded = (fields["key"], fields["commune"], fields["amount"], fields["beneficiary"]) if fields else (None,) * 4
        expected.append((r.topic, r.topic_partition, r.msg_offset, *decoded, error))
    assert _bag(got) == _bag(expected)


def test_keyed_stream_ingest_equals_batch_upsert(spark, small_tables_dir):
    stream_result = streams.keyed_stream_ingest(spark, small_tables_dir).collect()
    batch_result = messages.keyed_batch_upsert(spark, small_tables_dir).collect()
    assert _bag(stream_result) == _bag(batch_result)
    assert [r.key for r in stream_result] == sorted(r.key for r in stream_result)


def test_cells_and_messages_round_trip(spark, small_tables_dir):
    records = messages.records(spark, small_tables_dir).collect()
    with_fields = [r for r in records if any(v is not None for v in tuple(r)[1:])]
    assert _bag(messages.cells_to_records(spark, small_tables_dir).collect()) == _bag(with_fields)
    encodable = [r for r in records if all(v is not None for v in r) and ":" not in r.key + r.commune]
    assert _bag(messages.message_roundtrip(spark, small_tables_dir).collect()) == _bag(encodable)
    encoded = {r.key: r.value for r in messages.records_to_messages(spark, small_tables_dir).collect()}
    assert encoded == {
        r.key: f"{r.key}:{r.commune}:{brute_force.java_double_text(r.amount)}:{r.beneficiary}" for r in encodable
    }


def test_catalog_and_folder_round_trips(spark, small_tables_dir):
    assert _bag(messages.catalog_table_roundtrip(spark, small_tables_dir).collect()) == _bag(
        messages.records(spark, small_tables_dir).collect()
    )
    original = _bag(payments.payments(spark, small_tables_dir).collect())
    assert _bag(messages.payments_table_scan(spark, small_tables_dir).collect()) == original
    assert _bag(messages.payments_folder_export(spark, small_tables_dir).collect()) == original


def test_document_tokens_match_rule(spark, small_tables_dir):
    got = documents.tokenize_documents(spark, small_tables_dir).collect()
    table = pd.read_parquet(f"{small_tables_dir}/documents.parquet")
    expected = [
        (int(r.doc_id), i + 1, token)
        for r in table.itertuples()
        for i, token in enumerate(brute_force.tokens(r.text))
    ]
    assert _bag(got) == _bag(expected)


_ODD_QUERIES = [q for q in SQL_QUERIES if q[0] is not streams]


@pytest.fixture(scope="module")
def odd_duck():
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for table in ["aid_payments", "aid_messages", "aid_records", "aid_export_lines", "documents"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{odd}/{table}.parquet'")
    return odd, con


@pytest.mark.parametrize("module,name,sql", _ODD_QUERIES, ids=[n for _, n, _ in _ODD_QUERIES])
def test_query_matches_sql_on_odd_rows(spark, odd_duck, module, name, sql):
    odd, con = odd_duck
    got = getattr(module, name)(spark, odd).collect()
    statement = getattr(module, sql, None) or getattr(messages, sql)
    assert _bag(got) == _bag(con.execute(statement).fetchall())
