"""The physical plans keep the properties the jobs rely on at scale."""

import pytest

from aidledger.operators import exports
from aidledger.plans import comparisons, documents, messages, payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_totals_read_two_columns_and_aggregate_before_the_shuffle(spark, tables_dir):
    plan = _plan(payments.commune_totals(spark, tables_dir))
    assert "ReadSchema: struct<commune:string,amount:string>" in plan
    assert "partial_sum" in plan


def test_ranking_reuses_one_fixed_range_shuffle(spark, tables_dir):
    df = payments.sorted_commune_totals(spark, tables_dir)
    df.collect()
    plan = _plan(df)
    assert "REPARTITION_BY_NUM" in plan
    assert "ReusedExchange" in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_does_not_sort_everything(spark, tables_dir):
    plan = _plan(payments.top_communes(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_keyed_merge_is_one_aggregation_without_join(spark, tables_dir):
    df = messages.keyed_upsert_overwrite(spark, tables_dir)
    optimized = _optimized(df)
    assert "Join" not in optimized
    assert "partial_max_by" in _plan(df)


def test_export_headers_are_broadcast_or_salted(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/aid_export_lines.parquet")
    small = _plan(exports.export_rows(exports.classify_lines(lines)))
    assert "BroadcastHashJoin" in small
    salted = _optimized(exports.export_rows(exports.classify_lines(lines, max_broadcast_rows=0)))
    assert "__salt" in salted


def test_header_lines_are_filtered_at_the_scan(spark, tables_dir):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{tables_dir}/aid_export_lines.parquet")
    clean = lines.select("file_name", "line_no", "line", F.col("line").alias("__text"))
    assert "EqualTo(line_no,1)" in _plan(exports._file_headers(clean))


@pytest.mark.parametrize(
    "job",
    [
        payments.commune_totals,
        payments.large_payments,
        payments.beneficiary_token_counts,
        documents.document_token_counts,
        messages.decode_messages,
        messages.keyed_batch_upsert,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_of_wide_rows_shares_one_range_shuffle(spark, tables_dir):
    df = payments.aid_scheme_totals(spark, tables_dir)
    df.collect()
    plan = _plan(df)
    shuffles = [line for line in plan.split("Initial Plan")[0].splitlines() if "Exchange rangepartitioning" in line]
    assert sorted("ReusedExchange" in line for line in shuffles) == [False, True], shuffles


def test_nearest_payments_are_found_by_growing_frames(spark, tables_dir):
    plan = _plan(comparisons.record_payment_matches(spark, tables_dir))
    assert "RangeFrame, unboundedpreceding$(), currentrow$()" in plan
    assert "currentrow$(), unboundedfollowing$()" not in plan
