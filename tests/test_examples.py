"""Small worked examples: two-row aggregations, keyed round trips and lookups."""

import os

from aidledger.functions.messages import PRODUCER_ORDER, PRODUCER_SEPARATOR
from aidledger.operators import aggregates, messages, ranking
from aidledger.sources import catalog
from aidledger.sources.keyed_table import KeyedTable

RECORD_SCHEMA = "key string, commune string, amount double, beneficiary string"
# Made-up keyed records in the shape the ingest stores.
RECORDS = [
    ("k1", "VALBRUNE", 41.5, "FERME DES TROIS SAULES"),
    ("k2", "SAINT ORLAC", 73.0, "EARL DU GRAND PRE"),
]


def _rank(spark, rows):
    df = spark.createDataFrame(rows, "commune string, amount string")
    totals = aggregates.group_totals(df, ["commune"])
    ranked = ranking.ranked(totals, ranking.descending_totals_order("total", "commune"))
    return [tuple(r) for r in ranked.orderBy("position").collect()]


def test_two_communes_rank_by_total(spark):
    assert _rank(spark, [("eastham", "12"), ("westford", "70")]) == [("westford", 70, 1), ("eastham", 12, 2)]


def test_tied_communes_rank_by_name(spark):
    assert _rank(spark, [("eastham", "1"), ("westford", "1")]) == [("eastham", 1, 1), ("westford", 1, 2)]


def test_lookups_on_null_totals(spark):
    totals = spark.createDataFrame([("a", 5), ("b", 9), ("c", None)], "commune string, total bigint")
    order = [r.commune for r in ranking.ranked(totals, ranking.descending_totals_order("total", "commune")).orderBy("position").collect()]
    assert order == ["b", "a", "c"]
    assert [r.commune for r in ranking.lowest(totals, "total", "commune").collect()] == ["c"]
    assert [r.commune for r in ranking.lowest(totals, "total", "commune", skip_null=True).collect()] == ["a"]
    assert [r.commune for r in ranking.highest(totals, "total", "commune").collect()] == ["b"]
    empty = totals.limit(0)
    assert ranking.lowest(empty, "total", "commune").count() == 0
    assert ranking.highest(empty, "total", "commune").count() == 0


def test_records_round_trip_through_the_catalog(spark, work_dir):
    df = spark.createDataFrame(RECORDS, RECORD_SCHEMA)
    catalog.write_table(df, "aid_examples", "records", os.path.join(work_dir, "aid_examples.db"))
    assert sorted(tuple(r) for r in catalog.read_table(spark, "aid_examples", "records").collect()) == RECORDS


def test_records_round_trip_through_the_keyed_table_in_key_order(spark, work_dir):
    table = KeyedTable(spark, os.path.join(work_dir, "table"))
    table.replace(spark.createDataFrame(RECORDS, RECORD_SCHEMA))
    assert [tuple(r) for r in table.read_ordered().collect()] == RECORDS


def test_producer_layout_is_not_the_stream_layout(spark):
    df = spark.createDataFrame(RECORDS, RECORD_SCHEMA)
    produced = messages.encode_records(df, PRODUCER_SEPARATOR, PRODUCER_ORDER)
    assert sorted(r.value for r in produced.collect()) == [
        "k1_41.5_VALBRUNE_FERME DES TROIS SAULES",
        "k2_73.0_SAINT ORLAC_EARL DU GRAND PRE",
    ]
    as_stream = messages.decode_messages(produced, keep=())
    assert {r.error for r in as_stream.collect()} == {"field_count"}
    back = messages.decode_messages(produced, separator=PRODUCER_SEPARATOR, order=PRODUCER_ORDER, keep=())
    assert sorted(tuple(r)[:4] for r in back.collect()) == RECORDS
