"""Streaming jobs: the keyed ingest equals the batch merge, across restarts and replays."""

import datetime
import os
import shutil
import time

import pytest

from aidledger.operators import keyed
from aidledger.operators import messages as msg
from aidledger.sources.keyed_table import KeyedTable
from aidledger.plans import streams
from aidledger.sources.tables import (
    EXPORT_LINES, MESSAGE_SCHEMA, MESSAGES, PAYMENT_SCHEMA, PAYMENTS, RECORD_SCHEMA, RECORDS, read_table, stream_table,
)
from aidledger.streaming import jobs
from aidledger.streaming.batches import drain, latest_snapshot, read_batches
from aidledger.streaming.ingest import start_topic_ingest
from aidledger.operators import aggregates, ranking

FAST = "0 seconds"


def _landing(spark, tables_dir, work_dir, waves=2):
    """Write the messages as several files, oldest first, in ``waves`` groups of folders."""
    messages = read_table(spark, tables_dir, MESSAGES)
    landing = os.path.join(work_dir, "landing")
    order = ["msg_ts", "topic", "topic_partition", "msg_offset"]
    messages.repartitionByRange(4, *order).write.parquet(landing)
    return landing


def _batch_answer(spark, tables_dir):
    messages = read_table(spark, tables_dir, MESSAGES)
    decoded = msg.decode_messages(messages, keep=("topic", "topic_partition", "msg_offset", "msg_ts"))
    merged = keyed.merge_latest(read_table(spark, tables_dir, RECORDS), msg.accepted_records(decoded))
    return sorted(tuple(r) for r in merged.collect())


def test_stream_ranking_equals_batch_ranking(spark, small_tables_dir, work_dir):
    payments = read_table(spark, small_tables_dir, PAYMENTS)
    landing = os.path.join(work_dir, "payments")
    payments.repartition(3).write.parquet(landing)
    stream = (
        spark.readStream.schema(payments.schema).option("maxFilesPerTrigger", "1").parquet(landing)
    )
    output = os.path.join(work_dir, "ranking")
    drain(jobs.start_commune_ranking(stream, output, os.path.join(work_dir, "_checkpoint"), FAST))
    got = sorted((tuple(r) for r in latest_snapshot(spark, output).collect()), key=repr)
    batch = ranking.ranked(aggregates.group_totals(payments, ["commune"]),
                           ranking.descending_totals_order("total", "commune"))
    assert got == sorted((tuple(r) for r in batch.collect()), key=repr)


def _message(spark, path, offset, key):
    """Lands one message, made up for the test."""
    value = _value_of(spark, key)
    row = [("t", 0, offset, datetime.datetime(2026, 1, 1, 0, offset), None, value)]
    spark.createDataFrame(row, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _value_of(spark, key):
    record = spark.createDataFrame([(key, "Vauclair", 10.0, "Ferme Test")], RECORD_SCHEMA)
    return msg.encode_records(record).first()["value"]


def test_messages_landed_while_the_job_was_down_are_applied(spark, work_dir):
    landing, table = os.path.join(work_dir, "landing"), os.path.join(work_dir, "keyed")
    _message(spark, landing, 1, "old")
    time.sleep(0.05)
    start = lambda **more: drain(start_topic_ingest(spark, ["t"], table, landing_path=landing, trigger_interval=FAST, **more))
    start()
    time.sleep(0.05)
    _message(spark, landing, 2, "while-down")
    start()
    assert [r.key for r in KeyedTable(spark, table).read().collect()] == ["while-down"]


@pytest.mark.parametrize("job", [
    streams.stream_audit_log, streams.micro_batch_decode_sink, streams.stream_message_rejects, streams.topic_value_scan,
    streams.stream_commune_totals, streams.stream_ingest_counts, streams.stream_commune_ranking, streams.stream_export_ingest,
], ids=lambda job: job.__name__)
def test_streams_over_empty_tables_give_no_rows(spark, small_tables_dir, work_dir, job):
    for name in (MESSAGES, RECORDS, PAYMENTS, EXPORT_LINES):
        read_table(spark, small_tables_dir, name).limit(0).write.parquet(f"{work_dir}/{name}.parquet")
    empty = job(spark, work_dir)
    assert empty.count() == 0
    assert empty.columns


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_every_part_file_of_a_table(spark, small_tables_dir, work_dir, parts):
    tables = small_tables_dir
    if parts > 1:
        tables = f"{work_dir}/tables"
        for name in (MESSAGES, PAYMENTS, EXPORT_LINES):
            read_table(spark, small_tables_dir, name).repartition(parts).write.parquet(f"{tables}/{name}.parquet")
    found = {
        MESSAGES: streams.message_stream(spark, tables),
        PAYMENTS: stream_table(spark, tables, PAYMENTS, PAYMENT_SCHEMA),
        EXPORT_LINES: stream_table(spark, tables, EXPORT_LINES, streams.EXPORT_LINES_SCHEMA),
    }
    for name, stream in found.items():
        output = f"{work_dir}/{name}"
        writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", f"{output}-checkpoint")
        drain(writer.start())
        assert spark.read.parquet(output).count() == read_table(spark, small_tables_dir, name).count() > 0


def test_export_lines_wait_for_their_header_and_keep_it(spark, work_dir):
    names = "CODE POSTAL DE LA COMMUNE DE RESIDENCE;NOM PRENOM OU RAISON SOCIALE;LIBELLE DE LA COMMUNE DE RESIDENCE;MONTANT TOTAL"
    turned = ";".join(reversed(names.split(";")))
    waves = [  # made-up export lines
        [("a", 1, names), ("a", 2, "1;Ann;Ay;10"), ("b", 3, "30;By;Bob;3")],
        [("a", 3, "1;Abe;Ay;20"), ("b", 2, "20;By;Bea;2"), ("c", 2, "5;Cy;Cal;7")],
        [("b", 1, turned), ("b", 4, "40;By;Ben;4")],
        [("a", 4, "1;Al;Ay;30"), ("b", 5, "50;By;Bo;5")],
    ]
    landing, output, checkpoint = (os.path.join(work_dir, name) for name in ("landing", "payments", "checkpoint"))

    def ingest():
        lines = spark.readStream.schema(streams.EXPORT_LINES_SCHEMA).parquet(landing)
        drain(jobs.start_export_ingest(lines, output, checkpoint, FAST))
        return sorted((r.file_name, r.line_no, r.beneficiary, r.amount) for r in read_batches(spark, output).collect())

    for wave in waves:
        spark.createDataFrame(wave, streams.EXPORT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        rows = ingest()
    expected = [
        ("a", 2, "Ann", "10"), ("a", 3, "Abe", "20"), ("a", 4, "Al", "30"),
        ("b", 2, "Bea", "20"), ("b", 3, "Bob", "30"), ("b", 4, "Ben", "40"), ("b", 5, "Bo", "50"),
    ]
    assert rows == expected
    for name in ("3", ".3.crc"):  # as if the job had stopped before the last batch was committed
        os.remove(os.path.join(checkpoint, "commits", name))
    assert ingest() == expected


def test_export_files_are_ingested_once_as_they_land(spark, work_dir):
    names = "CODE POSTAL DE LA COMMUNE DE RESIDENCE;NOM PRENOM OU RAISON SOCIALE;LIBELLE DE LA COMMUNE DE RESIDENCE;MONTANT TOTAL"
    turned = ";".join(reversed(names.split(";")))
    waves = [  # made-up export files
        {"2023/a b.csv": f"\ufeff{names}\r\n1;Ann;Ay;10\r\n\r\n2;Be;Ay;20\r\n", "2023/none.csv": ""},
        {"2024/a+b%20.csv": f"{turned}\n30;By;Bob;3\n{turned}\n40;By;Ben", "2024/c.csv": f"{names}\n4;C\rd;Cy;"},
    ]
    landing, output, checkpoint = (os.path.join(work_dir, name) for name in ("landing", "payments", "checkpoint"))
    found = []
    for wave in waves:
        for name, text in wave.items():
            os.makedirs(os.path.dirname(os.path.join(landing, name)), exist_ok=True)
            with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as out:
                out.write(text)
        drain(jobs.start_export_file_ingest(spark, landing, output, checkpoint, FAST, files_per_batch=1))
        found.append(sorted(tuple(r)[:6] for r in read_batches(spark, output).collect()))
    first = [("2023/a b.csv", 2, "1", "Ann", "Ay", "10"), ("2023/a b.csv", 4, "2", "Be", "Ay", "20")]
    assert found == [first, first + [
        ("2024/a+b%20.csv", 2, "3", "Bob", "By", "30"), ("2024/a+b%20.csv", 4, None, "Ben", "By", "40"), ("2024/c.csv", 2, "4", "C\rd", "Cy", None),
    ]]
