"""Streaming jobs run over the offline tables until the stream is drained.

Each function reads a table folder as a file stream (the topic's landing
folder, the payment rows or the export lines), runs the streaming job with
its checkpoint below the session's shared folder, drains it, stops it, and
returns what the job left in its output table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aidledger.operators import exports, messages
from aidledger.sources.keyed_table import KeyedTable
from aidledger.sources.tables import (
    EXPORT_LINES,
    MESSAGES,
    PAYMENT_SCHEMA,
    PAYMENTS,
    RECORDS,
    new_work_dir,
    read_table,
    stream_table,
    table_files,
)
from aidledger.sources.topic import EARLIEST, LATEST, read_topic, topic_values
from aidledger.streaming import jobs
from aidledger.streaming.batches import drain, latest_snapshot, read_batches
from aidledger.streaming.ingest import INGEST_COLUMNS, audited_records, start_keyed_ingest, start_unchecked_ingest

EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string"
#: The main topic and the one for corrections.
PAYMENT_TOPICS = ("aid.payments.v1", "aid.payments.corrections")


def message_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, topics: Sequence[str] | None = None
) -> DataFrame:
    """The messages of ``topics`` (all by default) as a stream, from the earliest one."""
    folder, file_name = table_files(spark, tables_dir, MESSAGES)
    return read_topic(
        spark,
        topics,
        landing_path=folder,
        file_pattern=file_name,
        starting_offsets=EARLIEST,
        max_files_per_trigger=max_files_per_trigger,
    )


def run_keyed_ingest(
    spark: SparkSession, stream: DataFrame, records: DataFrame, work_dir: str
) -> tuple[KeyedTable, str, str]:
    """Load ``records`` as the keyed table's starting state, then ingest ``stream``.

    Runs until the stream is drained.
    """
    table = KeyedTable(spark, f"{work_dir}/keyed")
    table.replace(records)
    audit, quarantine = f"{work_dir}/audit", f"{work_dir}/quarantine"
    drain(start_keyed_ingest(stream, table, audit, quarantine))
    return table, audit, quarantine


def keyed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed record table after the topic is applied: one row per key, latest message wins."""
    work_dir = new_work_dir(spark, "keyed-ingest")
    records = read_table(spark, tables_dir, RECORDS)
    table, _, _ = run_keyed_ingest(spark, message_stream(spark, tables_dir), records, work_dir)
    return table.read_ordered()


def stream_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the ingest accepted (non-NULL key), with the micro-batch that carried it."""
    work_dir = new_work_dir(spark, "ingest-audit")
    records = read_table(spark, tables_dir, RECORDS)
    stream = message_stream(spark, tables_dir)
    _, audit, _ = run_keyed_ingest(spark, stream, records, work_dir)
    return read_batches(spark, audit, audited_records(messages.decode_messages(stream, keep=INGEST_COLUMNS)).schema)


def micro_batch_decode_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records written to a folder micro-batch by micro-batch."""
    work_dir = new_work_dir(spark, "decode-sink")
    output = f"{work_dir}/records"
    stream = message_stream(spark, tables_dir)
    drain(jobs.start_decode_sink(stream, output, f"{work_dir}/_checkpoint"))
    return read_batches(spark, output, messages.accepted_records(messages.decode_messages(stream)).schema).drop("batch_id")


def stream_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable messages diverted to a quarantine table as they stream in."""
    work_dir = new_work_dir(spark, "reject-sink")
    output = f"{work_dir}/quarantine"
    stream = message_stream(spark, tables_dir)
    drain(jobs.start_reject_sink(stream, output, f"{work_dir}/_checkpoint"))
    return read_batches(spark, output, messages.message_rejects(stream).schema).drop("batch_id")


def stream_commune_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and amount sum of accepted messages per commune."""
    work_dir = new_work_dir(spark, "commune-stream-totals")
    output = f"{work_dir}/totals"
    totals = jobs.commune_message_totals(message_stream(spark, tables_dir))
    drain(jobs.start_snapshot_sink(totals, output, f"{work_dir}/_checkpoint"))
    return latest_snapshot(spark, output, totals.schema)


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages received, accepted, with an empty key, and rejected by class."""
    work_dir = new_work_dir(spark, "ingest-counts")
    output = f"{work_dir}/counts"
    counts = jobs.ingest_counts(message_stream(spark, tables_dir))
    drain(jobs.start_snapshot_sink(counts, output, f"{work_dir}/_checkpoint"))
    return latest_snapshot(spark, output, counts.schema)


def stream_commune_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commune ranking maintained while payment rows stream in as files."""
    work_dir = new_work_dir(spark, "commune-stream-ranking")
    output = f"{work_dir}/ranking"
    stream = stream_table(spark, tables_dir, PAYMENTS, PAYMENT_SCHEMA)
    drain(jobs.start_commune_ranking(stream, output, f"{work_dir}/_checkpoint"))
    return latest_snapshot(spark, output, jobs.commune_totals_stream(stream).schema.add("position", "integer"))


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows appended to the payments table as export files land."""
    work_dir = new_work_dir(spark, "export-ingest")
    output = f"{work_dir}/payments"
    stream = stream_table(spark, tables_dir, EXPORT_LINES, EXPORT_LINES_SCHEMA)
    drain(jobs.start_export_ingest(stream, output, f"{work_dir}/_checkpoint"))
    no_lines = spark.createDataFrame([], EXPORT_LINES_SCHEMA)
    return read_batches(spark, output, exports.export_rows(exports.classify_lines(no_lines)).schema).drop("batch_id")


def topic_ingest_from_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest run as a consumer that subscribes from the latest offset and keeps no position.

    Messages already in the topic when the stream starts are not read, and
    nothing is kept for a restart, so the keyed table holds only what arrived
    while the job ran; over the stored topic that is the table as it was.
    """
    work_dir = new_work_dir(spark, "ingest-from-latest")
    table = KeyedTable(spark, f"{work_dir}/keyed")
    table.replace(read_table(spark, tables_dir, RECORDS))
    folder, file_name = table_files(spark, tables_dir, MESSAGES)
    stream = read_topic(spark, landing_path=folder, file_pattern=file_name, starting_offsets=LATEST)
    drain(start_unchecked_ingest(stream, table))
    return table.read_ordered()


def topic_value_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message of both topics with its position, timestamp and value, from the earliest."""
    work_dir = new_work_dir(spark, "topic-values")
    output = f"{work_dir}/values"
    stream = message_stream(spark, tables_dir, topics=PAYMENT_TOPICS)
    drain(jobs.start_value_sink(stream, output, f"{work_dir}/_checkpoint"))
    return spark.read.schema(topic_values(stream).schema).parquet(output)
