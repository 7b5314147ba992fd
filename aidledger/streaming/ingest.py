"""The streaming job: decode topic messages and keep the keyed record table current.

Every trigger interval (10 seconds by default) the new messages form a
micro-batch, handled in ``foreachBatch``:

1. an empty batch writes nothing;
2. messages that cannot be decoded go to the quarantine, with their error class;
3. every decoded record with a non-NULL key goes to the audit table;
4. the records with a non-empty key are merged into the keyed table, where the
   latest of each key (greatest msg_ts, topic, topic_partition, msg_offset) wins.

Each output lives in the batch's own ``batch_id=<n>`` folder and is replaced
when a batch is re-run, so a replay after a failure changes nothing.  The
checkpoint sits inside the keyed table's folder, so the table and the
offsets that produced it are created, moved and dropped together.
"""

from __future__ import annotations

import argparse
import datetime
import time
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidledger.operators import messages as msg
from aidledger.sources.keyed_table import KeyedTable
from aidledger.sources.topic import LATEST, read_topic
from aidledger.streaming.batches import remembered, write_batch

DEFAULT_TRIGGER = "10 seconds"
ORDER_COLUMNS = ("topic", "topic_partition", "msg_offset", "msg_ts")
INGEST_COLUMNS = (*ORDER_COLUMNS, "value")
REJECT_COLUMNS = ("topic", "topic_partition", "msg_offset", "msg_ts", "value", "error")


def with_trigger(writer, trigger_interval: str | None):
    """A processing-time trigger, or ``availableNow`` when no interval is given."""
    if trigger_interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger_interval)


def checkpoint_for(table: KeyedTable) -> str:
    return f"{table.path}/_checkpoint"


def audited_records(decoded: DataFrame) -> DataFrame:
    """What the audit table keeps of decoded messages."""
    return msg.decoded_records(decoded).drop("msg_ts", "value")


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table: KeyedTable,
    audit_path: str | None,
    quarantine_path: str | None,
) -> None:
    """Apply one micro-batch of messages: quarantine, audit and merge into the keyed table."""
    # Decoded once and kept for the three outputs; the raw value stays for
    # the quarantine.
    decoded = msg.decode_messages(batch, keep=INGEST_COLUMNS).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        if decoded.isEmpty():
            return
        if quarantine_path:
            rejects = decoded.where(F.col("error").isNotNull()).select(*REJECT_COLUMNS)
            write_batch(rejects, quarantine_path, batch_id)
        if audit_path:
            write_batch(audited_records(decoded), audit_path, batch_id)
        table.merge(msg.accepted_records(decoded), batch_id)
    finally:
        decoded.unpersist()


def start_keyed_ingest(
    messages: DataFrame,
    table: KeyedTable,
    audit_path: str | None = None,
    quarantine_path: str | None = None,
    checkpoint: str | None = None,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest of the streaming ``messages`` into ``table``.

    ``messages`` has ``topic, topic_partition, msg_offset, msg_ts, value``
    (see :func:`aidledger.sources.topic.read_topic`).  The checkpoint
    defaults to ``<table>/_checkpoint``.  ``trigger_interval=None`` processes
    what is available now in bounded batches and stops, for scheduled runs.

    Micro-batches count from 0 under every new checkpoint.  Their writes are
    numbered after the highest write that the table held when the checkpoint
    was new, so they never replace or hide behind those of an earlier one.
    """
    checkpoint = checkpoint or checkpoint_for(table)
    first_write = remembered(table.spark, f"{checkpoint}/first_write", table.next_write)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, first_write + batch_id, table, audit_path, quarantine_path)

    writer = with_trigger(
        messages.writeStream.foreachBatch(handle).option(
            "checkpointLocation", checkpoint
        ),
        trigger_interval,
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_unchecked_ingest(
    messages: DataFrame,
    table: KeyedTable,
    trigger_interval: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """The ingest that keeps no position between runs.

    Each start takes a new checkpoint folder inside the table's folder, so a
    restart begins again from the source's starting position (with ``latest``,
    messages sent while the job was down are never read).  Micro-batch ids
    start again at 0 in every run, so this run's writes are numbered after the
    highest write already in the table and never replace an earlier run's.
    Prefer :func:`start_keyed_ingest` with a kept checkpoint.
    """
    fresh = f"{table.path}/_checkpoint-run-{uuid.uuid4().hex[:12]}"
    first_write = table.next_write()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, first_write + batch_id, table, None, None)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", fresh)
    return with_trigger(writer, trigger_interval).start()


def start_topic_ingest(
    spark: SparkSession,
    topics: Sequence[str],
    table: str,
    checkpoint: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    landing_path: str | None = None,
    starting_offsets: str = LATEST,
    audit_path: str | None = None,
    quarantine_path: str | None = None,
    trigger_interval: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """The streaming job's entry point: keep the keyed table at ``table`` current from ``topics``.

    The topics come from Kafka (``bootstrap_servers``) or a landing folder.
    The checkpoint defaults to the table's own ``_checkpoint`` folder, so the
    table and the offsets that made it stay together.  The moment of the first
    start is kept with it: ``latest`` means later than that, also after a restart.
    """
    keyed_table = KeyedTable(spark, table)
    checkpoint = checkpoint or checkpoint_for(keyed_table)
    microseconds = remembered(spark, f"{checkpoint}/subscribed", lambda: time.time_ns() // 1000)
    messages = read_topic(
        spark,
        topics,
        bootstrap_servers=bootstrap_servers,
        landing_path=landing_path,
        starting_offsets=starting_offsets,
        subscribed=datetime.datetime.fromtimestamp(microseconds / 1e6, datetime.timezone.utc),
    )
    return start_keyed_ingest(
        messages,
        keyed_table,
        audit_path,
        quarantine_path,
        checkpoint=checkpoint,
        trigger_interval=trigger_interval,
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        description="Keep the keyed payment table current from a topic."
    )
    parser.add_argument("--topics", required=True, help="comma-separated topic names")
    parser.add_argument("--table", required=True, help="folder of the keyed table")
    parser.add_argument("--checkpoint", help="checkpoint folder (default: <table>/_checkpoint)")
    parser.add_argument("--bootstrap-servers", help="Kafka brokers")
    parser.add_argument("--landing-path", help="folder of message files, instead of Kafka")
    parser.add_argument("--starting-offsets", default=LATEST)
    parser.add_argument("--audit", help="folder of the audit table")
    parser.add_argument("--quarantine", help="folder of the quarantine table")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER)
    parser.add_argument(
        "--available-now",
        action="store_true",
        help="process what is available, then stop (for scheduled runs)",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("keyed-payment-ingest")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    query = start_topic_ingest(
        spark,
        [t for t in args.topics.split(",") if t],
        args.table,
        args.checkpoint,
        bootstrap_servers=args.bootstrap_servers,
        landing_path=args.landing_path,
        starting_offsets=args.starting_offsets,
        audit_path=args.audit,
        quarantine_path=args.quarantine,
        trigger_interval=None if args.available_now else args.trigger,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
