"""Streaming jobs besides the keyed ingest: sinks, running totals and file ingest.

Every job takes a streaming DataFrame, a checkpoint folder and an output
folder, and returns the started query.  The trigger interval defaults to ten
seconds; ``None`` processes what is available now and stops.  Outputs are written per micro-batch
(see :mod:`aidledger.streaming.batches`), so re-running a batch after a
failure leaves them unchanged, and stateful totals keep their state in the
checkpoint, so they survive a restart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidledger.functions.amounts import whole_units
from aidledger.functions.messages import BAD_AMOUNT, FIELD_COUNT, NULL_MESSAGE
from aidledger.operators import exports, ranking
from aidledger.operators import messages as msg
from aidledger.operators.joins import lookup_join
from aidledger.sources.files import read_lines_with_first
from aidledger.sources.tables import new_work_dir
from aidledger.sources.topic import topic_values
from aidledger.streaming.batches import SnapshotWriter, delete_folder, snapshot_before, write_batch
from aidledger.streaming.ingest import DEFAULT_TRIGGER, with_trigger

def _start(writer, checkpoint: str, trigger_interval: str | None) -> StreamingQuery:
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger_interval).start()


def _per_batch(fn):
    """A foreachBatch handler that skips empty batches and caches the batch while used."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def start_decode_sink(
    messages: DataFrame, output: str, checkpoint: str, trigger_interval: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Hand each batch's accepted records (no error, non-empty key) to a folder writer."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_messages(batch)
        write_batch(msg.accepted_records(decoded), output, batch_id)

    writer = messages.writeStream.foreachBatch(_per_batch(write))
    return _start(writer, checkpoint, trigger_interval)


def start_reject_sink(
    messages: DataFrame, output: str, checkpoint: str, trigger_interval: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Divert each batch's undecodable messages, with their error class, to a quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(msg.message_rejects(batch), output, batch_id)

    writer = messages.writeStream.foreachBatch(_per_batch(write))
    return _start(writer, checkpoint, trigger_interval)


def commune_message_totals(messages: DataFrame) -> DataFrame:
    """Running count and amount sum of accepted messages per commune text."""
    accepted = msg.accepted_records(msg.decode_messages(messages))
    return accepted.groupBy("commune").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("amount").alias("amount_sum")
    )


def ingest_counts(messages: DataFrame) -> DataFrame:
    """Per topic: messages received, accepted, with an empty key, and rejected by class."""
    decoded = msg.decode_messages(messages, keep=("topic",))

    def count_if(condition):
        return F.count(F.when(condition, F.lit(1)))

    ok = F.col("error").isNull()
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        count_if(ok & (F.col("key") != "")).alias("n_accepted"),
        count_if(ok & (F.col("key") == "")).alias("n_empty_key"),
        count_if(F.col("error") == NULL_MESSAGE).alias("n_null_message"),
        count_if(F.col("error") == FIELD_COUNT).alias("n_field_count"),
        count_if(F.col("error") == BAD_AMOUNT).alias("n_bad_amount"),
    )


def start_snapshot_sink(
    aggregate: DataFrame,
    output: str,
    checkpoint: str,
    trigger_interval: str = DEFAULT_TRIGGER,
    finish=None,
) -> StreamingQuery:
    """Write the complete result of a streaming aggregate after each batch.

    The aggregate's state (one row per group) lives in the checkpoint, so the
    totals survive a restart.  Each batch's complete result, passed through
    ``finish`` when given, becomes that batch's snapshot; superseded
    snapshots are pruned (see :class:`SnapshotWriter`).
    """
    snapshots = SnapshotWriter(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(finish(batch) if finish else batch, batch_id)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(_per_batch(write))
    return _start(writer, checkpoint, trigger_interval)


def commune_totals_stream(payments: DataFrame) -> DataFrame:
    """Streaming whole-euro totals per commune text."""
    return payments.groupBy("commune").agg(F.sum(whole_units("amount")).alias("total"))


def start_commune_ranking(
    payments: DataFrame, output: str, checkpoint: str, trigger_interval: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Keep the commune ranking of whole-euro totals as payment rows stream in.

    The per-commune sums are streaming state; after each batch the complete
    ranking (one row per commune, with places) is written as that batch's
    snapshot.
    """

    def rank(totals: DataFrame) -> DataFrame:
        return ranking.ranked(totals, ranking.descending_totals_order("total", "commune"))

    return start_snapshot_sink(
        commune_totals_stream(payments), output, checkpoint, trigger_interval, finish=rank
    )


def start_export_ingest(
    lines: DataFrame, output: str, checkpoint: str, trigger_interval: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Parse newly landed export files and append their payment rows to the payments table.

    ``lines`` is a stream of ``file_name, line_no, line``; the lines of a file
    may arrive over several batches and in any order.  Each file is parsed by
    its own header; the file source's checkpoint ingests each file once.

    With the checkpoint, a snapshot per batch keeps every file's header for
    its later lines, and the lines whose header hasn't come yet.  Those are
    parsed in the batch that brings it.
    """
    kept = f"{checkpoint}/kept_lines"
    snapshots = SnapshotWriter(kept)
    is_header = F.col("line_no").eqNullSafe(F.lit(1))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "line")
        earlier = snapshot_before(batch.sparkSession, kept, batch.schema, batch_id)
        newest = F.min(F.struct("age", "line"))["line"].alias("line")
        aged = batch.withColumn("age", F.lit(0)).unionByName(earlier.withColumn("age", F.lit(1)))
        headers = aged.where(is_header).groupBy("file_name").agg(newest)
        arrived = batch.unionByName(earlier.where(~is_header))
        waiting = lookup_join(arrived, headers.select("file_name"), "file_name", "left_anti", salt_by=["line_no"])
        numbered = headers.select("file_name", F.lit(1).cast(batch.schema["line_no"].dataType).alias("line_no"), "line")
        snapshots.write(numbered.unionByName(waiting), batch_id)
        write_batch(exports.export_rows(exports.classify_lines(arrived, first_lines=headers)), output, batch_id)

    return _start(lines.writeStream.foreachBatch(_per_batch(write)), checkpoint, trigger_interval)


def start_export_file_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = DEFAULT_TRIGGER,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Parse export files as they land below ``folder`` and append their rows to the payments table.

    A file must appear whole, as by a rename.  The stream itself carries only
    the names of new files, and its checkpoint takes each of them once.  A
    batch then reads its files in parallel splits, numbers their lines and
    parses every file by its own header.  ``file_name`` is the path below
    ``folder``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        paths = [row["path"] for row in batch.select("path").collect()]  # files_per_batch at most
        work_dir = new_work_dir(session, "landed-lines")
        lines, headers = read_lines_with_first(session, paths, work_dir=work_dir, lineSep="\n")
        rows = exports.export_rows(exports.classify_lines(lines, first_lines=headers))
        below = F.substring_index("file_name", f"/{name}/", -1)
        write_batch(rows.withColumn("file_name", F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))), output, batch_id)
        delete_folder(session, work_dir)

    name = folder.rstrip("/").rsplit("/", 1)[-1]
    # Without their content, files are only listed.
    landed = (
        spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(files_per_batch))
        .load(folder)
        .select("path")
    )
    return _start(landed.writeStream.foreachBatch(_per_batch(write)), checkpoint, trigger_interval)


def start_value_sink(
    messages: DataFrame, output: str, checkpoint: str, trigger_interval: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Deliver each message's position, timestamp and value as text to a Parquet folder.

    The file sink's own log makes the output exactly once.
    """
    writer = topic_values(messages).writeStream.format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger_interval)
