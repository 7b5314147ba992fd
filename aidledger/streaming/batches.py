"""Per-micro-batch outputs that stay correct when a batch is replayed.

Each micro-batch writes to its own ``batch_id=<n>`` folder in overwrite mode.
A batch that is re-run after a failure (same id, same input) replaces its own
folder and nothing else, so outputs hold every record exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of micro-batch ``batch_id`` below ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def folder_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the batch folders below ``path`` whose write has finished."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in files.listStatus(root)] if files.exists(root) else []
    return sorted(
        int(folder.getName().split("=")[1])
        for folder in folders
        if folder.getName().startswith(f"{BATCH_COLUMN}=") and files.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    )


def remembered(spark: SparkSession, path: str, first: Callable[[], int]) -> int:
    """The number kept at ``path``; the first call takes it from ``first`` and keeps it there.

    Kept beside a checkpoint, it is the same for every restart of a stream.
    """
    if folder_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).first()[0]
    number = first()
    spark.range(1).select(F.lit(number).cast("bigint").alias("number")).write.mode("overwrite").parquet(path)
    return number


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All batch folders below ``path``, with ``batch_id`` as BIGINT.

    A stream that has had no message yet has written no folder; with
    ``schema``, the columns its batches would have, that gives zero rows.
    """
    if schema is not None and not folder_exists(spark, path):
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("bigint"))
    reader = spark.read
    return reader.parquet(path).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))


def latest_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of the newest batch folder (for complete-mode results); see :func:`read_batches`."""
    rows = read_batches(spark, path, schema)
    newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def snapshot_before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The newest snapshot older than micro-batch ``batch_id``; zero rows if there is none.

    A re-run of the batch starts from the same snapshot as its first run, and
    never reads what an interrupted run of it left.
    """
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    numbered = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    rows = spark.read.schema(numbered).parquet(path).where(F.col(BATCH_COLUMN) < batch_id)
    newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and everything below it through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


class SnapshotWriter:
    """Writes each micro-batch's complete result as its own snapshot folder.

    Only the newest ``keep`` snapshots written by this writer are kept: once a
    newer one is complete, older folders that this writer itself made are
    deleted, so storage stays bounded however long the stream runs, and a
    reader that picked the previous snapshot still finds it.
    """

    def __init__(self, path: str, keep: int = 2):
        if keep < 1:
            raise ValueError("keep at least one snapshot")
        self.path = path
        self.keep = keep
        self._written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)
        if batch_id not in self._written:
            self._written.append(batch_id)
        newest = sorted(self._written)
        for old in newest[: -self.keep]:
            delete_folder(df.sparkSession, batch_folder(self.path, old))
            self._written.remove(old)


def drain(query: StreamingQuery) -> None:
    """Process everything available to ``query``, then stop it; re-raise its failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    failure = query.exception()
    if failure is not None:
        raise failure
