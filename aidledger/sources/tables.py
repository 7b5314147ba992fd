"""Reading the payment tables and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PAYMENTS = "aid_payments"
EXPORT_LINES = "aid_export_lines"
MESSAGES = "aid_messages"
RECORDS = "aid_records"
DOCUMENTS = "documents"

MESSAGE_SCHEMA = (
    "topic string, topic_partition int, msg_offset bigint, msg_ts timestamp, "
    "msg_key string, value string"
)
RECORD_SCHEMA = "key string, commune string, amount double, beneficiary string"
PAYMENT_SCHEMA = (
    "postal_code string, beneficiary string, commune string, amount string, aid_scheme string"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream of the table ``name`` reads, and the name of the file to pick there.

    A table of part files is a folder of its own, read whole (no name).  A
    table in a single file is picked by its name, as streams read only folders.
    """
    path = table_path(tables_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return tables_dir, hadoop_path.getName()


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``, as a stream of its files."""
    folder, file_name = table_files(spark, tables_dir, name)
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(folder)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the context's).

    Jobs that cut lineage or keep stream state write below it, so their files
    survive the loss of any executor.  A cluster session must name one.  In
    local mode every task runs on this machine, so when none is named a new
    temporary folder is set as the checkpoint folder.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aidledger-"))
        found = context.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path below :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and the files
    outlive any executor.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
