"""The keyed record table: one row per key, the latest message winning.

Each write leaves the whole table as plain Parquet in ``<path>/batch_id=<n>``,
so a reader never sees half a write and a repeated write starts from the same
table as its first try.  Beside the record's fields a row keeps the place of the
message that it came from (null for loaded records), so that a message that
arrives late doesn't replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.operators.keyed import MESSAGE_ORDER, RECORD, RECORD_SCHEMA, latest_per_key, message_order
from aidledger.streaming.batches import SnapshotWriter, batch_folder, complete_batches

#: The columns of ``MESSAGE_ORDER`` with their types.
PLACE_TYPES = dict(zip(MESSAGE_ORDER, ("timestamp", "string", "int", "bigint")))
TABLE_SCHEMA = ", ".join([RECORD_SCHEMA, *(f"{name} {kind}" for name, kind in PLACE_TYPES.items())])


class KeyedTable:
    """The keyed record table below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a table path is required")
        self.spark = spark
        self.path = path.rstrip("/")
        self._snapshots = SnapshotWriter(self.path)

    def next_write(self) -> int:
        """The number of the next write: one more than that of the last complete one."""
        return max(complete_batches(self.spark, self.path), default=-1) + 1

    def _rows(self, before: int | None = None) -> DataFrame:
        """The table as the last complete write (before write ``before``) left it."""
        writes = [n for n in complete_batches(self.spark, self.path) if before is None or n < before]
        if not writes:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(batch_folder(self.path, max(writes)))

    def replace(self, records: DataFrame) -> None:
        """Makes ``records`` the whole table.  Rows with an empty key aren't stored."""
        places = [F.lit(None).cast(kind).alias(name) for name, kind in PLACE_TYPES.items()]
        rows = records.where(F.col("key") != "").select(*RECORD, *places)
        self._snapshots.write(rows, self.next_write())

    def merge(self, accepted: DataFrame, write: int) -> None:
        """Applies ``accepted`` messages as write number ``write``; the latest of each key wins.

        One aggregation over the table and the messages; repeating a write
        leaves the same table.
        """
        rows = self._rows(before=write).unionByName(accepted.select(*RECORD, *MESSAGE_ORDER))
        self._snapshots.write(latest_per_key(rows, message_order(), "key", (*RECORD[1:], *MESSAGE_ORDER)), write)

    def read(self) -> DataFrame:
        """Current records: ``key, commune, amount, beneficiary``."""
        return self._rows().select(*RECORD)

    def read_ordered(self) -> DataFrame:
        """:meth:`read`, sorted by key in code-point order."""
        return self.read().orderBy("key")
