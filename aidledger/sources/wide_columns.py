"""Keyed records in a wide-column store, under a column mapping that the caller passes.

A stored row has its row key and one column for each mapped field, named
``family:qualifier`` and holding text.  Any format and options that Spark can
write and read will do; Parquet folders are the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.operators.keyed import RECORD_MAPPING, ColumnMapping


def write_records(
    records: DataFrame,
    path: str | None,
    mapping: ColumnMapping = RECORD_MAPPING,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Writes ``records``, which hold each row key once, in place of what ``path`` holds.

    Records without a row key, or with an empty one, aren't stored.  ``path``
    may be None for formats that find their table by ``options``.
    """
    key = F.col(f"`{mapping.row_key}`").cast("string")
    values = [F.col(f"`{field}`").cast("string").alias(cell.name) for field, cell in mapping.cells.items()]
    rows = records.where(key != "").select(key.alias("row_key"), *values)
    rows.write.format(format).mode("overwrite").options(**(options or {})).save(path)


def _stored_rows(spark: SparkSession, path: str | None, mapping: ColumnMapping, format: str, options: dict | None) -> DataFrame:
    schema = ", ".join(["row_key string", *(f"`{cell.name}` string" for cell in mapping.cells.values())])
    return spark.read.format(format).schema(schema).options(**(options or {})).load(path)


def read_cells(
    spark: SparkSession,
    path: str | None,
    mapping: ColumnMapping = RECORD_MAPPING,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One row per stored cell: ``row_key, family, qualifier, value``."""
    cells = [
        F.struct(F.lit(cell.family).alias("family"), F.lit(cell.qualifier).alias("qualifier"), F.col(f"`{cell.name}`").alias("value"))
        for cell in mapping.cells.values()
    ]
    rows = _stored_rows(spark, path, mapping, format, options)
    return rows.select("row_key", F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def read_records(
    spark: SparkSession,
    path: str | None,
    mapping: ColumnMapping = RECORD_MAPPING,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The stored records, their fields typed as the mapping says."""
    fields = [F.col(f"`{cell.name}`").cast(cell.type).alias(field) for field, cell in mapping.cells.items()]
    return _stored_rows(spark, path, mapping, format, options).select(F.col("row_key").alias(mapping.row_key), *fields)
