"""Catalog databases and tables: create, overwrite one table, read it back.

Names are quoted, so any text is a safe name, and locations are escaped.
Overwriting a table touches only that table's files, never its siblings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    """A backtick-quoted identifier."""
    if not name:
        raise ValueError("a name is required")
    return "`" + name.replace("`", "``") + "`"


def table_name(database: str, table: str) -> str:
    return f"{quote_name(database)}.{quote_name(table)}"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` (at ``location`` when given) unless it exists."""
    where = f" LOCATION {_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Create the database if needed and replace ``database.table`` with ``df``."""
    create_database(df.sparkSession, database, location)
    df.write.mode("overwrite").format(fmt).saveAsTable(table_name(database, table))


def replace_partitions(df: DataFrame, database: str, table: str, column: str, location: str | None = None) -> None:
    """Load ``df`` into ``database.table``, which is divided by ``column``.

    Each value of ``column`` that ``df`` holds (NULL is one) has its rows
    replaced; the others stay as they are.  Database and table are created if absent.
    """
    spark, name = df.sparkSession, table_name(database, table)
    create_database(spark, database, location)
    if not spark.catalog.tableExists(name):
        # As an option of the table it holds for every later load.
        empty = df.limit(0).write.partitionBy(column).format("parquet")
        empty.option("partitionOverwriteMode", "dynamic").saveAsTable(name)
    rows = df.select(*[other for other in df.columns if other != column], column)
    rows.write.insertInto(name, overwrite=True)


def register_table(
    spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet"
) -> None:
    """Register existing files at ``path`` as ``database.table`` without copying them."""
    create_database(spark, database)
    spark.catalog.createTable(table_name(database, table), path=path, source=fmt)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Every row and column of ``database.table``."""
    return spark.table(table_name(database, table))
