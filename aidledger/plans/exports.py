"""Jobs over the raw lines of the export files.

Every file is parsed by its own header, so files with different column
orders, letter case or byte order marks are read correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidledger.operators import exports
from aidledger.plans.ranking_job import rank_exports
from aidledger.sources.tables import EXPORT_LINES, new_work_dir, read_table


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def export_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment row per data line: file_name, line_no and the four columns as text."""
    return exports.export_rows(exports.classify_lines(export_lines(spark, tables_dir)))


def export_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header check and counts of data, blank, repeated-header, short and long lines."""
    return exports.file_report(exports.classify_lines(export_lines(spark, tables_dir)))


def export_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header's, written to a quarantine table."""
    quarantine = f"{new_work_dir(spark, 'export-quarantine')}/rejects"
    rejects = exports.line_rejects(exports.classify_lines(export_lines(spark, tables_dir)))
    rejects.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def commune_aid_ranking_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job run on the raw export lines, with its quarantine and CSV output."""
    work_dir = new_work_dir(spark, "ranking-from-exports")
    classified = exports.classify_lines(export_lines(spark, tables_dir))
    return rank_exports(classified, work_dir, f"{work_dir}/ranking_csv")
