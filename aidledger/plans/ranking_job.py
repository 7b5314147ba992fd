"""The batch job: rank communes by total aid and write the ranking as one CSV file.

Reads semicolon-delimited export files, each by its own header (columns in
any order, names resolved without regard to case), puts lines whose field
count differs from their header's in a quarantine, totals the whole-euro
amounts per commune, ranks the communes (total descending, NULL totals last,
ties by commune) and replaces the output folder with one headerless
``commune,total`` file in ranking order.

Run it with ``python -m aidledger.plans.ranking_job INPUT OUTPUT [WORK_DIR]``;
the work folder (for the stored ranking) defaults to a new folder below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.operators import aggregates, exports, filters, ranking
from aidledger.sources.files import read_unnumbered_lines, write_csv
from aidledger.sources.tables import new_work_dir


def write_ranking(ranked: DataFrame, work_dir: str, output_path: str | None = None) -> DataFrame:
    """Store ``ranked`` below ``work_dir``, write its CSV to ``output_path``.

    Returns the stored rows.

    The ranking is computed once; the CSV file and the returned DataFrame both
    read the stored table.
    """
    spark = ranked.sparkSession
    table = f"{work_dir}/ranking_table"
    ranked.select("commune", "total", "position").write.mode("overwrite").parquet(table)
    result = spark.read.parquet(table)
    if output_path is not None:
        ordered = result.orderBy("position").select("commune", "total")
        write_csv(ordered, output_path, single_file=True, ordered=True)
    return result


def rank_exports(
    classified: DataFrame, work_dir: str, output_path: str | None = None
) -> DataFrame:
    """Quarantine bad lines, then rank communes by whole-euro total over all data rows.

    The lines are parsed once, into a table below ``work_dir`` that holds the
    totals and the lines whose field count differs from their header's.  The
    quarantine and the ranking both read that small table.  With
    ``output_path`` the ranking is also written there as one headerless
    comma-delimited file.
    """
    parts_path = f"{work_dir}/totals"
    parts = exports.totals_with_rejects(classified)
    parts.write.mode("overwrite").parquet(parts_path)
    parts = classified.sparkSession.read.schema(parts.schema).parquet(parts_path)
    rejects = parts.where(F.col("reject").isNotNull()).select("reject.*", F.explode(F.sequence(F.lit(1), "n_lines"))).drop("col")
    rejects.write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    totals = parts.groupBy("commune").agg(F.sum("total").alias("total"))
    ranked = ranking.ranked(totals, ranking.descending_totals_order("total", "commune"))
    return write_ranking(ranked, work_dir, output_path)


def commune_ranking(payments: DataFrame) -> DataFrame:
    """Commune, whole-euro total and 1-based place, in ranking order."""
    projected = filters.project_columns(payments, ["commune", "amount"])
    totals = aggregates.group_totals(projected, ["commune"])
    return ranking.ranked(totals, ranking.descending_totals_order("total", "commune"))


def run_commune_ranking(
    spark: SparkSession, input_path: str, output_path: str, work_dir: str | None = None
) -> DataFrame:
    """Read the exports at ``input_path``, rank communes, write the CSV to ``output_path``.

    Each file is parsed by its own header; the quarantine of bad lines and
    the stored ranking go below ``work_dir``.
    """
    if not output_path or not str(output_path).strip():
        raise ValueError("an output path is required")
    if not input_path:
        raise ValueError("an input path is required")
    lines, first_lines = read_unnumbered_lines(spark, input_path)
    classified = exports.classify_lines(lines, first_lines=first_lines)
    return rank_exports(classified, work_dir or new_work_dir(spark, "commune-ranking"), output_path)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3):
        usage = "usage: python -m aidledger.plans.ranking_job INPUT OUTPUT [WORK_DIR]"
        print(usage, file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName("commune-aid-ranking")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run_commune_ranking(spark, args[0], args[1], work_dir=args[2] if len(args) == 3 else None)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
