"""Grouped totals, counts and profiles of payment tables.

All groupings are plain ``groupBy`` aggregations: Spark adds a partial
aggregate before the shuffle, so a commune that holds a large share of the
rows is combined inside each input task and never lands whole in one task.
Group keys compare exactly (binary text): case, spaces and Unicode form
matter, and NULL is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.functions.amounts import exact_amount, plain_number, whole_units


def with_units(df: DataFrame, amount: str = "amount", name: str = "units") -> DataFrame:
    """Add ``name``: the whole-euro value of the ``amount`` text."""
    return df.withColumn(name, whole_units(amount))


def group_totals(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | None = None,
    name: str = "total",
) -> DataFrame:
    """Sum ``value`` (whole units of ``amount`` by default) per group.

    NULL values are skipped and an all-NULL group totals NULL.  The sum of
    INT units is BIGINT.
    """
    value = whole_units("amount") if value is None else value
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def group_totals_with_count(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | None = None,
    total: str = "total",
    count: str = "n_rows",
) -> DataFrame:
    """Like :func:`group_totals`, with the group's row count."""
    value = whole_units("amount") if value is None else value
    return df.groupBy(*keys).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(count))


def exact_group_totals(df: DataFrame, keys: Sequence[str], amount: str = "amount") -> DataFrame:
    """Per group: the exact sum of amounts in cents, the row count and the valued-row count."""
    value = exact_amount(amount)
    return df.groupBy(*keys).agg(
        F.sum(value).cast("decimal(38,4)").alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias("n_valued"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed; NULLs compare equal."""
    return df.distinct()


def repeated_rows(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Rows occurring at least twice, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)


def table_counts(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows, distinct rows and distinct values of ``column``, NULL counted as a value.

    The first aggregation collapses exact copies (partially, before its
    shuffle); the second counts rows, distinct rows and, from those already
    reduced rows, the distinct values of ``column``.
    """
    col = F.col(column)
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return by_row.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        (F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0)))
        .cast("bigint")
        .alias("n_distinct_values"),
    )


def approx_table_counts(df: DataFrame, column: str = "amount", rsd: float = 0.01) -> DataFrame:
    """Row count, and HyperLogLog estimates of distinct rows and of distinct ``column`` values.

    NULL is counted as one value of ``column``.  One pass, partial aggregation
    only: nothing but fixed-size sketches is shuffled.
    """
    col = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct(*[F.col(c) for c in df.columns]), rsd).alias(
            "n_distinct_rows"
        ),
        (
            F.approx_count_distinct(col, rsd)
            + F.coalesce(F.max(F.when(col.isNull(), 1).otherwise(0)), F.lit(0))
        ).alias("n_distinct_values"),
    )


def approx_distinct_per_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    log2_buckets: int = 14,
) -> DataFrame:
    """Per group: exact row count and an estimate of distinct non-NULL ``column`` values.

    The sketches stay small for small groups.  They skip empty text, so every
    value is counted behind a letter.
    """
    value = F.concat(F.lit("v"), F.col(column).cast("string"))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_buckets)), F.lit(0)).alias(name),
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum text per column.

    Mean and deviation are over values that read as plain decimal numbers.
    One pass computes every column's figures; ``stack`` turns them into one
    row per column.
    """
    aggs: list[Column] = []
    for i, name in enumerate(columns):
        text = F.col(name)
        number = plain_number(text)
        aggs += [
            F.count(text).alias(f"n{i}"),
            F.avg(number).alias(f"m{i}"),
            F.stddev_samp(number).alias(f"s{i}"),
            F.min(text).alias(f"lo{i}"),
            F.max(text).alias(f"hi{i}"),
        ]
    figures = df.agg(*aggs)
    stack_args = ", ".join(
        f"'{name.replace(chr(39), chr(39) * 2)}', n{i}, m{i}, s{i}, lo{i}, hi{i}"
        for i, name in enumerate(columns)
    )
    return figures.selectExpr(
        f"stack({len(columns)}, {stack_args}) "
        "as (column_name, n_values, mean, stddev, min_text, max_text)"
    ).select(
        F.col("column_name").cast("string"),
        F.col("n_values").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min_text").cast("string"),
        F.col("max_text").cast("string"),
    )

