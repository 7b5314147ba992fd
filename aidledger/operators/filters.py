"""Projections, renames, row filters and row validation for payment tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.functions.amounts import whole_units

PAYMENT_COLUMNS = ("postal_code", "beneficiary", "commune", "amount")

MISSING_COMMUNE = "missing_commune"
BAD_AMOUNT = "bad_amount"


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name`` in any letter case; unknown names raise."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"no column {name!r} among {df.columns}")
    if len(matches) > 1 and name in matches:
        return name
    return matches[0]


def project_columns(df: DataFrame, names: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Keep the named columns in the given order, matching names without regard to case.

    Output columns take the spelling given in ``names``.
    """
    return df.select(*[F.col(f"`{resolve_column(df, n)}`").alias(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (old name in any case -> new name)."""
    resolved = {resolve_column(df, old): new for old, new in mapping.items()}
    return df.withColumnsRenamed(resolved)


def amount_above(
    df: DataFrame, threshold: int = 1000, amount: str = "amount"
) -> DataFrame:
    """Rows whose amount in whole units is greater than ``threshold``; NULL never is."""
    return df.where(whole_units(amount) > F.lit(threshold))


def require_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Drop rows whose key is NULL; empty keys stay."""
    return df.where(F.col(key).isNotNull())


def validate_payments(df: DataFrame, amount: str = "amount", commune: str = "commune") -> DataFrame:
    """Every row with ``units`` and ``reason`` (NULL for a usable row).

    ``missing_commune`` when the commune is NULL or blank, else ``bad_amount``
    when the amount has no whole-euro value.
    """
    blank = F.col(commune).isNull() | (F.regexp_replace(F.col(commune), r"^\s+|\s+\z", "") == "")
    with_units = df.withColumn("units", whole_units(amount))
    # The reason reads the units column, so the amount is parsed once per row.
    reason = F.when(blank, F.lit(MISSING_COMMUNE)).when(F.col("units").isNull(), F.lit(BAD_AMOUNT))
    return with_units.withColumn("reason", reason)


def write_validated(validated: DataFrame, path: str) -> tuple[str, str]:
    """Write usable rows and rejected rows as two tables in one pass.

    The rows go to ``<path>/outcome=clean`` and ``<path>/outcome=quarantine``
    (a partitioned write, so the input is read once).  Returns both paths.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    validated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
        path
    )
    return f"{path}/outcome=clean", f"{path}/outcome=quarantine"
