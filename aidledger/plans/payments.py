"""Analyses of the payment table: totals, rankings, filters, counts and profiles.

Every function takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected.  Amount texts become whole euros
through :func:`aidledger.functions.amounts.whole_units` (cents truncated,
unreadable text NULL) unless a function says otherwise.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``aid_payments``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.functions.amounts import whole_units
from aidledger.operators import aggregates, filters, ranking, tokenize
from aidledger.operators.exports import EXPORT_HEADERS
from aidledger.sources.tables import PAYMENTS, new_work_dir, read_table

TOP_K = 10
LARGE_PAYMENT_THRESHOLD = 1000


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYMENTS)


def _commune_totals(df: DataFrame) -> DataFrame:
    return aggregates.group_totals(df, ["commune"])


def commune_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro total per exact commune text, unsorted."""
    return _commune_totals(payments(spark, tables_dir))


def sorted_commune_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commune totals ranked: total descending, NULL last, ties by commune; with places."""
    totals = _commune_totals(payments(spark, tables_dir))
    return ranking.ranked(totals, ranking.descending_totals_order("total", "commune"))


def aid_scheme_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro total and number of payments per exact aid scheme text, ranked, with places."""
    totals = payments(spark, tables_dir).groupBy("aid_scheme").agg(
        F.sum(whole_units("amount")).alias("total"), F.count(F.lit(1)).alias("n_payments")
    )
    return ranking.ranked(totals, ranking.descending_totals_order("total", "aid_scheme"))


def top_communes(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` communes with the largest totals, places 1..k."""
    totals = _commune_totals(payments(spark, tables_dir))
    return ranking.top_k(totals, ranking.descending_totals_order("total", "commune"), k)


def bottom_communes(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The first ``k`` communes in ascending order of total, NULL totals first."""
    totals = _commune_totals(payments(spark, tables_dir))
    return ranking.top_k(totals, ranking.ascending_totals_order("total", "commune"), k)


def highest_total_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one row: the commune first in the descending ranking, and its total."""
    return ranking.highest(_commune_totals(payments(spark, tables_dir)), "total", "commune")


def lowest_total_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one row: the commune first in ascending order (NULL totals first)."""
    return ranking.lowest(_commune_totals(payments(spark, tables_dir)), "total", "commune")


def large_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (postal code, beneficiary, commune, amount text) above 1000 whole euros."""
    df = payments(spark, tables_dir)
    above = filters.amount_above(df, LARGE_PAYMENT_THRESHOLD)
    return aggregates.distinct_rows(filters.project_columns(above))


def large_payments_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune: count and whole-euro total of the distinct payments above 1000."""
    distinct = large_payments(spark, tables_dir)
    return distinct.groupBy("commune").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(whole_units("amount")).alias("total")
    )


def payments_above_threshold(
    spark: SparkSession, tables_dir: str, threshold: int = LARGE_PAYMENT_THRESHOLD
) -> DataFrame:
    """Every payment row (all columns, copies kept) above ``threshold`` whole euros."""
    return filters.amount_above(payments(spark, tables_dir), threshold)


def whole_unit_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row with ``units``, the amount in whole euros."""
    return aggregates.with_units(payments(spark, tables_dir))


def project_payment_columns(
    spark: SparkSession, tables_dir: str, names=("POSTAL_CODE", "Beneficiary", "commune", "AMOUNT")
) -> DataFrame:
    """The four analysed columns, in order, whatever the letter case of the names asked for."""
    projected = filters.project_columns(payments(spark, tables_dir), names)
    return projected.toDF(*[n.lower() for n in names])


def payments_under_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row, its columns named as in the export files, for tools that expect those."""
    return filters.rename_columns(payments(spark, tables_dir), EXPORT_HEADERS)


def distinct_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows with exact copies removed."""
    return aggregates.distinct_rows(payments(spark, tables_dir))


def repeated_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that occur two or more times, with their number of copies."""
    return aggregates.repeated_rows(payments(spark, tables_dir))


def payment_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows, distinct rows and distinct amount texts (NULL a value)."""
    counts = aggregates.table_counts(payments(spark, tables_dir), "amount")
    return counts.withColumnRenamed("n_distinct_values", "n_distinct_amounts")


def approx_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: exact row count, estimated distinct rows and distinct amount texts."""
    counts = aggregates.approx_table_counts(payments(spark, tables_dir), "amount")
    return counts.withColumnRenamed("n_distinct_values", "n_distinct_amounts")


def approx_commune_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune: exact row count and estimated distinct beneficiaries."""
    return aggregates.approx_distinct_per_group(
        payments(spark, tables_dir), ["commune"], "beneficiary", "n_beneficiaries"
    )


def describe_payment_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max text of the amount and commune columns."""
    return aggregates.describe_columns(payments(spark, tables_dir), ["amount", "commune"])


def commune_totals_exact_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune: the exact sum of amounts in cents, rows and rows with a value."""
    return aggregates.exact_group_totals(payments(spark, tables_dir), ["commune"])


def postal_code_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro total per postal-code text, ranked with places."""
    totals = aggregates.group_totals(payments(spark, tables_dir), ["postal_code"])
    return ranking.ranked(totals, ranking.descending_totals_order("total", "postal_code"))


def commune_postal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro total and row count per (commune, postal code): separates homonyms."""
    return aggregates.group_totals_with_count(
        payments(spark, tables_dir), ["commune", "postal_code"]
    )


def beneficiary_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro total and payment count per beneficiary text."""
    return aggregates.group_totals_with_count(
        payments(spark, tables_dir), ["beneficiary"], count="n_payments"
    )


def unreadable_amounts_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune: rows, rows without a whole-euro amount, and their share."""
    df = payments(spark, tables_dir)
    counts = df.groupBy("commune").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(whole_units("amount").isNull(), F.lit(1))).alias("n_unreadable"),
    )
    return counts.withColumn("share", F.col("n_unreadable") / F.col("n_rows"))


def payment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row with ``units`` and a rejection ``reason`` (NULL when usable).

    Usable rows are written to a clean table and rejected rows, with their
    reason, to a quarantine table; the result reads both back.
    """
    validated = filters.validate_payments(payments(spark, tables_dir))
    target = f"{new_work_dir(spark, 'payment-validation')}/payments"
    filters.write_validated(validated, target)
    return spark.read.schema(validated.schema).parquet(target).drop("outcome")


def tokenize_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per beneficiary-name token: the name, the token's place and the token."""
    return tokenize.tokenize(payments(spark, tables_dir), "beneficiary", keep=["beneficiary"])


def beneficiary_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-empty token over all beneficiary names."""
    return tokenize.token_counts(payments(spark, tables_dir), "beneficiary")


def commune_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-empty token over all commune names."""
    return tokenize.token_counts(payments(spark, tables_dir), "commune")


# Whole euros of an amount text, as SQL: the rows of aid_payments with units.
UNITS_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)')
            THEN CASE WHEN regexp_matches(split_part(amount, '.', 1), '[0-9]')
                      THEN TRY_CAST(split_part(amount, '.', 1) AS INTEGER)
                      ELSE 0 END
       END AS units
FROM aid_payments
"""

COMMUNE_TOTALS_SQL = f"""
SELECT commune, CAST(sum(units) AS BIGINT) AS total
FROM ({UNITS_SQL}) GROUP BY commune
"""

SORTED_COMMUNE_TOTALS_SQL = f"""
SELECT commune, total,
       CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, commune ASC NULLS LAST) AS INTEGER)
         AS position
FROM ({COMMUNE_TOTALS_SQL})
"""

AID_SCHEME_TOTALS_SQL = f"""
SELECT aid_scheme, total, n_payments,
       CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, aid_scheme ASC NULLS LAST) AS INTEGER)
         AS position
FROM (SELECT aid_scheme, CAST(sum(units) AS BIGINT) AS total, count(*) AS n_payments
      FROM ({UNITS_SQL}) GROUP BY aid_scheme)
"""

TOP_COMMUNES_SQL = f"SELECT * FROM ({SORTED_COMMUNE_TOTALS_SQL}) WHERE position <= 10"

BOTTOM_COMMUNES_SQL = f"""
SELECT * FROM (
  SELECT commune, total,
         CAST(row_number() OVER (ORDER BY total ASC NULLS FIRST, commune ASC NULLS LAST) AS INTEGER)
           AS position
  FROM ({COMMUNE_TOTALS_SQL})) WHERE position <= 10
"""

HIGHEST_TOTAL_COMMUNE_SQL = f"""
SELECT commune, total FROM ({COMMUNE_TOTALS_SQL})
ORDER BY total DESC NULLS LAST, commune ASC NULLS LAST LIMIT 1
"""

LOWEST_TOTAL_COMMUNE_SQL = f"""
SELECT commune, total FROM ({COMMUNE_TOTALS_SQL})
ORDER BY total ASC NULLS FIRST, commune ASC NULLS LAST LIMIT 1
"""

LARGE_PAYMENTS_SQL = f"""
SELECT DISTINCT postal_code, beneficiary, commune, amount FROM ({UNITS_SQL}) WHERE units > 1000
"""

LARGE_PAYMENTS_BY_COMMUNE_SQL = f"""
SELECT commune, count(*) AS n_payments, CAST(sum(units) AS BIGINT) AS total
FROM (SELECT DISTINCT postal_code, beneficiary, commune, amount, units
      FROM ({UNITS_SQL}) WHERE units > 1000)
GROUP BY commune
"""

PAYMENTS_ABOVE_THRESHOLD_SQL = f"""
SELECT postal_code, beneficiary, commune, amount, aid_scheme FROM ({UNITS_SQL}) WHERE units > 1000
"""

WHOLE_UNIT_AMOUNTS_SQL = UNITS_SQL

DISTINCT_PAYMENT_ROWS_SQL = "SELECT DISTINCT * FROM aid_payments"

REPEATED_PAYMENT_ROWS_SQL = """
SELECT postal_code, beneficiary, commune, amount, aid_scheme, count(*) AS n_copies
FROM aid_payments GROUP BY ALL HAVING count(*) >= 2
"""

PAYMENT_TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM aid_payments) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM aid_payments)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT amount FROM aid_payments)) AS n_distinct_amounts
"""

COMMUNE_TOTALS_EXACT_CENTS_SQL = r"""
SELECT commune, CAST(sum(v) AS DECIMAL(38, 4)) AS total, count(*) AS n_rows, count(v) AS n_valued
FROM (SELECT commune,
             CASE WHEN regexp_full_match(amount, '[+-]?([0-9]{1,20}(\.[0-9]{0,4})?|\.[0-9]{1,4})')
                  THEN CAST(amount AS DECIMAL(24, 4)) END AS v
      FROM aid_payments)
GROUP BY commune
"""

POSTAL_CODE_TOTALS_SQL = f"""
SELECT postal_code, total,
       CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, postal_code ASC NULLS LAST) AS INTEGER)
         AS position
FROM (SELECT postal_code, CAST(sum(units) AS BIGINT) AS total FROM ({UNITS_SQL}) GROUP BY postal_code)
"""

COMMUNE_POSTAL_TOTALS_SQL = f"""
SELECT commune, postal_code, CAST(sum(units) AS BIGINT) AS total, count(*) AS n_rows
FROM ({UNITS_SQL}) GROUP BY commune, postal_code
"""

BENEFICIARY_TOTALS_SQL = f"""
SELECT beneficiary, CAST(sum(units) AS BIGINT) AS total, count(*) AS n_payments
FROM ({UNITS_SQL}) GROUP BY beneficiary
"""

UNREADABLE_AMOUNTS_BY_COMMUNE_SQL = f"""
SELECT commune, count(*) AS n_rows, count(*) FILTER (WHERE units IS NULL) AS n_unreadable,
       count(*) FILTER (WHERE units IS NULL) / count(*) AS share
FROM ({UNITS_SQL}) GROUP BY commune
"""

PAYMENT_VALIDATION_SQL = f"""
SELECT postal_code, beneficiary, commune, amount, aid_scheme, units,
       CASE WHEN commune IS NULL OR trim(commune, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
            THEN 'missing_commune'
            WHEN units IS NULL THEN 'bad_amount' END AS reason
FROM ({UNITS_SQL})
"""

# Tokens of a text column: the final run of separators removed, then split
# at every separator; '' gives one empty token, all-separator text none.
_TOKENS_SQL = r"""
SELECT {keep}, unnest(string_split_regex(body, '[^A-Za-z0-9_]')) AS token
FROM (SELECT *, regexp_replace({col}, '[^A-Za-z0-9_]+$', '') AS body FROM {table}
      WHERE {col} IS NOT NULL)
WHERE {col} = '' OR body <> ''
"""

BENEFICIARY_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n
FROM ({_TOKENS_SQL.format(keep='beneficiary', col='beneficiary', table='aid_payments')})
WHERE token <> '' GROUP BY token
"""

COMMUNE_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n
FROM ({_TOKENS_SQL.format(keep='commune', col='commune', table='aid_payments')})
WHERE token <> '' GROUP BY token
"""

TOKENIZE_BENEFICIARIES_SQL = r"""
WITH t AS (
  SELECT beneficiary,
         CASE WHEN beneficiary IS NULL THEN []
              WHEN beneficiary = '' THEN ['']
              WHEN regexp_replace(beneficiary, '[^A-Za-z0-9_]+$', '') = '' THEN []
              ELSE string_split_regex(regexp_replace(beneficiary, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]')
         END AS toks
  FROM aid_payments)
SELECT beneficiary, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS token_no, unnest(toks) AS token
FROM t
"""

_PROFILE_SQL = r"""
SELECT '{col}' AS column_name, count({col}) AS n_values, avg(v) AS mean, stddev_samp(v) AS stddev,
       min({col}) AS min_text, max({col}) AS max_text
FROM (SELECT {col},
             CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(trim({col}) AS DOUBLE) END AS v
      FROM aid_payments)
"""

DESCRIBE_PAYMENT_COLUMNS_SQL = (
    _PROFILE_SQL.format(col="amount") + " UNION ALL " + _PROFILE_SQL.format(col="commune")
)

PROJECT_PAYMENT_COLUMNS_SQL = "SELECT postal_code, beneficiary, commune, amount FROM aid_payments"
