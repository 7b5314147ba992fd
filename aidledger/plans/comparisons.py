"""Comparisons across years, sources, beneficiaries and spellings.

Every function takes the Spark session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.functions.amounts import whole_units, written_units
from aidledger.functions.names import common_form
from aidledger.operators import aggregates, history, ranking
from aidledger.operators.components import connected_components
from aidledger.operators.exports import yearly_rows
from aidledger.operators.keyed import MESSAGE_ORDER, RECORD, merge_latest
from aidledger.operators.messages import repaired_messages
from aidledger.operators.spellings import one_edit_links
from aidledger.plans.exports import export_lines
from aidledger.plans.messages import _DECODED_SQL, accepted_with_order, messages, records
from aidledger.plans.payments import UNITS_SQL, payments
from aidledger.sources.catalog import read_table as read_catalog_table
from aidledger.sources.catalog import replace_partitions
from aidledger.sources.tables import new_work_dir, stored


def export_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-euro total and number of payments per export year; rows without a year are a group."""
    rows = yearly_rows(export_lines(spark, tables_dir))
    return aggregates.group_totals_with_count(rows, ["year"], count="n_payments")


def commune_yearly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each commune got in a year and in the year before, and the difference.

    A commune has a row for every year whose preceding year is in the exports
    too, if it has payments in either.  Each total is sent to its own year and
    to the next, so one aggregation sets neighbouring years side by side.
    """
    rows = yearly_rows(export_lines(spark, tables_dir)).where(F.col("year").isNotNull())
    totals = stored(aggregates.group_totals(rows, ["year", "commune"]), "commune-years")
    years = {row["year"] for row in totals.select("year").distinct().collect()}  # of four digits: 10,000 at most
    nothing = F.lit(None).cast("bigint")
    sides = F.inline(F.array(
        F.struct(F.col("year"), F.col("total"), nothing.alias("previous_total")),
        F.struct((F.col("year") + 1).alias("year"), nothing.alias("total"), F.col("total").alias("previous_total")),
    ))
    # A commune without readable amounts has a row too, so what is left out is chosen by the year alone.
    sent = totals.select("commune", sides).where(F.col("year").isin([year for year in years if year - 1 in years]))
    changes = sent.groupBy("year", "commune").agg(F.max("total").alias("total"), F.max("previous_total").alias("previous_total"))
    zero = F.lit(0)
    return changes.withColumn("change", F.coalesce("total", zero) - F.coalesce("previous_total", zero))


def yearly_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export files loaded into a payments table divided by year, the latest year loaded twice.

    A load replaces the years that it brings, so loading a year again changes nothing.
    """
    rows = stored(yearly_rows(export_lines(spark, tables_dir)), "yearly-rows")
    work_dir = new_work_dir(spark, "yearly-payments")
    database = "aid_" + work_dir.rsplit("-", 1)[-1]
    latest = rows.agg(F.max("year")).first()[0]
    for load in (rows, rows.where(F.col("year").eqNullSafe(F.lit(latest)))):
        replace_partitions(load, database, "payments", "year", f"{work_dir}/{database}.db")
    columns = ["year", *(name for name in rows.columns if name != "year")]
    return read_catalog_table(spark, database, "payments").select(*columns)


def beneficiary_aid_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of all aid that goes to each tenth of the beneficiaries, largest recipients first.

    Only beneficiaries with a total above 0 count.
    """
    named = payments(spark, tables_dir).where(F.col("beneficiary").isNotNull())
    totals = stored(aggregates.group_totals(named, ["beneficiary"]).where("total > 0"), "beneficiary-totals")
    count, whole = totals.agg(F.count(F.lit(1)), F.sum("total")).first()
    ranked = ranking.ranked(totals, ranking.descending_totals_order("total", "beneficiary"))
    count = F.lit(max(count, 1)).cast("bigint")
    # Tenths of the places, rounded up.
    tenth = F.floor((10 * F.col("position").cast("bigint") + count - 1) / count).cast("int")
    deciles = ranked.groupBy(tenth.alias("decile")).agg(F.count(F.lit(1)).alias("n_beneficiaries"), F.sum("total").alias("total"))
    so_far = F.sum("total").over(Window.orderBy("decile"))  # over ten rows at most
    return deciles.select(
        "*", (F.col("total") / F.lit(whole)).alias("share"), (so_far / F.lit(whole)).alias("cumulative_share")
    )


def commune_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune the whole-euro totals of the payments and of the keyed records, and their difference."""
    amount = F.col("amount")
    # NaN is greater than any number.
    units = F.when((amount > -(2.0**31) - 1) & (amount < 2.0**31), amount).cast("int")
    nothing = F.lit(None).cast("int")
    both = payments(spark, tables_dir).select("commune", whole_units("amount").alias("paid"), nothing.alias("recorded")).unionByName(
        records(spark, tables_dir).select("commune", nothing.alias("paid"), units.alias("recorded"))
    )
    totals = both.groupBy("commune").agg(F.sum("paid").alias("payments_total"), F.sum("recorded").alias("records_total"))
    zero = F.lit(0)
    return totals.withColumn("difference", F.coalesce("payments_total", zero) - F.coalesce("records_total", zero))


def commune_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commune texts that differ only by case, outer spaces or Unicode form, with their row counts."""
    named = payments(spark, tables_dir).where(F.col("commune").isNotNull())
    texts = named.groupBy("commune").agg(F.count(F.lit(1)).alias("n_rows"))
    formed = texts.withColumn("common_form", common_form("commune"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("common_form"))
    return formed.withColumn("spellings", spellings).where("spellings > 1").select("common_form", "commune", "n_rows")


def unusual_payments(spark: SparkSession, tables_dir: str, factor: int = 50) -> DataFrame:
    """Payments of more than ``factor`` times what is usual (the median) for their aid scheme."""
    rows = payments(spark, tables_dir).withColumn("units", whole_units("amount"))
    counts = rows.where("units IS NOT NULL").groupBy("aid_scheme", "units").agg(F.count(F.lit(1)).alias("n"))
    # One row per different amount is left to be put in order.
    scheme = Window.partitionBy("aid_scheme")
    places = counts.withColumns({"upto": F.sum("n").over(scheme.orderBy("units")), "rows": F.sum("n").over(scheme)})
    usual = places.where("2 * upto >= rows").groupBy("aid_scheme").agg(F.min("units").alias("usual_units"))
    usual = usual.where("usual_units > 0").withColumnRenamed("aid_scheme", "scheme")
    limit = F.lit(factor).cast("bigint") * F.col("usual_units")
    return rows.join(usual, F.col("aid_scheme").eqNullSafe(F.col("scheme"))).where(F.col("units") > limit).drop("scheme")


def records_reverted_by_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records that a re-sent copy of an old message set back, with the state that was due."""
    return history.reverted_records(accepted_with_order(spark, tables_dir, "value"))


def unread_amount_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commune ranking beside the one that also counts amounts in other notations."""
    totals = payments(spark, tables_dir).select(
        "commune", whole_units("amount").alias("units"), written_units("amount").alias("written")
    ).groupBy("commune").agg(
        F.sum("units").alias("total"), F.sum(F.coalesce(F.col("units").cast("decimal(38,0)"), "written")).cast("decimal(38,0)").alias("full_total")
    )
    totals = stored(totals, "commune-totals")
    placed = ranking.ranked(totals, ranking.descending_totals_order("total", "commune"))
    both = ranking.ranked(placed, ranking.descending_totals_order("full_total", "commune"), "full_position")
    return both.select("commune", "total", "position", "full_total", "full_position")


def record_payment_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed record with the number of its recipient's payments in the exports, and the nearest amount.

    Names and communes are compared without regard to case, outer spaces and
    Unicode form.  Records take their place among the different amounts of
    their recipient, so the payments are never joined to them one by one.
    """
    recipient = ["recipient", "place"]
    amount = F.col("amount")
    record_units = F.when((amount > -(2.0**31) - 1) & (amount < 2.0**31), amount).cast("int")
    paid = payments(spark, tables_dir).select("beneficiary", "commune", whole_units("amount").alias("units")).dropna(subset=["beneficiary", "commune"])
    paid = paid.groupBy("beneficiary", "commune", "units").agg(F.count(F.lit(1)).alias("n"))
    recorded = records(spark, tables_dir).select("key", "beneficiary", "commune", record_units.alias("units"), F.lit(0).cast("bigint").alias("n"))
    both = paid.withColumn("key", F.lit(None).cast("string")).unionByName(recorded)
    both = both.withColumns({"recipient": common_form("beneficiary"), "place": common_form("commune")})
    # Without a name or place a record matches nothing, so it stands alone.
    alone = F.when(F.col("recipient").isNull() | F.col("place").isNull(), F.col("key"))
    everyone = Window.partitionBy(*recipient, alone)
    # The nearest amount above is the last one of the falling order: a frame that starts at
    # the first row grows with the rows, one that ends at the last is read anew for each.
    upto = lambda order: everyone.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("key").isNull(), F.col("units"))
    placed = both.withColumns({
        "n_payments": F.sum("n").over(everyone),
        "below": F.last(known, ignorenulls=True).over(upto(F.asc("units"))),
        "above": F.last(known, ignorenulls=True).over(upto(F.desc("units"))),
    })
    wide = lambda name: F.col(name).cast("bigint")
    nearest = F.when(wide("above") - wide("units") < wide("units") - wide("below"), F.col("above")).otherwise(F.coalesce("below", "above"))
    found = placed.where(F.col("key").isNotNull()).withColumn("nearest_units", F.when(F.col("units").isNotNull(), nearest))
    return found.select("key", "units", "n_payments", "nearest_units", (wide("units") - wide("nearest_units")).alias("difference"))


def recipient_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each beneficiary text with the total of its recipient over all the recipient's spellings.

    Texts are one recipient's if they occur in one commune and differ by a
    single character at most, besides case, outer spaces and Unicode form, or
    if other such texts connect them.  A recipient goes by its first text.
    """
    named = payments(spark, tables_dir).where("trim(beneficiary) <> ''")
    paid = named.groupBy("beneficiary", "commune").agg(F.sum(whole_units("amount")).alias("total"))
    paid = stored(paid, "paid-names")
    spellings = paid.select(F.col("beneficiary").alias("text"), common_form("beneficiary").alias("name"), common_form("commune").alias("place"))
    links = one_edit_links(spellings.where("place <> ''").distinct())
    recipients = connected_components(links).select(F.col("node").alias("beneficiary"), "component")
    texts = paid.groupBy("beneficiary").agg(F.sum("total").alias("total")).join(recipients, "beneficiary", "left")
    texts = stored(texts.select("beneficiary", F.coalesce("component", "beneficiary").alias("recipient"), "total"), "recipients")
    totals = texts.groupBy("recipient").agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("total").alias("recipient_total"))
    return texts.join(totals, "recipient").select("beneficiary", "recipient", "n_spellings", "recipient_total")


def rejected_message_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table with repaired messages applied too, each in its place in time.

    Messages that no layout fits go to a quarantine table.  Replaying them
    again gives the same table.
    """
    read = repaired_messages(messages(spark, tables_dir))
    read.where("record IS NULL").drop("record").write.parquet(f"{new_work_dir(spark, 'replay-quarantine')}/messages")
    fitting = read.where("record IS NOT NULL").select("record.*", *MESSAGE_ORDER)
    before = records(spark, tables_dir).withColumn("repaired", F.lit(False))
    return merge_latest(before, fitting, fields=(*RECORD[1:], "repaired"))


COMMUNE_TOTAL_RECONCILIATION_SQL = f"""
WITH both_sides AS (
  SELECT commune, units AS paid, NULL AS recorded FROM ({UNITS_SQL})
  UNION ALL
  SELECT commune, NULL, CASE WHEN isfinite(amount) AND abs(amount) < 2147483648 THEN CAST(trunc(amount) AS INTEGER) END
  FROM aid_records)
SELECT commune, CAST(sum(paid) AS BIGINT) AS payments_total, CAST(sum(recorded) AS BIGINT) AS records_total,
       CAST(coalesce(sum(paid), 0) - coalesce(sum(recorded), 0) AS BIGINT) AS difference
FROM both_sides GROUP BY commune
"""

BENEFICIARY_AID_CONCENTRATION_SQL = f"""
WITH totals AS (
  SELECT beneficiary, sum(units) AS total FROM ({UNITS_SQL})
  WHERE beneficiary IS NOT NULL GROUP BY beneficiary HAVING sum(units) > 0),
placed AS (
  SELECT total, (10 * row_number() OVER (ORDER BY total DESC, beneficiary) + count(*) OVER () - 1) // count(*) OVER () AS decile
  FROM totals),
deciles AS (SELECT CAST(decile AS INTEGER) AS decile, count(*) AS n, CAST(sum(total) AS BIGINT) AS total FROM placed GROUP BY decile)
SELECT decile, n AS n_beneficiaries, total, total / sum(total) OVER () AS share,
       sum(total) OVER (ORDER BY decile) / sum(total) OVER () AS cumulative_share
FROM deciles
"""

COMMUNE_NAME_VARIANTS_SQL = """
SELECT nfc_normalize(lower(trim(commune, ' '))) AS common_form, commune, count(*) AS n_rows
FROM aid_payments WHERE commune IS NOT NULL GROUP BY commune
QUALIFY count(*) OVER (PARTITION BY nfc_normalize(lower(trim(commune, ' ')))) > 1
"""

UNUSUAL_PAYMENTS_SQL = f"""
WITH rows AS ({UNITS_SQL}),
usual AS (SELECT aid_scheme, quantile_disc(units, 0.5) AS usual_units FROM rows WHERE units IS NOT NULL GROUP BY aid_scheme)
SELECT postal_code, beneficiary, commune, amount, rows.aid_scheme, units, usual_units
FROM rows JOIN usual ON rows.aid_scheme IS NOT DISTINCT FROM usual.aid_scheme
WHERE usual_units > 0 AND units > 50 * CAST(usual_units AS BIGINT)
"""

RECORDS_REVERTED_BY_RESENDS_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY msg_ts, topic, topic_partition, msg_offset) = 1 AS fresh
  FROM ({_DECODED_SQL.replace("       error", "       error, value")}) WHERE error IS NULL AND key <> ''),
last AS (
  SELECT * FROM ordered QUALIFY row_number() OVER (
    PARTITION BY key ORDER BY msg_ts DESC, topic DESC, topic_partition DESC, msg_offset DESC) = 1),
due AS (
  SELECT * FROM ordered WHERE fresh QUALIFY row_number() OVER (
    PARTITION BY key ORDER BY msg_ts DESC, topic DESC, topic_partition DESC, msg_offset DESC) = 1)
SELECT last.key, last.commune, last.amount, last.beneficiary, due.commune AS due_commune, due.amount AS due_amount,
       due.beneficiary AS due_beneficiary, last.msg_ts AT TIME ZONE 'UTC' AS resent_at
FROM last JOIN due ON last.key = due.key
WHERE last.commune IS DISTINCT FROM due.commune OR last.amount IS DISTINCT FROM due.amount
   OR last.beneficiary IS DISTINCT FROM due.beneficiary
"""

UNREAD_AMOUNT_IMPACT_SQL = f"""
WITH cleaned AS (
  SELECT commune, units, regexp_replace(amount, '[ \u00a0\u202f]', '', 'g') AS t FROM ({UNITS_SQL})),
one_kind AS (
  SELECT commune, units, CASE WHEN contains(t, '.') AND contains(t, ',')
    THEN CASE WHEN regexp_matches(t, '[.][^,]*$') THEN replace(t, ',', '') ELSE replace(t, '.', '') END ELSE t END AS t
  FROM cleaned),
valued AS (
  SELECT commune, units, CASE WHEN regexp_full_match(replace(t, ',', '.'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND abs(CAST(replace(t, ',', '.') AS DOUBLE)) < 1e18 THEN CAST(trunc(CAST(replace(t, ',', '.') AS DOUBLE)) AS HUGEINT) END AS written
  FROM one_kind),
totals AS (
  SELECT commune, CAST(sum(units) AS BIGINT) AS total, sum(coalesce(units, written)) AS full_total FROM valued GROUP BY commune)
SELECT commune, total, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, commune NULLS LAST) AS INTEGER) AS position,
       CAST(full_total AS DECIMAL(38,0)) AS full_total,
       CAST(row_number() OVER (ORDER BY full_total DESC NULLS LAST, commune NULLS LAST) AS INTEGER) AS full_position
FROM totals
"""

RECORD_PAYMENT_MATCHES_SQL = f"""
WITH paid AS (
  SELECT nfc_normalize(lower(trim(beneficiary, ' '))) AS b, nfc_normalize(lower(trim(commune, ' '))) AS c, units FROM ({UNITS_SQL})),
recorded AS (
  SELECT key, nfc_normalize(lower(trim(beneficiary, ' '))) AS b, nfc_normalize(lower(trim(commune, ' '))) AS c,
         CASE WHEN isfinite(amount) AND abs(amount) < 2147483648 THEN CAST(trunc(amount) AS INTEGER) END AS units
  FROM aid_records),
matched AS (
  SELECT key, recorded.units, count(paid.b) AS n_payments,
         arg_min(paid.units, struct_pack(d := abs(CAST(paid.units AS BIGINT) - recorded.units), u := paid.units))
           FILTER (WHERE paid.units IS NOT NULL AND recorded.units IS NOT NULL) AS nearest_units
  FROM recorded LEFT JOIN paid ON recorded.b = paid.b AND recorded.c = paid.c GROUP BY key, recorded.units)
SELECT *, CAST(units AS BIGINT) - nearest_units AS difference FROM matched
"""
