"""Batch jobs over the payment-record topic and the keyed record table.

Message positions (topic, partition, offset) identify messages; the latest
message of a key is the one with the greatest (msg_ts, topic,
topic_partition, msg_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.functions.messages import PRODUCER_ORDER, PRODUCER_SEPARATOR
from aidledger.operators import history, keyed
from aidledger.operators import messages as msg
from aidledger.sources.catalog import read_table as read_catalog_table
from aidledger.sources.catalog import register_table, write_table
from aidledger.sources.files import read_csv, write_csv
from aidledger.sources.tables import (
    MESSAGES,
    PAYMENT_SCHEMA,
    PAYMENTS,
    RECORDS,
    new_work_dir,
    read_table,
    table_path,
)
from aidledger.sources.topic import publish
from aidledger.sources.wide_columns import read_cells, read_records, write_records

POSITION_AND_RECORD = ("topic", "topic_partition", "msg_offset", *msg.RECORD)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its decoded fields and error class (NULL when decoded)."""
    return msg.decode_messages(messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, written to a quarantine table and read back."""
    quarantine = f"{new_work_dir(spark, 'message-quarantine')}/rejects"
    msg.message_rejects(messages(spark, tables_dir)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def decoded_with_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records with a non-NULL key (empty keys pass), as the ingest keeps them."""
    return msg.decoded_records(msg.decode_messages(messages(spark, tables_dir)))


def decode_alternate_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages decoded in the ``key_amount_commune_beneficiary`` layout.

    Messages that cannot be decoded in that layout are left out.
    """
    decoded = msg.decode_messages(
        messages(spark, tables_dir), separator=PRODUCER_SEPARATOR, order=PRODUCER_ORDER
    )
    return decoded.where(F.col("error").isNull()).select(*POSITION_AND_RECORD)


def encode_alternate_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as ``key_amount_commune_beneficiary`` messages; unencodable records left out."""
    return msg.encode_records(
        records(spark, tables_dir), separator=PRODUCER_SEPARATOR, order=PRODUCER_ORDER
    )


def accepted_with_order(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """Accepted messages with their place in the order of messages, and ``more`` of their columns."""
    decoded = msg.decode_messages(
        messages(spark, tables_dir), keep=("topic", "topic_partition", "msg_offset", "msg_ts", *more)
    )
    return msg.accepted_records(decoded)


def keyed_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table merged with all accepted messages (latest wins), written to a new path."""
    merged = keyed.merge_latest(records(spark, tables_dir), accepted_with_order(spark, tables_dir))
    target = f"{new_work_dir(spark, 'keyed-upsert')}/records"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def keyed_upsert_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted record of each key in the batch; keys absent from it are dropped."""
    accepted = accepted_with_order(spark, tables_dir)
    return keyed.latest_per_key(accepted, keyed.message_order())


def keyed_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every keyed record, with the time span in which it held."""
    return history.record_history(records(spark, tables_dir), accepted_with_order(spark, tables_dir))


def topic_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, missing offsets, re-sent payloads and messages stamped late."""
    return history.delivery_report(messages(spark, tables_dir))


def keyed_commune_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commune of the keyed table after ingest: records and sum of non-NULL amounts."""
    merged = keyed.merge_latest(records(spark, tables_dir), accepted_with_order(spark, tables_dir))
    return merged.groupBy("commune").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount").alias("amount_sum")
    )


def records_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records as wide-column cells (row key, family, qualifier, value text)."""
    return keyed.records_to_cells(records(spark, tables_dir))


def cells_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records rebuilt from the cells :func:`records_to_cells` makes."""
    return keyed.cells_to_records(keyed.records_to_cells(records(spark, tables_dir)))


def records_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodable records as topic messages, published (offline: text files); rejects reported."""
    work_dir = new_work_dir(spark, "records-to-messages")
    recs = records(spark, tables_dir)
    encoded = msg.encode_records(recs)
    encoded.write.mode("overwrite").parquet(f"{work_dir}/messages")
    published = spark.read.parquet(f"{work_dir}/messages")
    publish(published, "aid.payments", path=f"{work_dir}/topic")
    msg.encoding_rejects(recs).write.mode("overwrite").parquet(f"{work_dir}/rejects")
    return published


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records encoded as messages and decoded again; equals the encodable records."""
    encoded = msg.encode_records(records(spark, tables_dir))
    return msg.decode_messages(encoded, keep=()).select(*msg.RECORD)


def keyed_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed record table's current rows, typed, in key order."""
    return records(spark, tables_dir).select(*keyed.RECORD).orderBy("key")


def keyed_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written into a wide-column table by row key and read back in key order."""
    path = f"{new_work_dir(spark, 'keyed-store')}/records"
    write_records(records(spark, tables_dir), path)
    return read_records(spark, path).orderBy("key")


#: Keyed records in two families: who was paid where, and what.
PAYMENT_MAPPING = keyed.ColumnMapping("key", {
    "commune": keyed.Cell("place", "LIBELLE_DE_LA_COMMUNE_DE_RESIDENCE"),
    "amount": keyed.Cell("payment", "MONTANT_TOTAL", "double"),
    "beneficiary": keyed.Cell("payment", "NOM_PRENOM_OU_RAISON_SOCIALE"),
})


def keyed_write_by_mapping(
    spark: SparkSession,
    tables_dir: str,
    mapping: keyed.ColumnMapping = PAYMENT_MAPPING,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records written to a wide-column table under ``mapping``, and the cells that are stored there."""
    path = f"{new_work_dir(spark, 'keyed-cells')}/records"
    write_records(records(spark, tables_dir), path, mapping, format, options)
    return read_cells(spark, path, mapping, format, options)


def catalog_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written to a catalog table (database created at its location) and read back."""
    work_dir = new_work_dir(spark, "catalog")
    database = "aid_" + work_dir.rsplit("-", 1)[-1]
    write_table(records(spark, tables_dir), database, "records", f"{work_dir}/{database}.db")
    return read_catalog_table(spark, database, "records")


def payments_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the payments table, registered in the catalog over its files."""
    work_dir = new_work_dir(spark, "catalog-scan")
    database = "aid_" + work_dir.rsplit("-", 1)[-1]
    register_table(spark, database, PAYMENTS, table_path(tables_dir, PAYMENTS))
    return read_catalog_table(spark, database, PAYMENTS)


def payments_folder_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments written as one comma-delimited headerless file, then read back."""
    target = f"{new_work_dir(spark, 'payments-export')}/payments_csv"
    write_csv(read_table(spark, tables_dir, PAYMENTS), target, single_file=True)
    return read_csv(spark, target, PAYMENT_SCHEMA)


# Decoded messages as SQL over a view named aid_messages: split at the
# first three colons, error class in check order, fields NULL on error.
_DECODED_SQL = r"""
WITH s AS (
  SELECT topic, topic_partition, msg_offset, msg_ts, value, string_split(value, ':') AS p
  FROM aid_messages),
e AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_message'
                 WHEN len(p) < 4 THEN 'field_count'
                 WHEN NOT regexp_full_match(p[3],
                   '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*')
                   THEN 'bad_amount' END AS error
  FROM s)
SELECT topic, topic_partition, msg_offset, msg_ts,
       CASE WHEN error IS NULL THEN p[1] END AS key,
       CASE WHEN error IS NULL THEN p[2] END AS commune,
       CASE WHEN error IS NULL THEN CAST(trim(p[3]) AS DOUBLE) END AS amount,
       CASE WHEN error IS NULL THEN array_to_string(p[4:], ':') END AS beneficiary,
       error
FROM e
"""

DECODE_MESSAGES_SQL = f"""
SELECT topic, topic_partition, msg_offset, key, commune, amount, beneficiary, error
FROM ({_DECODED_SQL})
"""

DECODED_WITH_KEY_SQL = f"""
SELECT topic, topic_partition, msg_offset, key, commune, amount, beneficiary
FROM ({_DECODED_SQL}) WHERE error IS NULL AND key IS NOT NULL
"""

ACCEPTED_MESSAGES_SQL = f"""
SELECT topic, topic_partition, msg_offset, key, commune, amount, beneficiary
FROM ({_DECODED_SQL}) WHERE error IS NULL AND key <> ''
"""

KEYED_UPSERT_OVERWRITE_SQL = f"""
SELECT key, commune, amount, beneficiary
FROM ({_DECODED_SQL}) WHERE error IS NULL AND key <> ''
QUALIFY row_number() OVER (
  PARTITION BY key ORDER BY msg_ts DESC, topic DESC, topic_partition DESC, msg_offset DESC) = 1
"""

KEYED_BATCH_UPSERT_SQL = f"""
WITH latest AS ({KEYED_UPSERT_OVERWRITE_SQL})
SELECT * FROM latest
UNION ALL
SELECT key, commune, amount, beneficiary FROM aid_records r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.key = r.key)
"""

KEYED_RECORD_HISTORY_SQL = f"""
WITH states AS (
  SELECT key, commune, amount, beneficiary, 0 AS source,
         NULL::TIMESTAMPTZ AS msg_ts, NULL AS topic, NULL AS topic_partition, NULL AS msg_offset
  FROM aid_records
  UNION ALL
  SELECT key, commune, amount, beneficiary, 1, msg_ts, topic, topic_partition, msg_offset
  FROM ({_DECODED_SQL}) WHERE error IS NULL AND key <> ''),
numbered AS (
  SELECT *, row_number() OVER w AS place, lag(commune) OVER w AS c, lag(amount) OVER w AS a, lag(beneficiary) OVER w AS b
  FROM states WINDOW w AS (PARTITION BY key ORDER BY source, msg_ts, topic, topic_partition, msg_offset)),
started AS (
  SELECT * FROM numbered
  WHERE place = 1 OR commune IS DISTINCT FROM c OR amount IS DISTINCT FROM a OR beneficiary IS DISTINCT FROM b)
SELECT key, CAST(row_number() OVER w AS INTEGER) AS version, commune, amount, beneficiary,
       msg_ts AT TIME ZONE 'UTC' AS valid_from, lead(msg_ts) OVER w AT TIME ZONE 'UTC' AS valid_to
FROM started WINDOW w AS (PARTITION BY key ORDER BY place)
"""

TOPIC_DELIVERY_REPORT_SQL = """
WITH checked AS (
  SELECT topic, topic_partition, msg_offset,
         value IS NOT NULL AND row_number() OVER (
           PARTITION BY value ORDER BY msg_ts, topic, topic_partition, msg_offset) > 1 AS resent,
         msg_ts < max(msg_ts) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM aid_messages)
SELECT topic, topic_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing,
       count(*) FILTER (WHERE resent) AS n_resent, count(*) FILTER (WHERE late) AS n_late
FROM checked GROUP BY topic, topic_partition
"""

KEYED_COMMUNE_TOTALS_SQL = f"""
SELECT commune, count(*) AS n_records, sum(amount) AS amount_sum
FROM ({KEYED_BATCH_UPSERT_SQL}) GROUP BY commune
"""

STREAM_COMMUNE_TOTALS_SQL = f"""
SELECT commune, count(*) AS n_messages, sum(amount) AS amount_sum
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY commune
"""

STREAM_INGEST_COUNTS_SQL = f"""
SELECT topic, count(*) AS n_messages,
       count(*) FILTER (WHERE error IS NULL AND key <> '') AS n_accepted,
       count(*) FILTER (WHERE error IS NULL AND key = '') AS n_empty_key,
       count(*) FILTER (WHERE error = 'null_message') AS n_null_message,
       count(*) FILTER (WHERE error = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE error = 'bad_amount') AS n_bad_amount
FROM ({DECODE_MESSAGES_SQL}) GROUP BY topic
"""

DECODE_ALTERNATE_LAYOUT_SQL = r"""
WITH s AS (
  SELECT topic, topic_partition, msg_offset, value, string_split(value, '_') AS p
  FROM aid_messages)
SELECT topic, topic_partition, msg_offset, p[1] AS key, p[3] AS commune,
       CAST(trim(p[2]) AS DOUBLE) AS amount, array_to_string(p[4:], '_') AS beneficiary
FROM s
WHERE value IS NOT NULL AND len(p) >= 4
  AND regexp_full_match(p[2],
        '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*')
"""

KEYED_TABLE_SCAN_SQL = "SELECT key, commune, amount, beneficiary FROM aid_records"

KEYED_STORE_ROUNDTRIP_SQL = """
SELECT key, commune, amount, beneficiary FROM aid_records WHERE key <> ''
"""

KEYED_WRITE_BY_MAPPING_SQL = """
SELECT key AS row_key, 'place' AS family, 'LIBELLE_DE_LA_COMMUNE_DE_RESIDENCE' AS qualifier, commune AS value
FROM aid_records WHERE key <> '' AND commune IS NOT NULL
UNION ALL
SELECT key, 'payment', 'NOM_PRENOM_OU_RAISON_SOCIALE', beneficiary
FROM aid_records WHERE key <> '' AND beneficiary IS NOT NULL
UNION ALL
SELECT key, 'payment', 'MONTANT_TOTAL',
       CAST(amount AS VARCHAR)  -- for amounts below ten million
FROM aid_records WHERE key <> '' AND amount IS NOT NULL
"""

CELLS_TO_RECORDS_SQL = """
SELECT key, commune, amount, beneficiary FROM aid_records
WHERE commune IS NOT NULL OR amount IS NOT NULL OR beneficiary IS NOT NULL
"""

MESSAGE_ROUNDTRIP_SQL = """
SELECT key, commune, amount, beneficiary FROM aid_records
WHERE key IS NOT NULL AND commune IS NOT NULL AND amount IS NOT NULL AND beneficiary IS NOT NULL
  AND NOT contains(key, ':') AND NOT contains(commune, ':')
"""

PAYMENTS_SCAN_SQL = "SELECT * FROM aid_payments"
