"""Last-write-wins merges of keyed records, and the wide-column cell form.

A keyed record is ``key, commune, amount, beneficiary``.  Every row that
competes for a key carries an ordering ``version``; the greatest wins.  The
merge is one ``groupBy(key)`` with ``max_by``: partial aggregation keeps a
single candidate per key in each task before the shuffle, so a hot key that
receives a large share of the messages costs one row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ("key", "commune", "amount", "beneficiary")
MESSAGE_ORDER = ("msg_ts", "topic", "topic_partition", "msg_offset")
RECORD_SCHEMA = "key string, commune string, amount double, beneficiary string"


@dataclass(frozen=True)
class Cell:
    """Where a field stands in a wide-column table, and its type."""

    family: str
    qualifier: str
    type: str = "string"

    @property
    def name(self) -> str:
        return f"{self.family}:{self.qualifier}"


@dataclass(frozen=True)
class ColumnMapping:
    """The field that is the row key, and the cell of each other field."""

    row_key: str
    cells: dict[str, Cell]


#: The mapping of a keyed record: one family, the export headers as qualifiers.
RECORD_MAPPING = ColumnMapping("key", {
    "commune": Cell("commune", "LIBELLE_DE_LA_COMMUNE_DE_RESIDENCE"),
    "amount": Cell("commune", "MONTANT_TOTAL", "double"),
    "beneficiary": Cell("commune", "NOM_PRENOM_OU_RAISON_SOCIALE"),
})


def message_order(*order: str) -> Column:
    """The ordering of a message among those for the same key."""
    order = order or MESSAGE_ORDER
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(
    rows: DataFrame, version: Column, key: str = "key", fields: Sequence[str] = RECORD[1:]
) -> DataFrame:
    """One row per key: the fields of the row with the greatest ``version``.

    Rows that tie on ``version`` are ordered by their own fields, so the
    choice never depends on how the rows were partitioned.
    """
    record = F.struct(*[F.col(c) for c in fields])
    return rows.groupBy(key).agg(
        F.max_by(record, F.struct(version.alias("v"), record.alias("r"))).alias("__latest")
    ).select(key, *[F.col(f"__latest.{c}").alias(c) for c in fields])


def merge_latest(
    base: DataFrame,
    updates: DataFrame,
    order: Sequence[str] = MESSAGE_ORDER,
    key: str = "key",
    fields: Sequence[str] = RECORD[1:],
) -> DataFrame:
    """``base`` with each key that has updates replaced by its latest update.

    Updates win over the base row of their key; among updates the greatest
    ``order`` wins.  Keys found only in the updates are added.  Union plus one
    aggregation: no join, one shuffle.
    """
    rank = "__source"
    types = {f.name: f.dataType for f in updates.schema.fields}
    base_rows = base.select(
        key,
        *fields,
        F.struct(
            F.lit(0).alias(rank), *[F.lit(None).cast(types[c]).alias(c) for c in order]
        ).alias("__v"),
    )
    update_rows = updates.select(
        key, *fields, F.struct(F.lit(1).alias(rank), *[F.col(c) for c in order]).alias("__v")
    )
    both = base_rows.unionByName(update_rows)
    return latest_per_key(both, F.col("__v"), key, fields)


def records_to_cells(records: DataFrame, mapping: ColumnMapping = RECORD_MAPPING) -> DataFrame:
    """One cell per record and non-NULL field: row key, family, qualifier, value text.

    A double is written as the shortest decimal that reads back to it.  No shuffle.
    """
    cells = [
        F.struct(
            F.lit(cell.family).alias("family"), F.lit(cell.qualifier).alias("qualifier"), F.col(field).cast("string").alias("value")
        )
        for field, cell in mapping.cells.items()
    ]
    every = records.select(F.col(mapping.row_key).alias("row_key"), F.inline(F.array(*cells)))
    return every.where(F.col("value").isNotNull())


def cells_to_records(cells: DataFrame, mapping: ColumnMapping = RECORD_MAPPING) -> DataFrame:
    """One record per row key; a missing cell gives NULL.  One aggregation."""

    def value_of(cell: Cell) -> Column:
        here = (F.col("family") == cell.family) & (F.col("qualifier") == cell.qualifier)
        return F.max(F.when(here, F.col("value"))).cast(cell.type)

    fields = [value_of(cell).alias(field) for field, cell in mapping.cells.items()]
    return cells.groupBy(F.col("row_key").alias(mapping.row_key)).agg(*fields)
