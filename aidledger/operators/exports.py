"""Parse raw export-file lines into payment rows, report on files, and reject bad lines.

The input holds one row per line: ``file_name, line_no, line``.  Each file's
first line is its header and names the columns in French, in any order and
letter case, sometimes after a byte order mark.  Each line loses one final
carriage return; blank lines and copies of the header are not data.

The headers (one row per file) are parsed once and joined back to the lines
on ``file_name``; the join broadcasts them only when their count is proven
small, and otherwise salts the lines of each file by line number, so a file
holding a large share of all lines still spreads over many tasks.  Line
parsing is built-in expressions (see :mod:`aidledger.functions.delimited`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.functions.amounts import whole_units
from aidledger.functions.delimited import split_fields, strip_byte_order_mark, strip_line_end
from aidledger.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from aidledger.sources.tables import shared_dir

# The export header of each payment column (matched trimmed, ignoring case).
EXPORT_HEADERS = {
    "postal_code": "CODE POSTAL DE LA COMMUNE DE RESIDENCE",
    "beneficiary": "NOM PRENOM OU RAISON SOCIALE",
    "commune": "LIBELLE DE LA COMMUNE DE RESIDENCE",
    "amount": "MONTANT TOTAL",
}

#: Columns that only some export files have, besides the ones above.
YEARLY_HEADERS = {**EXPORT_HEADERS, "aid_scheme": "LIBELLE DE LA MESURE", "year_text": "ANNEE"}

SEPARATOR = ";"

HEADER = "header"
BLANK = "blank"
HEADER_REPEAT = "header_repeat"
DATA = "data"


def _file_headers(clean: DataFrame, columns: dict[str, str] = EXPORT_HEADERS) -> DataFrame:
    """One row per file: header text, field count and 1-based column positions (0 = absent)."""
    names = F.transform(
        split_fields("__header", SEPARATOR),
        lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+\z", "")),
    )
    headers = clean.where(F.col("line_no") == 1).select(
        "file_name", strip_byte_order_mark("__text").alias("__header")
    )
    positions = [
        F.array_position(F.col("__names"), F.lit(header)).cast("int").alias(f"__pos_{column}")
        for column, header in columns.items()
    ]
    return headers.withColumn("__names", names).select(
        "file_name",
        "__header",
        F.size("__names").alias("__header_fields"),
        *positions,
    )


def classify_lines(
    lines: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    first_lines: DataFrame | None = None,
    columns: dict[str, str] = EXPORT_HEADERS,
) -> DataFrame:
    """Every line with its kind, its parsed fields and its file's header layout.

    Columns added: ``kind`` (header, blank, header_repeat or data),
    ``fields`` and ``n_fields`` (data lines only), ``header_fields``,
    ``header_ok`` and ``pos_<column>``.  ``first_lines`` (``file_name,
    line``), when the reader already has each file's line 1, saves the pass
    that would find them among the lines; ``lines`` then need no ``line_no``
    (it is NULL, and headers count as repeated).  ``columns`` gives the headers to look for.
    """
    spread_by = "line_no"
    if "line_no" not in lines.columns:
        lines, spread_by = lines.withColumn("line_no", F.lit(None).cast("bigint")), "line"
    clean = lines.select(
        "file_name", "line_no", "line", strip_line_end("line").alias("__text")
    )
    header_source = clean
    if first_lines is not None:
        header_source = first_lines.select(
            "file_name", F.lit(1).cast("bigint").alias("line_no"), "line",
            strip_line_end("line").alias("__text"),
        )
    # One row per file, computed once: its size check and the join both read
    # the stored rows instead of scanning the lines again.
    shared_dir(lines.sparkSession)
    headers = _file_headers(header_source, columns).checkpoint()
    joined = lookup_join(
        clean, headers, "file_name", "inner", max_broadcast_rows, salt_by=[spread_by]
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("__text") == "", F.lit(BLANK))
        .when(strip_byte_order_mark("__text") == F.col("__header"), F.lit(HEADER_REPEAT))
        .otherwise(F.lit(DATA))
    )
    fields = F.when(kind == DATA, split_fields("__text", SEPARATOR))
    header_ok = F.lit(True)
    for column in EXPORT_HEADERS:
        header_ok = header_ok & (F.col(f"__pos_{column}") > 0)
    return joined.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        fields.alias("fields"),
        F.size(fields).alias("n_fields"),
        F.col("__header_fields").alias("header_fields"),
        header_ok.alias("header_ok"),
        *[F.col(f"__pos_{c}").alias(f"pos_{c}") for c in columns],
    )


def _payment_values(columns: Iterable[str] = EXPORT_HEADERS) -> list:
    """Each payment column: the field at its header's position, NULL past the line's end."""
    return [
        F.when(F.col(f"pos_{c}") > 0, F.get(F.col("fields"), F.col(f"pos_{c}") - 1))
        .cast("string")
        .alias(c)
        for c in columns
    ]


def export_rows(classified: DataFrame, columns: Iterable[str] = EXPORT_HEADERS) -> DataFrame:
    """One row per data line: file_name, line_no and the payment ``columns`` as text.

    Each value is the field at its header's position; a field past the
    line's end, or a column the header lacks, is NULL; surplus fields are ignored.
    """
    data = classified.where(F.col("kind") == DATA)
    return data.select("file_name", F.col("line_no").cast("bigint"), *_payment_values(columns))


def yearly_rows(lines: DataFrame) -> DataFrame:
    """:func:`export_rows` of ``lines`` with ``aid_scheme`` and ``year``.

    The year is the row's own if its field is exactly four digits, else the
    first folder in the file's name that is, else NULL.
    """
    rows = export_rows(classify_lines(lines, columns=YEARLY_HEADERS), YEARLY_HEADERS)
    folder = F.nullif(F.regexp_extract("file_name", r"(?:^|/)([0-9]{4})/", 1), F.lit(""))
    own = F.when(F.col("year_text").rlike(r"^[0-9]{4}\z"), F.col("year_text"))
    return rows.withColumn("year", F.coalesce(own, folder).cast("int")).drop("year_text")


def totals_with_rejects(classified: DataFrame) -> DataFrame:
    """Whole-euro totals per commune of all data lines, and the lines to quarantine, from one pass.

    Rows with a NULL ``reject`` hold the ``total`` of a commune's other lines.
    A line whose field count differs from its header's has a row of its own
    (equal ones share it, ``n_lines`` of them): ``reject`` is its file, number,
    text, reason (short or long) and field count, and ``total`` its units.
    """
    data = classified.where(F.col("kind") == DATA)
    bad = F.col("n_fields") != F.col("header_fields")
    reason = F.when(F.col("n_fields") < F.col("header_fields"), F.lit("short")).otherwise(F.lit("long"))
    reject = F.struct("file_name", "line_no", "line", reason.alias("reason"), F.col("n_fields").cast("int").alias("n_fields"))
    rows = data.select(*_payment_values(("commune", "amount")), F.when(bad, reject).alias("reject"))
    return rows.groupBy("commune", "reject").agg(F.sum(whole_units("amount")).alias("total"), F.count(F.lit(1)).alias("n_lines"))


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: header check and counts of data, blank, repeated-header, short and long lines."""

    def count_if(condition):
        return F.count(F.when(condition, F.lit(1))).cast("bigint")

    data = F.col("kind") == DATA
    return classified.groupBy("file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        count_if(data).alias("data_lines"),
        count_if(F.col("kind") == BLANK).alias("blank_lines"),
        count_if(F.col("kind") == HEADER_REPEAT).alias("header_repeats"),
        count_if(data & (F.col("n_fields") < F.col("header_fields"))).alias("short_lines"),
        count_if(data & (F.col("n_fields") > F.col("header_fields"))).alias("long_lines"),
    )


def line_rejects(classified: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's, with reason short or long."""
    data = classified.where(
        (F.col("kind") == DATA) & (F.col("n_fields") != F.col("header_fields"))
    )
    reason = F.when(F.col("n_fields") < F.col("header_fields"), F.lit("short")).otherwise(
        F.lit("long")
    )
    return data.select(
        "file_name",
        F.col("line_no").cast("bigint"),
        "line",
        reason.alias("reason"),
        F.col("n_fields").cast("int"),
    )
