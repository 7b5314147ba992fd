"""Delimited payment files: the semicolon exports on the way in, comma files on the way out."""

from __future__ import annotations

import shutil
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.operators.exports import EXPORT_HEADERS

# Reader settings for the exports: ';' with a header, every column text,
# '""' inside quotes for '"', white space kept, empty unquoted fields NULL.
EXPORT_READ_OPTIONS = {
    "sep": ";",
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Spark's CSV reader turns a quoted empty field ("") into NULL unless told
# otherwise; it is read as this marker and then restored to empty text, so
# empty text and NULL stay apart.
_EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f"`{c}`") == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


# Writer settings for comma files: no header, NULL as an empty field, empty
# text as "", white space kept, fields with ',', '"' or line breaks quoted.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _column_name(header: str) -> str:
    """Payment column name for an export header (trimmed, any case); others keep their name."""
    cleaned = header.replace("\ufeff", "").strip().upper()
    for column, export_header in EXPORT_HEADERS.items():
        if cleaned == export_header:
            return column
    return header


def read_export_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read semicolon-delimited export files with a header; every column is nullable text.

    Export headers are resolved without regard to case to ``postal_code``,
    ``beneficiary``, ``commune`` and ``amount``; other columns keep their
    header.  Files read together must share one header layout; for files
    with differing layouts, read them with :func:`read_lines` and parse them
    with :mod:`aidledger.operators.exports`, as the ranking job does.  Extra
    ``options`` (``encoding`` ...) go to the CSV reader.
    """
    if not path:
        raise ValueError("an input path is required")
    read_options = {**EXPORT_READ_OPTIONS, "emptyValue": _EMPTY_MARKER, **options}
    df = _restore_empty(spark.read.options(**read_options).csv(path))
    renamed = {c: _column_name(c) for c in df.columns if _column_name(c) != c}
    return df.withColumnsRenamed(renamed) if renamed else df


def _joins_files(spark: SparkSession, path: str) -> bool:
    """Whether :func:`_join_parts` can work in the file system of ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getUri().getScheme() == "file" or files.hasPathCapability(folder, "fs.capability.paths.concat")


def _join_parts(spark: SparkSession, path: str) -> None:
    """Makes one file of the part files that were just written to the folder ``path``, in their order.

    In a mounted file system each task copies one part to its place in the new
    file.  Others that can join files do so without reading them.
    """
    context = spark.sparkContext
    new_path = context._jvm.org.apache.hadoop.fs.Path
    folder = new_path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    parts = [status for status in files.listStatus(folder) if status.getPath().getName().startswith("part-")]
    parts.sort(key=lambda status: int(status.getPath().getName().split("-")[1]))
    if len(parts) < 2:
        return
    first, *others = [status.getPath() for status in parts]
    if files.getUri().getScheme() != "file":
        sources = context._gateway.new_array(new_path, len(others))
        for place, other in enumerate(others):
            sources[place] = other
        files.concat(first, sources)
        return
    joined = new_path(folder, "_joined")
    target = joined.toUri().getPath()

    def copy(part: tuple[str, int]) -> None:
        with open(part[0], "rb") as source, open(target, "r+b") as file:
            file.seek(part[1])
            shutil.copyfileobj(source, file, 1 << 20)

    with open(target, "xb"):
        pass
    starts = accumulate((status.getLen() for status in parts), initial=0)
    places = [(part.toUri().getPath(), start) for part, start in zip([first, *others], starts)]
    context.parallelize(places, len(places)).foreach(copy)
    for part in (first, *others):
        files.delete(part, False)
    files.rename(joined, first)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = True,
    ordered: bool = False,
    **options: str,
) -> None:
    """Replace the folder ``path`` with comma-delimited, headerless text of ``df``.

    ``single_file`` leaves one part file.  Its parts are written in parallel
    and then joined, in order for an ``ordered`` frame (one that ends in
    ``orderBy``).  Where the file system can't join files, or with ``options``
    (which may add headers or compression), one task writes the file.
    ``single_file=False`` leaves one part per partition.
    An empty path raises ``ValueError``.
    """
    if not path or not str(path).strip():
        raise ValueError("an output path is required")
    join = single_file and not options and _joins_files(df.sparkSession, path)
    if single_file and not join:
        df = df.coalesce(1) if ordered else df.repartition(1)
    df.write.mode("overwrite").options(**{**CSV_WRITE_OPTIONS, **options}).csv(path)
    if join:
        _join_parts(df.sparkSession, path)


def _quoted_records(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """The records of comma files as ``record``, from their numbered ``lines``.

    A line feed inside quotes doesn't end a record.  It does so if the number
    of quotes before it in the file is odd, so lines with an odd number of
    quotes open and close the records of several lines.  They are counted by
    chunks of ``chunk_lines`` lines, and chunks without any need no sorting.
    """
    from aidledger.operators.joins import lookup_join

    odd = F.pmod(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))), F.lit(2))
    lines = lines.select("*", odd.alias("odd"), F.floor(F.col("line_no") / chunk_lines).alias("chunk"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy("file_name", "chunk").agg(F.sum("odd").alias("n_odd"))
    chunks = chunks.withColumn("before", F.coalesce(F.sum("n_odd").over(earlier), F.lit(0)))
    lines = lookup_join(lines, chunks, ["file_name", "chunk"])
    plain = (F.col("n_odd") == 0) & (F.col("before") % 2 == 0)
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    mixed = lines.where(~plain).withColumn("before", F.col("before") + F.coalesce(F.sum("odd").over(in_chunk), F.lit(0)))
    alone = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    pieces = mixed.where(~alone).groupBy("file_name", F.floor(F.col("before") / 2).alias("number")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("pieces")
    )
    whole = lines.where(plain).select(F.col("line").alias("record")).unionByName(mixed.where(alone).select(F.col("line").alias("record")))
    return whole.where("record <> ''").unionByName(pieces.select(F.array_join("pieces.line", "\n").alias("record")))


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read comma files written by :func:`write_csv` back under the same rules.

    Large files are read in parallel, also where fields hold line breaks.
    With ``options``, which go to Spark's CSV reader, one task reads each file.
    """
    read_options = {
        "sep": ",",
        "lineSep": "\n",
        "header": "false",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        "emptyValue": _EMPTY_MARKER,
    }
    if options:
        return _restore_empty(spark.read.schema(schema).options(**{**read_options, **options}).csv(path))
    records = _quoted_records(read_lines_with_first(spark, path, lineSep="\n")[0])
    return _restore_empty(records.select(F.from_csv("record", schema, read_options).alias("row")).select("row.*"))


def read_unnumbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines of the text files at ``path`` without their numbers, and the first line of each file.

    Returns ``file_name, line`` for both.  Nothing is stored or shuffled but
    one row per file; the first lines take a scan of their own.
    """
    if not path:
        raise ValueError("an input path is required")
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    starts = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("id")
    )
    return lines, starts.groupBy("file_name").agg(F.min_by("line", "id").alias("line"))


def read_lines(spark: SparkSession, path: str, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Every line of the text files at ``path`` as ``file_name, line_no, line``.

    See :func:`read_lines_with_first` for the first line of each file too.
    """
    return read_lines_with_first(spark, path, max_broadcast_rows)[0]


def read_lines_with_first(
    spark: SparkSession,
    path: str | list[str],
    max_broadcast_rows: int = 100_000,
    work_dir: str | None = None,
    **options: str,
) -> tuple[DataFrame, DataFrame]:
    """The lines of the text files at ``path``, and the first line of each file.

    Returns ``(lines, first_lines)``: ``file_name, line_no, line`` for every
    line, and ``file_name, line`` for line 1 of each file, which comes with
    the split offsets and so needs no pass over the lines.

    Lines lose their terminator (``\\n``, ``\\r\\n`` or ``\\r``) and a file's
    leading byte order mark, as Spark's line reader does; a line feed inside
    a quoted field ends a line.  ``line_no`` is the 1-based place of the line
    in its file.  Files are read in parallel splits, once: the lines are
    stored in the shared checkpoint folder with their split and their place in
    the scan, and the stored rows are numbered, so a later change of the split
    size can't lose or renumber any.  Each split's first line number comes
    from the line counts of the file's earlier splits (one row per split,
    joined back after a size check).

    The stored rows go below ``work_dir``, by default a new folder in the shared
    checkpoint folder.  ``options`` go to Spark's text reader.
    """
    from aidledger.operators.joins import lookup_join
    from aidledger.sources.tables import new_work_dir

    if not path:
        raise ValueError("an input path is required")
    work_dir = work_dir or new_work_dir(spark, "lines")
    stored = f"{work_dir}/lines"
    scanned = spark.read.options(**options).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    )
    scanned.write.parquet(stored)
    raw = spark.read.schema(scanned.schema).parquet(stored)
    splits = raw.groupBy("file_name", "__block").agg(
        F.min("__id").alias("__first"),
        F.count(F.lit(1)).alias("__n"),
        F.min_by("line", "__id").alias("__first_line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = splits.select(
        "file_name",
        "__block",
        "__first",
        "__first_line",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"),
    )
    starts.write.parquet(f"{work_dir}/splits")
    starts = spark.read.schema(starts.schema).parquet(f"{work_dir}/splits")
    offsets = starts.select("file_name", "__block", "__first", "__start")
    numbered = lookup_join(raw, offsets, ["file_name", "__block"], "inner", max_broadcast_rows)
    lines = numbered.select(
        "file_name",
        (F.col("__start") + F.col("__id") - F.col("__first") + 1).cast("bigint").alias("line_no"),
        "line",
    )
    first_lines = starts.where(F.col("__start") == 0).select(
        "file_name", F.col("__first_line").alias("line")
    )
    return lines, first_lines
