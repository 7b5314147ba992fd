"""Sources and sinks: delimited files, catalog tables, the keyed table, wide columns and the topic."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from aidledger.operators import keyed
from aidledger.sources import catalog, files, wide_columns
from aidledger.sources.keyed_table import KeyedTable
from aidledger.sources.tables import PAYMENT_SCHEMA

RECORD_SCHEMA = "key string, commune string, amount double, beneficiary string"


def test_csv_sink_round_trip_keeps_empty_text_and_nulls(spark, work_dir):
    # Made-up payment rows with separators, quotes, padding and empty text.
    rows = [
        ("01000", 'EARL "A", B', "VALBRUNE", " 12.5 ", None),
        ("", "x;y", "", None, "AIDE"),
        (None, "line\nbreak", "ÉPINAL", "1,5", ""),
    ] * 2
    df = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    target = os.path.join(work_dir, "out")
    files.write_csv(df, target)
    assert len(glob.glob(os.path.join(target, "part-*"))) == 1
    back = files.read_csv(spark, target, PAYMENT_SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_csv_sink_rejects_empty_path(spark):
    df = spark.createDataFrame([("a",)], "a string")
    for bad in ["", None, "  "]:
        with pytest.raises(ValueError):
            files.write_csv(df, bad)


def test_ordered_single_file_keeps_order(spark, work_dir):
    df = spark.range(5000).select(F.col("id").cast("string").alias("v")).repartition(7)
    target = os.path.join(work_dir, "sorted")
    files.write_csv(df.orderBy(F.col("v").cast("int").desc()), target, ordered=True)
    (part,) = glob.glob(os.path.join(target, "part-*"))
    values = [int(line) for line in open(part, encoding="utf-8").read().split()]
    assert values == list(range(4999, -1, -1))


def test_export_csv_reader_resolves_headers(spark, work_dir):
    path = os.path.join(work_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("Libelle de la commune de residence;MONTANT total;Nom Prenom ou Raison Sociale\n")
        out.write('VALBRUNE;12.5;"EARL ""X""; Y"\n')
        out.write('"";;\n')
    df = files.read_export_csv(spark, path)
    assert df.columns == ["commune", "amount", "beneficiary"]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        [("VALBRUNE", "12.5", 'EARL "X"; Y'), ("", None, None)], key=repr
    )


def test_catalog_round_trip_leaves_siblings(spark, work_dir):
    database = "aid_catalog_test"
    a = spark.createDataFrame([("k1", "P", 41.5, "G")], RECORD_SCHEMA)
    b = spark.createDataFrame([("k2", None, None, "H")], RECORD_SCHEMA)
    location = os.path.join(work_dir, "it's here.db")
    catalog.write_table(a, database, "a", location)
    catalog.write_table(b, database, "b", location)
    catalog.write_table(b, database, "b", location)
    assert [tuple(r) for r in catalog.read_table(spark, database, "a").collect()] == [("k1", "P", 41.5, "G")]
    assert [tuple(r) for r in catalog.read_table(spark, database, "b").collect()] == [("k2", None, None, "H")]


def test_catalog_names_are_never_spliced_into_sql(spark, work_dir):
    df = spark.createDataFrame([("k1", "P", 41.5, "G")], RECORD_SCHEMA)
    with pytest.raises(Exception):
        catalog.write_table(df, "x; DROP DATABASE default", "t", os.path.join(work_dir, "x.db"))
    assert spark.catalog.databaseExists("default")


def test_keyed_table_merges_and_repeats_writes(spark, work_dir):
    table = KeyedTable(spark, os.path.join(work_dir, "table"))
    assert table.read().count() == 0 and table.next_write() == 0
    base = [("k1", "A", 1.0, "x"), ("k2", None, None, None), ("", "E", 0.0, "e"), (None, "E", 0.0, "e")]
    table.replace(spark.createDataFrame(base, RECORD_SCHEMA))
    assert [tuple(r) for r in table.read_ordered().collect()] == base[:2]
    newer = spark.createDataFrame(
        [("k2", "B", 2.0, "y", "2026-03-02 10:00:00", "t", 0, 5), ("k3", "C", 3.0, None, "2026-03-01 10:00:00", "t", 0, 1)],
        RECORD_SCHEMA + ", msg_ts string, topic string, topic_partition int, msg_offset bigint",
    ).withColumn("msg_ts", F.col("msg_ts").cast("timestamp"))
    expected = [("k1", "A", 1.0, "x"), ("k2", "B", 2.0, "y"), ("k3", "C", 3.0, None)]
    older = newer.withColumn("commune", F.lit("OLD")).withColumn("msg_ts", F.col("msg_ts") - F.expr("INTERVAL 1 DAY"))
    for messages, write in ((newer, 1), (newer, 1), (older, 2)):
        table.merge(messages, write)
        assert [tuple(r) for r in table.read_ordered().collect()] == expected
    # A write that didn't finish (no success marker) is ignored and made again.
    table.merge(newer.withColumn("commune", F.lit("HALF")).withColumn("msg_offset", F.lit(99).cast("bigint")), 3)
    os.remove(os.path.join(table.path, "batch_id=3", "_SUCCESS"))
    assert [tuple(r) for r in table.read_ordered().collect()] == expected and table.next_write() == 3


TWO_FAMILIES = keyed.ColumnMapping(
    "key", {"commune": keyed.Cell("a", "C"), "amount": keyed.Cell("b", "C", "double"), "beneficiary": keyed.Cell("b", "N")}
)


@pytest.mark.parametrize("mapping", [keyed.RECORD_MAPPING, TWO_FAMILIES], ids=["one family", "two families"])
@pytest.mark.parametrize("format,options", [
    ("parquet", None), ("json", {"compression": "gzip"}), ("csv", {"header": "true", "nullValue": "NULL", "emptyValue": "EMPTY", "sep": "|"}),
])
def test_wide_columns_round_trip_in_any_format(spark, work_dir, mapping, format, options):
    rows = [("k1", "A|;", 1.5, 'x "y"'), ("k2", None, None, None), ("k3", "Å", -2.0, None), ("", "E", 0.0, "e")]
    path = os.path.join(work_dir, "wide")
    for _ in range(2):  # writing the same records again changes nothing
        wide_columns.write_records(spark.createDataFrame(rows, RECORD_SCHEMA), path, mapping, format, options)
        back = wide_columns.read_records(spark, path, mapping, format, options)
        assert sorted(tuple(r) for r in back.collect()) == rows[:3]
        cells = {tuple(r) for r in wide_columns.read_cells(spark, path, mapping, format, options).collect()}
        assert cells == {
            (row[0], cell.family, cell.qualifier, str(value))
            for row in rows[:3] for value, cell in zip(row[1:], mapping.cells.values()) if value is not None
        }


def test_csv_sink_is_standard_csv(spark, work_dir):
    import csv

    # Made-up commune names covering every quoting case.
    rows = [("A, B", 1), ('say "hi"', 2), ("two\nlines", 3), ("", 4), (None, 5), (" pad ", None)]
    df = spark.createDataFrame(rows, "commune string, total bigint").orderBy("total")
    target = os.path.join(work_dir, "ranking")
    files.write_csv(df, target, ordered=True)
    (part,) = glob.glob(os.path.join(target, "part-*"))
    with open(part, newline="", encoding="utf-8") as handle:
        parsed = list(csv.reader(handle))
    assert parsed == [
        [" pad ", ""], ["A, B", "1"], ['say "hi"', "2"], ["two\nlines", "3"], ["", "4"], ["", "5"]
    ]
    with open(part, encoding="utf-8") as handle:
        raw = handle.read()
    assert '\n"",4\n' in raw and "\n,5\n" in raw


def test_read_lines_numbers_lines_across_splits(spark, work_dir):
    import random

    rng = random.Random(3)
    expected = []
    for f in range(4):
        lines = [f"f{f};" + "x" * rng.randint(0, 30) + f";{i}" for i in range(rng.randint(0, 300))]
        with open(os.path.join(work_dir, f"file{f}.csv"), "w", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in lines))
        expected += [(f"file{f}.csv", i + 1, line) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.text(work_dir).rdd.getNumPartitions() > 4
        got = [(os.path.basename(r.file_name), r.line_no, r.line) for r in files.read_lines(spark, work_dir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(got) == sorted(expected)


def test_read_lines_with_first_gives_line_one(spark, work_dir):
    with open(os.path.join(work_dir, "a.csv"), "w", encoding="utf-8") as out:
        out.write("H1;H2\r\nx;y\r\n")
    with open(os.path.join(work_dir, "b.csv"), "w", encoding="utf-8") as out:
        out.write("\ufeffB1\n")
    lines, first = files.read_lines_with_first(spark, work_dir)
    got = {os.path.basename(r.file_name): r.line for r in first.collect()}
    # The line reader drops a leading byte order mark itself.
    assert got == {"a.csv": "H1;H2", "b.csv": "B1"}
    ones = {os.path.basename(r.file_name): r.line for r in lines.where("line_no = 1").collect()}
    assert ones == got


def test_lines_survive_a_change_of_the_split_size(spark, work_dir):
    path = os.path.join(work_dir, "lines.txt")
    with open(path, "w") as out:
        out.writelines(f"line {number}\n" for number in range(1, 5001))
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(key, "20000")
        lines = files.read_lines(spark, path)
        spark.conf.set(key, "50000")
        rows = lines.collect()
    finally:
        spark.conf.set(key, before)
    assert sorted((r.line_no, r.line) for r in rows) == [(n, f"line {n}") for n in range(1, 5001)]


def test_line_ends_inside_fields_round_trip(spark, work_dir):
    rows = [("a\rb", "c"), ("d\ne", "f"), ("g\r\nh", "i\r")]  # made up to hold every kind of line end
    frame = spark.createDataFrame(rows, "x string, y string")
    files.write_csv(frame, os.path.join(work_dir, "out"))
    back = files.read_csv(spark, os.path.join(work_dir, "out"), "x string, y string")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_one_large_csv_file_is_read_by_many_tasks(spark, work_dir):
    # Made-up names, of which some hold quotes and several lines.
    names = ["plain", 'two\nlines', '"quoted"', '\n"\n\n', "a, b", "", None]
    rows = [(str(number), names[number % 7]) for number in range(20_000)]
    target = os.path.join(work_dir, "out")
    files.write_csv(spark.createDataFrame(rows, "x string, y string").repartition(5), target)
    assert len(glob.glob(os.path.join(target, "part-*"))) == 1
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(key, "20000")
        back = files.read_csv(spark, target, "x string, y string")
        assert back.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    finally:
        spark.conf.set(key, before)
    lines = files.read_lines_with_first(spark, target, lineSep="\n")[0]
    records = files._quoted_records(lines, chunk_lines=3)
    assert records.count() == len(rows)
