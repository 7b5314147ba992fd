"""DataFrame operators: rankings, aggregates, filters, export parsing and keyed merges."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aidledger.operators import aggregates, exports, filters, keyed, ranking, tokenize
from aidledger.plans import payments
from aidledger.sources.tables import PAYMENTS, read_table
from tests import brute_force

PAYMENT_SCHEMA = "postal_code string, beneficiary string, commune string, amount string, aid_scheme string"


def _payments(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


def test_number_rows_matches_a_full_sort(spark):
    rng = random.Random(7)
    rows = [(f"c{i:04d}", rng.choice([None, rng.randint(-50, 50)])) for i in range(3000)]
    rows.append((None, 5))
    df = spark.createDataFrame(rows, "commune string, total bigint").repartition(13)
    got = ranking.ranked(df, ranking.descending_totals_order("total", "commune")).collect()
    expected = sorted(
        rows,
        key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""),
    )
    assert [(r["commune"], r["total"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))


def test_top_k_and_first_row(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", None), ("d", 9)], "commune string, total bigint")
    top = ranking.top_k(df, ranking.descending_totals_order("total", "commune"), 3).collect()
    assert [(r.commune, r.position) for r in top] == [("b", 1), ("d", 2), ("a", 3)]
    low = ranking.first_row(df, ranking.ascending_totals_order("total", "commune")).collect()
    assert [(r.commune, r.total) for r in low] == [("c", None)]
    assert ranking.first_row(df.limit(0), ranking.ascending_totals_order("total", "commune")).count() == 0


def test_group_totals_keeps_null_and_empty_groups(spark):
    # Made-up payments; amounts in several of the accepted and rejected forms.
    df = _payments(
        spark,
        [
            ("01000", "A", "X", "11", None),
            ("01000", "A", "X", "88.99", None),
            ("01000", "B", None, "5", None),
            ("01000", "B", None, "n/a", None),
            ("01000", "C", "", "1,5", None),
            ("01000", "C", "x", "7", None),
            ("01000", "C", "X ", "2147483648", None),
        ],
    )
    got = {r.commune: r.total for r in aggregates.group_totals(df, ["commune"]).collect()}
    assert got == {"X": 99, None: 5, "": None, "x": 7, "X ": None}


def test_table_counts_count_null_as_a_value(spark):
    df = _payments(spark, [("1", "a", "c", None, None)] * 3 + [("1", "a", "c", "5", None), ("2", "a", "c", "5", None)])
    row = aggregates.table_counts(df, "amount").collect()[0]
    assert (row.n_rows, row.n_distinct_rows, row.n_distinct_values) == (5, 3, 2)
    empty = aggregates.table_counts(df.limit(0), "amount").collect()[0]
    assert (empty.n_rows, empty.n_distinct_rows, empty.n_distinct_values) == (0, 0, 0)


def test_approx_counts_are_close(spark):
    rows = [(str(i % 700), f"b{i % 1900}", "c", str(i % 4000), None) for i in range(20000)]
    rows += [(None, None, None, None, None)]
    df = _payments(spark, rows)
    exact = aggregates.table_counts(df, "amount").collect()[0]
    approx = aggregates.approx_table_counts(df, "amount").collect()[0]
    assert approx.n_rows == exact.n_rows
    assert abs(approx.n_distinct_rows - exact.n_distinct_rows) <= 0.05 * exact.n_distinct_rows
    assert abs(approx.n_distinct_values - exact.n_distinct_values) <= 0.05 * exact.n_distinct_values


def test_describe_columns(spark):
    df = _payments(spark, [("1", "a", "B", "10", None), ("1", "a", "A", " 20 ", None), ("1", "a", None, "x", None)])
    rows = {r.column_name: r for r in aggregates.describe_columns(df, ["amount", "commune"]).collect()}
    assert rows["amount"].n_values == 3
    assert rows["amount"].mean == pytest.approx(15.0)
    assert rows["amount"].stddev == pytest.approx(7.0710678)
    assert (rows["amount"].min_text, rows["amount"].max_text) == (" 20 ", "x")
    assert rows["commune"].mean is None and rows["commune"].n_values == 2


def test_project_columns_ignores_case(spark):
    df = _payments(spark, [("1", "b", "c", "5", "s")])
    out = filters.project_columns(df, ["AMOUNT", "Commune"])
    assert out.columns == ["AMOUNT", "Commune"] and out.collect()[0] == ("5", "c")
    with pytest.raises(ValueError):
        filters.project_columns(df, ["montant"])


def test_amount_above_and_validation(spark):
    df = _payments(
        spark,
        [("1", "b", "c", v, None) for v in ["1000", "1000.50", "1001", None, "12,5", "1e3", " 2000 "]]
        + [("1", "b", "  ", "5000", None), ("1", "b", None, "x", None)],
    )
    assert [r.amount for r in filters.amount_above(df).collect()] == ["1001", "5000"]
    reasons = [r.reason for r in filters.validate_payments(df).collect()]
    assert reasons == [None, None, None, "bad_amount", "bad_amount", "bad_amount", "bad_amount",
                       "missing_commune", "missing_commune"]


def test_tokenize_positions_and_counts(spark):
    df = spark.createDataFrame([("Prémont EARL",), ("EARL, X",), ("",), ("!!",), (None,)], "t string")
    rows = [tuple(r) for r in tokenize.tokenize(df, "t", keep=["t"]).collect()]
    expected = [(t, i + 1, tok) for (t,) in df.collect() for i, tok in enumerate(brute_force.tokens(t))]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    counts = {r.token: r.n for r in tokenize.token_counts(df, "t").collect()}
    assert counts == {"Pr": 1, "mont": 1, "EARL": 2, "X": 1}


# Made-up export files: a BOM and CRs, a blank line, a header copy, a quoted
# field holding ';' and '"', a short line and a long line.
EXPORT_LINES = [
    ("f1.csv", 1, "\ufeffCode Postal De La Commune De Residence;Nom prenom ou raison sociale;"
                  "LIBELLE DE LA COMMUNE DE RESIDENCE;Montant Total\r"),
    ("f1.csv", 2, '01000;"EARL ""A""; B";VALBRUNE;12.5\r'),
    ("f1.csv", 3, "\r"),
    ("f1.csv", 4, "Code Postal De La Commune De Residence;Nom prenom ou raison sociale;"
                  "LIBELLE DE LA COMMUNE DE RESIDENCE;Montant Total\r"),
    ("f1.csv", 5, "01000;X;;\r"),
    ("f1.csv", 6, "02000;Y\r"),
    ("f2.csv", 1, "ANNEE;MONTANT TOTAL;LIBELLE DE LA COMMUNE DE RESIDENCE;NOM PRENOM OU RAISON SOCIALE;"
                  "CODE POSTAL DE LA COMMUNE DE RESIDENCE"),
    ("f2.csv", 2, "2024;7;LAON;Z;02000;extra"),
    ("f2.csv", 3, '2024;"";"";"";'),
    ("f3.csv", 1, "A;B"),
    ("f3.csv", 2, "1;2"),
]


def test_export_parsing(spark):
    lines = spark.createDataFrame(EXPORT_LINES, "file_name string, line_no bigint, line string")
    classified = exports.classify_lines(lines)
    rows = {(r.file_name, r.line_no): tuple(r)[2:] for r in exports.export_rows(classified).collect()}
    assert rows == {
        ("f1.csv", 2): ("01000", 'EARL "A"; B', "VALBRUNE", "12.5"),
        ("f1.csv", 5): ("01000", "X", None, None),
        ("f1.csv", 6): ("02000", "Y", None, None),
        ("f2.csv", 2): ("02000", "Z", "LAON", "7"),
        ("f2.csv", 3): (None, "", "", ""),
        ("f3.csv", 2): (None, None, None, None),
    }
    report = {r.file_name: tuple(r)[1:] for r in exports.file_report(classified).collect()}
    assert report == {
        "f1.csv": (True, 3, 1, 1, 1, 0),
        "f2.csv": (True, 2, 0, 0, 0, 1),
        "f3.csv": (False, 1, 0, 0, 0, 0),
    }
    rejects = {(r.file_name, r.line_no, r.reason, r.n_fields) for r in exports.line_rejects(classified).collect()}
    assert rejects == {("f1.csv", 6, "short", 2), ("f2.csv", 2, "long", 6)}


def test_export_parsing_without_broadcast(spark):
    lines = spark.createDataFrame(EXPORT_LINES, "file_name string, line_no bigint, line string")
    small = exports.export_rows(exports.classify_lines(lines, max_broadcast_rows=0)).collect()
    large = exports.export_rows(exports.classify_lines(lines)).collect()
    assert sorted(small, key=repr) == sorted(large, key=repr)


def test_merge_latest(spark):
    base = spark.createDataFrame(
        [("k1", "A", 1.0, "x"), ("k2", None, None, None)], "key string, commune string, amount double, beneficiary string"
    )
    updates = spark.createDataFrame(
        [
            ("k2", "B", 2.0, "y", "2026-03-02 10:00:00", "t", 0, 5),
            ("k2", "C", 3.0, "z", "2026-03-02 09:00:00", "t", 0, 9),
            ("k3", "D", 4.0, "w", "2026-03-02 09:00:00", "t", 1, 1),
            ("k3", "E", 5.0, "v", "2026-03-02 09:00:00", "t", 1, 2),
        ],
        "key string, commune string, amount double, beneficiary string, msg_ts string, topic string, "
        "topic_partition int, msg_offset bigint",
    ).withColumn("msg_ts", F.col("msg_ts").cast("timestamp"))
    merged = {r.key: tuple(r)[1:] for r in keyed.merge_latest(base, updates).collect()}
    assert merged == {"k1": ("A", 1.0, "x"), "k2": ("B", 2.0, "y"), "k3": ("E", 5.0, "v")}
    again = keyed.merge_latest(keyed.merge_latest(base, updates), updates)
    assert {r.key: tuple(r)[1:] for r in again.collect()} == merged


def test_cells_round_trip(spark):
    records = spark.createDataFrame(
        [("k1", "VALBRUNE", 41.5, "EARL"), ("k2", "", 1.2345678e7, None), ("k3", None, None, None)],
        "key string, commune string, amount double, beneficiary string",
    )
    cells = keyed.records_to_cells(records)
    assert sorted(tuple(r) for r in cells.collect()) == [
        ("k1", "commune", "LIBELLE_DE_LA_COMMUNE_DE_RESIDENCE", "VALBRUNE"),
        ("k1", "commune", "MONTANT_TOTAL", "41.5"),
        ("k1", "commune", "NOM_PRENOM_OU_RAISON_SOCIALE", "EARL"),
        ("k2", "commune", "LIBELLE_DE_LA_COMMUNE_DE_RESIDENCE", ""),
        ("k2", "commune", "MONTANT_TOTAL", "1.2345678E7"),
    ]
    back = sorted(tuple(r) for r in keyed.cells_to_records(cells).collect())
    assert back == [("k1", "VALBRUNE", 41.5, "EARL"), ("k2", "", 1.2345678e7, None)]


def test_one_pass_gives_totals_and_quarantine(spark):
    lines = spark.createDataFrame(EXPORT_LINES, "file_name string, line_no bigint, line string")
    classified = exports.classify_lines(lines)
    totals = lambda parts: sorted(map(tuple, parts.groupBy("commune").agg(F.sum("total")).collect()), key=repr)
    parts = exports.totals_with_rejects(classified)
    rows = exports.export_rows(classified)
    assert totals(parts) == sorted(map(tuple, aggregates.group_totals(rows, ["commune"]).collect()), key=repr)
    quarantined = {tuple(r) for r in parts.where("reject IS NOT NULL").select("reject.*").collect()}
    assert quarantined == {tuple(r) for r in exports.line_rejects(classified).collect()}
    # Without line numbers the first lines tell headers from data.
    unnumbered = exports.classify_lines(lines.drop("line_no"), first_lines=lines.where("line_no = 1").drop("line_no"))
    assert totals(exports.totals_with_rejects(unnumbered)) == totals(parts)


def test_write_validated_splits_clean_and_quarantine(spark, work_dir):
    df = _payments(spark, [("1", "b", "c", "5", None), ("1", "b", "", "5", None), ("1", "b", "c", "x", None)])
    clean, quarantine = filters.write_validated(filters.validate_payments(df), work_dir + "/v")
    assert [r.units for r in spark.read.parquet(clean).collect()] == [5]
    assert sorted(r.reason for r in spark.read.parquet(quarantine).collect()) == ["bad_amount", "missing_commune"]


def test_rename_and_require_key(spark):
    df = spark.createDataFrame([("k", 1), (None, 2), ("", 3)], "KEY string, n int")
    renamed = filters.rename_columns(df, {"key": "record_key"})
    assert renamed.columns == ["record_key", "n"]
    assert [r.n for r in filters.require_key(df, "KEY").collect()] == [1, 3]

_HEADER_NAMES = [
    "CODE POSTAL DE LA COMMUNE DE RESIDENCE", "NOM PRENOM OU RAISON SOCIALE",
    "LIBELLE DE LA COMMUNE DE RESIDENCE", "MONTANT TOTAL", "ANNEE",
]
_field = st.one_of(
    st.text(alphabet="ab 1.;", max_size=5),
    st.text(alphabet='ab;"', max_size=4).map(lambda t: '"' + t.replace('"', '""') + '"'),
)


@st.composite
def _export_file(draw, name):
    order = draw(st.permutations(_HEADER_NAMES))
    width = draw(st.integers(min_value=3, max_value=5))
    header = ";".join(
        n.lower() if draw(st.booleans()) else n for n in order[:width]
    )
    bom = "\ufeff" if draw(st.booleans()) else ""
    cr = "\r" if draw(st.booleans()) else ""
    lines = [bom + header + cr]
    for _ in range(draw(st.integers(min_value=0, max_value=6))):
        kind = draw(st.sampled_from(["data", "data", "data", "blank", "header"]))
        if kind == "blank":
            lines.append(cr)
        elif kind == "header":
            lines.append(header + cr)
        else:
            n = draw(st.integers(min_value=1, max_value=width + 2))
            lines.append(";".join(draw(_field) for _ in range(n)) + cr)
    return [(name, i + 1, line) for i, line in enumerate(lines)]


@given(st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=3, unique=True).flatmap(
    lambda ids: st.tuples(*[_export_file(f"f{i}.csv") for i in ids])
))
@settings(max_examples=15, deadline=None)
def test_export_parsing_matches_rules(spark, files):
    # Made-up export files with random layouts and dirty lines.
    lines = [line for file in files for line in file]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    classified = exports.classify_lines(df)
    rows, report, rejects = brute_force.parse_exports(lines)
    assert sorted(map(tuple, exports.export_rows(classified).collect()), key=repr) == sorted(rows, key=repr)
    assert sorted(map(tuple, exports.file_report(classified).collect())) == sorted(report)
    assert sorted(map(tuple, exports.line_rejects(classified).collect())) == sorted(rejects)


def test_decode_on_error_modes(spark):
    from aidledger.operators import messages

    # Made-up messages: one decodable, one too short, one with a bad amount.
    df = spark.createDataFrame(
        [("t", 0, 1, "k:P:1.5:x"), ("t", 0, 2, "k:P"), ("t", 0, 3, "k:P:abc:x")],
        "topic string, topic_partition int, msg_offset bigint, value string",
    )
    kept = messages.decode_messages(df).collect()
    assert [r.error for r in kept] == [None, "field_count", "bad_amount"]
    dropped = messages.decode_messages(df, on_error="drop").collect()
    assert [(r.key, r.amount, r.error) for r in dropped] == [("k", 1.5, None)]
    good = messages.decode_messages(df.limit(1), on_error="fail").collect()
    assert [r.key for r in good] == ["k"]
    with pytest.raises(Exception, match="cannot be decoded"):
        messages.decode_messages(df, on_error="fail").collect()
    with pytest.raises(ValueError):
        messages.decode_messages(df, on_error="ignore")


def test_latest_per_key_breaks_ties_by_value(spark):
    rows = [("k", "A", 1.0, "x", 1), ("k", "B", 1.0, "x", 1), ("k", "C", 0.0, "x", 0)]
    df = spark.createDataFrame(rows, "key string, commune string, amount double, beneficiary string, v int")
    for parts in (1, 3):
        latest = keyed.latest_per_key(df.repartition(parts), F.col("v")).collect()
        assert [tuple(r) for r in latest] == [("k", "B", 1.0, "x")]


@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.text(alphabet="abcé", max_size=3)),
                  st.one_of(st.none(), st.integers(min_value=-3, max_value=3))),
        max_size=60,
    ),
    st.integers(min_value=1, max_value=7),
    st.integers(min_value=1, max_value=5),
)
@settings(max_examples=12, deadline=None)
def test_number_rows_matches_python_sort(spark, rows, input_parts, shuffle_parts):
    # Made-up totals; keys are made unique, as the ranking's order requires.
    unique = list({key: (key, total) for key, total in rows}.values())
    df = spark.createDataFrame(unique, "commune string, total bigint").repartition(input_parts)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
    try:
        got = ranking.ranked(df, ranking.descending_totals_order("total", "commune")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = sorted(
        unique,
        key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, (r[0] or "").encode("utf-8")),
    )
    assert sorted((r.position, r.commune, r.total) for r in got) == [
        (i + 1, c, t) for i, (c, t) in enumerate(expected)
    ]


def test_validation_of_an_empty_table(spark, work_dir):
    spark.createDataFrame([], PAYMENT_SCHEMA).write.parquet(f"{work_dir}/aid_payments.parquet")
    assert payments.payment_validation(spark, work_dir).count() == 0


def test_distinct_estimates_stay_near_the_truth(spark, tables_dir):
    rows = payments.approx_commune_beneficiaries(spark, tables_dir).collect()
    exact = {}
    for row in read_table(spark, tables_dir, PAYMENTS).select("commune", "beneficiary").collect():
        exact.setdefault(row.commune, set()).add(row.beneficiary)
    name = rows[0].__fields__[-1]
    assert all(abs(row[name] - len(exact[row.commune] - {None})) <= 0.05 * len(exact[row.commune]) + 1 for row in rows)


def test_payments_under_export_headers(spark, small_tables_dir):
    from aidledger.operators.exports import EXPORT_HEADERS
    from aidledger.plans import payments

    renamed = payments.payments_under_export_headers(spark, small_tables_dir)
    before = payments.payments(spark, small_tables_dir)
    assert renamed.columns == [EXPORT_HEADERS.get(column, column) for column in before.columns]
    assert sorted(map(str, map(tuple, renamed.collect()))) == sorted(map(str, map(tuple, before.collect())))
