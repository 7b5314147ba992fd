"""Column expressions: amounts, tokens, message layouts and delimited lines."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aidledger.functions.amounts import amount_text, exact_amount, parse_decimal_number, whole_units
from aidledger.functions.delimited import split_fields
from aidledger.functions.messages import (
    PRODUCER_ORDER,
    PRODUCER_SEPARATOR,
    decode_message,
    encode_message,
)
from aidledger.functions.tokens import word_runs, word_tokens
from tests import brute_force

# Made-up amount texts in the accepted and rejected forms.
WHOLE_UNIT_CASES = [
    ("11", 11), ("+3", 3), ("5.", 5), ("12.99", 12), ("-12.99", -12), (".5", 0), (".", 0),
    ("-.", 0), ("1000", 1000), ("1000.5", 1000), ("1001", 1001), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None), ("12,5", None), ("1e3", None),
    ("2.500E+03", None), ("abc", None), ("NaN", None), ("", None), (None, None), (" 7 ", None),
    ("1 234,56", None), ("1,234.56", None), ("n/a", None), ("-", None), ("+", None),
    ("0007", 7), ("-0", 0), ("99999999999999999999", None), ("12.990", 12),
]


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_whole_units(spark):
    df = _one_column(spark, [c for c, _ in WHOLE_UNIT_CASES])
    got = [r[0] for r in df.select(whole_units("v")).collect()]
    assert got == [u for _, u in WHOLE_UNIT_CASES]
    assert got == [brute_force.whole_units(c) for c, _ in WHOLE_UNIT_CASES]


@given(st.lists(st.text(alphabet="0123456789.+-e, ", max_size=14), max_size=40))
@settings(max_examples=20, deadline=None)
def test_whole_units_matches_rule(spark, texts):
    df = _one_column(spark, texts)
    got = [r[0] for r in df.select(whole_units("v")).collect()]
    assert got == [brute_force.whole_units(t) for t in texts]


def test_exact_amount(spark):
    cases = ["12.5", "1234.5678", "1234.56789", "-0.01", "+7", ".25", "5.", ".", "1 234", None,
             "123456789012345678901"]
    got = [r[0] for r in _one_column(spark, cases).select(exact_amount("v")).collect()]
    expected = ["12.5", "1234.5678", None, "-0.01", "7", "0.25", "5", None, None, None, None]
    assert [None if g is None else g.normalize() for g in got] == [
        None if e is None else __import__("decimal").Decimal(e).normalize() for e in expected
    ]


def test_decimal_numbers(spark):
    cases = ["41.5", " 7 ", "1e3", "1.2345e+03", "NaN", "-Infinity", "+Infinity", "12,5", "n/a",
             "", "1.0d", "inf", "+NaN", ".5", "5."]
    got = [r[0] for r in _one_column(spark, cases).select(parse_decimal_number("v")).collect()]
    expected = [41.5, 7.0, 1000.0, 1234.5, math.nan, -math.inf, math.inf, None, None, None, None,
                None, None, 0.5, 5.0]
    for g, e in zip(got, expected):
        assert (g is None and e is None) or (math.isnan(e) and math.isnan(g)) or g == e


# Made-up texts covering separators, accents and empty input.
TOKEN_CASES = [
    ("a b", ["a", "b"]), ("a, b", ["a", "", "b"]), (" a", ["", "a"]), ("a b!!", ["a", "b"]),
    ("Prémont", ["Pr", "mont"]), ("a_b-1", ["a_b", "1"]), ("", [""]), ("!!!", []), (None, []),
    ("line\nbreak\ttab", ["line", "break", "tab"]), ("x  \n", ["x"]),
]


def test_tokens(spark):
    df = _one_column(spark, [t for t, _ in TOKEN_CASES])
    got = [r[0] for r in df.select(word_tokens("v")).collect()]
    assert got == [e for _, e in TOKEN_CASES]
    assert got == [brute_force.tokens(t) for t, _ in TOKEN_CASES]


@given(st.lists(st.text(alphabet="ab_1 ,é!\n", max_size=12), max_size=30))
@settings(max_examples=20, deadline=None)
def test_tokens_match_rule(spark, texts):
    rows = _one_column(spark, texts).select(word_tokens("v"), word_runs("v")).collect()
    assert [r[0] for r in rows] == [brute_force.tokens(t) for t in texts]
    assert [r[1] for r in rows] == [[x for x in brute_force.tokens(t) if x] for t in texts]


# Made-up message values, well-formed and malformed.
DECODE_CASES = [
    ("k:P:1:a:b", ("k", "P", 1.0, "a:b", None)),
    (":P:1:x", ("", "P", 1.0, "x", None)),
    ("k::1:", ("k", "", 1.0, "", None)),
    ("k:P:1e3:x", ("k", "P", 1000.0, "x", None)),
    ("k:P: 7 :x", ("k", "P", 7.0, "x", None)),
    ("k:P:1", (None, None, None, None, "field_count")),
    ("k1_41.5_P_G", (None, None, None, None, "field_count")),
    ("k:P:12,5:x", (None, None, None, None, "bad_amount")),
    ("k:P::x", (None, None, None, None, "bad_amount")),
    ("k:P:n/a:x", (None, None, None, None, "bad_amount")),
    (None, (None, None, None, None, "null_message")),
    (" k:p:1.2345678E7:x:REF9", (" k", "p", 12345678.0, "x:REF9", None)),
]


def test_decode_message(spark):
    df = _one_column(spark, [v for v, _ in DECODE_CASES])
    got = [tuple(r[0]) for r in df.select(decode_message("v")).collect()]
    assert got == [e for _, e in DECODE_CASES]


def test_decode_producer_layout(spark):
    df = _one_column(spark, ["k1_41.5_VALBRUNE_EARL_X", "k1:VALBRUNE:41.5:G"])
    got = [tuple(r[0]) for r in df.select(decode_message("v", PRODUCER_SEPARATOR, PRODUCER_ORDER)).collect()]
    assert got == [("k1", "VALBRUNE", 41.5, "EARL_X", None), (None, None, None, None, "field_count")]


record_strategy = st.tuples(
    st.text(alphabet="PAC0123: _", min_size=0, max_size=6),
    st.text(alphabet="AB :-_é", max_size=6),
    st.floats(allow_nan=False, width=64),
    st.text(alphabet="xy:_ '\"", max_size=8),
)


@given(st.lists(record_strategy, max_size=25))
@settings(max_examples=15, deadline=None)
def test_encode_then_decode_gives_records_back(spark, records):
    df = spark.createDataFrame(records, "key string, commune string, amount double, beneficiary string")
    for sep, order in ((":", ("key", "commune", "amount", "beneficiary")), (PRODUCER_SEPARATOR, PRODUCER_ORDER)):
        encoded = df.select("*", encode_message("key", "commune", "amount", "beneficiary", sep, order).alias("m"))
        rows = encoded.where(F.col("m").isNotNull()).select(
            "key", "commune", "amount", "beneficiary", decode_message("m", sep, order).alias("d")
        ).collect()
        for r in rows:
            assert tuple(r["d"]) == (r["key"], r["commune"], r["amount"], r["beneficiary"], None)
        expected = [r for r in records if all(sep not in x for x in [r[0], r[1]])]
        assert len(rows) == len(expected)


def test_amount_text(spark):
    values = [41.5, 1234.56, 12345678.0, -0.5, 0.001, 0.0001, 100.0, 9999999.99]
    got = [r[0] for r in _one_column(spark, values, "double").select(amount_text("v")).collect()]
    assert got == [brute_force.java_double_text(v) for v in values]
    assert got[:4] == ["41.5", "1234.56", "1.2345678E7", "-0.5"]


# Made-up delimited lines with quoting edge cases.
SPLIT_CASES = [
    "a;;b;", '"x;y";z', '"a""b";c"d;"unterminated', ";;", "x", ";", '"ab"cd;e', '"";x;""',
    '"EARL ""NANOT"" QUINOLS";1378', "  padded ; x ", '"a;b""', 'a"b;c',
]


def test_split_fields_cases(spark):
    got = [r[0] for r in _one_column(spark, SPLIT_CASES).select(split_fields("v")).collect()]
    assert got == [brute_force.split_line(t) for t in SPLIT_CASES]
    assert got[1] == ["x;y", "z"]
    assert got[7] == ["", "x", ""]


@given(st.lists(st.text(alphabet='ab;" ', min_size=1, max_size=12), max_size=30))
@settings(max_examples=25, deadline=None)
def test_split_fields_matches_rule(spark, lines):
    got = [r[0] for r in _one_column(spark, lines).select(split_fields("v")).collect()]
    assert got == [brute_force.split_line(t) for t in lines]


@pytest.mark.parametrize("bad", ["", "::"])
def test_split_fields_rejects_long_separator(bad):
    with pytest.raises(ValueError):
        split_fields("v", bad)
