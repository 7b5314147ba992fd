"""Recipients found across spellings, against a comparison of all texts of a commune."""

import collections
import itertools
import os
import unicodedata

import pytest

from aidledger.plans import comparisons
from aidledger.sources.tables import PAYMENT_SCHEMA, PAYMENTS, read_table
from tests import brute_force


def form(text):
    return unicodedata.normalize("NFC", (text or "").strip(" ").lower())


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected_totals(rows):
    units, places, root = collections.defaultdict(list), collections.defaultdict(set), {}
    for row in rows:
        if form(row.beneficiary):
            units[row.beneficiary].append(brute_force.whole_units(row.amount))
            root[row.beneficiary] = row.beneficiary
            if form(row.commune):
                places[form(row.commune)].add(row.beneficiary)

    def find(text):
        while root[text] != text:
            text = root[text]
        return text

    for texts in places.values():
        for a, b in itertools.combinations(sorted(texts), 2):
            if one_edit_apart(form(a), form(b)):
                first, second = sorted((find(a), find(b)))
                root[second] = first
    members = collections.defaultdict(list)
    for text in root:
        members[find(text)].append(text)
    found = set()
    for recipient, texts in members.items():
        read = [u for text in texts for u in units[text] if u is not None]
        found |= {(text, recipient, len(texts), sum(read) if read else None) for text in texts}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_equal_a_comparison_of_all_texts(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = [tuple(r) for r in comparisons.recipient_totals(spark, tables_dir).collect()]
    expected = expected_totals(read_table(spark, tables_dir, PAYMENTS).collect())
    assert len(found) == len(expected) and set(found) == expected


# The names below are made up for the test.
ROWS = [
    ("Ferme Alba", "Sorel"), ("ferme alba ", "SOREL"), ("Ferme Alva", "Sorel"), ("Ferme Alvar", "Sorel"),  # a chain
    ("Ferme Abla", "Sorel"),  # two characters changed places: two edits
    ("Ferme Alba", "Tival"), ("Ferme Olba", "Tival"),  # connected through a text of both communes
    ("Ferme Ulba", "Uzon"),  # near, but in no commune of the others
    ("\u00e9", "Sorel"), ("e\u0301", "Sorel"), ("z", "Sorel"), ("zz", "Sorel"), ("zzz", "Sorel"),
    ("abc", "Vey"), ("bcd", "Vey"), ("bc", "Wex"),  # alike only without a character each
    ("Dupli", None), ("dupli", None), ("Dupli", " "), (None, "Sorel"), ("", "Sorel"), ("  ", "Sorel"),
    ("Long " * 300, "Sorel"), ("Long " * 299 + "Song ", "Sorel"),
]


def test_small_cases(spark, work_dir):
    amounts = ["10", "2.9", "n/a", None]
    rows = [(None, name, place, amounts[i % 4], None) for i, (name, place) in enumerate(ROWS * 2)]
    payments = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    payments.write.parquet(f"{work_dir}/{PAYMENTS}.parquet")
    found = [tuple(r) for r in comparisons.recipient_totals(spark, work_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_totals(payments.collect())
    recipients = {text: recipient for text, recipient, *_ in found}
    assert recipients["Ferme Olba"] == recipients["Ferme Alvar"] == "Ferme Alba"
    assert recipients["Ferme Ulba"] == "Ferme Ulba" and recipients["abc"] != recipients["bcd"]


def test_empty_table(spark, work_dir):
    spark.createDataFrame([], PAYMENT_SCHEMA).write.parquet(f"{work_dir}/{PAYMENTS}.parquet")
    assert comparisons.recipient_totals(spark, work_dir).count() == 0
