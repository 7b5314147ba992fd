"""Jobs that compare export years, against a plain version over the same lines."""

import collections
import re

import pytest

from aidledger.plans import comparisons
from aidledger.sources.tables import EXPORT_LINES, read_table
from tests import brute_force

COLUMNS = ["file_name", "line_no", "postal_code", "beneficiary", "commune", "amount", "aid_scheme"]


@pytest.fixture(scope="module")
def rows(spark, tables_dir):
    """(year, the row as loaded) of every data line."""
    lines = [tuple(r) for r in read_table(spark, tables_dir, EXPORT_LINES).select("file_name", "line_no", "line").collect()]
    parsed, _, _ = brute_force.parse_exports(lines, [("LIBELLE DE LA MESURE", "aid_scheme"), ("ANNEE", "year")])
    found = []
    for *row, text in parsed:
        folder = next((part for part in row[0].split("/")[:-1] if re.fullmatch("[0-9]{4}", part)), None)
        year = text if re.fullmatch("[0-9]{4}", text or "") else folder
        found.append((year and int(year), tuple(row)))
    return found


def totals_of(rows, key):
    totals = collections.defaultdict(list)
    for year, row in rows:
        totals[key(year, row)].append(brute_force.whole_units(row[5]))
    return {k: (sum(filter(None, v)) if any(u is not None for u in v) else None, len(v)) for k, v in totals.items()}


def test_year_totals(spark, tables_dir, rows):
    found = {r.year: (r.total, r.n_payments) for r in comparisons.export_year_totals(spark, tables_dir).collect()}
    assert found == totals_of(rows, lambda year, row: year) and len(found) > 1


def test_yearly_changes(spark, tables_dir, rows):
    totals = {key: total for key, (total, _) in totals_of(rows, lambda year, row: (year, row[4])).items() if key[0]}
    years = {year for year, _ in totals}
    expected = {}
    for year in (year for year in years if year - 1 in years):
        for commune in {name for when, name in totals if when in (year, year - 1)}:
            now, before = totals.get((year, commune)), totals.get((year - 1, commune))
            expected[year, commune] = now, before, (now or 0) - (before or 0)
    found = comparisons.commune_yearly_changes(spark, tables_dir).collect()
    assert {(r.year, r.commune): (r.total, r.previous_total, r.change) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_loading_a_year_again_changes_nothing(spark, tables_dir, rows):
    found = comparisons.yearly_export_load(spark, tables_dir)
    assert found.columns == ["year", *COLUMNS]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((year, *row)) for year, row in rows)
