"""Validation reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import catalog, lines

from ledgerflow.banking import BALANCES, SPECS
from ledgerflow.plans import reports

# Two balance files for January 2020 and one with a header only.
ROWS = [
    (1, 1, "01.01.2020", "007", "10", "1.50"),
    (1, 1, "01.01.2020", "007", "10", "1.50"),
    (1, 2, "2020-01-02", "007", "10", "nan"),
    (1, 3, "31.12.2019", "8", "NA", "2,5", ""),
    (2, 1, "05.02.2020", "9", "", "3", "more"),
    (2, 2, "31.02.2020", "9", None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("extracts"))
    catalog(spark, [(1, BALANCES.name), (2, BALANCES.name), (3, BALANCES.name)]).write.parquet(f"{path}/extract_files.parquet")
    for spec in SPECS.values():
        lines(spark, spec, ROWS if spec is BALANCES else []).write.parquet(f"{path}/{spec.line_table}.parquet")
    return path


def test_inferred_types(spark, folder):
    got = {(r["file_id"], r["column_name"]): (r["inferred"], r["lost_zeros"]) for r in reports.csv_infer_schema(spark, folder).collect()}
    assert got == {
        (1, "on_date"): ("text", 0), (1, "account_rk"): ("integer", 3), (1, "currency_rk"): ("float", 0), (1, "balance_out"): ("text", 0),
        (2, "on_date"): ("text", 0), (2, "account_rk"): ("integer", 0), (2, "currency_rk"): ("float", 0), (2, "balance_out"): ("float", 0),
        **{(3, c): ("text", 0) for c in BALANCES.value_names},
    }


def test_rows_outside_the_period(spark, folder):
    got = {r["file_id"]: (r["before"], r["after"], r["earliest"]) for r in reports.late_rows(spark, folder).collect()}
    assert got == {1: (1, 0, dt.date(2019, 12, 31)), 2: (0, 1, dt.date(2020, 2, 5))}


def test_field_counts(spark, folder):
    got = {r["file_id"]: (r["rows"], r["trailing_delimiter"], r["surplus_rows"]) for r in reports.bind_by_position(spark, folder).collect()}
    assert got[1][1:] == (1, 0) and got[2][1:] == (0, 1) and got[3] == (0, 0, 0)


def test_written_forms_of_dates(spark, folder):
    found = {r["file_id"]: r.asDict() for r in reports.date_form_mix(spark, folder).collect()}
    assert {found[1]["day_first"], found[1]["iso"]} == {1, 2} and found[2]["iso"] == 0


def test_values_a_cast_refuses(spark, folder):
    got = {(r["file_id"], r["row_no"]): r["bad_fields"] for r in reports.cast_to_schema(spark, folder).collect()}
    assert got == {(1, 1): 0, (1, 2): 0, (1, 3): 1, (2, 1): 1, (2, 2): 1}
