"""Load rules on small made-up extracts: refusal, survivors, upsert, limits and audit.

Every extract row, account number and code in this module is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import catalog, lines

from ledgerflow.banking import ACCOUNTS, BALANCES, CURRENCIES, LEDGER, POSTINGS
from ledgerflow.plans.feed_plan import FeedPlan

D = dt.date


def _target(spark, spec, files, rows, strict=False):
    return {tuple(r) for r in FeedPlan(spec, files, lines(spark, spec, rows), strict=strict).target.collect()}


def _status(spark, spec, files, rows, strict=False):
    plan = FeedPlan(spec, files, lines(spark, spec, rows), strict=strict)
    return {r.file_id: r.refused for r in plan.file_status.collect()}


def _faults(spark, spec, files, rows):
    plan = FeedPlan(spec, files, lines(spark, spec, rows))
    return {(r.file_id, r.row_no, r.column_name, r.rule) for r in plan.faults.collect()}


def test_blank_first_header_field_variants_load_alike(spark):
    results = []
    for head in ("\t;ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "   ;ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
                 ";ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"):
        files = catalog(spark, [(1, "ft_balance_f", head)])
        results.append(_target(spark, BALANCES, files, [(1, 1, "01.01.2020", "1", "10", "1.5")]))
    assert results[0] == results[1] == results[2] == {(D(2020, 1, 1), 1, 10, Decimal("1.5000"))}


def test_dotted_dates_are_day_first(spark):
    files = catalog(spark, [(1, "ft_balance_f")])
    got = _target(spark, BALANCES, files, [(1, 1, "05.03.2020", "1", "10", "1.5")])
    assert got == {(D(2020, 3, 5), 1, 10, Decimal("1.5000"))}


def test_impossible_date_refuses_the_file(spark):
    files = catalog(spark, [(1, "ft_balance_f")])
    rows = [(1, 1, "31.02.2020", "1", "10", "1.5"), (1, 2, "01.02.2020", "2", "10", "1.5")]
    assert _status(spark, BALANCES, files, rows) == {1: True}
    assert _target(spark, BALANCES, files, rows) == set()
    assert (1, 1, "on_date", "date") in _faults(spark, BALANCES, files, rows)


def test_repeated_key_keeps_highest_row_number_across_date_forms(spark):
    files = catalog(spark, [(1, "ft_balance_f")])
    rows = [(1, 9, "01.01.2020", "1", "10", "1"), (1, 10, "2020-01-01", "1", "10", "2")]
    assert _target(spark, BALANCES, files, rows) == {(D(2020, 1, 1), 1, 10, Decimal("2.0000"))}
    assert _status(spark, BALANCES, files, rows, strict=True) == {1: True}


def test_strict_mode_refuses_even_exact_repeats(spark):
    files = catalog(spark, [(1, "ft_balance_f"), (2, "ft_balance_f")])
    rows = [(1, 1, "01.01.2020", "1", "10", "1"), (1, 1, "01.01.2020", "1", "10", "1"), (2, 1, "01.01.2020", "2", "10", "1")]
    assert _status(spark, BALANCES, files, rows, strict=True) == {1: True, 2: False}
    assert _status(spark, BALANCES, files, rows) == {1: False, 2: False}


def test_upsert_updates_inserts_and_keeps(spark):
    files = catalog(spark, [(1, "ft_balance_f"), (2, "ft_balance_f")])
    rows = [
        (1, 1, "01.01.2020", "1", "10", "1"),
        (1, 2, "01.01.2020", "2", "10", "2"),
        (2, 1, "01.01.2020", "2", "10", "20"),
        (2, 2, "01.01.2020", "3", "10", "30"),
    ]
    assert _target(spark, BALANCES, files, rows) == {
        (D(2020, 1, 1), 1, 10, Decimal("1.0000")),
        (D(2020, 1, 1), 2, 10, Decimal("20.0000")),
        (D(2020, 1, 1), 3, 10, Decimal("30.0000")),
    }


def test_null_values_overwrite_in_full(spark):
    files = catalog(spark, [(1, "ft_balance_f"), (2, "ft_balance_f")])
    rows = [(1, 1, "01.01.2020", "1", "10", "1"), (2, 1, "01.01.2020", "1", "", "NA")]
    assert _target(spark, BALANCES, files, rows) == {(D(2020, 1, 1), 1, None, None)}


def test_null_key_refuses(spark):
    files = catalog(spark, [(1, "ft_balance_f")])
    rows = [(1, 1, "01.01.2020", "", "10", "1")]
    assert _status(spark, BALANCES, files, rows) == {1: True}
    assert (1, 1, "account_rk", "required") in _faults(spark, BALANCES, files, rows)


def test_integer_forms(spark):
    files = catalog(spark, [(1, "ft_balance_f"), (2, "ft_balance_f"), (3, "ft_balance_f")])
    rows = [(1, 1, "01.01.2020", "1.0", "10", "1"), (2, 1, "01.01.2020", "2.7", "10", "1"),
            (3, 1, "01.01.2020", "3000000000", "10", "1")]
    assert _status(spark, BALANCES, files, rows) == {1: False, 2: True, 3: True}
    assert _target(spark, BALANCES, files, rows) == {(D(2020, 1, 1), 1, 10, Decimal("1.0000"))}


def test_too_many_decimals_refuse(spark):
    files = catalog(spark, [(1, "ft_balance_f")])
    assert _status(spark, BALANCES, files, [(1, 1, "01.01.2020", "1", "10", "1.23456")]) == {1: True}


def test_field_counts(spark):
    files = catalog(spark, [(1, "ft_balance_f"), (2, "ft_balance_f"), (3, "ft_balance_f")])
    rows = [
        (1, 1, "01.01.2020", "1", "10"),  # amount missing: binds as NULL
        (2, 1, "01.01.2020", "2", "10", "5", ""),  # trailing delimiter
        (3, 1, "01.01.2020", "3", "10", "5", "x"),  # a sixth value
    ]
    assert _status(spark, BALANCES, files, rows) == {1: False, 2: False, 3: True}
    assert (3, 1, "surplus", "surplus") in _faults(spark, BALANCES, files, rows)


def test_swapped_header_refuses(spark):
    files = catalog(spark, [(1, "ft_balance_f", "\t;ON_DATE;CURRENCY_RK;ACCOUNT_RK;BALANCE_OUT")])
    rows = [(1, 1, "01.01.2020", "1", "10", "1")]
    assert _status(spark, BALANCES, files, rows) == {1: True}
    assert (1, None, None, "header") in _faults(spark, BALANCES, files, rows)


def test_currency_codes_kept_exactly(spark):
    files = catalog(spark, [(1, "md_currency_d")])
    rows = [(1, 1, "7", "2018-01-01", "2050-12-31", "007", "ABC"), (1, 2, "8", "2018-01-01", "2050-12-31", "   ", "   ")]
    got = _target(spark, CURRENCIES, files, rows)
    assert got == {(7, D(2018, 1, 1), D(2050, 12, 31), "007", "ABC"), (8, D(2018, 1, 1), D(2050, 12, 31), "   ", "   ")}


def test_account_number_limits(spark):
    files = catalog(spark, [(1, "md_account_d"), (2, "md_account_d"), (3, "md_account_d")])
    n20 = "40702810000000000001"
    rows = [
        (1, 1, "2018-01-01", "2050-12-31", "1", n20, "A", "10", "810"),
        (2, 1, "2018-01-01", "2050-12-31", "2", n20 + "9", "A", "10", "810"),
        (3, 1, "2018-01-01", "2050-12-31", "3", n20 + " ", "A", "10", "810  "),
    ]
    assert _status(spark, ACCOUNTS, files, rows) == {1: False, 2: True, 3: False}
    got = _target(spark, ACCOUNTS, files, rows)
    assert (D(2018, 1, 1), D(2050, 12, 31), 3, n20, "A", 10, "810") in got


def test_required_columns_checked_on_the_surviving_row_only(spark):
    files = catalog(spark, [(1, "md_account_d")])
    rows = [
        (1, 1, "2018-01-01", "2050-12-31", "1", "40702810000000000001", "", "10", "810"),
        (1, 2, "2018-01-01", "2050-12-31", "1", "40702810000000000001", "P", "10", "810"),
    ]
    assert _status(spark, ACCOUNTS, files, rows) == {1: False}
    swapped = [(1, 2, *r[2:]) if r[1] == 1 else (1, 1, *r[2:]) for r in rows]
    assert _status(spark, ACCOUNTS, files, swapped) == {1: True}


def test_new_account_version_leaves_the_older_open(spark):
    files = catalog(spark, [(1, "md_account_d"), (2, "md_account_d")])
    rows = [
        (1, 1, "2018-01-01", "2050-12-31", "1", "40702810000000000001", "A", "10", "810"),
        (2, 1, "2019-01-01", "2050-12-31", "1", "40702810000000000001", "P", "10", "810"),
    ]
    got = _target(spark, ACCOUNTS, files, rows)
    assert {(r[0], r[1]) for r in got} == {(D(2018, 1, 1), D(2050, 12, 31)), (D(2019, 1, 1), D(2050, 12, 31))}


def test_equal_postings_with_different_row_numbers_both_stay(spark):
    files = catalog(spark, [(1, "ft_posting_f")])
    rows = [(1, 1, "01.01.2020", "1", "2", "5", "5"), (1, 2, "01.01.2020", "1", "2", "5", "5")]
    got = _target(spark, POSTINGS, files, rows)
    assert {r[0] for r in got} == {1, 2}


def test_ledger_limits_count_characters(spark):
    files = catalog(spark, [(1, "md_ledger_account_s"), (2, "md_ledger_account_s")])
    sixteen = "Б" * 16  # made-up Cyrillic name of exactly 16 letters

    def row(fid, name):
        values = ["А", name, "1", "s", "ss", "101", "n", "10101", "nm", "А", "0", "0", "0", "0", "0", "0", "0", "",
                  "2018-01-01", "2050-12-31", "0", "", "", "", "", "", "", ""]
        return (fid, 1, *values)

    rows = [row(1, sixteen), row(2, sixteen + "Б")]
    assert _status(spark, LEDGER, files, rows) == {1: False, 2: True}
    got = _target(spark, LEDGER, files, rows)
    (only,) = got
    assert only[1] == sixteen and only[17] is None
