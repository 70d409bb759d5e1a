"""Reconciliation reports on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.analytics import balances_as_of_day, ledger_turnover_monthly, to_home

D = dt.date
ACCOUNTS = [(1, D(2019, 1, 1), "10101x", 7), (1, D(2019, 7, 1), "20202x", 7), (2, D(2019, 1, 1), "10101y", 7), (3, D(2019, 9, 1), "10101z", 7)]


def _accounts(spark):
    return spark.createDataFrame(ACCOUNTS, "account_rk int, data_actual_date date, account_number string, currency_rk int")


def test_last_balance_is_carried_to_the_day(spark):
    rows = [
        (D(2019, 1, 5), 1, 7, Decimal(5)),
        (D(2019, 6, 1), 1, None, None),
        (D(2019, 7, 1), 1, 7, Decimal(9)),
        (D(2019, 6, 30), 3, 7, Decimal(4)),
        (D(2019, 8, 1), 2, 7, Decimal(1)),
    ]
    balances = spark.createDataFrame(rows, "on_date date, account_rk int, currency_rk int, balance_out decimal(20,4)")
    got = {tuple(r) for r in balances_as_of_day(balances, _accounts(spark), D(2019, 6, 30)).collect()}
    assert got == {(1, D(2019, 6, 1), None, None, "10101"), (3, D(2019, 6, 30), 7, Decimal(4), None)}


def test_levels_add_up_to_the_month(spark):
    postings = spark.createDataFrame(
        [(1, D(2019, 6, 3), 1, 2, Decimal(10), Decimal(10)), (2, D(2019, 6, 4), 1, 2, Decimal(5), Decimal(5)), (3, D(2019, 7, 4), 1, 2, Decimal(1), Decimal(1))],
        "id long, oper_date date, credit_account_rk int, debet_account_rk int, credit_amount decimal(20,4), debet_amount decimal(20,4)",
    )
    rates = spark.createDataFrame([], "id long, data_actual_date date, currency_rk int, reduced_cource decimal(17,8)")
    ledger = spark.createDataFrame([(10101, D(2018, 1, 1), "A", 101)], "ledger_account int, start_date date, chapter string, ledger1_account int")
    rows = ledger_turnover_monthly(postings, _accounts(spark), rates, ledger).collect()
    got = {(r["month"].month, r["level"], r["chapter"], r["ledger_account"]): (r["accounts"], int(r["debit_home"]), int(r["credit_home"])) for r in rows}
    assert got == {
        (6, "ledger", "A", "10101"): (2, 15, 15), (6, "ledger1", "A", None): (2, 15, 15), (6, "chapter", "A", None): (2, 15, 15), (6, "total", None, None): (2, 15, 15),
        (7, "ledger", "A", "10101"): (1, 1, 0), (7, "ledger", None, "20202"): (1, 0, 1), (7, "ledger1", "A", None): (1, 1, 0), (7, "ledger1", None, None): (1, 0, 1),
        (7, "chapter", "A", None): (1, 1, 0), (7, "chapter", None, None): (1, 0, 1), (7, "total", None, None): (2, 1, 1),
    }


@pytest.mark.parametrize(
    "amount, rate, home",
    [
        ("0.0001", "0.49999999", "0.0000"),
        ("0.0001", "0.50000000", "0.0001"),
        ("-0.0001", "1.50000000", "-0.0002"),
        ("100000000000000000.0001", "64.12345678", "6412345678000000000.0064"),
        ("12.5000", None, None),
    ],
)
def test_home_amount_is_exact_before_it_is_rounded(spark, amount, rate, home):
    amount, rate = F.lit(amount).cast("decimal(38,4)"), F.lit(rate).cast("decimal(17,8)")
    assert spark.range(1).select(to_home(amount, rate).cast("string")).first()[0] == home
