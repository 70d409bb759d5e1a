"""Field parsing rules: dates, integers, decimals, NULL texts and text limits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.banking import BALANCES, RATES
from ledgerflow.functions.headers import header_columns, header_ok
from ledgerflow.functions.parsing import (
    cut_trailing_spaces,
    date_form,
    null_tokens_to_null,
    parse_date,
    parse_decimal,
    parse_integer,
)
from ledgerflow.functions.timezones import utc_date, zone_wall_clock


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_are_day_first_or_iso_and_real(spark):
    got = _one(
        spark,
        ["05.03.2020", "2020-03-05", "31.02.2020", "2019-13-01", "5.3.2020", " 2020-03-05", "2020-3-5", None],
        parse_date,
    )
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, None, None, None, None, None]


def test_integers_accept_zero_fractions_only(spark):
    got = _one(spark, ["1", "1.0", "007", "-5", "2.7", "3000000000", "12a", "", "1 000"], parse_integer)
    assert got == [1, 1, 7, -5, None, None, None, None, None]


def test_amounts_are_plain_decimals_with_four_places(spark):
    spec = BALANCES.column("balance_out")
    got = _one(spark, ["1.5", "-0.25", "1.2345", "1.23456", "1,5", "1 000.00", "1e3", "12345678901234567"],
               lambda c: parse_decimal(c, spec))
    assert got == [Decimal("1.5"), Decimal("-0.25"), Decimal("1.2345"), None, None, None, None, None]


def test_rates_allow_eight_places(spark):
    spec = RATES.column("reduced_cource")
    got = _one(spark, ["0.00465964", "40.4992", "0.123456789", "1,5"], lambda c: parse_decimal(c, spec))
    assert got == [Decimal("0.00465964"), Decimal("40.4992"), None, None]


def test_null_texts(spark):
    values = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "   ", "None", "x"]
    got = _one(spark, values, null_tokens_to_null)
    assert got == [None] * 7 + ["   ", "None", "x"]


def test_trailing_spaces_are_cut_only_when_they_are_the_excess(spark):
    got = _one(spark, ["100  ", "10   ", "1000", "007", "   "], lambda c: cut_trailing_spaces(c, 3))
    assert got == ["100", "10 ", "1000", "007", "   "]


def test_date_forms(spark):
    got = _one(spark, ["01.02.2019", "2019-02-01", "NA", None, "2019/02/01", "31.02.2019"], date_form)
    assert got == ["day_first", "iso", "null_like", "null_like", "other", "day_first"]


def test_header_normalization(spark):
    rows = [("\t;ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",), ("﻿\t;on_date;account_rk;currency_rk;balance_out",),
            ("   ;ON_DATE;CURRENCY_RK;ACCOUNT_RK;BALANCE_OUT",), (";ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT ",)]
    df = spark.createDataFrame(rows, "h string")
    got = df.select(header_columns(F.col("h"), False).alias("c"), header_ok(F.col("h"), BALANCES).alias("ok")).collect()
    assert [r.ok for r in got] == [True, True, False, False]
    assert got[0].c == ["on_date", "account_rk", "currency_rk", "balance_out"]
    keep = df.select(header_columns(F.col("h"), True).alias("c")).first().c
    assert keep[0] == "id"


def test_instants_render_without_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 31, 22, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(utc_date(F.col("t")).alias("d"), zone_wall_clock(F.col("t")).alias("m")).first()
            assert r.d == dt.date(2019, 12, 31)
            assert r.m == dt.datetime(2020, 1, 1, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
