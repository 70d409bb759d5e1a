"""Loads that break off: what is audited, and what the next run makes of it.

All extract rows in this module are made up for the test.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from conftest import lines
from pyspark.sql import functions as F

from ledgerflow.banking import BALANCES
from ledgerflow.functions.parsing import parse_decimal, parse_integer

ROWS = [(1, 1, "01.01.2020", "1", "10", "1.5"), (2, 1, "02.01.2020", "1", "10", "2.5")]


def test_line_break_after_a_number_is_no_number(spark):
    amount = next(c for c in BALANCES.columns if c.name == "balance_out")
    row = spark.range(1).select(
        parse_integer(F.lit("1\n")).alias("i"), parse_decimal(F.lit("1.5\n"), amount).alias("d"), parse_integer(F.lit("1.0")).alias("ok")
    ).first()
    assert (row["i"], row["d"], row["ok"]) == (None, None, 1)
