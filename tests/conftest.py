"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


# -- building made-up extracts (catalog rows and headers invented for tests) ----
HEADERS = {
    "ft_balance_f": "\t;ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
    "ft_posting_f": ";OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
    "md_account_d": "   ;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE",
    "md_currency_d": "   ;CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR",
    "md_exchange_rate_d": ";DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM",
}


def catalog(spark, entries):
    """Extract catalog rows from (file_id, feed, header or None, day offset) tuples."""
    from pyspark.sql import types as T

    from ledgerflow.banking import LEDGER

    schema = T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("feed", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("period_start", T.DateType()),
            T.StructField("period_end", T.DateType()),
            T.StructField("delivered_at", T.TimestampType()),
            T.StructField("header", T.StringType()),
        ]
    )
    rows = []
    base = dt.datetime(2020, 2, 1, 8, 0, tzinfo=dt.timezone.utc)
    for e in entries:
        file_id, feed = e[0], e[1]
        header = e[2] if len(e) > 2 and e[2] is not None else None
        if header is None:
            header = HEADERS.get(feed) or ("\t;" + ";".join(c.upper() for c in LEDGER.value_names))
        offset = e[3] if len(e) > 3 else file_id
        name = e[4] if len(e) > 4 else f"{feed}_{file_id}.csv"
        rows.append(
            (file_id, feed, name, dt.date(2020, 1, 1), dt.date(2020, 1, 31), base + dt.timedelta(hours=offset), header)
        )
    return spark.createDataFrame(rows, schema)


def lines(spark, spec, rows):
    """Line rows (file_id, row_no, fields..., surplus) for ``spec``; short tuples pad with NULL."""
    width = 2 + len(spec.value_names) + 1
    padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(padded, spec.line_schema)
