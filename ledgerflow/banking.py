"""The six tables of the banking detail layer, plus the audit table.

Column names, order and limits are the agreed layout of the detail layer
(including its spellings ``debet_*`` and ``reduced_cource``).
"""

from __future__ import annotations

from pyspark.sql import types as T

from .spec import DATE, DECIMAL, INTEGER, TEXT, ColumnSpec, TableSpec


def _amount(name: str) -> ColumnSpec:
    # Money: at most 16 integer digits and 4 decimal places, stored as decimal(20,4).
    return ColumnSpec(name, DECIMAL, precision=20, scale=4, int_digits=16)


BALANCES = TableSpec(
    name="ft_balance_f",
    description="Balance per account and day",
    line_table="balance_lines",
    columns=(
        ColumnSpec("on_date", DATE),
        ColumnSpec("account_rk", INTEGER),
        ColumnSpec("currency_rk", INTEGER),
        _amount("balance_out"),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
)

POSTINGS = TableSpec(
    name="ft_posting_f",
    description="Movement of funds between a credit and a debit account",
    line_table="posting_lines",
    columns=(
        ColumnSpec("oper_date", DATE),
        ColumnSpec("credit_account_rk", INTEGER),
        ColumnSpec("debet_account_rk", INTEGER),
        _amount("credit_amount"),
        _amount("debet_amount"),
    ),
    key=("id", "oper_date", "credit_account_rk", "debet_account_rk"),
    keep_id=True,
    partition_by="oper_date",
)

ACCOUNTS = TableSpec(
    name="md_account_d",
    description="Client account versions",
    line_table="account_lines",
    columns=(
        ColumnSpec("data_actual_date", DATE),
        ColumnSpec("data_actual_end_date", DATE),
        ColumnSpec("account_rk", INTEGER),
        ColumnSpec("account_number", TEXT, limit=20),
        ColumnSpec("char_type", TEXT, limit=1),
        ColumnSpec("currency_rk", INTEGER),
        ColumnSpec("currency_code", TEXT, limit=3),
    ),
    key=("data_actual_date", "account_rk"),
    required=("data_actual_end_date", "account_number", "char_type", "currency_rk", "currency_code"),
)

CURRENCIES = TableSpec(
    name="md_currency_d",
    description="Currencies",
    line_table="currency_lines",
    columns=(
        ColumnSpec("currency_rk", INTEGER),
        ColumnSpec("data_actual_date", DATE),
        ColumnSpec("data_actual_end_date", DATE),
        ColumnSpec("currency_code", TEXT, limit=3),
        ColumnSpec("code_iso_char", TEXT, limit=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = TableSpec(
    name="md_exchange_rate_d",
    description="Daily exchange rates to the home currency",
    line_table="rate_lines",
    columns=(
        ColumnSpec("data_actual_date", DATE),
        ColumnSpec("data_actual_end_date", DATE),
        ColumnSpec("currency_rk", INTEGER),
        # Rate: at most 9 integer digits and 8 decimal places, stored as decimal(17,8).
        ColumnSpec("reduced_cource", DECIMAL, precision=17, scale=8, int_digits=9),
        ColumnSpec("code_iso_num", TEXT, limit=3),
    ),
    key=("id", "data_actual_date", "currency_rk"),
    keep_id=True,
)

# Chart of ledger accounts: 28 columns; text limits are in characters.
LEDGER = TableSpec(
    name="md_ledger_account_s",
    description="Chart of ledger accounts",
    line_table="ledger_lines",
    columns=(
        ColumnSpec("chapter", TEXT, limit=1),
        ColumnSpec("chapter_name", TEXT, limit=16),
        ColumnSpec("section_number", INTEGER),
        ColumnSpec("section_name", TEXT, limit=22),
        ColumnSpec("subsection_name", TEXT, limit=21),
        ColumnSpec("ledger1_account", INTEGER),
        ColumnSpec("ledger1_account_name", TEXT, limit=47),
        ColumnSpec("ledger_account", INTEGER),
        ColumnSpec("ledger_account_name", TEXT, limit=153),
        ColumnSpec("characteristic", TEXT, limit=1),
        ColumnSpec("is_resident", INTEGER),
        ColumnSpec("is_reserve", INTEGER),
        ColumnSpec("is_reserved", INTEGER),
        ColumnSpec("is_loan", INTEGER),
        ColumnSpec("is_reserved_assets", INTEGER),
        ColumnSpec("is_overdue", INTEGER),
        ColumnSpec("is_interest", INTEGER),
        ColumnSpec("pair_account", TEXT, limit=5),
        ColumnSpec("start_date", DATE),
        ColumnSpec("end_date", DATE),
        ColumnSpec("is_rub_only", INTEGER),
        ColumnSpec("min_term", TEXT, limit=1),
        ColumnSpec("min_term_measure", TEXT, limit=1),
        ColumnSpec("max_term", TEXT, limit=1),
        ColumnSpec("max_term_measure", TEXT, limit=1),
        ColumnSpec("ledger_acc_full_name_translit", TEXT, limit=1),
        ColumnSpec("is_revaluation", TEXT, limit=1),
        ColumnSpec("is_correct", TEXT, limit=1),
    ),
    key=("ledger_account", "start_date"),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER)}

# The audit trail: one row per load attempt of one extract file.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("file_id", T.LongType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("csv_path", T.StringType(), True),
        T.StructField("time_start_load", T.TimestampType(), True),
        T.StructField("time_end_load", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_merged", T.LongType(), True),
        T.StructField("condition", T.StringType(), True),
    ]
)

# Home currency: a currency without any rate rows converts at 1.
HOME_RATE = 1
# The transit account that carries a large share of all postings.
TRANSIT_ACCOUNT = 100
