"""Reports on the odd tables (NULLs, repeats, repeated keys): they run and keep their invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import analytics, history, reports

REPORTS = [
    reports.check_primary_key, reports.distinct_on_key, reports.preview, reports.late_files, reports.late_rows,
    reports.parse_dates, reports.date_form_mix, reports.moscow_time, reports.repeated_rows, reports.null_tokens,
    reports.bind_by_position, reports.cast_to_schema, reports.csv_infer_schema, reports.normalize_headers,
    reports.load_faults, reports.rejected_files, reports.check_not_null, reports.check_max_length,
    reports.file_totals, reports.file_arrival_monitor, history.balance_change_history_query, history.row_lineage_query,
    history.balance_change_feed_query, history.merge_stats_query, history.resend_diff_query,
    analytics.account_turnover_daily_query, analytics.orphan_references_query, analytics.rate_gaps_query,
]


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_reports_run_on_odd_rows(spark, odd, query):
    df = query(spark, odd)
    assert df.count() >= 0


def test_null_token_counts_add_up(spark, odd):
    rows = reports.null_tokens(spark, odd).collect()
    assert all(r.null_total == r.missing + r.empty + r.tokens for r in rows)
    assert {r.feed for r in rows} == {
        "ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d", "md_exchange_rate_d", "md_ledger_account_s"
    }


def test_every_refused_file_has_faults_and_only_those(spark, small):
    from ledgerflow.banking import SPECS
    from ledgerflow.plans.feed_plan import FeedPlan
    from ledgerflow.sources.tables import extract_files, line_rows

    files = extract_files(spark, small)
    refused = set()
    for spec in SPECS.values():
        plan = FeedPlan(spec, files, line_rows(spark, small, spec))
        refused |= {r.file_id for r in plan.file_status.filter("refused").collect()}
    faulty = {r.file_id for r in reports.rejected_files(spark, small).collect()}
    assert refused == faulty


def test_repeated_rows_counts_are_consistent(spark, odd):
    for r in reports.repeated_rows(spark, odd).collect():
        assert r.repeats == r.rows - r.distinct_rows > 0


def test_month_end_balances_carry_forward(spark, small):
    df = analytics.month_end_balances_query(spark, small)
    assert df.filter(F.col("as_of") > F.col("month_end")).count() == 0
    assert df.count() == df.select("account_rk", "month_end").distinct().count()
