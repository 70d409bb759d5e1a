"""Plan checks: no Python UDFs, pushed-down scans, and map-side combining in the load plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import catalog, lines
from ledgerflow.banking import BALANCES, POSTINGS
from ledgerflow.operators.asof import asof_join
from ledgerflow.operators.merge import fold_latest
from ledgerflow.plans import analytics, loads
from ledgerflow.plans.feed_plan import FeedPlan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plan_has_no_python_and_combines_before_the_shuffle(spark, small):
    text = _plan(loads.loaded(spark, small, POSTINGS))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "partial_max_by" in text


def test_reports_stay_in_the_jvm(spark, small):
    for query in (analytics.turnover_home_currency_query, analytics.balance_rollforward_check_query,
                  analytics.ledger_balance_summary_query):
        text = _plan(query(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_push_filters_and_prune_columns(spark, small):
    from pyspark.sql import functions as F

    from ledgerflow.sources.tables import extract_files

    df = extract_files(spark, small).filter(F.col("feed") == BALANCES.name).select("file_id")
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,ft_balance_f)]" in text
    assert "ReadSchema: struct<file_id:bigint,feed:string>" in text


def test_daily_turnover_aggregates_per_account_and_day_first(spark, small):
    text = _plan(analytics.account_turnover_daily_query(spark, small))
    assert "partial_sum" in text


def test_top_k_reports_limit_each_group_before_the_shuffle(spark, small):
    from ledgerflow.plans import reports

    for query in (reports.preview, analytics.top_accounts_by_turnover_query):
        assert _plan(query(spark, small)).count("WindowGroupLimit") == 2


def test_postings_move_once_by_key(spark):
    files = catalog(spark, [(1, "ft_posting_f"), (2, "ft_posting_f"), (3, "ft_posting_f")])
    rows = [(1, 1, "01.01.2020", "1", "2", "5", "5"), (2, 1, "01.01.2020", "1", "2", "6", None), (3, 1, "01.01.2020", "1", "2", "x", "7")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        target = FeedPlan(POSTINGS, files, lines(spark, POSTINGS, rows)).target
        plan = target._jdf.queryExecution().executedPlan().toString()
        assert [(r["id"], r["credit_amount"], r["debet_amount"]) for r in target.collect()] == [(1, 6, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert plan.count("Exchange hashpartitioning(") == 3  # the others: verdicts per file, and the catalog they join


def test_folded_and_dated_rows_move_each_value_once(spark):
    rows = spark.createDataFrame([(1, 7, 2, None), (1, 8, 1, "old")], "k int, amount int, batch int, note string")
    folded = fold_latest(rows, ["k"], ["batch"], ["k", "amount", "note"])
    assert [r.asDict() for r in folded.collect()] == [{"k": 1, "amount": 7, "note": None}]
    partial = next(line for line in _plan(folded).splitlines() if "partial_" in line)
    assert partial.split("output=")[0].count("batch#") == 1

    days = rows.select("k", F.lit(dt.date(2020, 1, 2)).alias("day"))
    versions = spark.createDataFrame([(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 1, 3), "b")], "k int, since date, v string")
    dated = asof_join(days, versions, "k", "day", "since", ["v"])
    assert dated.columns == ["k", "day", "v_v", "v_since"]
    assert [tuple(r) for r in dated.collect()] == [(1, dt.date(2020, 1, 2), "a", dt.date(2020, 1, 1))] * 2
