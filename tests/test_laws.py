"""Laws of the load: sequential upserts equal the set-based fold; reloads change nothing."""

from __future__ import annotations

from decimal import Decimal

from compare import rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.banking import BALANCES, POSTINGS, SPECS
from ledgerflow.operators.merge import fold_latest, upsert
from ledgerflow.plans import loads
from ledgerflow.plans.feed_plan import FeedPlan
from ledgerflow.sources.tables import extract_files, line_rows

batches = st.lists(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(1, 3), st.one_of(st.none(), st.integers(-5, 5))),
        max_size=6,
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches)
def test_fold_equals_applying_upserts_one_by_one(spark, data):
    schema = "day int, acct int, amount int, batch int"
    rows, expected = [], {}
    for b, batch in enumerate(data):
        dedup = {}
        for day, acct, amount in batch:
            dedup[(day, acct)] = amount
        for (day, acct), amount in dedup.items():
            rows.append((day, acct, amount, b))
            expected[(day, acct)] = amount
    df = spark.createDataFrame(rows, schema).repartition(3)
    folded = fold_latest(df, ["day", "acct"], ["batch"]).collect()
    assert {(r.day, r.acct): r.amount for r in folded} == expected
    if rows:
        target = spark.createDataFrame([], schema).drop("batch")
        for b in range(len(data)):
            batch_df = df.filter(df.batch == b).drop("batch")
            target = upsert(target, batch_df, ["day", "acct"])
        assert {(r.day, r.acct): r.amount for r in target.collect()} == expected


def test_file_by_file_load_equals_set_based_plan(spark, small):
    for spec in (BALANCES, POSTINGS):
        wh, _ = loads.run_load(spark, small, spec)
        assert rows_of_spark(wh.target(spec), spec.target_names) == rows_of_spark(
            loads.loaded(spark, small, spec), spec.target_names
        )


def test_catch_up_run_equals_file_by_file(spark, small):
    wh, result = loads.run_load(spark, small, BALANCES, commit="run")
    assert rows_of_spark(wh.target(BALANCES), BALANCES.target_names) == rows_of_spark(
        loads.loaded(spark, small, BALANCES), BALANCES.target_names
    )
    assert wh.audit().count() == len(result.outcomes)


def test_reload_is_idempotent_and_audits_every_attempt(spark, small):
    wh, first = loads.run_load(spark, small, BALANCES)
    before = rows_of_spark(wh.target(BALANCES), BALANCES.target_names)
    loads.run_load(spark, small, BALANCES, warehouse=wh)
    assert rows_of_spark(wh.target(BALANCES), BALANCES.target_names) == before
    assert wh.audit().count() == 2 * len(first.outcomes)


def test_keys_are_unique_in_every_loaded_table(spark, small):
    files = extract_files(spark, small)
    for spec in SPECS.values():
        target = FeedPlan(spec, files, line_rows(spark, small, spec)).target
        assert target.count() == target.select(*spec.key).distinct().count()


def test_interrupted_load_all_resumes_to_the_same_result(spark, small):
    uninterrupted = loads.load_all_feeds(spark, small).collect()
    resumed = loads.restart_load(spark, small).collect()
    assert sorted(map(tuple, uninterrupted)) == sorted(map(tuple, resumed))
    assert {r.feed for r in resumed} == set(SPECS)
    assert all(r.files == r.accepted + r.refused for r in resumed)


def test_audit_holds_one_row_per_file_after_restart(spark, small):
    wh = loads.run_load_all(spark, small, max_files=5)
    loads.run_load_all(spark, small, warehouse=wh, skip_audited=True)
    audit = wh.audit()
    files = extract_files(spark, small)
    assert audit.count() == files.count()
    assert audit.select("file_id").distinct().count() == files.count()
    ids = [r.id for r in audit.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1


def test_one_failing_feed_does_not_block_the_others(spark, small, tmp_path):
    from ledgerflow.plans.loader import feed_summary, load_all

    files = extract_files(spark, small)
    wh = loads.new_warehouse(spark, str(tmp_path / "wh"))

    def lines(spec):
        if spec.name == "md_currency_d":
            return spark.read.parquet(str(tmp_path / "missing.parquet"))  # an extract that is not there
        return line_rows(spark, small, spec)

    results = load_all(spark, wh, files, lines)
    assert results["md_currency_d"].error
    loaded = {r.feed: r.target_rows for r in feed_summary(spark, wh, files).collect()}
    assert loaded["ft_balance_f"] > 0 and loaded["ft_posting_f"] > 0
    assert loaded["md_currency_d"] == 0
    assert results["ft_balance_f"].outcomes


def test_decimal_amounts_stay_exact(spark):
    df = spark.createDataFrame([(Decimal("0.1000"),), (Decimal("0.2000"),)], "a decimal(20,4)")
    assert df.groupBy().sum("a").first()[0] == Decimal("0.3000")
