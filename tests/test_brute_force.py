"""Queries without a SQL statement, checked against brute-force Python on small loaded tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from ledgerflow.banking import BALANCES, POSTINGS
from ledgerflow.plans import analytics, loads


def _postings(spark, folder):
    return loads.loaded(spark, folder, POSTINGS).select("oper_date", "credit_account_rk", "debet_account_rk").collect()


def test_money_flow_components_match_union_find(spark, small):
    rows = _postings(spark, small)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = r.credit_account_rk, r.debet_account_rk
        for n in (a, b):
            if n != 100:
                find(n)
        if a != 100 and b != 100:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.account_rk: (r.component, r.size) for r in analytics.money_flow_components_query(spark, small).collect()}
    assert got == expected


def test_heavy_debit_accounts_are_exact_shares(spark, small):
    rows = _postings(spark, small)
    counts = Counter(r.debet_account_rk for r in rows)
    n = len(rows)
    expected = {a: c / n for a, c in counts.items() if c / n >= 0.01}
    got = {r.account_rk: r.share for r in analytics.approx_heavy_debit_accounts_query(spark, small).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[a] - expected[a]) < 1e-12 for a in got)


def test_distinct_accounts_within_five_percent(spark, small):
    exact = defaultdict(set)
    for r in _postings(spark, small):
        exact[r.oper_date] |= {r.credit_account_rk, r.debet_account_rk}
    got = {r.oper_date: r.accounts for r in analytics.approx_distinct_accounts_query(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(a)) <= 0.05 * len(a) for d, a in exact.items())


def test_balance_quantiles_within_one_percent_rank(spark, small):
    values = defaultdict(list)
    for r in loads.loaded(spark, small, BALANCES).collect():
        if r.currency_rk is not None and r.balance_out is not None:
            values[r.currency_rk].append(float(r.balance_out))
    for r in analytics.approx_balance_quantiles_query(spark, small).collect():
        vs = sorted(values[r.currency_rk])
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * len(vs)) for k in ranks) <= 0.01 * len(vs) + 1


def test_audit_rows_after_a_full_load(spark, small):
    from ledgerflow.sources.tables import extract_files

    audit = loads.load_audit(spark, small).collect()
    files = {r.file_id: r for r in extract_files(spark, small).collect()}
    assert sorted(a.file_id for a in audit) == sorted(files)
    for a in audit:
        assert a.table_name == files[a.file_id].feed and a.csv_path == files[a.file_id].file_name
        assert a.status in ("success", "failed") and a.time_start_load <= a.time_end_load
        assert a.rows_merged == 0 or a.status == "success"
    by_feed = defaultdict(list)
    for a in sorted(audit, key=lambda a: a.id):
        by_feed[a.table_name].append((files[a.file_id].delivered_at, a.file_id))
    assert all(v == sorted(v) for v in by_feed.values())
