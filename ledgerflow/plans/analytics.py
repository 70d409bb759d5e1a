"""Reports over the loaded detail layer: balances, turnover, rates and the ledger.

Library functions take loaded tables as DataFrames; the ``(spark, folder)``
wrappers at the bottom build them from extracts with :class:`DetailLayer`.

Scale notes.  The transit account sits on a tenth of all postings, so anything
keyed by account aggregates postings per (account, day) first, combining
map-side, before any window or join.  Windows partitioned by account run on
one row per (account, day) at most.  Exchange rates and the ledger chart do
not grow with the data; lookups into them go through day calendars that Spark
can broadcast (see :mod:`ledgerflow.operators.asof`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..banking import ACCOUNTS, BALANCES, CURRENCIES, HOME_RATE, LEDGER, POSTINGS, RATES, TRANSIT_ACCOUNT
from ..operators.asof import asof_join, lookup_in_force, month_slices
from ..operators.dedup import distinct_on
from ..operators.graph import connected_components, reachable_within
from ..sources.scratch import stored
from .layer import DetailLayer
from .sqltext import with_loaded

# Default day for "the account version in force".
DEFAULT_AS_OF = dt.date(2019, 6, 30)
# Last day to which balances are carried forward (end of the reporting span).
REPORTING_END = dt.date(2019, 12, 31)

MONEY = "decimal(38,4)"

#: Default day of the reconciliation against the general ledger.
RECONCILIATION_DAY = dt.date(2019, 6, 30)


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


# -- accounts -----------------------------------------------------------------
def accounts_as_of(accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account, the latest version starting on or before ``as_of`` (end dates ignored)."""
    a = accounts.filter(F.col("data_actual_date") <= F.lit(as_of))
    return distinct_on(a, ["account_rk"], "data_actual_date").select(*ACCOUNTS.target_names)


def account_interval_overlaps(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose [start, end] intervals overlap."""
    e = accounts.select(
        "account_rk",
        F.col("data_actual_date").alias("earlier_start"),
        F.col("data_actual_end_date").alias("earlier_end"),
    )
    lt = accounts.select(
        F.col("account_rk").alias("_a"),
        F.col("data_actual_date").alias("later_start"),
        F.col("data_actual_end_date").alias("later_end"),
    )
    j = e.join(
        lt,
        (F.col("account_rk") == F.col("_a"))
        & (F.col("later_start") > F.col("earlier_start"))
        & (F.col("later_start") <= F.col("earlier_end")),
    )
    days = F.datediff(F.least("earlier_end", "later_end"), F.col("later_start")) + 1
    return j.select("account_rk", "earlier_start", "later_start", days.cast("int").alias("overlap_days"))


def ledger_hierarchy(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current chart of ledger accounts with the number of customer accounts under each."""
    chart = distinct_on(ledger, ["ledger_account"], "start_date")
    latest = distinct_on(accounts.select("account_rk", "data_actual_date", "account_number"), ["account_rk"], "data_actual_date")
    per_ledger = latest.groupBy(F.substring("account_number", 1, 5).alias("_l5")).agg(
        F.count_distinct("account_rk").alias("accounts")
    )
    l5 = F.lpad(F.col("ledger_account").cast("string"), 5, "0")
    j = chart.join(per_ledger, l5 == F.col("_l5"), "left")
    return j.select(
        "ledger_account",
        "start_date",
        "chapter",
        "chapter_name",
        "section_number",
        "section_name",
        "ledger1_account",
        "ledger1_account_name",
        "ledger_account_name",
        "characteristic",
        _zero(F.col("accounts")).cast("long").alias("accounts"),
    )


def pair_account_check(ledger: DataFrame) -> DataFrame:
    """Whether each ledger account's pair exists and has the opposite characteristic."""
    chart = distinct_on(ledger, ["ledger_account"], "start_date")
    pairs = chart.select(
        F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("_pair"),
        F.col("characteristic").alias("_pair_char"),
        F.lit(True).alias("_exists"),
    )
    j = chart.filter(F.col("pair_account").isNotNull()).join(pairs, F.col("pair_account") == F.col("_pair"), "left")
    exists = F.col("_exists").isNotNull()
    opposite = F.when(exists, ~F.col("characteristic").eqNullSafe(F.col("_pair_char")))
    return j.select("ledger_account", "pair_account", exists.alias("pair_exists"), opposite.alias("opposite"))


def currency_code_mismatch(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Account versions whose currency code is not among the codes of their currency."""
    codes = (
        currencies.filter(F.col("currency_code").isNotNull())
        .groupBy("currency_rk")
        .agg(F.array_sort(F.collect_set("currency_code")).alias("codes"))
    )
    j = accounts.join(codes, "currency_rk", "left")
    codes_col = F.coalesce(F.col("codes"), F.array().cast("array<string>"))
    return j.select("account_rk", "data_actual_date", "currency_rk", "currency_code", codes_col.alias("codes")).filter(
        ~F.array_contains(F.col("codes"), F.col("currency_code"))
    )


# -- rates --------------------------------------------------------------------
def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per (currency, day): the row with the greatest id."""
    r = rates.select("currency_rk", "data_actual_date", "id", "reduced_cource")
    return distinct_on(r, ["currency_rk", "data_actual_date"], "id")


def with_rate(left: DataFrame, currency: str, day: str, rates: DataFrame) -> DataFrame:
    """Adds ``rate``: the rate in force for (currency, day); 1 for a currency without rates.

    NULL when the currency is NULL or has rates but none on or before the day.
    """
    j = lookup_in_force(left, currency, day, daily_rates(rates), "currency_rk", "data_actual_date", ["reduced_cource"])
    rate = (
        F.when(F.col(currency).isNull(), F.lit(None))
        .when(~F.col("_known_key"), F.lit(HOME_RATE))
        .otherwise(F.col("v_reduced_cource"))
    )
    return j.withColumn("rate", rate.cast("decimal(17,8)")).drop("v_reduced_cource", "_known_key")


def to_home(amount: Column, rate: Column) -> Column:
    """Amount times rate, rounded half away from zero to 4 places.

    The whole and the fractional part of the rate are multiplied apart: each
    product fits a decimal with all its places, for sums of up to 24 digits.
    """
    amount = amount.cast("decimal(28,4)")
    fraction = (rate % 1).cast("decimal(8,8)")
    whole = (rate - fraction).cast("decimal(9,0)")
    return (amount * whole + F.round(amount * fraction, 4)).cast(MONEY)


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Weekdays in the loaded span on which a currency with rates has no rate row."""
    lo, hi = rates.agg(F.min("data_actual_date"), F.max("data_actual_date")).first()
    if lo is None:
        return rates.sparkSession.createDataFrame([], "currency_rk int, missing_date date")
    days = (
        rates.select("currency_rk")
        .distinct()
        .select("currency_rk", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("missing_date"))
        .filter(~F.dayofweek("missing_date").isin(1, 7))
    )
    present = rates.select("currency_rk", F.col("data_actual_date").alias("missing_date")).distinct()
    return days.join(present, ["currency_rk", "missing_date"], "left_anti")


def rate_day_changes(rates: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Day-over-day rate moves larger than ``threshold`` (relative), per currency."""
    d = daily_rates(rates).filter(F.col("reduced_cource").isNotNull())
    w = Window.partitionBy("currency_rk").orderBy("data_actual_date")
    d = d.select(
        "currency_rk",
        "data_actual_date",
        F.lag("data_actual_date").over(w).alias("prev_date"),
        F.lag("reduced_cource").over(w).alias("prev_rate"),
        F.col("reduced_cource").alias("rate"),
    ).filter(F.col("prev_date").isNotNull() & (F.col("prev_rate") != 0))
    change = (F.col("rate") / F.col("prev_rate") - 1).cast("double")
    return d.withColumn("change", change).filter(F.abs("change") > threshold).select(
        "currency_rk",
        "data_actual_date",
        "prev_date",
        F.col("prev_rate").cast("decimal(17,8)"),
        F.col("rate").cast("decimal(17,8)"),
        "change",
    )


# -- balances -----------------------------------------------------------------
def _balance_spans(balances: DataFrame, until: dt.date) -> DataFrame:
    """Balance rows with the last day each is in force (day before the next one, capped)."""
    w = Window.partitionBy("account_rk").orderBy("on_date")
    nxt = F.lead("on_date").over(w)
    end = F.least(F.coalesce(F.date_sub(nxt, 1), F.lit(until)), F.lit(until))
    b = balances.select("account_rk", "on_date", "currency_rk", "balance_out", end.alias("_to"))
    return b.filter(F.col("on_date") <= F.col("_to"))


def month_end_balances(balances: DataFrame, until: dt.date = REPORTING_END) -> DataFrame:
    """Each account's balance at every month end, carrying the latest balance forward."""
    b = _balance_spans(balances, until)
    months = F.explode(F.sequence(F.trunc("on_date", "month"), F.trunc("_to", "month"), F.expr("INTERVAL 1 MONTH")))
    m = b.select("*", months.alias("_m")).withColumn("month_end", F.last_day("_m"))
    m = m.filter((F.col("month_end") >= F.col("on_date")) & (F.col("month_end") <= F.col("_to")))
    return m.select("account_rk", "month_end", F.col("on_date").alias("as_of"), "currency_rk", "balance_out")


def average_daily_balance(balances: DataFrame, until: dt.date = REPORTING_END) -> DataFrame:
    """Average daily balance per account and month, carrying the last balance over gaps."""
    b = _balance_spans(balances, until).filter(F.col("balance_out").isNotNull())
    s = b.select("account_rk", "balance_out", F.explode(month_slices(F.col("on_date"), F.col("_to"))).alias("m"))
    s = s.select(
        "account_rk",
        F.col("m.month").alias("month"),
        (F.datediff("m.last", "m.first") + 1).alias("_days"),
        "balance_out",
    )
    agg = s.groupBy("account_rk", "month").agg(
        F.sum("_days").alias("days"), F.sum(F.col("balance_out") * F.col("_days")).alias("_total")
    )
    return agg.select(
        "account_rk",
        "month",
        F.col("days").cast("int"),
        (F.col("_total").cast("double") / F.col("days")).alias("avg_balance"),
    )


def balance_currency_mismatch(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances recorded in another currency than the account version in force that day."""
    b = balances.select("on_date", "account_rk", "currency_rk").filter(F.col("currency_rk").isNotNull())
    v = accounts.select("account_rk", "data_actual_date", "currency_rk")
    j = asof_join(b, v, "account_rk", "on_date", "data_actual_date", ["currency_rk"])
    out = j.filter(F.col("v_currency_rk").isNull() | (F.col("currency_rk") != F.col("v_currency_rk")))
    return out.select("on_date", "account_rk", "currency_rk", F.col("v_currency_rk").alias("account_currency_rk"))


def balances_home_currency(balances: DataFrame, rates: DataFrame) -> DataFrame:
    """Every balance converted to the home currency at the rate in force on its date."""
    j = with_rate(balances, "currency_rk", "on_date", rates)
    return j.select("on_date", "account_rk", "currency_rk", "rate", to_home(F.col("balance_out"), F.col("rate")).alias("balance_home"))


def ledger_balance_summary(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Home-currency balances rolled up ledger account -> first-order account -> chapter -> total."""
    bh = balances_home_currency(balances, rates)
    v = accounts.select("account_rk", "data_actual_date", "account_number")
    j = asof_join(bh, v, "account_rk", "on_date", "data_actual_date", ["account_number"])
    j = j.filter(F.col("v_data_actual_date").isNotNull()).withColumn(
        "ledger_account", F.substring("v_account_number", 1, 5)
    )
    chart = ledger.select(
        F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("l5"), "start_date", "chapter", "ledger1_account"
    )
    j = lookup_in_force(j, "ledger_account", "on_date", chart, "l5", "start_date", ["chapter", "ledger1_account"])
    rows = j.select(
        "on_date",
        "account_rk",
        "balance_home",
        F.col("v_chapter").alias("chapter"),
        F.col("v_ledger1_account").alias("ledger1_account"),
        "ledger_account",
    )
    spark = rows.sparkSession
    out = spark.sql(
        """
        SELECT on_date,
               CASE WHEN grouping(chapter) = 1 THEN 'total'
                    WHEN grouping(ledger1_account) = 1 THEN 'chapter'
                    WHEN grouping(ledger_account) = 1 THEN 'ledger1'
                    ELSE 'ledger' END AS level,
               chapter, ledger1_account, ledger_account,
               count(account_rk) AS accounts,
               CAST(coalesce(sum(balance_home), 0) AS DECIMAL(38,4)) AS balance_home
        FROM {rows}
        GROUP BY GROUPING SETS (
            (on_date, chapter, ledger1_account, ledger_account),
            (on_date, chapter, ledger1_account),
            (on_date, chapter),
            (on_date))
        """,
        rows=rows,
    )
    return out


# -- postings -----------------------------------------------------------------
def posting_sides(postings: DataFrame) -> DataFrame:
    """Each posting as its debit side and its credit side (one row per account touched)."""
    debit = F.struct(
        F.col("debet_account_rk").alias("account_rk"),
        F.col("debet_amount").alias("debit"),
        F.lit(None).cast("decimal(20,4)").alias("credit"),
        F.lit(1).alias("n"),
    )
    same = F.col("credit_account_rk").eqNullSafe(F.col("debet_account_rk"))
    credit = F.struct(
        F.col("credit_account_rk").alias("account_rk"),
        F.lit(None).cast("decimal(20,4)").alias("debit"),
        F.col("credit_amount").alias("credit"),
        F.when(same, F.lit(0)).otherwise(F.lit(1)).alias("n"),
    )
    return postings.select("oper_date", F.explode(F.array(debit, credit)).alias("s")).select("oper_date", "s.*")


def account_turnover_daily(postings: DataFrame) -> DataFrame:
    """Daily debit and credit turnover and posting count per account."""
    s = posting_sides(postings)
    return s.groupBy("account_rk", "oper_date").agg(
        _zero(F.sum("debit")).cast(MONEY).alias("debit_turnover"),
        _zero(F.sum("credit")).cast(MONEY).alias("credit_turnover"),
        F.sum("n").cast("long").alias("postings"),
    )


def turnover_home_currency(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Daily account turnover converted at the rate in force for the account's currency."""
    t = account_turnover_daily(postings)
    v = accounts.select("account_rk", "data_actual_date", "currency_rk")
    j = asof_join(t, v, "account_rk", "oper_date", "data_actual_date", ["currency_rk"])
    j = with_rate(j, "v_currency_rk", "oper_date", rates)
    return j.select(
        "account_rk",
        "oper_date",
        F.col("v_currency_rk").alias("currency_rk"),
        "rate",
        to_home(F.col("debit_turnover"), F.col("rate")).alias("debit_home"),
        to_home(F.col("credit_turnover"), F.col("rate")).alias("credit_home"),
    )


def balances_as_of_day(balances: DataFrame, accounts: DataFrame, day: dt.date = RECONCILIATION_DAY) -> DataFrame:
    """Each account's last balance on or before ``day``, with the ledger account it then belonged to."""
    last = (
        balances.filter(F.col("on_date") <= F.lit(day))
        .groupBy("account_rk")
        .agg(F.max_by(F.struct("on_date", "currency_rk", "balance_out"), "on_date").alias("b"))
        .select("account_rk", F.col("b.on_date").alias("as_of"), "b.currency_rk", "b.balance_out")
    )
    version = (
        accounts.filter(F.col("data_actual_date") <= F.lit(day))
        .groupBy("account_rk")
        .agg(F.max_by("account_number", "data_actual_date").alias("account_number"))
        .select("account_rk", F.substring("account_number", 1, 5).alias("ledger_account"))
    )
    return last.join(version, "account_rk", "left")


def ledger_turnover_monthly(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Monthly home-currency turnover rolled up ledger account -> first-order account -> chapter -> total.

    Days are summed per account before the roll-up, which then sees one row per account and month.
    """
    t = turnover_home_currency(postings, accounts, rates)
    v = accounts.select("account_rk", "data_actual_date", "account_number")
    j = asof_join(t, v, "account_rk", "oper_date", "data_actual_date", ["account_number"])
    j = j.filter(F.col("v_data_actual_date").isNotNull()).withColumn(
        "ledger_account", F.substring("v_account_number", 1, 5)
    )
    chart = ledger.select(
        F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("l5"), "start_date", "chapter", "ledger1_account"
    )
    j = lookup_in_force(j, "ledger_account", "oper_date", chart, "l5", "start_date", ["chapter", "ledger1_account"])
    rows = j.groupBy(
        F.trunc("oper_date", "month").alias("month"),
        F.col("v_chapter").alias("chapter"),
        F.col("v_ledger1_account").alias("ledger1_account"),
        "ledger_account",
        "account_rk",
    ).agg(F.sum("debit_home").alias("debit_home"), F.sum("credit_home").alias("credit_home"))
    return postings.sparkSession.sql(
        """
        SELECT month,
               CASE WHEN grouping(chapter) = 1 THEN 'total'
                    WHEN grouping(ledger1_account) = 1 THEN 'chapter'
                    WHEN grouping(ledger_account) = 1 THEN 'ledger1'
                    ELSE 'ledger' END AS level,
               chapter, ledger1_account, ledger_account,
               count(DISTINCT account_rk) AS accounts,
               CAST(coalesce(sum(debit_home), 0) AS DECIMAL(38,4)) AS debit_home,
               CAST(coalesce(sum(credit_home), 0) AS DECIMAL(38,4)) AS credit_home
        FROM {rows}
        GROUP BY GROUPING SETS (
            (month, chapter, ledger1_account, ledger_account),
            (month, chapter, ledger1_account),
            (month, chapter),
            (month))
        """,
        rows=rows,
    )


def balance_rollforward_check(balances: DataFrame, postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Change in balance between consecutive balance dates against net turnover over the interval.

    Balance days, turnover days and account versions of one account are
    sorted together: a running sum of net (debit - credit) turnover read at
    two balance dates gives the interval's turnover; the version in force on
    the later date says whether the account is active ('A') or passive ('P').
    """
    t = account_turnover_daily(postings).select(
        "account_rk", F.col("oper_date").alias("_d"), F.lit(1).alias("_kind"),
        (F.col("debit_turnover") - F.col("credit_turnover")).alias("_net"),
        F.lit(None).cast("string").alias("_type"), F.lit(None).cast("decimal(20,4)").alias("_bal"),
    )
    v = accounts.select(
        "account_rk", F.col("data_actual_date").alias("_d"), F.lit(0).alias("_kind"),
        F.lit(None).cast(MONEY).alias("_net"), F.col("char_type").alias("_type"),
        F.lit(None).cast("decimal(20,4)").alias("_bal"),
    )
    b = balances.select(
        "account_rk", F.col("on_date").alias("_d"), F.lit(2).alias("_kind"),
        F.lit(None).cast(MONEY).alias("_net"), F.lit(None).cast("string").alias("_type"),
        F.col("balance_out").alias("_bal"),
    )
    allrows = v.unionByName(t).unionByName(b)
    run = Window.partitionBy("account_rk").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    allrows = allrows.select(
        "*",
        F.sum(F.coalesce("_net", F.lit(0))).over(run).alias("_cum"),
        F.last("_type", ignorenulls=True).over(run).alias("_cur_type"),
        F.max(F.when(F.col("_kind") == 0, F.lit(1))).over(run).alias("_has_version"),
    )
    bal = allrows.filter(F.col("_kind") == 2)
    w = Window.partitionBy("account_rk").orderBy("_d")
    bal = bal.select(
        "account_rk",
        F.col("_d").alias("on_date"),
        F.lag("_d").over(w).alias("prev_date"),
        (F.col("_bal") - F.lag("_bal").over(w)).cast(MONEY).alias("balance_change"),
        (F.col("_cum") - F.lag("_cum").over(w)).alias("_net_change"),
        "_cur_type",
        "_has_version",
    ).filter(F.col("prev_date").isNotNull())
    turnover = (
        F.when(F.col("_has_version").isNull(), F.lit(None))
        .when(F.col("_cur_type") == "A", F.col("_net_change"))
        .when(F.col("_cur_type") == "P", -F.col("_net_change"))
    ).cast(MONEY)
    return bal.select(
        "account_rk",
        "on_date",
        "prev_date",
        "balance_change",
        turnover.alias("turnover_change"),
        (F.col("balance_change") - turnover).cast(MONEY).alias("difference"),
    )


def posting_amount_mismatch(postings: DataFrame) -> DataFrame:
    """Postings whose credit and debit amounts disagree (or only one is present)."""
    differs = ~F.col("credit_amount").eqNullSafe(F.col("debet_amount"))
    return postings.filter(differs).select(
        "id",
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
        (F.col("credit_amount") - F.col("debet_amount")).cast("decimal(21,4)").alias("difference"),
    )


def top_accounts_by_turnover(postings: DataFrame, top: int = 10) -> DataFrame:
    """Per calendar month, the ``top`` accounts by total turnover (ties to the smaller account)."""
    t = account_turnover_daily(postings)
    m = t.groupBy(F.trunc("oper_date", "month").alias("month"), "account_rk").agg(
        F.sum(F.col("debit_turnover") + F.col("credit_turnover")).cast(MONEY).alias("turnover")
    )
    w = Window.partitionBy("month").orderBy(F.col("turnover").desc(), F.col("account_rk").asc())
    return m.select("month", F.row_number().over(w).alias("rank"), "account_rk", "turnover").filter(
        F.col("rank") <= top
    )


def transit_account_flows(postings: DataFrame, transit: int = TRANSIT_ACCOUNT) -> DataFrame:
    """Daily flows into and out of the transit account, with its number of counterparties."""
    p = postings.filter((F.col("debet_account_rk") == transit) | (F.col("credit_account_rk") == transit))
    is_in = F.col("debet_account_rk") == transit
    is_out = F.col("credit_account_rk") == transit
    flows = p.groupBy("oper_date").agg(
        F.count_if(is_in).alias("in_count"),
        _zero(F.sum(F.when(is_in, F.col("debet_amount")))).cast(MONEY).alias("in_amount"),
        F.count_if(is_out).alias("out_count"),
        _zero(F.sum(F.when(is_out, F.col("credit_amount")))).cast(MONEY).alias("out_amount"),
    )
    others = p.select(
        "oper_date",
        F.explode(F.array(F.when(is_in, F.col("credit_account_rk")), F.when(is_out, F.col("debet_account_rk")))).alias("_o"),
    ).filter(F.col("_o").isNotNull())
    cp = others.groupBy("oper_date").agg(F.count_distinct("_o").alias("counterparties"))
    j = flows.join(cp, "oper_date", "left")
    return j.select(
        "oper_date",
        F.col("in_count").cast("long"),
        "in_amount",
        F.col("out_count").cast("long"),
        "out_amount",
        _zero(F.col("counterparties")).cast("long").alias("counterparties"),
        (F.col("in_amount") - F.col("out_amount")).cast(MONEY).alias("net"),
    )


# -- referential checks -------------------------------------------------------
def orphan_references(
    balances: DataFrame, postings: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Rows that point at accounts, currencies or ledger accounts that do not exist.

    Each side is first counted per referenced key (combining map-side), so
    the anti-join moves one row per distinct key, however hot a key is.
    """
    acc = accounts.select(F.col("account_rk").alias("_k")).distinct()
    cur = currencies.select(F.col("currency_rk").alias("_k")).distinct()
    led = ledger.select(F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("_k")).distinct()

    def missing(name: str, df: DataFrame, ref: Column, keys: DataFrame) -> DataFrame:
        per_key = df.filter(ref.isNotNull()).groupBy(ref.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(keys, "_k", "left_anti")
        return orphans.agg(_zero(F.sum("_n")).cast("long").alias("rows")).select(F.lit(name).alias("check_name"), "rows")

    checks = [
        missing("balance_account", balances, F.col("account_rk"), acc),
        missing("posting_credit_account", postings, F.col("credit_account_rk"), acc),
        missing("posting_debet_account", postings, F.col("debet_account_rk"), acc),
        missing("balance_currency", balances, F.col("currency_rk"), cur),
        missing("account_currency", accounts, F.col("currency_rk"), cur),
        missing("rate_currency", rates, F.col("currency_rk"), cur),
        missing("account_ledger", accounts, F.substring("account_number", 1, 5), led),
    ]
    return reduce(lambda a, b: a.unionByName(b), checks)


# -- approximate aggregates ---------------------------------------------------
def approx_distinct_accounts(postings: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct accounts active per posting day, from one HyperLogLog sketch per day.

    The sketch keeps few values as they are, so small days are exact; with
    2**14 buckets the standard error of large ones is below one percent.
    """
    sides = postings.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("a"))
    sketched = sides.groupBy("oper_date").agg(F.hll_sketch_agg("a", log_buckets).alias("sketch"))
    return sketched.select("oper_date", F.hll_sketch_estimate("sketch").cast("long").alias("accounts"))


def approx_balance_quantiles(balances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of balances per currency (rank error 1/accuracy)."""
    b = balances.filter(F.col("currency_rk").isNotNull() & F.col("balance_out").isNotNull())
    q = F.percentile_approx(F.col("balance_out").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = b.groupBy("currency_rk").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("currency_rk", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_debit_accounts(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts on the debit side of at least ``share`` of all postings, with their share.

    Counts per account combine map-side, so the heavy accounts themselves
    cost no more than any other; the total is one scalar.
    """
    counts, _ = stored(
        postings.groupBy(F.col("debet_account_rk").alias("account_rk")).agg(F.count(F.lit(1)).alias("_n")), "counts"
    )
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    if total == 0:
        return postings.sparkSession.createDataFrame([], "account_rk int, share double")
    out = counts.select("account_rk", (F.col("_n") / F.lit(total)).cast("double").alias("share"))
    return out.filter(F.col("share") >= share)


# -- money flow graph ---------------------------------------------------------
def money_flow_components(postings: DataFrame, transit: int = TRANSIT_ACCOUNT) -> DataFrame:
    """Clusters of accounts connected by postings, leaving out the transit account."""
    sides = postings.select(F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("node"))
    nodes = sides.filter(F.col("node") != transit).distinct()
    edges = postings.filter((F.col("credit_account_rk") != transit) & (F.col("debet_account_rk") != transit)).select(
        F.col("credit_account_rk").alias("src"), F.col("debet_account_rk").alias("dst")
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("int").alias("account_rk"), F.col("component").cast("int"), F.col("size").cast("long")
    )


def transit_reachability(postings: DataFrame, source: int = TRANSIT_ACCOUNT, max_hops: int = 3) -> DataFrame:
    """Accounts that funds leaving ``source`` reach within ``max_hops`` postings (credit -> debit)."""
    edges = postings.select(F.col("credit_account_rk").alias("src"), F.col("debet_account_rk").alias("dst"))
    r = reachable_within(edges, source, max_hops)
    return r.select(F.col("node").cast("int").alias("account_rk"), F.col("hops").cast("int"))


# -- (spark, folder) entry points ---------------------------------------------
def _layer(spark: SparkSession, folder: str) -> DetailLayer:
    return DetailLayer(spark, folder)


def accounts_as_of_query(spark: SparkSession, folder: str) -> DataFrame:
    return accounts_as_of(_layer(spark, folder).accounts)


def account_interval_overlaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return account_interval_overlaps(_layer(spark, folder).accounts)


def ledger_hierarchy_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return ledger_hierarchy(lay.ledger, lay.accounts)


def pair_account_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return pair_account_check(_layer(spark, folder).ledger)


def currency_code_mismatch_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return currency_code_mismatch(lay.accounts, lay.currencies)


def rate_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return rate_gaps(_layer(spark, folder).rates)


def rate_day_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    return rate_day_changes(_layer(spark, folder).rates)


def month_end_balances_query(spark: SparkSession, folder: str) -> DataFrame:
    return month_end_balances(_layer(spark, folder).balances)


def average_daily_balance_query(spark: SparkSession, folder: str) -> DataFrame:
    return average_daily_balance(_layer(spark, folder).balances)


def balance_currency_mismatch_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return balance_currency_mismatch(lay.balances, lay.accounts)


def balances_home_currency_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return balances_home_currency(lay.balances, lay.rates)


def ledger_balance_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return ledger_balance_summary(lay.balances, lay.accounts, lay.rates, lay.ledger)


def account_turnover_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    return account_turnover_daily(_layer(spark, folder).postings)


def turnover_home_currency_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return turnover_home_currency(lay.postings, lay.accounts, lay.rates)


def balances_as_of_day_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return balances_as_of_day(lay.balances, lay.accounts)


def ledger_turnover_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return ledger_turnover_monthly(lay.postings, lay.accounts, lay.rates, lay.ledger)


def balance_rollforward_check_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return balance_rollforward_check(lay.balances, lay.postings, lay.accounts)


def posting_amount_mismatch_query(spark: SparkSession, folder: str) -> DataFrame:
    return posting_amount_mismatch(_layer(spark, folder).postings)


def top_accounts_by_turnover_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_accounts_by_turnover(_layer(spark, folder).postings)


def transit_account_flows_query(spark: SparkSession, folder: str) -> DataFrame:
    return transit_account_flows(_layer(spark, folder).postings)


def orphan_references_query(spark: SparkSession, folder: str) -> DataFrame:
    lay = _layer(spark, folder)
    return orphan_references(lay.balances, lay.postings, lay.accounts, lay.currencies, lay.rates, lay.ledger)


def approx_distinct_accounts_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_accounts(_layer(spark, folder).postings)


def approx_balance_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_balance_quantiles(_layer(spark, folder).balances)


def approx_heavy_debit_accounts_query(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_debit_accounts(_layer(spark, folder).postings)


def money_flow_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return money_flow_components(_layer(spark, folder).postings)


def transit_reachability_query(spark: SparkSession, folder: str) -> DataFrame:
    return transit_reachability(_layer(spark, folder).postings)


# -- reference SQL (DuckDB) ---------------------------------------------------
_L = {"bal": BALANCES, "post": POSTINGS, "acc": ACCOUNTS, "cur": CURRENCIES, "rat": RATES, "led": LEDGER}


def _loaded(*aliases: str):
    return {a: _L[a] for a in aliases}


ACCOUNTS_AS_OF_SQL = with_loaded(_loaded("acc"), """
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS r
      FROM acc WHERE data_actual_date <= DATE '2019-06-30') WHERE r = 1
""")

ACCOUNT_INTERVAL_OVERLAPS_SQL = with_loaded(_loaded("acc"), """
SELECT e.account_rk, e.data_actual_date AS earlier_start, l.data_actual_date AS later_start,
       CAST(least(e.data_actual_end_date, l.data_actual_end_date) - l.data_actual_date + 1 AS INTEGER) AS overlap_days
FROM acc e JOIN acc l
  ON e.account_rk = l.account_rk AND e.data_actual_date < l.data_actual_date
 AND l.data_actual_date <= e.data_actual_end_date
""")

LEDGER_HIERARCHY_SQL = with_loaded(_loaded("led", "acc"), """
chart AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS r FROM led) WHERE r = 1),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) AS r FROM acc) WHERE r = 1)
SELECT c.ledger_account, c.start_date, c.chapter, c.chapter_name, c.section_number, c.section_name,
       c.ledger1_account, c.ledger1_account_name, c.ledger_account_name, c.characteristic,
       (SELECT count(DISTINCT a.account_rk) FROM latest a
         WHERE starts_with(a.account_number, lpad(CAST(c.ledger_account AS VARCHAR), 5, '0'))) AS accounts
FROM chart c
""")

PAIR_ACCOUNT_CHECK_SQL = with_loaded(_loaded("led"), """
chart AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) AS r FROM led) WHERE r = 1)
SELECT c.ledger_account, c.pair_account, p.ledger_account IS NOT NULL AS pair_exists,
       CASE WHEN p.ledger_account IS NOT NULL THEN c.characteristic IS DISTINCT FROM p.characteristic END AS opposite
FROM chart c LEFT JOIN chart p ON lpad(CAST(p.ledger_account AS VARCHAR), 5, '0') = c.pair_account
WHERE c.pair_account IS NOT NULL
""")

CURRENCY_CODE_MISMATCH_SQL = with_loaded(_loaded("acc", "cur"), """
codes AS (SELECT currency_rk, list_sort(list(DISTINCT currency_code)) AS codes FROM cur
          WHERE currency_code IS NOT NULL GROUP BY currency_rk)
SELECT a.account_rk, a.data_actual_date, a.currency_rk, a.currency_code, coalesce(c.codes, []) AS codes
FROM acc a LEFT JOIN codes c ON c.currency_rk = a.currency_rk
WHERE NOT list_contains(coalesce(c.codes, []), a.currency_code)
""")

RATE_GAPS_SQL = with_loaded(_loaded("rat"), """
span AS (SELECT min(data_actual_date) AS lo, max(data_actual_date) AS hi FROM rat),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
curs AS (SELECT DISTINCT currency_rk FROM rat)
SELECT c.currency_rk, d.d AS missing_date FROM curs c, days d
WHERE dayofweek(d.d) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM rat r WHERE r.currency_rk = c.currency_rk AND r.data_actual_date = d.d)
""")

RATE_DAY_CHANGES_SQL = with_loaded(_loaded("rat"), """
daily AS (SELECT currency_rk, data_actual_date, reduced_cource FROM (
            SELECT *, row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY id DESC) AS r FROM rat)
          WHERE r = 1 AND reduced_cource IS NOT NULL),
w AS (SELECT currency_rk, data_actual_date,
             lag(data_actual_date) OVER (PARTITION BY currency_rk ORDER BY data_actual_date) AS prev_date,
             lag(reduced_cource) OVER (PARTITION BY currency_rk ORDER BY data_actual_date) AS prev_rate,
             reduced_cource AS rate FROM daily)
SELECT currency_rk, data_actual_date, prev_date, prev_rate, rate,
       CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1 AS change
FROM w WHERE prev_date IS NOT NULL AND prev_rate <> 0
  AND abs(CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1) > 0.02
""")

MONTH_END_BALANCES_SQL = with_loaded(_loaded("bal"), """
ends AS (SELECT account_rk,
                last_day(CAST(unnest(generate_series(date_trunc('month', min(on_date)), DATE '2019-12-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end
         FROM bal GROUP BY account_rk)
SELECT e.account_rk, e.month_end, b.on_date AS as_of, b.currency_rk, b.balance_out
FROM ends e ASOF JOIN bal b ON e.account_rk = b.account_rk AND e.month_end >= b.on_date
""")

AVERAGE_DAILY_BALANCE_SQL = with_loaded(_loaded("bal"), """
days AS (SELECT account_rk, CAST(unnest(generate_series(min(on_date), DATE '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS d
         FROM bal GROUP BY account_rk),
v AS (SELECT d.account_rk, d.d, b.balance_out
      FROM days d ASOF JOIN bal b ON d.account_rk = b.account_rk AND d.d >= b.on_date)
SELECT account_rk, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(balance_out) AS DOUBLE) / count(*) AS avg_balance
FROM v WHERE balance_out IS NOT NULL GROUP BY account_rk, date_trunc('month', d)
""")

BALANCE_CURRENCY_MISMATCH_SQL = with_loaded(_loaded("bal", "acc"), """
v AS (SELECT b.on_date, b.account_rk, b.currency_rk, a.currency_rk AS account_currency_rk
      FROM bal b ASOF LEFT JOIN acc a ON a.account_rk = b.account_rk AND b.on_date >= a.data_actual_date)
SELECT * FROM v WHERE currency_rk IS NOT NULL
  AND (account_currency_rk IS NULL OR currency_rk <> account_currency_rk)
""")

_RATE_FOR = """
{name} AS (
  SELECT l.*, CASE WHEN l.{cur} IS NULL THEN NULL
                   WHEN NOT EXISTS (SELECT 1 FROM rat x WHERE x.currency_rk = l.{cur}) THEN 1
                   ELSE (SELECT x.reduced_cource FROM rat x WHERE x.currency_rk = l.{cur} AND x.data_actual_date <= l.{day}
                         ORDER BY x.data_actual_date DESC, x.id DESC LIMIT 1) END AS rate
  FROM {src} l)"""

BALANCES_HOME_CURRENCY_SQL = with_loaded(_loaded("bal", "rat"), _RATE_FOR.format(name="br", cur="currency_rk", day="on_date", src="bal") + """
SELECT on_date, account_rk, currency_rk, CAST(rate AS DECIMAL(17,8)) AS rate,
       CAST(round(CAST(balance_out AS DECIMAL(21,4)) * CAST(rate AS DECIMAL(17,8)), 4) AS DECIMAL(38,4)) AS balance_home
FROM br
""")

_TURNOVER = """
sides AS (
  SELECT debet_account_rk AS account_rk, oper_date, debet_amount AS debit, CAST(NULL AS DECIMAL(20,4)) AS credit,
         concat_ws('|', id, oper_date, credit_account_rk, debet_account_rk) AS pk FROM post
  UNION ALL
  SELECT credit_account_rk, oper_date, NULL, credit_amount,
         concat_ws('|', id, oper_date, credit_account_rk, debet_account_rk) FROM post),
turnover AS (
  SELECT account_rk, oper_date, CAST(coalesce(sum(debit), 0) AS DECIMAL(38,4)) AS debit_turnover,
         CAST(coalesce(sum(credit), 0) AS DECIMAL(38,4)) AS credit_turnover, count(DISTINCT pk) AS postings
  FROM sides GROUP BY account_rk, oper_date)"""

ACCOUNT_TURNOVER_DAILY_SQL = with_loaded(_loaded("post"), _TURNOVER + "\nSELECT * FROM turnover")

TURNOVER_HOME_CURRENCY_SQL = with_loaded(_loaded("post", "acc", "rat"), _TURNOVER + """,
tv AS (SELECT t.*, a.currency_rk FROM turnover t
       ASOF LEFT JOIN acc a ON a.account_rk = t.account_rk AND t.oper_date >= a.data_actual_date),"""
    + _RATE_FOR.format(name="tr", cur="currency_rk", day="oper_date", src="tv") + """
SELECT account_rk, oper_date, currency_rk, CAST(rate AS DECIMAL(17,8)) AS rate,
       CAST(round(CAST(debit_turnover AS DECIMAL(21,4)) * CAST(rate AS DECIMAL(17,8)), 4) AS DECIMAL(38,4)) AS debit_home,
       CAST(round(CAST(credit_turnover AS DECIMAL(21,4)) * CAST(rate AS DECIMAL(17,8)), 4) AS DECIMAL(38,4)) AS credit_home
FROM tr
""")

BALANCE_ROLLFORWARD_CHECK_SQL = with_loaded(_loaded("bal", "post", "acc"), _TURNOVER + """,
pairs AS (SELECT account_rk, on_date, balance_out,
                 lag(on_date) OVER (PARTITION BY account_rk ORDER BY on_date) AS prev_date,
                 lag(balance_out) OVER (PARTITION BY account_rk ORDER BY on_date) AS prev_balance
          FROM bal),
typed AS (SELECT p.*, a.char_type, a.data_actual_date AS vdate FROM pairs p
          ASOF LEFT JOIN acc a ON a.account_rk = p.account_rk AND p.on_date >= a.data_actual_date),
net AS (SELECT p.account_rk, p.on_date,
               coalesce(sum(t.debit_turnover - t.credit_turnover), 0) AS dc
        FROM typed p LEFT JOIN turnover t
          ON t.account_rk = p.account_rk AND t.oper_date > p.prev_date AND t.oper_date <= p.on_date
        WHERE p.prev_date IS NOT NULL GROUP BY p.account_rk, p.on_date)
SELECT p.account_rk, p.on_date, p.prev_date,
       CAST(p.balance_out - p.prev_balance AS DECIMAL(38,4)) AS balance_change,
       CAST(CASE WHEN p.vdate IS NULL THEN NULL WHEN p.char_type = 'A' THEN n.dc WHEN p.char_type = 'P' THEN -n.dc END
            AS DECIMAL(38,4)) AS turnover_change,
       CAST(p.balance_out - p.prev_balance
            - CASE WHEN p.vdate IS NULL THEN NULL WHEN p.char_type = 'A' THEN n.dc WHEN p.char_type = 'P' THEN -n.dc END
            AS DECIMAL(38,4)) AS difference
FROM typed p JOIN net n ON n.account_rk = p.account_rk AND n.on_date = p.on_date
WHERE p.prev_date IS NOT NULL
""")

POSTING_AMOUNT_MISMATCH_SQL = with_loaded(_loaded("post"), """
SELECT id, oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CAST(credit_amount - debet_amount AS DECIMAL(21,4)) AS difference
FROM post WHERE credit_amount IS DISTINCT FROM debet_amount
""")

TOP_ACCOUNTS_BY_TURNOVER_SQL = with_loaded(_loaded("post"), _TURNOVER + """,
m AS (SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, account_rk,
             CAST(sum(debit_turnover + credit_turnover) AS DECIMAL(38,4)) AS turnover
      FROM turnover GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, account_rk, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover DESC, account_rk ASC) AS rank FROM m)
WHERE rank <= 10
""")

TRANSIT_ACCOUNT_FLOWS_SQL = with_loaded(_loaded("post"), """
p AS (SELECT * FROM post WHERE debet_account_rk = 100 OR credit_account_rk = 100),
o AS (SELECT oper_date, credit_account_rk AS other FROM p WHERE debet_account_rk = 100
      UNION ALL SELECT oper_date, debet_account_rk FROM p WHERE credit_account_rk = 100),
f AS (SELECT oper_date,
             count(*) FILTER (WHERE debet_account_rk = 100) AS in_count,
             CAST(coalesce(sum(debet_amount) FILTER (WHERE debet_account_rk = 100), 0) AS DECIMAL(38,4)) AS in_amount,
             count(*) FILTER (WHERE credit_account_rk = 100) AS out_count,
             CAST(coalesce(sum(credit_amount) FILTER (WHERE credit_account_rk = 100), 0) AS DECIMAL(38,4)) AS out_amount
      FROM p GROUP BY oper_date)
SELECT f.*, (SELECT count(DISTINCT other) FROM o WHERE o.oper_date = f.oper_date) AS counterparties,
       CAST(in_amount - out_amount AS DECIMAL(38,4)) AS net
FROM f
""")

ORPHAN_REFERENCES_SQL = with_loaded(_loaded("bal", "post", "acc", "cur", "rat", "led"), """
SELECT 'balance_account' AS check_name, count(*) AS rows FROM bal WHERE account_rk NOT IN (SELECT account_rk FROM acc)
UNION ALL SELECT 'posting_credit_account', count(*) FROM post WHERE credit_account_rk NOT IN (SELECT account_rk FROM acc)
UNION ALL SELECT 'posting_debet_account', count(*) FROM post WHERE debet_account_rk NOT IN (SELECT account_rk FROM acc)
UNION ALL SELECT 'balance_currency', count(*) FROM bal
          WHERE currency_rk IS NOT NULL AND currency_rk NOT IN (SELECT currency_rk FROM cur)
UNION ALL SELECT 'account_currency', count(*) FROM acc WHERE currency_rk NOT IN (SELECT currency_rk FROM cur)
UNION ALL SELECT 'rate_currency', count(*) FROM rat WHERE currency_rk NOT IN (SELECT currency_rk FROM cur)
UNION ALL SELECT 'account_ledger', count(*) FROM acc
          WHERE substr(account_number, 1, 5) NOT IN (SELECT lpad(CAST(ledger_account AS VARCHAR), 5, '0') FROM led)
""")

LEDGER_BALANCE_SUMMARY_SQL = with_loaded(_loaded("bal", "acc", "rat", "led"), _RATE_FOR.format(name="br", cur="currency_rk", day="on_date", src="bal") + """,
bh AS (SELECT on_date, account_rk,
              CAST(round(CAST(balance_out AS DECIMAL(21,4)) * CAST(rate AS DECIMAL(17,8)), 4) AS DECIMAL(38,4)) AS balance_home
       FROM br),
ba AS (SELECT bh.*, substr(a.account_number, 1, 5) AS ledger_account FROM bh
       ASOF JOIN acc a ON a.account_rk = bh.account_rk AND bh.on_date >= a.data_actual_date),
chart AS (SELECT lpad(CAST(ledger_account AS VARCHAR), 5, '0') AS l5, start_date, chapter, ledger1_account FROM led),
bl AS (SELECT ba.*, c.chapter, c.ledger1_account FROM ba
       ASOF LEFT JOIN chart c ON c.l5 = ba.ledger_account AND ba.on_date >= c.start_date)
SELECT on_date,
       CASE WHEN grouping(chapter) = 1 THEN 'total' WHEN grouping(ledger1_account) = 1 THEN 'chapter'
            WHEN grouping(ledger_account) = 1 THEN 'ledger1' ELSE 'ledger' END AS level,
       chapter, ledger1_account, ledger_account, count(account_rk) AS accounts,
       CAST(coalesce(sum(balance_home), 0) AS DECIMAL(38,4)) AS balance_home
FROM bl
GROUP BY GROUPING SETS ((on_date, chapter, ledger1_account, ledger_account), (on_date, chapter, ledger1_account),
                        (on_date, chapter), (on_date))
""")

TRANSIT_REACHABILITY_SQL = with_loaded(_loaded("post"), """
e AS (SELECT DISTINCT credit_account_rk AS s, debet_account_rk AS d FROM post),
h1 AS (SELECT DISTINCT d AS a FROM e WHERE s = 100),
h2 AS (SELECT DISTINCT e.d AS a FROM h1 JOIN e ON e.s = h1.a),
h3 AS (SELECT DISTINCT e.d AS a FROM h2 JOIN e ON e.s = h2.a),
hops AS (SELECT a, 1 AS h FROM h1 UNION ALL SELECT a, 2 FROM h2 UNION ALL SELECT a, 3 FROM h3)
SELECT a AS account_rk, CAST(min(h) AS INTEGER) AS hops FROM hops WHERE a <> 100 GROUP BY a
""")
