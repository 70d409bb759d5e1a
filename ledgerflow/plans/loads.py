"""Feed loads over an extract catalog and its line tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
``extract_files`` catalog and the six line tables as Parquet, runs a load into
a new warehouse under the session's checkpoint folder, and returns the
resulting table as a DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..banking import ACCOUNTS, BALANCES, CURRENCIES, LEDGER, POSTINGS, RATES
from ..sources.delimited import Delivery
from ..sources.names import NamedWarehouse, describe_tables
from ..sources.tables import extract_files, line_rows
from ..sources.scratch import new_path
from ..sources.warehouse import Warehouse
from ..spec import TableSpec
from .feed_plan import FeedPlan
from .loader import feed_summary, load_all, load_feed
from .sqltext import loaded_table_sql

# Reference SQL: the final table of each feed load.
LOADED_BALANCES_SQL = loaded_table_sql(BALANCES)
LOADED_POSTINGS_SQL = loaded_table_sql(POSTINGS)
LOADED_ACCOUNTS_SQL = loaded_table_sql(ACCOUNTS)
LOADED_CURRENCIES_SQL = loaded_table_sql(CURRENCIES)
LOADED_RATES_SQL = loaded_table_sql(RATES)
LOADED_LEDGER_SQL = loaded_table_sql(LEDGER)


def new_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """A warehouse at ``root``, or a new one under the session's checkpoint folder."""
    if root is None:
        root = new_path(spark, "warehouse")
    return Warehouse(spark, root)


def plan(spark: SparkSession, folder: str, spec: TableSpec) -> FeedPlan:
    """The set-based load plan of one feed (no writes)."""
    return FeedPlan(spec, extract_files(spark, folder), line_rows(spark, folder, spec))


def loaded(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The table a full load of the feed produces, computed without writing."""
    return plan(spark, folder, spec).target


def run_load(spark: SparkSession, folder: str, spec: TableSpec, warehouse: Warehouse | None = None, **kw):
    wh = warehouse or new_warehouse(spark)
    result = load_feed(spark, wh, spec, extract_files(spark, folder), line_rows(spark, folder, spec), **kw)
    return wh, result


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Load every balance extract in arrival order; refuse faulty files; upsert per key."""
    wh, _ = run_load(spark, folder, BALANCES)
    return wh.target(BALANCES)


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Load every posting extract, keeping the file row number as the posting id."""
    wh, _ = run_load(spark, folder, POSTINGS)
    return wh.target(POSTINGS)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load account versions; required columns and length limits; older versions stay open."""
    wh, _ = run_load(spark, folder, ACCOUNTS)
    return wh.target(ACCOUNTS)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Load currencies, keeping codes exactly as sent (leading zeros, blank codes)."""
    wh, _ = run_load(spark, folder, CURRENCIES)
    return wh.target(CURRENCIES)


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily exchange rates, keeping the row number as the rate id."""
    wh, _ = run_load(spark, folder, RATES)
    return wh.target(RATES)


def load_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the 28-column chart of ledger accounts with character limits on text."""
    wh, _ = run_load(spark, folder, LEDGER)
    return wh.target(LEDGER)


def load_balances_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict balance load: a file that repeats a key (even as an exact copy) is refused whole."""
    wh, _ = run_load(spark, folder, BALANCES, strict=True)
    return wh.target(BALANCES)


def load_balances_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Balance load of a whole backlog as one merge (same table and audit as file by file)."""
    wh, _ = run_load(spark, folder, BALANCES, commit="run")
    return wh.target(BALANCES)


def load_postings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Posting load that stores the target by month of oper_date and rewrites only touched months.

    Every target of the warehouse is stored this way; the whole file is
    validated before any month is written.
    """
    wh, _ = run_load(spark, folder, POSTINGS)
    return wh.target(POSTINGS)


def run_load_all(spark: SparkSession, folder: str, warehouse: Warehouse | None = None, **kw) -> Warehouse:
    wh = warehouse or new_warehouse(spark)
    files = extract_files(spark, folder)
    load_all(spark, wh, files, lambda spec: line_rows(spark, folder, spec), **kw)
    return wh


def load_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Create all tables, load the six feeds independently, report per feed."""
    wh = run_load_all(spark, folder)
    return feed_summary(spark, wh, extract_files(spark, folder))


def load_delivery(spark: SparkSession, path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load all feeds from the delimited text files below ``path``, a backlog in one merge per feed.

    One row per file: file_id, feed, file_name, status, rows_read (repeats
    included) and rows_merged (surviving keys; 0 if the file was refused).
    """
    wh = warehouse or new_warehouse(spark)
    delivery = Delivery(spark, path)
    load_all(spark, wh, delivery.files(), delivery.lines, skip_audited=True, commit="run")
    return wh.audit().select(
        "file_id", F.col("table_name").alias("feed"), F.col("csv_path").alias("file_name"), "status", "rows_read", "rows_merged"
    )


def tables_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feeds into tables that SQL can select by name, and describe each column of these tables."""
    wh = NamedWarehouse(spark, new_path(spark, "warehouse"))
    run_load_all(spark, folder, wh, commit="run")
    return describe_tables(spark)


def restart_load(spark: SparkSession, folder: str) -> DataFrame:
    """A full load interrupted part way, then rerun: the rerun finishes only unaudited files."""
    files = extract_files(spark, folder)
    n_files = files.count()
    wh = run_load_all(spark, folder, max_files=max(1, n_files // 3))
    run_load_all(spark, folder, warehouse=wh, skip_audited=True)
    return feed_summary(spark, wh, files)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail after a full load: one row per file attempt."""
    wh = run_load_all(spark, folder)
    return wh.audit()


def reload_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Load every balance file twice in the same order; the target equals one pass."""
    wh, _ = run_load(spark, folder, BALANCES)
    run_load(spark, folder, BALANCES, warehouse=wh)
    return wh.target(BALANCES)


def stage_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The balance staging table after a full load: the raw rows of the last attempted file."""
    wh, _ = run_load(spark, folder, BALANCES)
    return wh.staging(BALANCES)


# A caller-supplied step between staging and merge: a balance feed whose sender
# may not blank out a known balance, so rows without an amount are not merged.
KEEP_KNOWN_BALANCES_STEP = "SELECT * FROM {staged} WHERE balance_out IS NOT NULL"


def custom_sql_step(spark: SparkSession, folder: str) -> DataFrame:
    """Balance load with caller SQL between staging and upsert (here: skip rows without an amount)."""
    wh, _ = run_load(spark, folder, BALANCES, sql_step=KEEP_KNOWN_BALANCES_STEP)
    return wh.target(BALANCES)


# -- reference SQL (DuckDB) ---------------------------------------------------
def _feed_summary_sql() -> str:
    from .sqltext import loaded_cte

    ctes, parts = [], []
    for spec in (BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, LEDGER):
        alias = "t_" + spec.name
        ctes.append(loaded_cte(spec, alias))
        p = f"{alias}__"
        parts.append(f"""SELECT '{spec.name}' AS feed,
       (SELECT count(*) FROM extract_files WHERE feed = '{spec.name}') AS files,
       (SELECT count(*) FROM {p}accepted) AS accepted,
       (SELECT count(*) FROM extract_files WHERE feed = '{spec.name}') - (SELECT count(*) FROM {p}accepted) AS refused,
       (SELECT count(*) FROM {alias}) AS target_rows""")
    return "WITH " + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


# Reference SQL: per feed, files, accepted, refused and loaded rows after a full load.
FEED_SUMMARY_SQL = _feed_summary_sql()

# Reference SQL: the staging table holds the raw rows of the last balance file attempted.
STAGE_REPLACE_SQL = """
WITH last AS (SELECT file_id FROM extract_files WHERE feed = 'ft_balance_f'
              ORDER BY delivered_at DESC, file_id DESC LIMIT 1)
SELECT row_no, on_date, account_rk, currency_rk, balance_out, surplus
FROM balance_lines WHERE file_id = (SELECT file_id FROM last)
"""


def _keep_known_balances_sql() -> str:
    from .sqltext import accepted_sql, parsed_rows_sql

    p = "b__"
    return "WITH " + parsed_rows_sql(BALANCES, p) + "," + accepted_sql(p) + f""",
s AS (SELECT r.*, a.delivered_at FROM {p}ranked r JOIN {p}accepted a ON a.file_id = r.file_id
      WHERE r.rn = 1 AND r.balance_out IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY delivered_at DESC, file_id DESC) AS fr FROM s)
SELECT on_date, account_rk, currency_rk, balance_out FROM f WHERE fr = 1
"""


# Reference SQL: the balance load whose custom step skips rows without an amount.
KEEP_KNOWN_BALANCES_SQL = _keep_known_balances_sql()


def _strict_balances_sql() -> str:
    from .sqltext import accepted_sql, parsed_rows_sql, sql_date, sql_integer, sql_null_tokens

    p = "b__"
    day = sql_date(sql_null_tokens("on_date"))
    acct = sql_integer(sql_null_tokens("account_rk"))
    return "WITH " + parsed_rows_sql(BALANCES, p) + "," + accepted_sql(p) + f""",
repeated AS (SELECT DISTINCT file_id FROM (
               SELECT file_id, {day} AS d, {acct} AS a FROM balance_lines) GROUP BY file_id, d, a HAVING count(*) > 1),
s AS (SELECT r.*, a.delivered_at FROM {p}ranked r JOIN {p}accepted a ON a.file_id = r.file_id
      WHERE r.rn = 1 AND r.file_id NOT IN (SELECT file_id FROM repeated)),
f AS (SELECT *, row_number() OVER (PARTITION BY on_date, account_rk ORDER BY delivered_at DESC, file_id DESC) AS fr FROM s)
SELECT on_date, account_rk, currency_rk, balance_out FROM f WHERE fr = 1
"""


# Reference SQL: the strict balance load (files repeating a key are refused).
STRICT_BALANCES_SQL = _strict_balances_sql()
