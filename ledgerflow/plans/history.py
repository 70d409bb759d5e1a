"""Load history of keyed tables: lineage, change feeds, re-sent file diffs, merge counts.

All of these follow from the same facts the loader uses — which files are
accepted, in which order, and which row of each file survives per key — so
they are computed set-based from :class:`FeedPlan` without replaying loads:
windows over a key's accepted versions (one per file supplying the key) give
what each merge inserted, updated or changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..banking import BALANCES, SPECS
from ..operators.conform import parse_lines
from ..operators.dedup import distinct_on
from ..sources.tables import extract_files, line_rows
from .feed_plan import FeedPlan
from .sqltext import accepted_sql, parsed_rows_sql, with_loaded

BALANCE_VALUES = ["currency_rk", "balance_out"]


def _changed(values, old_prefix: str = "old_") -> F.Column:
    return reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(F.col(old_prefix + v)) for v in values])


def balance_change_history(plan: FeedPlan) -> DataFrame:
    """Per loaded balance key: accepted files supplying it, distinct versions, first and last file."""
    s = plan.accepted_survivors
    order = F.struct("delivered_at", "file_id")
    return s.groupBy("on_date", "account_rk").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.struct(*BALANCE_VALUES)).alias("versions"),
        F.min_by("file_id", order).alias("first_file_id"),
        F.max_by("file_id", order).alias("last_file_id"),
    )


def row_lineage(plan: FeedPlan) -> DataFrame:
    """Per loaded key: the file and row that last wrote it, with the file's name and arrival."""
    names = plan.files.select("file_id", "file_name")
    return plan.lineage.join(names, "file_id").select(
        *plan.spec.key, "file_id", "row_no", "file_name", "delivered_at"
    )


def balance_change_feed(plan: FeedPlan) -> DataFrame:
    """Per accepted file in load order: keys it inserted and keys whose values it changed."""
    s = plan.accepted_survivors.select("file_id", "delivered_at", "on_date", "account_rk", *BALANCE_VALUES)
    w = Window.partitionBy("on_date", "account_rk").orderBy("delivered_at", "file_id")
    s = s.select(
        "*",
        F.lag(F.lit(True)).over(w).alias("_had"),
        *[F.lag(v).over(w).alias(f"old_{v}") for v in BALANCE_VALUES],
    )
    op = F.when(F.col("_had").isNull(), F.lit("insert")).when(_changed(BALANCE_VALUES), F.lit("update"))
    out = s.withColumn("op", op).filter(F.col("op").isNotNull())
    return out.select(
        "file_id",
        "on_date",
        "account_rk",
        "op",
        F.col("old_currency_rk").cast("int"),
        F.col("old_balance_out").cast("decimal(20,4)"),
        F.col("currency_rk").cast("int").alias("new_currency_rk"),
        F.col("balance_out").cast("decimal(20,4)").alias("new_balance_out"),
    )


def merge_stats(plans: list[FeedPlan]) -> DataFrame:
    """Per accepted file of every feed: rows read, keys, and keys inserted versus updated."""
    parts = []
    for plan in plans:
        key = list(plan.spec.key)
        s = plan.accepted_survivors.select("file_id", "delivered_at", *key)
        w = Window.partitionBy(*key).orderBy("delivered_at", "file_id")
        first = s.select("file_id", (F.row_number().over(w) == 1).alias("_new"))
        per_file = first.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("keys"), F.count_if("_new").alias("inserted")
        )
        status = plan.file_status.filter(~F.col("refused")).select("file_id", "feed", "rows_read")
        j = status.join(per_file, "file_id", "left")
        parts.append(
            j.select(
                "file_id",
                "feed",
                "rows_read",
                F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
                F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                (F.coalesce("keys", F.lit(0)) - F.coalesce("inserted", F.lit(0))).cast("long").alias("updated"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_survivors(lines: DataFrame) -> DataFrame:
    """Per balance file and parsed key (rows with a NULL key ignored), the highest row number's values."""
    p = parse_lines(lines, BALANCES).filter(F.col("on_date").isNotNull() & F.col("account_rk").isNotNull())
    p = p.select("file_id", "row_no", "on_date", "account_rk", *BALANCE_VALUES)
    return distinct_on(p, ["file_id", "on_date", "account_rk"], "row_no").drop("row_no")


def resend_diff(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each re-sent balance file, the keys whose values differ from the file it replaces."""
    f = files.filter(F.col("feed") == BALANCES.name)
    w = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    pairs = f.select("file_id", F.lag("file_id").over(w).alias("prev_id")).filter(F.col("prev_id").isNotNull())
    s = key_survivors(lines)
    new = s.join(pairs.select("file_id"), "file_id")
    old = s.join(pairs, s["file_id"] == pairs["prev_id"]).select(
        pairs["file_id"].alias("file_id"),
        "on_date",
        "account_rk",
        *[F.col(v).alias(f"old_{v}") for v in BALANCE_VALUES],
        F.lit(True).alias("_in_old"),
    )
    new = new.select("file_id", "on_date", "account_rk", *BALANCE_VALUES, F.lit(True).alias("_in_new"))
    j = new.join(old, ["file_id", "on_date", "account_rk"], "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(_changed(BALANCE_VALUES), F.lit("changed"))
    )
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(
        "file_id",
        "on_date",
        "account_rk",
        "change",
        F.col("old_currency_rk").cast("int"),
        F.col("currency_rk").cast("int").alias("new_currency_rk"),
        F.col("old_balance_out").cast("decimal(20,4)"),
        F.col("balance_out").cast("decimal(20,4)").alias("new_balance_out"),
    )


# -- (spark, folder) entry points ---------------------------------------------
def _balance_plan(spark: SparkSession, folder: str) -> FeedPlan:
    return FeedPlan(BALANCES, extract_files(spark, folder), line_rows(spark, folder, BALANCES))


def balance_change_history_query(spark: SparkSession, folder: str) -> DataFrame:
    return balance_change_history(_balance_plan(spark, folder))


def row_lineage_query(spark: SparkSession, folder: str) -> DataFrame:
    return row_lineage(_balance_plan(spark, folder))


def balance_change_feed_query(spark: SparkSession, folder: str) -> DataFrame:
    return balance_change_feed(_balance_plan(spark, folder))


def merge_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    files = extract_files(spark, folder)
    return merge_stats([FeedPlan(s, files, line_rows(spark, folder, s)) for s in SPECS.values()])


def resend_diff_query(spark: SparkSession, folder: str) -> DataFrame:
    return resend_diff(extract_files(spark, folder), line_rows(spark, folder, BALANCES))


# -- reference SQL (DuckDB) ---------------------------------------------------
def _accepted_survivors(spec, p: str) -> str:
    """CTEs of one feed ending in ``<p>surv``: survivors of accepted files with arrival time."""
    return (
        parsed_rows_sql(spec, p) + "," + accepted_sql(p) + f""",
{p}surv AS (SELECT r.*, a.delivered_at FROM {p}ranked r JOIN {p}accepted a ON a.file_id = r.file_id WHERE r.rn = 1)"""
    )


BALANCE_CHANGE_HISTORY_SQL = "WITH " + _accepted_survivors(BALANCES, "b__") + """,
v AS (SELECT on_date, account_rk, count(*) AS versions
      FROM (SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM b__surv) GROUP BY on_date, account_rk)
SELECT s.on_date, s.account_rk, count(*) AS files, any_value(v.versions) AS versions,
       first(s.file_id ORDER BY s.delivered_at, s.file_id) AS first_file_id,
       last(s.file_id ORDER BY s.delivered_at, s.file_id) AS last_file_id
FROM b__surv s JOIN v ON v.on_date = s.on_date AND v.account_rk = s.account_rk
GROUP BY s.on_date, s.account_rk
"""

ROW_LINEAGE_SQL = with_loaded({"bal": BALANCES}, """
SELECT b.on_date, b.account_rk, b.file_id, b.row_no, f.file_name, f.delivered_at
FROM bal b JOIN extract_files f ON f.file_id = b.file_id
""")

BALANCE_CHANGE_FEED_SQL = "WITH " + _accepted_survivors(BALANCES, "b__") + """,
w AS (SELECT *, lag(file_id) OVER k AS prev_file,
             lag(currency_rk) OVER k AS old_currency_rk, lag(balance_out) OVER k AS old_balance_out
      FROM b__surv WINDOW k AS (PARTITION BY on_date, account_rk ORDER BY delivered_at, file_id))
SELECT file_id, on_date, account_rk,
       CASE WHEN prev_file IS NULL THEN 'insert' ELSE 'update' END AS op,
       old_currency_rk, old_balance_out, currency_rk AS new_currency_rk, balance_out AS new_balance_out
FROM w
WHERE prev_file IS NULL OR currency_rk IS DISTINCT FROM old_currency_rk OR balance_out IS DISTINCT FROM old_balance_out
"""


def _merge_stats_sql() -> str:
    ctes, parts = [], []
    for spec in SPECS.values():
        p = f"{spec.name}__"
        key = ", ".join(spec.key)
        ctes.append(_accepted_survivors(spec, p))
        ctes.append(f"""
{p}firsts AS (SELECT file_id, row_number() OVER (PARTITION BY {key} ORDER BY delivered_at, file_id) = 1 AS new
              FROM {p}surv)""")
        parts.append(f"""SELECT a.file_id, '{spec.name}' AS feed,
       (SELECT count(*) FROM {spec.line_table} l WHERE l.file_id = a.file_id) AS rows_read,
       (SELECT count(*) FROM {p}firsts x WHERE x.file_id = a.file_id) AS keys,
       (SELECT count(*) FROM {p}firsts x WHERE x.file_id = a.file_id AND x.new) AS inserted,
       (SELECT count(*) FROM {p}firsts x WHERE x.file_id = a.file_id AND NOT x.new) AS updated
FROM {p}accepted a""")
    return "WITH " + ",".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


MERGE_STATS_SQL = _merge_stats_sql()


def _resend_diff_sql() -> str:
    from .reports import DISTINCT_ON_KEY_SQL

    return f"""
WITH k AS ({DISTINCT_ON_KEY_SQL}),
f AS (SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) AS prev_id
      FROM extract_files WHERE feed = 'ft_balance_f'),
pairs AS (SELECT * FROM f WHERE prev_id IS NOT NULL),
n AS (SELECT k.* FROM k JOIN pairs p ON p.file_id = k.file_id),
o AS (SELECT p.file_id, k.on_date, k.account_rk, k.currency_rk, k.balance_out FROM k JOIN pairs p ON p.prev_id = k.file_id),
j AS (SELECT coalesce(n.file_id, o.file_id) AS file_id, coalesce(n.on_date, o.on_date) AS on_date,
             coalesce(n.account_rk, o.account_rk) AS account_rk, n.file_id IS NOT NULL AS in_new, o.file_id IS NOT NULL AS in_old,
             o.currency_rk AS old_currency_rk, n.currency_rk AS new_currency_rk,
             o.balance_out AS old_balance_out, n.balance_out AS new_balance_out
      FROM n FULL OUTER JOIN o ON n.file_id = o.file_id AND n.on_date = o.on_date AND n.account_rk = o.account_rk)
SELECT file_id, on_date, account_rk,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       old_currency_rk, new_currency_rk, old_balance_out, new_balance_out
FROM j
WHERE NOT in_old OR NOT in_new OR old_currency_rk IS DISTINCT FROM new_currency_rk
   OR old_balance_out IS DISTINCT FROM new_balance_out
"""


RESEND_DIFF_SQL = _resend_diff_sql()
