"""File-level validation and profiling reports over raw extracts.

Every report is one Spark plan over the extract catalog and the line tables:
narrow parsing, then aggregations keyed by file (combined map-side, so a file
holding a large share of all rows still reduces in parallel) and, where rows
must be de-duplicated, by file and row number.  Nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..banking import ACCOUNTS, BALANCES, POSTINGS, SPECS
from ..functions.headers import header_columns, header_ok
from ..functions.parsing import (
    NULL_TOKENS,
    date_form,
    is_null_token,
    null_tokens_to_null,
    parse_date,
    parse_decimal,
)
from ..functions.timezones import utc_date, zone_wall_clock
from ..operators.conform import parse_lines, typed_columns
from ..operators.dedup import distinct_on
from ..sources.tables import extract_files, feed_files, line_rows, read_table
from .feed_plan import FeedPlan


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_rows(lines: DataFrame) -> DataFrame:
    """One row per (file_id, row_no); rows sharing both are copies."""
    return lines.dropDuplicates(["file_id", "row_no"])


def _plans(spark: SparkSession, folder: str, specs=None) -> list[FeedPlan]:
    files = extract_files(spark, folder)
    return [FeedPlan(s, files, line_rows(spark, folder, s)) for s in (specs or SPECS.values())]


# -- keys -------------------------------------------------------------------
def _parsed_balances(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(line_rows(spark, folder, BALANCES), BALANCES)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Balance keys that occur under two or more row numbers within one file."""
    p = _parsed_balances(spark, folder).filter(F.col("on_date").isNotNull() & F.col("account_rk").isNotNull())
    per_row = p.select("file_id", "on_date", "account_rk", "row_no").distinct()
    counts = per_row.groupBy("file_id", "on_date", "account_rk").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


CHECK_PRIMARY_KEY_SQL = """
WITH p AS (
  SELECT DISTINCT file_id, row_no,
    CASE WHEN regexp_full_match(on_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN CAST(try_strptime(on_date, '%d.%m.%Y') AS DATE)
         WHEN regexp_full_match(on_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(on_date, '%Y-%m-%d') AS DATE) END AS on_date,
    CASE WHEN regexp_full_match(account_rk, '[+-]?[0-9]+(\\.0*)?')
         THEN TRY_CAST(regexp_extract(account_rk, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS account_rk
  FROM balance_lines)
SELECT file_id, on_date, account_rk, count(*) AS rows
FROM p WHERE on_date IS NOT NULL AND account_rk IS NOT NULL
GROUP BY file_id, on_date, account_rk HAVING count(*) > 1
"""


def distinct_on_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each balance file reduced to one row per parsed key, the highest row number winning."""
    p = _parsed_balances(spark, folder).filter(F.col("on_date").isNotNull() & F.col("account_rk").isNotNull())
    p = p.select("file_id", "row_no", "on_date", "account_rk", "currency_rk", "balance_out")
    s = distinct_on(p, ["file_id", "on_date", "account_rk"], "row_no")
    return s.select(
        "file_id",
        "on_date",
        "account_rk",
        F.col("currency_rk").cast("int"),
        F.col("balance_out").cast("decimal(20,4)"),
        "row_no",
    )


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows (five smallest row numbers) of every balance file, as raw text.

    ``dense_rank() <= 5`` lets Spark cut each file to five row numbers per map
    task before the shuffle, so even a very large file moves only a few rows.
    """
    from pyspark.sql import Window

    lines = line_rows(spark, folder, BALANCES).drop("surplus")
    w = Window.partitionBy("file_id").orderBy("row_no")
    top = lines.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= 5).drop("_r")
    return top.dropDuplicates(["file_id", "row_no"])


PREVIEW_SQL = """
SELECT DISTINCT file_id, row_no, on_date, account_rk, currency_rk, balance_out FROM (
  SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY row_no) AS r FROM balance_lines) WHERE r <= 5
"""


# -- dates and periods -------------------------------------------------------
def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than one day after the end of their business period (UTC days)."""
    f = extract_files(spark, folder)
    delay = F.datediff(utc_date(F.col("delivered_at")), F.col("period_end"))
    return f.select("file_id", "feed", "file_name", delay.cast("int").alias("delay_days")).filter(
        F.col("delay_days") > 1
    )


LATE_FILES_SQL = """
SELECT file_id, feed, file_name,
       CAST(CAST(timezone('UTC', delivered_at) AS DATE) - period_end AS INTEGER) AS delay_days
FROM extract_files
WHERE CAST(timezone('UTC', delivered_at) AS DATE) - period_end > 1
"""


def _dated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct balance and posting rows with their feed, raw date and parsed date."""
    parts = []
    for spec, col in ((BALANCES, "on_date"), (POSTINGS, "oper_date")):
        lines = distinct_rows(read_table(spark, folder, spec.line_table).select("file_id", "row_no", col))
        raw = F.col(col)
        parts.append(
            lines.select(
                F.lit(spec.name).alias("feed"),
                "file_id",
                "row_no",
                raw.alias("raw"),
                parse_date(null_tokens_to_null(raw)).alias("parsed"),
            )
        )
    return _union(parts)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every balance and posting date parsed under the two declared forms, with a verdict."""
    d = _dated_rows(spark, folder)
    ok = F.col("parsed").isNotNull() | is_null_token(F.col("raw"))
    return d.select("feed", "file_id", "row_no", "raw", "parsed", ok.alias("ok"))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per balance or posting file, rows dated before or after the file's declared period."""
    d = _dated_rows(spark, folder).filter(F.col("parsed").isNotNull())
    f = extract_files(spark, folder).select("file_id", "period_start", "period_end")
    j = d.join(f, "file_id")
    agg = j.groupBy("file_id", "feed").agg(
        F.count_if(F.col("parsed") < F.col("period_start")).alias("before"),
        F.count_if(F.col("parsed") > F.col("period_end")).alias("after"),
        F.min("parsed").alias("earliest"),
    )
    return agg.filter((F.col("before") + F.col("after")) > 0)


def date_form_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of the balance, posting and account feeds, date values by written form."""
    fields = {BALANCES: ["on_date"], POSTINGS: ["oper_date"], ACCOUNTS: ["data_actual_date", "data_actual_end_date"]}
    forms = []
    for spec, cols in fields.items():
        lines = distinct_rows(read_table(spark, folder, spec.line_table).select("file_id", "row_no", *cols))
        for c in cols:
            forms.append(lines.select("file_id", date_form(F.col(c)).alias("form")))
    counts = _union(forms).groupBy("file_id").agg(
        *[F.count_if(F.col("form") == k).alias(k) for k in ("day_first", "iso", "null_like", "other")]
    )
    files = extract_files(spark, folder).filter(F.col("feed").isin(*[s.name for s in fields])).select("file_id")
    out = files.join(counts, "file_id", "left")
    return out.select(
        "file_id", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in ("day_first", "iso", "null_like", "other")]
    )


def moscow_time(spark: SparkSession, folder: str) -> DataFrame:
    """File delivery instants as Moscow wall-clock time and Moscow business day."""
    f = extract_files(spark, folder)
    local = zone_wall_clock(F.col("delivered_at"))
    return f.select("file_id", local.alias("delivered_local"), local.cast("date").alias("delivered_day"))


# -- fields and shapes --------------------------------------------------------
def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of every feed, rows that arrived twice (equal in every column)."""
    parts = []
    for spec in SPECS.values():
        lines = read_table(spark, folder, spec.line_table)
        groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = groups.groupBy("file_id").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(per_file.select("file_id", F.lit(spec.name).alias("feed"), "rows", "distinct_rows"))
    out = _union(parts).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
    return out.filter(F.col("repeats") > 0).select(
        "file_id", "feed", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"), F.col("repeats").cast("long")
    )


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and value column: missing fields, empty fields and written NULL tokens."""
    written = [t for t in NULL_TOKENS if t != ""]
    parts = []
    for spec in SPECS.values():
        lines = read_table(spark, folder, spec.line_table)
        aggs = []
        for c in spec.value_names:
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
                F.count_if(F.col(c) == "").alias(f"{c}__empty"),
                F.count_if(F.col(c).isin(*written)).alias(f"{c}__tokens"),
            ]
        wide = lines.agg(*aggs)
        stack = ", ".join(
            f"'{c}', `{c}__missing`, `{c}__empty`, `{c}__tokens`" for c in spec.value_names
        )
        long = wide.selectExpr(
            f"stack({len(spec.value_names)}, {stack}) AS (column_name, missing, empty, tokens)"
        )
        parts.append(long.select(F.lit(spec.name).alias("feed"), "*"))
    out = _union(parts)
    return out.select(
        "feed",
        "column_name",
        F.col("missing").cast("long"),
        F.col("empty").cast("long"),
        F.col("tokens").cast("long"),
        (F.col("missing") + F.col("empty") + F.col("tokens")).cast("long").alias("null_total"),
    )


def bind_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: short rows, trailing delimiters and surplus fields, when values bind by position."""
    parts = []
    for spec in SPECS.values():
        lines = read_table(spark, folder, spec.line_table)
        short = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.value_names])
        parts.append(
            lines.groupBy("file_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(short).alias("short_rows"),
                F.count_if(F.col("surplus") == "").alias("trailing_delimiter"),
                F.count_if(F.coalesce(F.col("surplus") != "", F.lit(False))).alias("surplus_rows"),
            )
        )
    counts = _union(parts)
    files = extract_files(spark, folder).select("file_id", "feed")
    out = files.join(counts, "file_id", "left")
    return out.select(
        "file_id",
        "feed",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("rows", "short_rows", "trailing_delimiter", "surplus_rows")
        ],
    )


def cast_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct balance line cast to the target types, counting values a cast refuses."""
    lines = distinct_rows(line_rows(spark, folder, BALANCES))
    p = parse_lines(lines, BALANCES)
    bad = F.size(F.filter("_row_faults", lambda f: f["rule"].isin("date", "integer", "decimal", "surplus")))
    return p.select("file_id", "row_no", *typed_columns(BALANCES), bad.cast("int").alias("bad_fields"))


INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column, the type plain inference would pick, and leading zeros it would lose.

    Columns of a file without line rows are text.
    """
    files = extract_files(spark, folder)
    parts = []
    for spec in SPECS.values():
        lines = read_table(spark, folder, spec.line_table)
        aggs = []
        for c in spec.value_names:
            v = F.col(c)
            missing = is_null_token(v)
            aggs += [
                F.count_if(missing).alias(f"{c}__missing"),
                F.count_if(~missing & ~v.rlike(INTEGER_LITERAL)).alias(f"{c}__not_int"),
                F.count_if(~missing & ~v.rlike(DECIMAL_LITERAL) & (v != "nan")).alias(f"{c}__not_num"),
                F.count_if(~missing & v.rlike(r"^0[0-9]")).alias(f"{c}__zeros"),
            ]
        wide = feed_files(files, spec).select("file_id").join(lines.groupBy("file_id").agg(*aggs), "file_id", "left")
        stack = ", ".join(
            f"'{c}', `{c}__missing`, `{c}__not_int`, `{c}__not_num`, `{c}__zeros`" for c in spec.value_names
        )
        parts.append(
            wide.selectExpr(
                "file_id", f"stack({len(spec.value_names)}, {stack}) AS (column_name, missing, not_int, not_num, zeros)"
            )
        )
    counts = _union(parts)
    inferred = (
        F.when((F.col("missing") == 0) & (F.col("not_int") == 0), F.lit("integer"))
        .when(F.col("not_num") == 0, F.lit("float"))
        .otherwise(F.lit("text"))
    )
    out = counts.withColumn("inferred", inferred)
    lost = F.when(F.col("inferred") != "text", F.col("zeros")).otherwise(F.lit(0))
    return out.select("file_id", "column_name", "inferred", lost.cast("long").alias("lost_zeros"))


# -- load rules ---------------------------------------------------------------
def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's raw header turned into the column names the load uses, with a verdict."""
    f = extract_files(spark, folder)
    parts = []
    for spec in SPECS.values():
        parts.append(
            f.filter(F.col("feed") == spec.name).select(
                "file_id",
                "feed",
                header_columns(F.col("header"), spec.keep_id).alias("columns"),
                header_ok(F.col("header"), spec).alias("header_ok"),
            )
        )
    return _union(parts)


def load_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault that makes a load refuse a file, by file, row, column and rule."""
    return _union([p.faults for p in _plans(spark, folder)])


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files the loads refuse, with the kinds of faults and the number of faulty rows."""
    faults = load_faults(spark, folder)
    per_file = faults.groupBy("file_id").agg(
        F.array_sort(F.collect_set("rule")).alias("rules"),
        F.count_distinct("row_no").alias("fault_rows"),
    )
    files = extract_files(spark, folder).select("file_id", "feed", "file_name")
    return per_file.join(files, "file_id").select("file_id", "feed", "file_name", "rules", "fault_rows")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in required columns per file: key columns on every row, others on surviving rows.

    Each feed's fault arrays are narrowed to the 'required' rule before they
    are exploded, which keeps the plan small for the optimizer.
    """
    parts = []
    for p in _plans(spark, folder):
        def required(col: str) -> F.Column:
            return F.explode(F.filter(col, lambda x: x["rule"] == "required")).alias("f")

        rows = p.parsed.select("file_id", "row_no", required("_row_faults"))
        surv = p.survivors.select("file_id", "row_no", required("_survivor_faults"))
        hits = rows.unionByName(surv).select("file_id", "row_no", F.col("f.column_name").alias("column_name")).distinct()
        counts = hits.groupBy("file_id", "column_name").agg(F.count(F.lit(1)).alias("null_rows"))
        parts.append(counts.select(F.lit(p.spec.name).alias("feed"), "file_id", "column_name", "null_rows"))
    return _union(parts)


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text over its character limit per file: refused (too long) or cut (trailing spaces only)."""
    parts = []
    for p in _plans(spark, folder, [s for s in SPECS.values() if s.text_limits]):
        s = p.survivors
        too_long = s.select(
            "file_id", F.explode(F.filter("_survivor_faults", lambda x: x["rule"] == "length")).alias("f")
        ).select("file_id", F.col("f.column_name").alias("column_name"), F.lit(1).alias("too_long"), F.lit(0).alias("cut"))
        cut = s.select("file_id", F.explode("_cuts").alias("column_name"), F.lit(0).alias("too_long"), F.lit(1).alias("cut"))
        agg = too_long.unionByName(cut).groupBy("file_id", "column_name").agg(
            F.sum("too_long").cast("long").alias("too_long"), F.sum("cut").cast("long").alias("cut")
        )
        parts.append(agg.select(F.lit(p.spec.name).alias("feed"), "file_id", "column_name", "too_long", "cut"))
    return _union(parts)


def file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals per posting file for reconciliation with the sender."""
    lines = line_rows(spark, folder, POSTINGS)
    per_row = lines.groupBy("file_id", "row_no").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in ("oper_date", "credit_amount", "debet_amount")]
    )
    credit = null_tokens_to_null(F.col("credit_amount"))
    debet = null_tokens_to_null(F.col("debet_amount"))
    credit_v = parse_decimal(credit, POSTINGS.column("credit_amount"))
    debet_v = parse_decimal(debet, POSTINGS.column("debet_amount"))
    unparsed = (credit.isNotNull() & credit_v.isNull()).cast("int") + (debet.isNotNull() & debet_v.isNull()).cast("int")
    oper = parse_date(null_tokens_to_null(F.col("oper_date")))
    agg = per_row.groupBy("file_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("postings"),
        F.sum(credit_v).cast("decimal(38,4)").alias("credit_total"),
        F.sum(debet_v).cast("decimal(38,4)").alias("debet_total"),
        F.sum(unparsed).alias("unparsed"),
        F.min(oper).alias("dates_from"),
        F.max(oper).alias("dates_to"),
    )
    files = extract_files(spark, folder).filter(F.col("feed") == POSTINGS.name).select("file_id")
    out = files.join(agg, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
        "credit_total",
        "debet_total",
        F.coalesce("unparsed", F.lit(0)).cast("long").alias("unparsed"),
        "dates_from",
        "dates_to",
    )


def file_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and UTC delivery day: files arrived, re-sent, late and refused."""
    from pyspark.sql import Window

    f = extract_files(spark, folder)
    w = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    f = f.withColumn("_resent", F.row_number().over(w) > 1)
    late = late_files(spark, folder).select("file_id", F.lit(True).alias("_late"))
    refused = rejected_files(spark, folder).select("file_id", F.lit(True).alias("_refused"))
    j = f.join(late, "file_id", "left").join(refused, "file_id", "left")
    return j.groupBy("feed", utc_date(F.col("delivered_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("_resent").alias("resent"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late"),
        F.count_if(F.coalesce("_refused", F.lit(False))).alias("refused"),
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Balance extracts rendered as delimited text files, one per file, and read back as text."""

    from ..sources.csv_extract import read_extracts, write_extracts
    from ..sources.scratch import new_path

    path = f"{new_path(spark, 'extracts')}/{BALANCES.name}"
    write_extracts(extract_files(spark, folder), line_rows(spark, folder, BALANCES), BALANCES, path)
    return read_extracts(spark, path, BALANCES).drop("surplus")


CSV_SCAN_SQL = """
SELECT l.file_id, l.row_no, nullif(l.on_date, '') AS on_date, nullif(l.account_rk, '') AS account_rk,
       nullif(l.currency_rk, '') AS currency_rk, nullif(l.balance_out, '') AS balance_out
FROM balance_lines l JOIN extract_files f ON f.file_id = l.file_id AND f.feed = 'ft_balance_f'
"""


# -- reference SQL (DuckDB) ---------------------------------------------------
def _parsed(expr_sql: str, kind: str, spec_col=None) -> str:
    from .sqltext import sql_date, sql_decimal, sql_integer, sql_null_tokens

    text = sql_null_tokens(expr_sql)
    if kind == "date":
        return sql_date(text)
    if kind == "integer":
        return sql_integer(text)
    return sql_decimal(text, spec_col)


def _tokens_or_null(col: str) -> str:
    from .sqltext import _TOKENS

    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


_BAL_DATE = _parsed("on_date", "date")
_POST_DATE = _parsed("oper_date", "date")

DISTINCT_ON_KEY_SQL = f"""
WITH p AS (
  SELECT DISTINCT file_id, row_no, {_BAL_DATE} AS on_date, {_parsed("account_rk", "integer")} AS account_rk,
         {_parsed("currency_rk", "integer")} AS currency_rk,
         {_parsed("balance_out", "decimal", BALANCES.column("balance_out"))} AS balance_out
  FROM balance_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id, on_date, account_rk ORDER BY row_no DESC) AS rn
      FROM p WHERE on_date IS NOT NULL AND account_rk IS NOT NULL)
SELECT file_id, on_date, account_rk, currency_rk, balance_out, row_no FROM r WHERE rn = 1
"""

PARSE_DATES_SQL = f"""
SELECT DISTINCT 'ft_balance_f' AS feed, file_id, row_no, on_date AS raw, {_BAL_DATE} AS parsed,
       ({_BAL_DATE} IS NOT NULL OR {_tokens_or_null("on_date")}) AS ok
FROM balance_lines
UNION ALL
SELECT DISTINCT 'ft_posting_f', file_id, row_no, oper_date, {_POST_DATE},
       ({_POST_DATE} IS NOT NULL OR {_tokens_or_null("oper_date")})
FROM posting_lines
"""

LATE_ROWS_SQL = f"""
WITH d AS (
  SELECT DISTINCT 'ft_balance_f' AS feed, file_id, row_no, {_BAL_DATE} AS d FROM balance_lines
  UNION ALL
  SELECT DISTINCT 'ft_posting_f', file_id, row_no, {_POST_DATE} FROM posting_lines),
j AS (SELECT d.file_id, d.feed, d.d, d.d < f.period_start AS b, d.d > f.period_end AS a
      FROM d JOIN extract_files f ON f.file_id = d.file_id WHERE d.d IS NOT NULL)
SELECT file_id, feed, count(*) FILTER (WHERE b) AS before, count(*) FILTER (WHERE a) AS after, min(d) AS earliest
FROM j GROUP BY file_id, feed HAVING count(*) FILTER (WHERE a OR b) > 0
"""

_FORM = (
    "CASE WHEN {v} IS NULL OR {v} IN ({t}) THEN 'null_like' "
    "WHEN regexp_full_match({v}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN 'day_first' "
    "WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso' ELSE 'other' END"
)


def _form(v: str) -> str:
    from .sqltext import _TOKENS

    return _FORM.format(v=v, t=_TOKENS)


DATE_FORM_MIX_SQL = f"""
WITH acc AS (SELECT DISTINCT file_id, row_no, data_actual_date, data_actual_end_date FROM account_lines),
v AS (
  SELECT file_id, {_form("on_date")} AS form FROM (SELECT DISTINCT file_id, row_no, on_date FROM balance_lines)
  UNION ALL SELECT file_id, {_form("oper_date")} FROM (SELECT DISTINCT file_id, row_no, oper_date FROM posting_lines)
  UNION ALL SELECT file_id, {_form("data_actual_date")} FROM acc
  UNION ALL SELECT file_id, {_form("data_actual_end_date")} FROM acc),
c AS (SELECT file_id, count(*) FILTER (WHERE form = 'day_first') AS day_first, count(*) FILTER (WHERE form = 'iso') AS iso,
             count(*) FILTER (WHERE form = 'null_like') AS null_like, count(*) FILTER (WHERE form = 'other') AS other
      FROM v GROUP BY file_id)
SELECT f.file_id, coalesce(day_first, 0) AS day_first, coalesce(iso, 0) AS iso,
       coalesce(null_like, 0) AS null_like, coalesce(other, 0) AS other
FROM extract_files f LEFT JOIN c ON c.file_id = f.file_id
WHERE f.feed IN ('ft_balance_f', 'ft_posting_f', 'md_account_d')
"""

MOSCOW_TIME_SQL = """
SELECT file_id, CAST(timezone('Europe/Moscow', delivered_at) AS TIMESTAMP) AS delivered_local,
       CAST(timezone('Europe/Moscow', delivered_at) AS DATE) AS delivered_day
FROM extract_files
"""

REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT n.file_id, '{spec.name}' AS feed, n.rows, d.distinct_rows, n.rows - d.distinct_rows AS repeats
FROM (SELECT file_id, count(*) AS rows FROM {spec.line_table} GROUP BY file_id) n
JOIN (SELECT file_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {spec.line_table}) GROUP BY file_id) d
  ON d.file_id = n.file_id
WHERE n.rows > d.distinct_rows"""
    for spec in SPECS.values()
)


def _null_token_counts() -> str:
    written = ", ".join("'" + t + "'" for t in NULL_TOKENS if t)
    parts = []
    for spec in SPECS.values():
        for c in spec.value_names:
            parts.append(
                f"SELECT '{spec.name}' AS feed, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
                f"count(*) FILTER (WHERE {c} = '') AS empty, count(*) FILTER (WHERE {c} IN ({written})) AS tokens, "
                f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR {c} IN ({written})) AS null_total "
                f"FROM {spec.line_table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_TOKENS_SQL = _null_token_counts()


def _bind_by_position() -> str:
    parts = []
    for spec in SPECS.values():
        short = " OR ".join(f"{c} IS NULL" for c in spec.value_names)
        parts.append(f"SELECT file_id, ({short}) AS short, surplus FROM {spec.line_table}")
    lines = "\n  UNION ALL\n  ".join(parts)
    return f"""
WITH l AS (
  {lines}),
c AS (SELECT file_id, count(*) AS rows, count(*) FILTER (WHERE short) AS short_rows,
             count(*) FILTER (WHERE surplus = '') AS trailing_delimiter,
             count(*) FILTER (WHERE surplus <> '') AS surplus_rows
      FROM l GROUP BY file_id)
SELECT f.file_id, f.feed, coalesce(rows, 0) AS rows, coalesce(short_rows, 0) AS short_rows,
       coalesce(trailing_delimiter, 0) AS trailing_delimiter, coalesce(surplus_rows, 0) AS surplus_rows
FROM extract_files f LEFT JOIN c ON c.file_id = f.file_id
"""


BIND_BY_POSITION_SQL = _bind_by_position()


def _cast_to_schema() -> str:
    from .sqltext import sql_null_tokens, sql_value

    cols = BALANCES.columns
    vals = ", ".join(f"{sql_value('t_' + c.name, c)} AS {c.name}" for c in cols)
    toks = ", ".join(f"{sql_null_tokens(c.name)} AS t_{c.name}" for c in cols)
    bad = " + ".join(f"CAST(t_{c.name} IS NOT NULL AND {c.name} IS NULL AS INTEGER)" for c in cols)
    return f"""
WITH t AS (SELECT DISTINCT file_id, row_no, surplus, {toks} FROM balance_lines),
v AS (SELECT *, {vals} FROM t)
SELECT file_id, row_no, on_date, account_rk, currency_rk, balance_out,
       CAST({bad} + CAST(coalesce(surplus <> '', false) AS INTEGER) AS INTEGER) AS bad_fields
FROM v
"""


CAST_TO_SCHEMA_SQL = _cast_to_schema()


def _csv_infer_schema() -> str:
    from .sqltext import _TOKENS

    parts, names = [], []
    for spec in SPECS.values():
        for c in spec.value_names:
            names.append(f"('{spec.name}', '{c}')")
            miss = f"({c} IS NULL OR {c} IN ({_TOKENS}))"
            parts.append(
                f"SELECT file_id, '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS missing, "
                f"count(*) FILTER (WHERE NOT {miss} AND NOT regexp_full_match({c}, '[+-]?[0-9]+')) AS not_int, "
                f"count(*) FILTER (WHERE NOT {miss} AND NOT regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]*)?') "
                f"AND {c} <> 'nan') AS not_num, "
                f"count(*) FILTER (WHERE NOT {miss} AND regexp_matches({c}, '^0[0-9]')) AS zeros "
                f"FROM {spec.line_table} GROUP BY file_id"
            )
    union = "\n  UNION ALL\n  ".join(parts)
    return f"""
WITH c AS (
  {union}),
i AS (SELECT *, CASE WHEN missing = 0 AND not_int = 0 THEN 'integer' WHEN not_num = 0 THEN 'float' ELSE 'text' END
               AS inferred FROM c),
names AS (SELECT * FROM (VALUES {', '.join(names)}) AS n(feed, column_name))
SELECT f.file_id, n.column_name, coalesce(i.inferred, 'text') AS inferred,
       CASE WHEN i.inferred <> 'text' THEN i.zeros ELSE 0 END AS lost_zeros
FROM extract_files f JOIN names n ON n.feed = f.feed
LEFT JOIN i ON i.file_id = f.file_id AND i.column_name = n.column_name
"""


CSV_INFER_SCHEMA_SQL = _csv_infer_schema()


def _normalize_headers() -> str:
    rest = "list_transform(string_split(header, ';')[2:], lambda x: lower(x))"
    keep = ", ".join(f"'{s.name}'" for s in SPECS.values() if s.keep_id)
    expected = " ".join(
        f"WHEN '{s.name}' THEN [{', '.join(repr(n) for n in s.expected_header)}]" for s in SPECS.values()
    )
    return f"""
SELECT file_id, feed,
       CASE WHEN feed IN ({keep}) THEN list_concat(['id'], {rest}) ELSE {rest} END AS columns,
       coalesce({rest} = CASE feed {expected} END, false) AS header_ok
FROM extract_files
"""


NORMALIZE_HEADERS_SQL = _normalize_headers()


def _with_faults(body: str) -> str:
    from .sqltext import faults_cte

    return "WITH " + faults_cte(SPECS.values()) + "\n" + body


LOAD_FAULTS_SQL = _with_faults("SELECT * FROM faults")

REJECTED_FILES_SQL = _with_faults("""
SELECT f.file_id, e.feed, e.file_name, list_sort(list(DISTINCT f.rule)) AS rules,
       count(DISTINCT f.row_no) AS fault_rows
FROM faults f JOIN extract_files e ON e.file_id = f.file_id
GROUP BY f.file_id, e.feed, e.file_name
""")

CHECK_NOT_NULL_SQL = _with_faults("""
SELECT feed, file_id, column_name, count(*) AS null_rows FROM faults WHERE rule = 'required'
GROUP BY feed, file_id, column_name
""")


def _check_max_length() -> str:
    from .sqltext import parsed_rows_sql

    ctes, parts = [], []
    for spec in SPECS.values():
        if not spec.text_limits:
            continue
        p = f"{spec.name}__"
        ctes.append(parsed_rows_sql(spec, p))
        for c, n in spec.text_limits.items():
            parts.append(
                f"SELECT '{spec.name}' AS feed, file_id, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE length(rtrim(t_{c}, ' ')) > {n}) AS too_long, "
                f"count(*) FILTER (WHERE length(t_{c}) > {n} AND length(rtrim(t_{c}, ' ')) <= {n}) AS cut "
                f"FROM {p}ranked WHERE rn = 1 AND t_{c} IS NOT NULL GROUP BY file_id"
            )
    union = "\n  UNION ALL\n  ".join(parts)
    return "WITH " + ",".join(ctes) + f""",
c AS (
  {union})
SELECT * FROM c WHERE too_long + cut > 0"""


CHECK_MAX_LENGTH_SQL = _check_max_length()


def _file_totals() -> str:
    from .sqltext import sql_null_tokens

    credit = _parsed("credit_amount", "decimal", POSTINGS.column("credit_amount"))
    debet = _parsed("debet_amount", "decimal", POSTINGS.column("debet_amount"))
    return f"""
WITH n AS (SELECT file_id, count(*) AS rows FROM posting_lines GROUP BY file_id),
d AS (SELECT DISTINCT file_id, row_no, oper_date, credit_amount, debet_amount FROM posting_lines),
p AS (SELECT file_id, row_no, {_POST_DATE} AS od, {credit} AS c, {debet} AS dd,
             {sql_null_tokens("credit_amount")} AS tc, {sql_null_tokens("debet_amount")} AS td FROM d),
a AS (SELECT file_id, count(*) AS postings, sum(c) AS credit_total, sum(dd) AS debet_total,
             count(*) FILTER (WHERE tc IS NOT NULL AND c IS NULL) + count(*) FILTER (WHERE td IS NOT NULL AND dd IS NULL)
               AS unparsed,
             min(od) AS dates_from, max(od) AS dates_to
      FROM p GROUP BY file_id)
SELECT f.file_id, coalesce(n.rows, 0) AS rows, coalesce(a.postings, 0) AS postings,
       CAST(a.credit_total AS DECIMAL(38,4)) AS credit_total, CAST(a.debet_total AS DECIMAL(38,4)) AS debet_total,
       coalesce(a.unparsed, 0) AS unparsed, a.dates_from, a.dates_to
FROM extract_files f LEFT JOIN n ON n.file_id = f.file_id LEFT JOIN a ON a.file_id = f.file_id
WHERE f.feed = 'ft_posting_f'
"""


FILE_TOTALS_SQL = _file_totals()

FILE_ARRIVAL_MONITOR_SQL = _with_faults("""
, f AS (
  SELECT feed, CAST(timezone('UTC', delivered_at) AS DATE) AS day,
         row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) > 1 AS resent,
         CAST(timezone('UTC', delivered_at) AS DATE) - period_end > 1 AS late,
         file_id IN (SELECT file_id FROM faults) AS refused
  FROM extract_files)
SELECT feed, day, count(*) AS files, count(*) FILTER (WHERE resent) AS resent,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE refused) AS refused
FROM f GROUP BY feed, day
""")
