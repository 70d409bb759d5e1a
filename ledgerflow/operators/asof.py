"""As-of lookups: the version of a keyed dimension in force on a given day.

Two plans, chosen by the shape of the dimension:

* :func:`asof_join` — for dimensions that grow with the data (account
  versions).  Left rows and versions of the same key are unioned and sorted
  by date within the key; each left row takes the last version seen
  (``last(..., ignorenulls)``).  No pairs are formed, and every key's rows are
  bounded by its number of distinct days when the left side is one row per
  key and day (balances, daily turnover).
* :func:`lookup_in_force` (a daily calendar and an equi-join) — for small dimensions that do not grow
  (exchange rates, the chart of ledger accounts).  Each version is expanded to
  the days it is in force, giving a table of size keys x days that Spark
  broadcasts when small; the large side then joins on (key, day) without a
  shuffle, however skewed its keys are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    versions: DataFrame,
    key: str,
    left_date: str,
    version_date: str,
    columns: Sequence[str],
    prefix: str = "v_",
) -> DataFrame:
    """Left rows with ``columns`` of the version with the greatest ``version_date <= left_date``.

    ``versions`` must hold one row per (key, version_date).  Output columns are
    the left columns plus ``prefix + c`` for each requested column and
    ``prefix + version_date`` (NULL when no version is in force).
    """
    cols = list(columns)
    v_struct = F.struct(*[F.col(c) for c in cols], F.col(version_date).alias("_vdate"))
    l_struct = F.struct(*[F.col(c) for c in left.columns if c not in (key, left_date)])  # these two move as _k and _d
    v_type = versions.select(v_struct.alias("s")).schema["s"].dataType
    l_type = left.select(l_struct.alias("s")).schema["s"].dataType
    ver = versions.select(
        F.col(key).alias("_k"),
        F.col(version_date).alias("_d"),
        F.lit(0).alias("_side"),
        v_struct.alias("_v"),
        F.lit(None).cast(l_type).alias("_l"),
    )
    lft = left.select(
        F.col(key).alias("_k"),
        F.col(left_date).alias("_d"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(v_type).alias("_v"),
        l_struct.alias("_l"),
    )
    w = Window.partitionBy("_k").orderBy("_d", "_side").rowsBetween(Window.unboundedPreceding, 0)
    both = ver.unionByName(lft).withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
    out = both.filter(F.col("_side") == 1)
    moved = {key: "_k", left_date: "_d"}
    return out.select(
        *[F.col(moved.get(f.name, f"_l.{f.name}")).cast(f.dataType).alias(f.name) for f in left.schema],
        *[F.col(f"_cur.{c}").alias(prefix + c) for c in cols],
        F.col("_cur._vdate").alias(prefix + version_date),
    )


def daily_calendar(versions: DataFrame, key: str, version_date: str, columns: Sequence[str]) -> DataFrame:
    """(key, day, columns...) for every day from a key's first version to its last.

    A version is in force from its date to the day before the next version of
    the same key.  ``versions`` must hold one row per (key, version_date) and
    be small (it does not grow with the facts).
    """
    w = Window.partitionBy(key).orderBy(version_date)
    nxt = F.lead(version_date).over(w)
    ranged = versions.select(
        key,
        *columns,
        F.col(version_date).alias("_from"),
        F.coalesce(F.date_sub(nxt, 1), F.col(version_date)).alias("_to"),
    ).filter(F.col("_from") <= F.col("_to"))
    return ranged.select(key, *columns, F.explode(F.sequence("_from", "_to")).alias("day"))


def lookup_in_force(
    left: DataFrame,
    left_key: str,
    left_date: str,
    versions: DataFrame,
    key: str,
    version_date: str,
    columns: Sequence[str],
    prefix: str = "v_",
) -> DataFrame:
    """Left rows with ``columns`` of the version of ``left_key`` in force on ``left_date``.

    For small, slowly changing dimensions.  Days between a key's first and
    last version join a daily calendar on (key, day); days after the last
    version take the last version; days before the first get NULLs.  Adds
    ``prefix + c`` per column and ``_known_key`` (the key has any version).
    Both lookup tables are bounded by the dimension, so Spark can broadcast
    them and the large left side is never shuffled for this join.
    """
    cols = list(columns)
    cal = daily_calendar(versions, key, version_date, cols).select(
        F.col(key).alias("_ck"),
        F.col("day").alias("_cday"),
        F.struct(*[F.col(c) for c in cols]).alias("_cv"),
    )
    w = Window.partitionBy(key).orderBy(F.col(version_date).desc())
    last = (
        versions.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(
            F.col(key).alias("_lk"),
            F.col(version_date).alias("_ldate"),
            F.struct(*[F.col(c) for c in cols]).alias("_lv"),
        )
    )
    j = left.join(cal, (F.col(left_key) == F.col("_ck")) & (F.col(left_date) == F.col("_cday")), "left")
    j = j.join(last, F.col(left_key) == F.col("_lk"), "left")
    chosen = F.when(F.col("_ck").isNotNull(), F.col("_cv")).when(F.col(left_date) > F.col("_ldate"), F.col("_lv"))
    out = j.withColumn("_chosen", chosen).withColumn("_known_key", F.col("_lk").isNotNull())
    return out.select(
        *left.columns, *[F.col(f"_chosen.{c}").alias(prefix + c) for c in cols], "_known_key"
    )


def month_slices(start, end) -> F.Column:
    """Array of (month, first, last) structs splitting the day range [start, end] by calendar month."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(
        months,
        lambda m: F.struct(
            m.alias("month"),
            F.greatest(m, start).alias("first"),
            F.least(F.last_day(m), end).alias("last"),
        ),
    )
