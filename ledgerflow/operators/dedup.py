"""Keyed distinct: one row per key, the highest row number winning.

Implemented as an aggregation (``max_by`` over the row number) rather than a
window, so Spark combines rows map-side before the shuffle: exact repeats of
a row, or a key repeated many times, shrink to one row per map task before
they move.  A window would ship every copy to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_on(
    df: DataFrame,
    key: Sequence[str],
    order_by: Column | str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Keep, per ``key``, the whole row with the greatest ``order_by`` value.

    Ties must be exact copies (then any one is the same row).  ``extra_aggs``
    are computed over the whole group alongside the survivor.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    rest = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("_survivor"), *extra_aggs)
    extra = [c for c in agg.columns if c not in key and c != "_survivor"]
    return agg.select(*key, "_survivor.*", *extra)


def file_survivors(parsed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Within each file, one row per key (highest ``row_no``), with group facts.

    Adds ``_rows`` (line rows of the group, repeats included) and
    ``_group_faulty`` (some row of the group has a row-level fault).
    """
    return distinct_on(
        parsed,
        ["file_id", *key],
        "row_no",
        extra_aggs=[
            F.count(F.lit(1)).alias("_rows"),
            F.bool_or(F.size("_row_faults") > 0).alias("_group_faulty"),
        ],
    )


def checked_survivors(checked: DataFrame, key: Sequence[str]) -> DataFrame:
    """Within each file, one row per key (highest ``row_no``), from rows with fault flags.

    Adds ``_rows`` (line rows of the group, repeats included) and ``_faulty`` (some
    row of the group, or the surviving one, has a fault that counts there).  Numbers
    and dates are picked one by one: Spark then aggregates by hash, where a row
    packed with its texts would have to be sorted.
    """
    rest = [c for c in checked.columns if c not in ("file_id", "row_no", "_row_faulty", *key)]
    plain = all(not isinstance(checked.schema[c].dataType, T.StringType) for c in rest)
    picked = [F.max_by(c, "row_no").alias(c) for c in rest] if plain else [F.max_by(F.struct(*rest), "row_no").alias("_survivor")]
    groups = checked.groupBy("file_id", *key).agg(
        *picked, F.max("row_no").alias("row_no"), F.count(F.lit(1)).alias("_rows"), F.bool_or("_row_faulty").alias("_row_faulty")
    )
    survivors = groups if plain else groups.select("file_id", "row_no", *key, "_survivor.*", "_rows", "_row_faulty")
    values = [c for c in rest if c != "_survivor_faulty"]
    return survivors.select("file_id", "row_no", *key, *values, "_rows", (F.col("_row_faulty") | F.col("_survivor_faulty")).alias("_faulty"))
