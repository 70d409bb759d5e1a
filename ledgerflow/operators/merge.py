"""Upsert: insert new keys, replace matched rows in full, keep the rest.

An update replaces every non-key column, NULLs included, so the merge is an
anti-join plus a union and never a ``coalesce(new, old)``.  Folding a sequence
of accepted batches into one table is the same thing done once: per key, the
row of the latest batch wins.  ``fold_latest`` expresses that as one keyed
aggregation, which is exactly equal to applying the batches one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    The batch must hold one row per key.  Spark broadcasts the batch keys when
    they are small and shuffles both sides on the key otherwise.
    """
    kept = target.join(batch.select(*key), list(key), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def fold_latest(
    batches: DataFrame, key: Sequence[str], order: Sequence[str | Column], columns: Sequence[str] | None = None
) -> DataFrame:
    """Per key, the row with the greatest ``order`` (the last batch applied).

    ``batches`` holds the one-row-per-key survivors of every batch; ``order``
    ranks batches in application order.  Partial aggregation keeps a hot key
    from piling up in one task.  With ``columns``, only these are returned, and
    a column that just ranks the batches moves once, not twice.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in columns or batches.columns if c not in key]
    agg = batches.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_latest"))
    return agg.select(*key, "_latest.*")
