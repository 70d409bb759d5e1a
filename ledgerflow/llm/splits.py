"""The fixed split between rows that models learn from and rows kept aside."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept aside: crc32 of its id as text, modulo 5, is 0.

    A NULL id is never held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
