"""Header handling for extracts.

An extract's header starts with the row-number field, whose name is junk (a
tab, spaces, nothing, or a byte-order mark).  The loader names columns by
position: the first field becomes ``id`` for tables that keep the row number
and is dropped otherwise; the rest are lower-cased and must equal the target's
column names in order.  A file whose header disagrees (for example two columns
swapped) is refused, because values bind to the target by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import TableSpec


def header_fields(header: Column) -> Column:
    """All fields of a raw header line, split on ';' without trimming."""
    return F.split(header, ";", -1)


def header_columns(header: Column, keep_id: bool) -> Column:
    """Column names the load uses: row-number field dropped or named ``id``, the rest lower-cased."""
    fields = header_fields(header)
    rest = F.transform(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), lambda c: F.lower(c))
    if keep_id:
        return F.concat(F.array(F.lit("id")), rest)
    return rest


def header_ok(header: Column, spec: TableSpec) -> Column:
    """True when the header, after its first field, names the spec's columns in order (any case)."""
    fields = header_fields(header)
    rest = F.transform(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), lambda c: F.lower(c))
    expected = F.array(*[F.lit(n) for n in spec.expected_header])
    return F.coalesce(rest == expected, F.lit(False))
