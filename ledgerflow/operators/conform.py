"""Parse raw extract rows into typed target rows, flagging faults instead of failing.

``parse_lines`` is the narrow (no shuffle) first step of every load: it applies
the NULL texts, parses each field by its column spec and records, per row,

* ``_row_faults``: faults that refuse the file wherever they occur (a value that
  does not parse, a NULL key, a non-empty surplus), and
* ``_survivor_faults``: faults that count only on the row that survives per
  key (a NULL in another required column, text over its limit), and
* ``_cuts``: text columns longer than their limit only by trailing spaces,
  which are cut to the limit.

Both are arrays of ``struct<column_name, rule>`` so a whole file's problems can
be counted by one aggregation.  Loads only ask whether there is a fault;
``check_lines`` answers that with two flags, which are much cheaper than arrays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import null_tokens_to_null, over_limit, parse_value
from ..spec import TEXT, TableSpec

FAULT_TYPE = "array<struct<column_name:string,rule:string>>"


Fault = tuple[str, str, Column]  # column, rule, and when it is broken (never NULL)


def _compact(faults: list[Fault]) -> Column:
    if not faults:
        return F.array().cast(FAULT_TYPE)
    found = [F.when(when, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"))) for name, rule, when in faults]
    return F.filter(F.array(*found), lambda f: f.isNotNull())


def _any(faults: list[Fault]) -> Column:
    return reduce(Column.__or__, (when for _, _, when in faults), F.lit(False))


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed columns of the spec plus fault arrays, one output row per input row.

    Columns: file_id, row_no, [id], the spec's value columns (typed), surplus,
    _row_faults, _survivor_faults, _cuts.
    """
    typed, row_faults, survivor_faults, cuts = _parse(lines, spec)
    cut_list = F.filter(F.array(*cuts), lambda x: x.isNotNull()) if cuts else F.array().cast("array<string>")
    return typed.select(
        "file_id",
        "row_no",
        *spec.target_names,
        "surplus",
        _compact(row_faults).alias("_row_faults"),
        _compact(survivor_faults).alias("_survivor_faults"),
        cut_list.alias("_cuts"),
    )


def check_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed columns of the spec, and whether the row has faults, one output row per input row.

    Columns: file_id, row_no, [id], the spec's value columns (typed), _row_faulty, _survivor_faulty.
    """
    typed, row_faults, survivor_faults, _ = _parse(lines, spec)
    return typed.select(
        "file_id",
        "row_no",
        *spec.target_names,
        _any(row_faults).alias("_row_faulty"),
        _any(survivor_faults).alias("_survivor_faulty"),
    )


def _parse(lines: DataFrame, spec: TableSpec) -> tuple[DataFrame, list[Fault], list[Fault], list[Column]]:
    """Typed rows, the faults that any row and that a surviving row can have, and the cuts.

    Built in projections — NULL texts, then typed values, then fault
    flags that only reference the first two — so every regex and date parse
    runs once per field and the generated code stays small.
    """
    t = {c.name: f"_t_{c.name}" for c in spec.columns}
    texts = lines.select(
        "file_id",
        "row_no",
        "surplus",
        *[null_tokens_to_null(F.col(c.name)).alias(t[c.name]) for c in spec.columns],
    )
    typed = texts.select(
        "*",
        *([F.col("row_no").try_cast("int").alias("id")] if spec.keep_id else []),
        *[parse_value(F.col(t[c.name]), c).alias(c.name) for c in spec.columns],
    )
    row_faults: list[Fault] = []
    survivor_faults: list[Fault] = []
    cuts: list[Column] = []
    if spec.keep_id:
        row_faults.append(("id", "integer", F.col("id").isNull()))
    for c in spec.columns:
        text, value = F.col(t[c.name]), F.col(c.name)
        if c.kind != TEXT:
            row_faults.append((c.name, c.kind, text.isNotNull() & value.isNull()))
        if c.name in spec.key:
            row_faults.append((c.name, "required", text.isNull()))
        elif c.name in spec.required:
            survivor_faults.append((c.name, "required", text.isNull()))
        if c.kind == TEXT and c.limit is not None:
            survivor_faults.append((c.name, "length", text.isNotNull() & over_limit(text, c.limit)))
            cuts.append(F.when((F.char_length(text) > c.limit) & ~over_limit(text, c.limit), F.lit(c.name)))
    row_faults.append(("surplus", "surplus", F.coalesce(F.col("surplus") != "", F.lit(False))))
    return typed, row_faults, survivor_faults, cuts


def typed_columns(spec: TableSpec) -> list[Column]:
    """Select list that casts parsed columns to the target schema, in target order."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
