"""Column expressions that turn raw extract text into typed values.

Everything here is a built-in Spark expression (regex, ``try_to_date``,
``try_cast``), so parsing stays inside whole-stage code generation.  Each
parser returns NULL for a value it cannot accept; callers compare the parsed
value with the raw one to detect a fault, which lets a whole file be checked
without failing on its first bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import DATE, DECIMAL, INTEGER, TEXT, ColumnSpec

# Field texts that mean NULL in an extract (compared exactly, case-sensitive).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# The two accepted date forms, by shape: day first (dd.MM.yyyy) and ISO (yyyy-MM-dd).
DAY_FIRST_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An integer value, optionally written with a zero fraction (123.0 is 123).
INTEGER_SHAPE = r"^[+-]?[0-9]+(\.0*)?\z"


def decimal_shape(int_digits: int, places: int) -> str:
    """A plain decimal: optional sign, 1..int_digits digits, optional '.' and 1..places digits (no anchors)."""
    return rf"[+-]?[0-9]{{1,{int_digits}}}(\.[0-9]{{1,{places}}})?"


def is_null_token(raw: Column) -> Column:
    """True when the field is missing or one of the NULL texts."""
    return raw.isNull() | raw.isin(*NULL_TOKENS)


def null_tokens_to_null(raw: Column) -> Column:
    """The field with NULL texts replaced by NULL; any other text is kept exactly."""
    return F.when(~raw.isin(*NULL_TOKENS), raw)


def parse_date(text: Column) -> Column:
    """Date written dd.MM.yyyy (always day first) or yyyy-MM-dd; NULL unless a real day."""
    return F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_date(text, "dd.MM.yyyy")).when(
        text.rlike(ISO_SHAPE), F.try_to_date(text, "yyyy-MM-dd")
    )


def parse_integer(text: Column) -> Column:
    """32-bit integer, accepting a zero fraction; NULL for fractions, overflow or other text."""
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(INTEGER_SHAPE), whole.try_cast("int"))


def parse_decimal(text: Column, spec: ColumnSpec) -> Column:
    """Plain decimal within the column's digit limits; commas, spaces and excess places refuse."""
    shape = rf"^{decimal_shape(spec.int_digits, spec.scale)}\z"
    return F.when(text.rlike(shape), text.try_cast(f"decimal({spec.precision},{spec.scale})"))


def cut_trailing_spaces(text: Column, limit: int) -> Column:
    """Cut a value that exceeds ``limit`` characters only by trailing spaces; keep others as they are."""
    return F.when(
        (F.char_length(text) > limit) & (F.char_length(F.rtrim(text)) <= limit), F.substring(text, 1, limit)
    ).otherwise(text)


def over_limit(text: Column, limit: int) -> Column:
    """True when the value is still too long after removing trailing spaces."""
    return F.char_length(F.rtrim(text)) > limit


def parse_value(text: Column, spec: ColumnSpec) -> Column:
    """Typed value of a field whose NULL texts were already removed."""
    if spec.kind == DATE:
        return parse_date(text)
    if spec.kind == INTEGER:
        return parse_integer(text)
    if spec.kind == DECIMAL:
        return parse_decimal(text, spec)
    if spec.kind == TEXT and spec.limit is not None:
        return cut_trailing_spaces(text, spec.limit)
    return text


def parse_fault(text: Column, spec: ColumnSpec) -> Column:
    """Name of the type rule a non-NULL field breaks ('date', 'integer', 'decimal'), else NULL."""
    if spec.kind == TEXT:
        return F.lit(None).cast("string")
    return F.when(text.isNotNull() & parse_value(text, spec).isNull(), F.lit(spec.kind))


def date_form(raw: Column) -> Column:
    """Written form of a date field: day_first, iso, null_like or other (by shape only)."""
    return (
        F.when(is_null_token(raw), F.lit("null_like"))
        .when(raw.rlike(DAY_FIRST_SHAPE), F.lit("day_first"))
        .when(raw.rlike(ISO_SHAPE), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
