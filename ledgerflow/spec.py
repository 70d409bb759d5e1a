"""Declarative table specs.

A :class:`TableSpec` says everything the loader needs to know about one target
table: its columns in file order, how each raw text field is parsed, which
columns form the primary key, which must be present, how long text may be, and
whether the extract's leading row-number field is kept as ``id``.  The loaders
and checks are generic over specs; the six banking tables are six instances in
:mod:`ledgerflow.banking`.  Specs do no I/O.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DATE = "date"
INTEGER = "integer"
DECIMAL = "decimal"
TEXT = "text"


@dataclass(frozen=True)
class ColumnSpec:
    """One target column and the rule that turns its raw text into a value.

    ``kind`` is one of ``date``, ``integer``, ``decimal`` or ``text``.  Decimals
    carry ``precision``/``scale`` of the stored type plus the most integer
    digits and decimal places a field may be written with.  Text carries a
    character ``limit`` (``None`` for unlimited).
    """

    name: str
    kind: str
    limit: int | None = None
    precision: int = 20
    scale: int = 4
    int_digits: int = 16

    @property
    def data_type(self) -> T.DataType:
        if self.kind == DATE:
            return T.DateType()
        if self.kind == INTEGER:
            return T.IntegerType()
        if self.kind == DECIMAL:
            return T.DecimalType(self.precision, self.scale)
        return T.StringType()


@dataclass(frozen=True)
class TableSpec:
    """A keyed target table fed by delimited extracts.

    ``columns`` are the value columns in the order the extract carries them
    after its leading row-number field.  With ``keep_id`` the row number is
    kept as an ``id`` integer column placed first (it is then usually part of
    the key); otherwise it only orders rows within a file.  ``required`` lists
    the non-key columns that must be present on the row surviving per key.
    ``partition_by`` names a date column whose calendar month partitions the
    stored table.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    keep_id: bool = False
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    description: str = ""
    line_table: str = ""

    @property
    def value_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def target_names(self) -> list[str]:
        return (["id"] if self.keep_id else []) + self.value_names

    @property
    def expected_header(self) -> list[str]:
        """Lower-cased header names after the row-number field."""
        return self.value_names

    @property
    def non_key(self) -> list[str]:
        return [n for n in self.target_names if n not in self.key]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        fields = []
        if self.keep_id:
            fields.append(T.StructField("id", T.IntegerType(), False))
        for c in self.columns:
            fields.append(T.StructField(c.name, c.data_type, c.name not in self.key))
        return T.StructType(fields)

    @property
    def line_schema(self) -> T.StructType:
        """Raw shape of an extract: file id, row number, text fields, surplus."""
        return T.StructType(
            [T.StructField("file_id", T.LongType(), False), T.StructField("row_no", T.LongType(), False)]
            + [T.StructField(c.name, T.StringType(), True) for c in self.columns]
            + [T.StructField("surplus", T.StringType(), True)]
        )

    @property
    def text_limits(self) -> dict[str, int]:
        return {c.name: c.limit for c in self.columns if c.kind == TEXT and c.limit is not None}
