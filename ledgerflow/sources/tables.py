"""Readers for the extract catalog and the raw line tables.

The loader's input is an *extract catalog* (``extract_files``: one row per
delivered file with its feed, name, business period, arrival time and raw
header) and one *line table* per feed holding every data row of every file as
text (file id, row number, one text column per field, surplus text).  These
can come from Parquet tables, as here, or from real delimited files through
:mod:`ledgerflow.sources.csv_extract`, which produces the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import TableSpec


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """The extract catalog."""
    return read_table(spark, folder, "extract_files")


def line_rows(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The raw line rows of one feed, in the spec's field order."""
    df = read_table(spark, folder, spec.line_table)
    return df.select("file_id", "row_no", *spec.value_names, "surplus")


def feed_files(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Catalog rows of one feed."""
    return files.filter(F.col("feed") == spec.name)
