"""Delivery of a loaded table to a relational database over JDBC, and reading it back.

Column types are declared for the created table so dates stay dates and
amounts keep their exact scale (``DECIMAL(20,4)``) rather than becoming
floating point.  The table is replaced in full (``truncate`` keeps its
definition when it exists).  The database and its JDBC driver are the
caller's; nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` text for a schema's dates, decimals, integers and text."""
    parts = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.DecimalType):
            parts.append(f"{f.name} DECIMAL({t.precision},{t.scale})")
        elif isinstance(t, T.DateType):
            parts.append(f"{f.name} DATE")
        elif isinstance(t, T.IntegerType):
            parts.append(f"{f.name} INTEGER")
        elif isinstance(t, T.LongType):
            parts.append(f"{f.name} BIGINT")
        elif isinstance(t, T.StringType):
            parts.append(f"{f.name} VARCHAR(4000)")
    return ", ".join(parts)


def export_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", column_types(df.schema))
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_back(
    spark: SparkSession, url: str, table: str, schema: T.StructType, properties: dict | None = None
) -> DataFrame:
    """Read ``table`` back, cast to ``schema`` (the types the table was exported with)."""
    df = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
