"""Where the content of a row lies, so that a job can carry small rows and fetch texts later."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import stored


def with_locator(docs: DataFrame, name: str = "_at") -> DataFrame:
    """``docs`` and a column ``name``: the file and position that hold each row.

    Rows that do not come straight from Parquet files are written to the shared folder first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")))
    except AnalysisException:
        return with_locator(stored(docs, "documents")[0], name)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def chosen_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose locators ``choose`` returns.

    ``choose`` takes (doc_id, text, _at) and returns (_at).
    """
    name = unused_name(docs, "_at")
    located = with_locator(docs, name)
    chosen = choose(located.select("doc_id", "text", F.col(name).alias("_at")))
    return located.join(chosen.withColumnRenamed("_at", name), name, "left_semi").drop(name)
