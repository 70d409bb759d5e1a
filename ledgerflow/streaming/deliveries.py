"""Delimited text files loaded as they arrive in a folder.

Files lie as :mod:`~ledgerflow.sources.delimited` describes.  A file may appear
long before its last byte does, so its sender puts a marker beside it once it is
complete: a file ending in ``.done`` with any text in it (Spark passes over empty
files, so an empty marker is none).  The markers are the stream; what a batch
loads is decided from the folder and the audit table:

* A file without a marker is never read.
* It also holds back the later files of its feed, since rows of later files
  replace those of earlier ones.
* A file that the audit table has settled is not loaded again, so a batch that
  broke off can be replayed.

Each batch lists the folder, as the stream itself does.  Move settled files
elsewhere when the folder grows large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..banking import SPECS
from ..plans.loader import load_all
from ..sources.delimited import Delivery
from ..sources.warehouse import Warehouse
from .arrivals import run_until_caught_up

MARKER = ".done"
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
PLACE = r"feed=([^/]+)/file_id=(\d+)/delivered_at=([^/]+)/"


def marker_stream(spark: SparkSession, path: str, per_batch: int = 1000) -> DataFrame:
    """The markers of complete files below ``path``, as a stream."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    return (
        reader.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{MARKER}")
        .option("maxFilesPerTrigger", per_batch)
        .load(path)
    )


def ready_files(spark: SparkSession, warehouse: Warehouse, path: str) -> dict[str, list[int]]:
    """Ids of each feed's files that may be loaded now: complete, not settled, and behind no incomplete file."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    place = [F.regexp_extract("path", PLACE, i) for i in (1, 2, 3)]
    files = (
        listed.select(place[0].alias("feed"), place[1].try_cast("bigint").alias("file_id"), place[2].alias("delivered_at"), "path")
        .filter("file_id IS NOT NULL")
        .groupBy("feed", "file_id", "delivered_at")
        .agg(F.max(F.endswith("path", F.lit(MARKER))).alias("complete"))
        .withColumn("turn", F.struct("delivered_at", "file_id"))
    )
    held = files.filter("NOT complete").groupBy("feed").agg(F.min("turn").alias("barrier"))
    settled = reduce(
        DataFrame.unionByName, [warehouse.settled_files(s).withColumn("feed", F.lit(s.name)) for s in SPECS.values()]
    )
    ready = (
        files.join(held, "feed", "left")
        .filter(F.col("complete") & (F.col("barrier").isNull() | (F.col("turn") < F.col("barrier"))))
        .join(settled, ["feed", "file_id"], "left_anti")
    )
    return {r["feed"]: r["ids"] for r in ready.groupBy("feed").agg(F.collect_list("file_id").alias("ids")).collect()}


def load_arriving_files(spark: SparkSession, warehouse: Warehouse, path: str, checkpoint: str) -> bool:
    """Load every complete file below ``path`` once, in arrival order within its feed; then stop.

    Run it again with the same ``checkpoint`` for files that have arrived since.
    A feed that breaks off fails the batch, which the next run repeats; other
    feeds keep what they loaded.
    """
    warehouse.create_tables(SPECS.values())

    def handle(batch: DataFrame, batch_id: int) -> None:
        ready = ready_files(spark, warehouse, path)
        specs = [SPECS[feed] for feed in ready if feed in SPECS]
        if not specs:
            return
        delivery = Delivery(spark, path, ready)
        results = load_all(
            spark, warehouse, delivery.files(specs), delivery.lines, specs=specs, skip_audited=True, commit="run"
        )
        errors = [f"{name}: {r.error}" for name, r in results.items() if r.error]
        if errors:
            raise RuntimeError("feeds that broke off: " + "; ".join(errors))

    return run_until_caught_up(marker_stream(spark, path), handle, checkpoint)
