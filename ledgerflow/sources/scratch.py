"""Intermediate tables in the folder that all executors share.

Long jobs cut their lineage here: a written table survives a lost executor,
gives the optimizer real sizes, and is read back as often as needed.  The
folder is the one the session names in ``spark.checkpoint.dir``.  Only a
``local`` session without that setting gets a temporary folder, because there
the driver and the executors are one machine; on a cluster a missing setting
is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, also set for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FILE_COMPRESSION = "spark.sql.sources.fileCompressionFactor"


@contextmanager
def long_job_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for writes of intermediate tables.

    Shuffle files of each query go as soon as it ends, since they are of no use
    once its table exists.  Tables of ids shrink to a small part of their size in
    Parquet, so Spark is told to expect eight times the file size: otherwise it
    gathers tables in the driver, to broadcast them, that are far too large for that.
    """
    wanted = {SHUFFLE_CLEANUP: "true", FILE_COMPRESSION: "8.0"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df`` written as Parquet in the shared folder and read back, with its path."""
    spark = df.sparkSession
    path = new_path(spark, label)
    with long_job_settings(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete intermediate tables that :func:`stored` or :func:`new_path` made in this run."""
    for path in paths:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
