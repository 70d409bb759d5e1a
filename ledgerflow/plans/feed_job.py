"""One feed's load as a job of its own, for schedulers that start a process per table.

``python -m ledgerflow.plans.feed_job <extract folder> <warehouse> <feed>`` loads the
feed's files that no earlier job has settled, with one merge for all of them.  Jobs
of different feeds may run at the same time on different machines: they share only
the warehouse's storage, where each feed has its own folders and every job reserves
its own audit ids.  ``FEED_JOB_CONF`` may hold Spark settings as JSON.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..banking import SPECS
from ..sources.tables import extract_files, line_rows
from ..sources.warehouse import Warehouse
from .loader import load_feed
from .loads import new_warehouse

SETTINGS = "FEED_JOB_CONF"
# Settings that belong to one running session and must not be handed to another.
OWN_SETTINGS = ("spark.app.", "spark.driver.host", "spark.driver.port", "spark.driver.bindAddress", "spark.executor.id", "spark.ui.")


def main(folder: str, root: str, feed: str) -> None:
    builder = SparkSession.builder.appName(f"load {feed}").config("spark.ui.enabled", "false")
    spark = builder.config(map=json.loads(os.environ.get(SETTINGS, "{}"))).getOrCreate()
    spec = SPECS[feed]
    try:
        files, lines = extract_files(spark, folder), line_rows(spark, folder, spec)
        load_feed(spark, Warehouse(spark, root), spec, files, lines, skip_audited=True, commit="run")
    finally:
        spark.stop()


def load_apart(spark: SparkSession, folder: str, warehouse: Warehouse, at_once: int = 3) -> dict[str, int]:
    """Create all tables, run one job per feed, ``at_once`` at a time, and return their exit codes.

    A job that fails leaves its code and its output on standard error; the others go on.
    """
    warehouse.create_tables(SPECS.values())
    conf = {k: v for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(OWN_SETTINGS)}
    conf["spark.sql.session.timeZone"] = spark.conf.get("spark.sql.session.timeZone")
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "PYSPARK_SUBMIT"))}
    env |= {SETTINGS: json.dumps(conf), "PYTHONPATH": os.pathsep.join(p or os.getcwd() for p in sys.path)}

    def run(feed: str) -> int:
        return subprocess.run([sys.executable, "-m", __name__, folder, warehouse.root, feed], env=env).returncode

    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(SPECS, pool.map(run, SPECS)))


def load_feeds_apart(spark: SparkSession, folder: str) -> DataFrame:
    """Load each feed by a process of its own; the audit rows of all: id, file_id, table_name, csv_path, status."""
    wh = new_warehouse(spark)
    failed = [feed for feed, code in load_apart(spark, folder, wh).items() if code]
    if failed:
        raise RuntimeError(f"jobs that failed: {', '.join(failed)}")
    return wh.audit().select("id", "file_id", "table_name", "csv_path", "status")


if __name__ == "__main__":
    main(*sys.argv[1:])
