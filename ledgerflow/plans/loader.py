"""The stateful feed loader: stage, check, merge, write, audit — file by file.

``load_feed`` processes a feed's files in arrival order (``delivered_at``, then
``file_id``).  For each file it replaces the staging table with the file's raw
rows, refuses the file whole if it has any fault, otherwise upserts one row
per key into the target (rewriting only the month partitions the file
touches), and appends one audit row, whatever the outcome.

All work on rows is done for all pending files at once, by a few Spark jobs:
their fault verdicts and survivors (:class:`~ledgerflow.plans.feed_plan.FeedPlan`),
their raw rows, and the months they touch, where each row
knows which file brought it and which one replaced it.  The per-file loop then
only makes the file's raw rows the staging table and publishes the next version of
the target, so that a file costs no Spark job of its own.  Audit rows are
appended in order, at most ``AUDIT_DELAY`` seconds late; a run that is killed
in between loads the unaudited files again, with the same result.

With ``commit="run"`` the target gets one version for all accepted files, and
only the last file is staged.  A custom SQL step runs on each file by itself in
either case.

``load_all`` creates every table, then runs the six feeds concurrently and
independently: an error in one feed is recorded and never stops another.
"""

from __future__ import annotations

import threading
import time
import traceback
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..banking import SPECS
from ..operators.conform import typed_columns
from ..sources.warehouse import SINCE, UNTIL, Warehouse, month_of, now_utc, remove_own_folder
from ..spec import TableSpec
from ..sources.tables import feed_files
from .feed_plan import FeedPlan


AUDIT_DELAY = 10.0
TURN = "_turn"  # a file's place among the accepted files of a run, from 1
SQL_STEPS_AT_ONCE = 8


class LoadStopped(Exception):
    """Raised when a run reaches its ``max_files`` budget (an interrupted run)."""


@dataclass
class FileOutcome:
    file_id: int
    feed: str
    file_name: str
    status: str
    rows_read: int
    keys: int
    inserted: int = 0
    updated: int = 0
    condition: str = ""
    start: datetime | None = None
    end: datetime | None = None


@dataclass
class FeedResult:
    feed: str
    outcomes: list[FileOutcome] = field(default_factory=list)
    error: str | None = None


class FileBudget:
    """A count of file attempts allowed in this run, shared by all feeds."""

    def __init__(self, max_files: int | None):
        self.left = max_files
        self.lock = threading.Lock()

    def take(self) -> None:
        with self.lock:
            if self.left is None:
                return
            if self.left <= 0:
                raise LoadStopped("file budget of this run is used up")
            self.left -= 1


def _first_faults(faults: DataFrame) -> DataFrame:
    """Per refused file, a text naming its first fault (by row, then column)."""
    first = faults.groupBy("file_id").agg(
        F.min_by(
            F.struct("rule", "row_no", "column_name"),
            F.struct(F.coalesce("row_no", F.lit(-1)), F.coalesce("column_name", F.lit(""))),
        ).alias("first"),
        F.count(F.lit(1)).alias("n_faults"),
    )
    where = F.when(
        F.col("first.row_no").isNotNull(), F.concat(F.lit(" fault at row "), F.col("first.row_no").cast("string"))
    ).otherwise(F.lit(" does not match the table"))
    column = F.when(
        F.col("first.column_name").isNotNull(), F.concat(F.lit(", column "), F.col("first.column_name"))
    ).otherwise(F.lit(""))
    text = F.concat(
        F.lit("refused: "), F.col("first.rule"), where, column,
        F.lit(" ("), F.col("n_faults").cast("string"), F.lit(" faults)"),
    )
    return first.select("file_id", text.alias("condition"))


def pending_files(plan: FeedPlan, warehouse: Warehouse | None = None, skip_audited: bool = False) -> list[dict]:
    """File facts of the feed in load order, optionally without files already audited.

    Each dict has file_id, file_name, delivered_at, rows_read, keys, refused
    and, for refused files, ``condition`` naming the first fault.
    """
    status = plan.file_status
    if skip_audited and warehouse is not None:
        status = status.join(warehouse.settled_files(plan.spec), "file_id", "left_anti")
    rows = [r.asDict() for r in status.orderBy("delivered_at", "file_id").collect()]
    refused = [r["file_id"] for r in rows if r["refused"]]
    texts = {}
    if refused:
        faults = plan.faults.filter(F.col("file_id").isin(refused))
        texts = {r["file_id"]: r["condition"] for r in _first_faults(faults).collect()}
    for r in rows:
        r["condition"] = texts.get(r["file_id"])
    return rows


def load_feed(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: TableSpec,
    files: DataFrame,
    lines: DataFrame,
    *,
    skip_audited: bool = False,
    commit: str = "file",
    budget: FileBudget | None = None,
    sql_step: str | None = None,
    strict: bool = False,
) -> FeedResult:
    """Load every (pending) file of one feed; see the module docstring.

    ``sql_step`` is optional Spark SQL run between staging and merge; it reads
    the file's typed, deduplicated rows as ``{staged}`` and must return the
    target's columns with one row per key.  ``strict`` refuses files that
    repeat a key instead of keeping the highest row number.
    """
    warehouse.create_tables([spec])
    catalog = feed_files(files, spec)
    if skip_audited:
        catalog = catalog.join(warehouse.settled_files(spec), "file_id", "left_anti")
    names = {r["file_id"]: r["file_name"] for r in catalog.select("file_id", "file_name").collect()}
    pending = list(names)
    result = FeedResult(spec.name)
    if not pending:
        return result
    start = now_utc()
    try:
        inputs = StagedFiles(spark, warehouse, spec, files, lines, pending, strict, by_file=sql_step is not None)
    except Exception as exc:  # none of the files could be read; each gets its audit row and is tried again next time
        result.outcomes = [
            FileOutcome(i, spec.name, names[i], "failed", 0, 0, condition=f"error: {type(exc).__name__}: {exc}")
            for i in sorted(pending)
        ]
        _audit(warehouse, spec, result.outcomes, start)
        return result
    try:
        todo = inputs.todo
        if commit == "run":
            _load_run(spark, warehouse, spec, inputs, todo, result, budget, sql_step)
        else:
            _load_in_turn(warehouse, spec, inputs, todo, result, budget, sql_step)
    finally:
        inputs.remove()
    return result


class StagedFiles:
    """Raw rows and per-key survivors of a run's pending files, each written once, by file.

    Verdicts come from the written survivors, and fault details are computed for
    refused files only.  Survivors have a folder per file only ``by_file``, for steps
    that read them one file at a time; they are dealt by file before they are written,
    so that such a folder holds few parts however many tasks there are.
    The folders belong to this run and are removed after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        spec: TableSpec,
        files: DataFrame,
        lines: DataFrame,
        pending: list[int],
        strict: bool = False,
        by_file: bool = True,
    ):
        self.spark = spark
        self.spec = spec
        self.warehouse = warehouse
        self.name = f"{spec.name}-{uuid.uuid4().hex[:12]}"
        self.staged = False
        self.root = warehouse.scratch_path(self.name)
        self.raw_path = f"{self.root}/raw"
        self.rows_path = f"{self.root}/survivors"
        ids = F.broadcast(spark.createDataFrame([(i,) for i in pending], "file_id long"))
        catalog = feed_files(files, spec).join(ids, "file_id", "left_semi")
        lines.join(ids, "file_id", "left_semi").hint("rebalance", "file_id").write.parquet(self.raw_path)
        raw = spark.read.schema(spec.line_schema).parquet(self.raw_path)
        survivors = FeedPlan(spec, catalog, raw, strict=strict).checked
        self.rows_schema = survivors.schema
        if by_file:
            survivors.hint("rebalance", "file_id").write.partitionBy("file_id").parquet(self.rows_path)
        else:
            survivors.write.parquet(self.rows_path)
        survivors = spark.read.schema(self.rows_schema).parquet(self.rows_path)
        self.plan = FeedPlan(spec, catalog, raw, strict=strict, checked=survivors)
        self.todo = pending_files(self.plan)

    @cached_property
    def months(self) -> dict[int, list]:
        """The months that each file's survivors touch."""
        part = Warehouse.partition_column(self.spec)
        months = self.survivors().groupBy("file_id").agg(F.collect_set(month_of(part)).alias("m")).collect()
        return {r["file_id"]: list(r["m"]) for r in months}

    def stage(self, file_id: int) -> None:
        """Make the raw rows of one file the staging table."""
        self.staged = True
        self.warehouse.stage_file(self.spec, self.name, file_id)

    def survivors(self, file_id: int | None = None) -> DataFrame:
        """Typed one-row-per-key rows (with file_id) of one pending file, or of all."""
        df = self.spark.read.schema(self.rows_schema).parquet(self.rows_path).select("file_id", *typed_columns(self.spec))
        return df if file_id is None else df.filter(F.col("file_id") == file_id)

    def accepted_rows(self, accepted: list[dict], sql_step: str | None) -> tuple[DataFrame | None, dict[int, str]]:
        """The rows (with file_id) to merge from the accepted files, and the errors of the SQL step by file."""
        if not accepted:
            return None, {}
        return self.apply_step(sql_step, accepted) if sql_step else (self.survivors(), {})

    def apply_step(self, sql_step: str, accepted: list[dict]) -> tuple[DataFrame | None, dict[int, str]]:
        """The rows (with file_id) that the SQL step makes of each accepted file, and the errors by file.

        The step may look at several rows at once, so it sees one file at a time.
        """
        path, errors = f"{self.root}/derived", {}
        schema = T.StructType([f for f in self.rows_schema.fields if f.name != "file_id"])

        def derive(facts: dict) -> None:
            fid = facts["file_id"]
            try:
                if facts["keys"]:
                    rows = self.spark.read.schema(schema).parquet(f"{self.rows_path}/file_id={fid}")
                else:
                    rows = self.spark.createDataFrame([], schema)
                staged = rows.select(*typed_columns(self.spec))
                derived = self.spark.sql(sql_step, staged=staged).select(*typed_columns(self.spec))
                derived.write.parquet(f"{path}/file_id={fid}")
            except Exception as exc:  # the file's audit row records it; the other files go on
                errors[fid] = f"error: {type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(SQL_STEPS_AT_ONCE) as pool:
            list(pool.map(derive, accepted))
        if len(errors) == len(accepted):
            return None, errors
        return self.spark.read.schema(self.survivors().schema).parquet(path), errors

    def remove(self) -> None:
        if self.staged:  # the last file's rows outlive the others
            self.warehouse.replace_staging(self.spec, self.warehouse.staging(self.spec))
        remove_own_folder(self.spark, self.root)


def _load_in_turn(warehouse, spec, inputs, todo, result, budget, sql_step) -> None:
    """Stage, check, merge and audit the files one after the other.

    A run that is stopped leaves no audit row for the file it was at, so the next one takes the file again.
    """
    stopped, allowed = None, []
    for facts in todo:
        try:
            if budget is not None:
                budget.take()
        except LoadStopped as exc:
            stopped = exc
            break
        allowed.append(facts)
    accepted = [f for f in allowed if not f["refused"]]
    merge, broken, turns, waiting = None, None, {}, []
    start = now_utc()
    try:
        rows, errors = inputs.accepted_rows(accepted, sql_step)
        turns = {f["file_id"]: i for i, f in enumerate((f for f in accepted if f["file_id"] not in errors), 1)}
        if rows is not None and turns:
            order = rows.sparkSession.createDataFrame(list(turns.items()), f"file_id long, {TURN} long")
            merge = merge_batch(warehouse, spec, rows.join(F.broadcast(order), "file_id"))
    except Exception as exc:  # the audit rows record any read or merge error
        errors, broken = {}, f"error: {type(exc).__name__}: {exc}"
    written = time.monotonic()
    try:
        for facts in allowed:
            fid = facts["file_id"]
            o = FileOutcome(fid, spec.name, facts["file_name"], "failed", int(facts["rows_read"]), int(facts["keys"]), start=start)
            try:
                inputs.stage(fid)
                if facts["refused"]:
                    o.condition = facts["condition"] or "refused: header does not match the table"
                elif broken or fid in errors:
                    o.condition = errors.get(fid) or broken
                else:
                    o.inserted, o.updated = merge.publish(turns[fid])
                    o.status, o.keys = "success", o.inserted + o.updated
                    o.condition = (
                        f"Table {spec.name} loaded: {o.rows_read} rows read, {o.inserted} keys inserted, {o.updated} keys updated."
                    )
            except Exception as exc:  # later versions would hold this file's rows too, so none is published
                o.condition = broken = f"error: {type(exc).__name__}: {exc}"
            o.end = start = now_utc()
            waiting.append(o)
            if time.monotonic() - written > AUDIT_DELAY:
                done, waiting = waiting, []
                _audit(warehouse, spec, done, start)
                result.outcomes.extend(done)
                written = time.monotonic()
    finally:
        _audit(warehouse, spec, waiting, start)
        result.outcomes.extend(waiting)
    if stopped:
        raise stopped


@dataclass
class Merge:
    """Months written for the target that are not yet part of it."""

    warehouse: Warehouse
    spec: TableSpec
    before: int
    new: dict[str, str]
    months: dict[str, str] | None = None
    first: int = 0

    @cached_property
    def counts(self) -> tuple[dict[int, int], dict[int, int]]:
        """How many rows each version brings, and how many it replaces."""
        if not self.new:
            return {}, {}
        root = self.warehouse.target_path(self.spec)
        rows = self.warehouse.spark.read.schema(f"{SINCE} long, {UNTIL} long").parquet(*(f"{root}/{p}" for p in self.new.values()))
        both = rows.groupBy(SINCE, UNTIL).count().collect()
        brought, replaced = {}, {}
        for since, until, n in both:
            brought[since] = brought.get(since, 0) + n
            replaced[until] = replaced.get(until, 0) + n
        return brought, replaced

    def publish(self, turn: int = 1) -> tuple[int, int]:
        """Make the rows up to ``turn`` part of the target; how many keys this turn inserted and updated."""
        number = self.before + turn
        if self.new and self.months is None:
            self.first, self.months = number, self.warehouse.publish_months(self.spec, number, self.new)
        elif self.new:
            self.warehouse._publish_next(self.spec, number, self.first, self.months)
        brought, replaced = self.counts
        updated = replaced.get(number, 0)
        return brought.get(number, 0) - updated, updated


def merge_batch(warehouse: Warehouse, spec: TableSpec, batch: DataFrame, months: list | None = None) -> Merge:
    """Write the months that ``batch`` touches, with its rows upserted; :meth:`Merge.publish` makes them the target's.

    ``batch`` holds one row per key.  With a column ``TURN`` it holds the batches of
    several turns, each with one row per key, which can be published one by one.
    Without it, target rows whose key is not in the batch are kept by an anti-join on
    the batch's keys, which Spark broadcasts when they are small, so that the target is
    not shuffled.  ``months`` lists the touched months when known.
    """
    before, stored = warehouse._version(spec)
    if months is None:
        part = warehouse.partition_column(spec)
        months = [r[0] for r in batch.select(month_of(part).alias("m")).distinct().collect()] if stored else []
        if stored and not months:
            return Merge(warehouse, spec, before, {})
    elif not months:
        return Merge(warehouse, spec, before, {})
    current = warehouse.target(spec, months).withColumn(SINCE, F.lit(before).cast("long"))
    if TURN in batch.columns:
        rows = current.unionByName(batch.select(*spec.target_names, (F.col(TURN) + before).alias(SINCE)))
        rows = rows.withColumn(UNTIL, F.lead(SINCE).over(Window.partitionBy(*spec.key).orderBy(SINCE)))
    else:
        kept = current.join(batch.select(*spec.key), list(spec.key), "left_anti")
        rows = kept.unionByName(batch.select(*spec.target_names, F.lit(before + 1).cast("long").alias(SINCE)))
        rows = rows.withColumn(UNTIL, F.lit(None).cast("long"))
    return Merge(warehouse, spec, before, warehouse.write_months(spec, rows))


def _load_run(spark, warehouse, spec, inputs, todo, result, budget, sql_step) -> None:
    """One merge for all pending files: same target and audit as loading them one by one."""
    start = now_utc()
    if budget is not None:
        for _ in todo:
            budget.take()
    inputs.stage(todo[-1]["file_id"])
    accepted = [r for r in todo if not r["refused"]]
    keys = {r["file_id"]: int(r["keys"]) for r in todo}
    rows, errors = inputs.accepted_rows(accepted, sql_step)
    if sql_step:
        counts = rows.groupBy("file_id").count().collect() if rows is not None else []
        keys = dict.fromkeys(keys, 0) | {r["file_id"]: r["count"] for r in counts}
    if rows is not None:
        order = spark.createDataFrame([(r["file_id"], i) for i, r in enumerate(accepted)], "file_id long, _load_rank int")
        ranked = rows.join(order, "file_id")
        rest = [c for c in spec.target_names if c not in spec.key]
        batch = ranked.groupBy(*spec.key).agg(
            F.max_by(F.struct(*rest), F.col("_load_rank")).alias("_v")
        ).select(*spec.key, "_v.*")
        merge_batch(warehouse, spec, batch.select(*spec.target_names)).publish()
    outcomes = []
    for r in todo:
        error = errors.get(r["file_id"])
        o = FileOutcome(r["file_id"], spec.name, r["file_name"], "failed" if r["refused"] or error else "success",
                        int(r["rows_read"]), keys[r["file_id"]])
        o.condition = r["condition"] if r["refused"] else error or f"Table {spec.name} loaded in a catch-up run."
        if r["refused"] and not o.condition:
            o.condition = "refused: header does not match the table"
        outcomes.append(o)
    _audit(warehouse, spec, outcomes, start)
    result.outcomes.extend(outcomes)


def _audit(warehouse: Warehouse, spec: TableSpec, outcomes: list[FileOutcome], start) -> None:
    """Append one audit row per outcome (one write)."""
    end = now_utc()
    rows = []
    for o in outcomes:
        rows.append(
            dict(
                id=warehouse.next_audit_id(),
                file_id=o.file_id,
                csv_path=o.file_name,
                time_start_load=o.start or start,
                time_end_load=o.end or end,
                status=o.status,
                rows_read=o.rows_read,
                rows_merged=o.keys if o.status == "success" else 0,
                condition=o.condition,
            )
        )
    warehouse.append_audit(spec, rows)


def load_all(
    spark: SparkSession,
    warehouse: Warehouse,
    files: DataFrame,
    lines: Callable[[TableSpec], DataFrame],
    *,
    specs: Iterable[TableSpec] | None = None,
    skip_audited: bool = False,
    commit: str = "file",
    max_files: int | None = None,
    fail_on_refused: bool = False,
    parallel: int = 6,
) -> dict[str, FeedResult]:
    """Create all tables, then load each feed independently (concurrent Spark jobs).

    ``max_files`` bounds the file attempts of this run (an interrupted run
    stops there; a rerun with ``skip_audited`` finishes the rest).  With
    ``fail_on_refused`` the call raises after every feed has finished if any
    file was refused or any feed failed.
    """
    specs = list(specs or SPECS.values())
    warehouse.create_tables(specs)
    budget = FileBudget(max_files)

    def run(spec: TableSpec) -> FeedResult:
        try:
            return load_feed(
                spark, warehouse, spec, files, lines(spec), skip_audited=skip_audited, commit=commit, budget=budget
            )
        except LoadStopped:
            return FeedResult(spec.name, error="stopped")
        except Exception:
            return FeedResult(spec.name, error=traceback.format_exc(limit=3))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = dict(zip([s.name for s in specs], pool.map(run, specs)))
    if fail_on_refused:
        bad = [n for n, r in results.items() if r.error or any(o.status != "success" for o in r.outcomes)]
        if bad:
            raise RuntimeError(f"feeds with refused files or errors: {', '.join(bad)}")
    return results


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("files", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("refused", T.LongType()),
        T.StructField("target_rows", T.LongType()),
    ]
)


def feed_summary(spark: SparkSession, warehouse: Warehouse, files: DataFrame, specs=None) -> DataFrame:
    """Per feed: catalog files, accepted and refused (from the audit), and target rows."""
    specs = list(specs or SPECS.values())
    names = spark.createDataFrame([(s.name,) for s in specs], "feed string")
    catalog = files.groupBy("feed").agg(F.count(F.lit(1)).alias("files"))
    audit = warehouse.audit().groupBy(F.col("table_name").alias("feed")).agg(
        F.count_distinct(F.when(F.col("status") == "success", F.col("file_id"))).alias("accepted"),
        F.count_distinct(F.when(F.col("status") != "success", F.col("file_id"))).alias("refused"),
    )
    target_rows = None
    for s in specs:
        one = warehouse.target(s).agg(F.count(F.lit(1)).alias("target_rows")).select(
            F.lit(s.name).alias("feed"), "target_rows"
        )
        target_rows = one if target_rows is None else target_rows.unionByName(one)
    out = names.join(catalog, "feed", "left").join(audit, "feed", "left").join(target_rows, "feed", "left")
    return out.select(
        "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("files", "accepted", "refused", "target_rows")],
    )
