"""The set-based plan of a feed load.

Loading files one at a time in arrival order, refusing faulty files and
upserting one row per key from each accepted file, has a closed form: a file's
fate depends only on its own rows, and each upsert replaces whole rows, so the
final table holds, per key, the surviving row of the *last accepted file*
supplying that key.  :class:`FeedPlan` builds that as one Spark plan:

1. ``parse_lines`` (narrow): typed values plus fault arrays per row;
2. ``file_survivors`` (shuffle on file and key, combined map-side): one row per
   key per file, plus whether the key's rows carry faults;
3. per-file status (tiny aggregation): rows read, keys, faulty or not;
4. ``fold_latest`` over survivors of accepted files (shuffle on key, combined
   map-side): the final table.

Where no rule looks at the surviving row, step 2 is not needed: the last row of the
last accepted file is found straight from the parsed rows, which move only once.
The catalog has one row per file and goes to all tasks, so rows stay where they are
when they meet their file.

The stateful loader in :mod:`ledgerflow.plans.loader` uses the same pieces
file by file and writes after each; analytics read this plan's output, which
equals the loaded table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.headers import header_columns, header_ok
from ..operators.conform import check_lines, parse_lines, typed_columns
from ..operators.dedup import checked_survivors, file_survivors
from ..operators.merge import fold_latest
from ..spec import TableSpec
from ..sources.tables import feed_files

class FeedPlan:
    """Lazy DataFrames describing the load of every file of one feed."""

    def __init__(
        self,
        spec: TableSpec,
        files: DataFrame,
        lines: DataFrame,
        strict: bool = False,
        checked: DataFrame | None = None,
    ):
        """``strict`` refuses a file in which a parsed key occurs on two or more
        line rows (exact repeats included) instead of keeping the highest row.
        ``checked`` supplies already materialized :attr:`checked` rows, for verdicts."""
        self.spec = spec
        self.strict = strict
        self._all_files = files
        self._lines = lines
        self._materialized = checked is not None
        if checked is not None:
            self.__dict__["checked"] = checked

    # -- files ------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """Catalog rows of the feed with header verdict and normalized columns."""
        spec = self.spec
        return feed_files(self._all_files, spec).select(
            "file_id",
            "feed",
            "file_name",
            "period_start",
            "period_end",
            "delivered_at",
            "header",
            header_columns(F.col("header"), spec.keep_id).alias("columns"),
            header_ok(F.col("header"), spec).alias("header_ok"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Line rows restricted to files of this feed's catalog."""
        return self._lines.join(F.broadcast(self.files.select("file_id")), "file_id", "left_semi")

    # -- rows -------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return parse_lines(self.lines, self.spec)

    @cached_property
    def survivors(self) -> DataFrame:
        """One row per (file, parsed key): the highest row number wins."""
        return file_survivors(self.parsed, self.spec.key)

    @cached_property
    def checked(self) -> DataFrame:
        """The rows of :attr:`survivors` in target columns, with a flag instead of their faults: what a load writes."""
        return checked_survivors(check_lines(self.lines, self.spec), self.spec.key)

    # -- verdicts ---------------------------------------------------------
    @property
    def _row_rules_only(self) -> bool:
        """True when no rule looks at the surviving row (no required/length rule, not strict)."""
        return not (self.spec.required or self.spec.text_limits or self.strict)

    @cached_property
    def file_status(self) -> DataFrame:
        """Per catalog file: rows_read, keys, refused, and load order facts.

        When every rule is row-level, verdicts combine per file straight from
        the parsed rows (no shuffle by key); ``keys`` is then left NULL.
        """
        if self._row_rules_only and not self._materialized:
            per_file = self.parsed.groupBy("file_id").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.lit(None).cast("long").alias("keys"),
                F.bool_or(F.size("_row_faults") > 0).alias("row_faulty"),
            )
        else:
            if self._materialized:
                rows, faulty = self.checked, F.col("_faulty")
            else:
                rows, faulty = self.survivors, F.col("_group_faulty") | (F.size("_survivor_faults") > 0)
            per_file = rows.groupBy("file_id").agg(
                F.sum("_rows").alias("rows_read"),
                F.count(F.lit(1)).alias("keys"),
                F.bool_or(faulty | self._repeated_key).alias("row_faulty"),
            )
        return self.files.join(per_file, "file_id", "left").select(
            "file_id",
            "feed",
            "file_name",
            "delivered_at",
            "header_ok",
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce("keys", F.when(F.col("rows_read").isNull(), F.lit(0))).cast("long").alias("keys"),
            (~F.col("header_ok") | F.coalesce("row_faulty", F.lit(False))).alias("refused"),
        )

    @property
    def _repeated_key(self):
        return (F.col("_rows") > 1) if self.strict else F.lit(False)

    @cached_property
    def accepted_files(self) -> DataFrame:
        return self.file_status.filter(~F.col("refused")).select("file_id", "delivered_at")

    @cached_property
    def faults(self) -> DataFrame:
        """Every fault that refuses a file: one row per (file, row, column, rule)."""
        feed = F.lit(self.spec.name).alias("feed")
        header = self.files.filter(~F.col("header_ok")).select(
            feed,
            "file_id",
            F.lit(None).cast("long").alias("row_no"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit("header").alias("rule"),
        )
        rows = self.parsed.select("file_id", "row_no", F.explode("_row_faults").alias("f"))
        if self.spec.required or self.spec.text_limits:
            rows = rows.unionByName(self.survivors.select("file_id", "row_no", F.explode("_survivor_faults").alias("f")))
        detail = rows.select(feed, "file_id", "row_no", "f.column_name", "f.rule")
        if self.strict:
            survivors = self.checked if self._materialized else self.survivors
            repeated = survivors.filter(self._repeated_key).select(
                feed, "file_id", "row_no", F.lit(None).cast("string").alias("column_name"), F.lit("repeated_key").alias("rule")
            )
            detail = detail.unionByName(repeated)
        return header.unionByName(detail).distinct()

    # -- result -----------------------------------------------------------
    @cached_property
    def accepted_survivors(self) -> DataFrame:
        """Survivors of accepted files, with the file's arrival time for ordering."""
        return self.survivors.join(F.broadcast(self.accepted_files), "file_id")

    def _latest(self, columns: list[str] | None = None) -> DataFrame:
        """Per key, the row of the last accepted file: all its columns, or only ``columns``."""
        spec = self.spec
        if self._row_rules_only:
            rows = self.parsed.join(F.broadcast(self.accepted_files), "file_id")
        else:
            rows = self.accepted_survivors
        order = ["delivered_at", "file_id", "row_no"]
        return fold_latest(rows.select(*spec.target_names, *order), spec.key, order, columns)

    @cached_property
    def lineage(self) -> DataFrame:
        """Final table plus the file and row that last wrote each key."""
        return self._latest()

    @cached_property
    def target(self) -> DataFrame:
        """The loaded table, one row per key, in the target schema."""
        return self._latest(self.spec.target_names).select(*typed_columns(self.spec))

