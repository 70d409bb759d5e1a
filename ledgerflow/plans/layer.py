"""The loaded detail layer as lazy DataFrames.

:class:`DetailLayer` gives the six loaded tables either from a warehouse (what
a scheduled job reads) or straight from extracts through the set-based load
plans (equal to what the loads write), so reports can run on either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..banking import ACCOUNTS, BALANCES, CURRENCIES, LEDGER, POSTINGS, RATES
from ..sources.tables import extract_files, line_rows
from ..sources.warehouse import Warehouse
from ..spec import TableSpec
from .feed_plan import FeedPlan


class DetailLayer:
    def __init__(self, spark: SparkSession, folder: str | None = None, warehouse: Warehouse | None = None):
        if (folder is None) == (warehouse is None):
            raise ValueError("give exactly one of folder or warehouse")
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse

    @cached_property
    def files(self) -> DataFrame:
        return extract_files(self.spark, self.folder)

    def plan(self, spec: TableSpec) -> FeedPlan:
        return FeedPlan(spec, self.files, line_rows(self.spark, self.folder, spec))

    def table(self, spec: TableSpec) -> DataFrame:
        if self.warehouse is not None:
            return self.warehouse.target(spec)
        return self.plan(spec).target

    @property
    def balances(self) -> DataFrame:
        return self.table(BALANCES)

    @property
    def postings(self) -> DataFrame:
        return self.table(POSTINGS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.table(CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.table(RATES)

    @property
    def ledger(self) -> DataFrame:
        return self.table(LEDGER)
