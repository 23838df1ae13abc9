"""Warehouse layout: silver tables, the gold star schema and job reports under one root path."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.datasets import GOLD_TABLES, SILVER, DatasetSpec, TableSpec
from starload.functions.values import date_literal
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage.files import Files
from starload.storage.scratch import scratch_folder
from starload.storage.table import Table

LAYERS = ("bronze", "silver", "gold", "quarantine", "reports")


class Warehouse:
    """Access to the tables under `root`, which defaults to an application-scoped scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "warehouse")

    def exists(self) -> bool:
        return not set(LAYERS).isdisjoint(Files(self.spark, self.root).names(self.root))

    def table(self, layer: str, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{spec.name}", spec)

    def silver(self, dataset: DatasetSpec) -> Table:
        return Table(self.spark, f"{self.root}/silver/{dataset.name}", SILVER)

    def gold(self, spec: TableSpec) -> Table:
        return self.table("gold", spec)

    def report(self, spec: TableSpec) -> Table:
        return self.table("reports", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a gold table."""
        return self.gold(spec).read()

    def read_day(self, spec: TableSpec, day: date) -> DataFrame:
        """Read one day of a fact table without listing files in other months' partitions."""
        month_df = self.gold(spec).read([day.replace(day=1).isoformat()])
        return month_df.filter(col("period") == date_literal(day))

    def recent_rows(self, spec: TableSpec) -> Iterator[DataFrame]:
        """Yield a fact table's latest 1, 2, 4, ... months, stopping before the full table."""
        table = self.gold(spec)
        months, lookback = table.months(), 1
        while lookback < len(months):
            yield table.read(months[-lookback:])
            lookback *= 2

    def initialise(self) -> Warehouse:
        """Create any missing gold tables as empty tables with their schemas."""
        concurrently(
            self.spark, Table.create, [self.gold(spec) for spec in GOLD_TABLES]
        )
        return self

    def start_from(self, landing_zone: Landed, *specs: TableSpec) -> Warehouse:
        """Create the given gold tables, if missing, as shallow clones of the landing zone tables.

        A clone references the source files until it is changed, and never modifies them.
        """
        for spec in specs:
            self.gold(spec).adopt(landing_zone.path(spec))
        return self
