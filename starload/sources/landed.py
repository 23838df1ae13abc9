"""The landing zone of Parquet tables that the jobs read."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.datasets import API_PAGES, TableSpec
from starload.functions.values import date_literal
from starload.session import estimated_bytes

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Landed:
    """A read-only folder that stores each table as a file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def read_day(self, spec: TableSpec, day: date) -> DataFrame:
        return self.read(spec).filter(col("period") == date_literal(day))

    def recent_rows(self, spec: TableSpec) -> Iterator[DataFrame]:
        """Return an empty iterator, since landed tables have no date partitions to prune."""
        return iter(())

    def pages(self) -> DataFrame:
        """Read the raw API responses, repartitioning if needed to parallelize parsing across cores.

        JSON compresses well, so even a small file can be expensive to parse. The shuffle is skipped
        if the table already has at least one split per core.
        """
        pages = self.read(API_PAGES)
        parallelism = self.spark.sparkContext.defaultParallelism
        if estimated_bytes(pages) >= parallelism * _MIN_SPLIT_BYTES:
            return pages
        return pages.repartition(parallelism, "response_id")
