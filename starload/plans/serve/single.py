"""Serve a single request for a dataset page or the list of plants."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from starload.datasets import DEFAULT_DATASET, GENERATOR, FACILITY_DIM, TableSpec
from starload.operators.ordering import with_row_position, top_rows
from starload.plans.serve.views import (
    SERVED_TABLES,
    Star,
    read_dataset,
    newest_first,
    read_latest_rows,
    select_served_columns,
)
from starload.sources.landed import Landed

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000

# Sentinel id that the plant selector sends to mean "all plants".
ALL_PLANTS = "facility-nuclear-outages"

# A top-k holds offset + limit rows in one task. Pages beyond this threshold use a distributed sort.
_DEEPEST_TOP_K = 10_000


@dataclass(frozen=True)
class DataRequest:
    """A request for one page. An empty `period` or `facility_id` means no filter.

    Invalid arguments raise `ValueError` on construction, before any data is read.
    """

    dataset: str = DEFAULT_DATASET.name
    limit: int = DEFAULT_LIMIT
    offset: int = 0
    period: str | None = None
    facility_id: str | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {self.limit}")
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, but is {self.offset}")
        if self.dataset not in SERVED_TABLES:
            choices = ", ".join(SERVED_TABLES)
            raise ValueError(f"unknown dataset {self.dataset!r}; choose from {choices}")
        for column, value in (("facility_id", self.plant), ("period", self.day)):
            if value is not None and column not in self.table.columns:
                raise ValueError(f"{self.dataset} cannot be filtered by {column}")

    @property
    def table(self) -> TableSpec:
        return SERVED_TABLES[self.dataset]

    @property
    def plant(self) -> str | None:
        return None if self.facility_id in ("", ALL_PLANTS) else self.facility_id

    @property
    def day(self) -> date | None:
        if not self.period:
            return None
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", self.period):
            raise ValueError(f"period must be written yyyy-MM-dd, not {self.period!r}")
        return date.fromisoformat(self.period)


def query_dataset(star: Star, request: DataRequest) -> DataFrame:
    """Return the requested page, newest first, with a 1-based `row_no`."""
    order = newest_first(request.table)
    page_end = request.offset + request.limit
    if request.day is None:
        df = read_latest_rows(star, request.dataset, page_end, request.plant)
    else:
        df = read_dataset(star, request.dataset, request.day, request.plant)
    if page_end <= _DEEPEST_TOP_K:
        ranked = top_rows(df, [], order, page_end, "place")
    else:
        ranked = with_row_position(df, order).withColumn("place", col("position") + 1)
    row_no = col("place") - request.offset
    page = ranked.filter(row_no.between(1, request.limit))
    return select_served_columns(page, row_no.cast("int").alias("row_no"))


def plants_by_name(star: Star) -> DataFrame:
    """Return the facility dimension with a 1-based `row_no` ordered by plant name, nulls last."""
    order = [asc_nulls_last("plant_name"), "facility_id"]
    numbered = with_row_position(star.read(FACILITY_DIM), order)
    return numbered.select((col("position") + 1).alias("row_no"), *FACILITY_DIM.columns)


def latest_facility_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the default request: the latest 100 plant readings, with plant names."""
    return query_dataset(Landed(spark, data_dir), DataRequest())


def generator_page_for_day(
    spark: SparkSession, data_dir: str, period: str = "2024-10-15"
) -> DataFrame:
    """Return the first page of one day's generator readings, using the maximum page size."""
    request = DataRequest(GENERATOR.name, limit=MAX_LIMIT, period=period)
    return query_dataset(Landed(spark, data_dir), request)


def generator_page_for_plant(
    spark: SparkSession, data_dir: str, facility_id: str = "730", offset: int = 200
) -> DataFrame:
    """Return a page of one plant's generator readings, starting at `offset`."""
    request = DataRequest(GENERATOR.name, offset=offset, facility_id=facility_id)
    return query_dataset(Landed(spark, data_dir), request).drop("facility_id")


def list_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant lookup list, sorted by name."""
    return plants_by_name(Landed(spark, data_dir))
