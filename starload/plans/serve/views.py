"""The four queryable datasets and the sort order used to paginate them."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, broadcast, col, desc, lit

from starload.datasets import (
    DATASETS,
    FACILITY,
    GENERATOR,
    NATIONAL,
    FACILITY_DIM,
    TableSpec,
)
from starload.sources.landed import Landed

SERVED_TABLES = {
    **{dataset.name: dataset.fact for dataset in DATASETS},
    FACILITY_DIM.name: FACILITY_DIM,
}
SERVED_COLUMNS = ("period", "facility_id", "plant_name", "generator", "outage")


class Star(Protocol):
    """Read interface for the gold star schema, implemented by `Warehouse` and `Landed`."""

    def read(self, spec: TableSpec) -> DataFrame: ...

    def read_day(self, spec: TableSpec, day: date) -> DataFrame: ...

    def recent_rows(self, spec: TableSpec) -> Iterator[DataFrame]: ...


def read_dataset(
    star: Star, name: str, day: date | None = None, plant: str | None = None
) -> DataFrame:
    """A served dataset, or one day or plant of it. Readings of unknown plants are left out."""
    spec = SERVED_TABLES[name]
    return _to_served_rows(
        star, spec, star.read(spec) if day is None else star.read_day(spec, day), plant
    )


def read_latest_rows(
    star: Star, name: str, min_rows: int, plant: str | None = None
) -> DataFrame:
    """Like `read_dataset`, but read only enough recent months to cover the latest `min_rows` rows."""
    spec = SERVED_TABLES[name]
    for recent_df in star.recent_rows(spec):
        df = _to_served_rows(star, spec, recent_df, plant)
        if df.count() >= min_rows:
            return df
    return read_dataset(star, name, plant=plant)


def select_served_columns(df: DataFrame, *leading_columns: Column) -> DataFrame:
    """Select `leading_columns`, followed by the served columns present in `df`."""
    return df.select(
        *leading_columns, *[name for name in SERVED_COLUMNS if name in df.columns]
    )


def _to_served_rows(
    star: Star, spec: TableSpec, df: DataFrame, plant: str | None
) -> DataFrame:
    plant_filter = lit(True) if plant is None else col("facility_id") == plant
    if spec is not FACILITY_DIM and "facility_id" in spec.columns:
        plants = star.read(FACILITY_DIM).filter(plant_filter)
        # Filtering on the dimension's primary key leaves at most one row, so it is safe to broadcast.
        df = df.join(plants if plant is None else broadcast(plants), "facility_id")
    return select_served_columns(df.filter(plant_filter))


def newest_first(spec: TableSpec) -> list[Column]:
    """Return the pagination order: `period` descending, then the remaining key columns.

    The order has no ties, so pages never overlap or skip rows.
    """
    return [desc(name) if name == "period" else asc(name) for name in spec.key]


def facility_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plant readings with plant names."""
    return read_dataset(Landed(spark, data_dir), FACILITY.name)


def generator_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all generator readings with plant names."""
    return read_dataset(Landed(spark, data_dir), GENERATOR.name)


def national_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all national readings."""
    return read_dataset(Landed(spark, data_dir), NATIONAL.name)
