"""Standalone modelling steps that return the rows a load would write to each gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when, zeroifnull

from starload.datasets import (
    FACILITY,
    GENERATOR,
    NATIONAL,
    FACILITY_FACT,
    FACILITY_DIM,
    DatasetSpec,
)
from starload.operators.joins import salted_join
from starload.operators.modelling import build_dimension, build_fact, conform_to_silver
from starload.sources.landed import Landed
from starload.storage.scratch import materialize


def _fact_from_feed(landing_zone: Landed, dataset: DatasetSpec) -> DataFrame:
    return build_fact(conform_to_silver(landing_zone.read(dataset.feed)), dataset)


def build_plant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plant dimension, taking each plant's name from its latest plant feed record."""
    return build_dimension(Landed(spark, data_dir).read(FACILITY.feed)).select(
        *FACILITY_DIM.columns
    )


def build_fact_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per plant and day, with the source record's `seq`."""
    return _fact_from_feed(Landed(spark, data_dir), FACILITY)


def build_fact_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per unit and day, with the source record's `seq`."""
    return _fact_from_feed(Landed(spark, data_dir), GENERATOR)


def build_fact_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest national reading per day, with the source record's `seq`."""
    return _fact_from_feed(Landed(spark, data_dir), NATIONAL)


def build_fact_one_unit_per_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unit fact by plant and day, and report what is dropped.

    Keeps the most recently received unit per key, counts the others and sums their outage.
    """
    plant_day_key = list(FACILITY_FACT.key)
    unit_fact = materialize(
        _fact_from_feed(Landed(spark, data_dir), GENERATOR), "unit-fact"
    )
    latest_seq = unit_fact.groupBy(*plant_day_key).agg(F.max("seq").alias("kept_seq"))
    # Sum dropped values directly: subtracting a huge retained value from the total loses precision.
    dropped_outage = when(col("seq") < col("kept_seq"), col("outage"))
    return (
        salted_join(unit_fact, latest_seq, plant_day_key)
        .groupBy(*plant_day_key)
        .agg(
            max_by("generator", "seq").alias("generator"),
            max_by("outage", "seq").alias("outage"),
            (count("*") - 1).alias("units_dropped"),
            zeroifnull(F.sum(dropped_outage)).alias("outage_dropped"),
        )
    )
