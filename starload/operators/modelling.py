"""Transform raw records into silver rows, and silver rows into dimension and fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload.datasets import GOLD_COLUMN_NAMES, FACILITY_DIM, RECORD_KEYS, DatasetSpec
from starload.functions.casts import is_valid_period, parse_outage, parse_period
from starload.functions.values import any_of
from starload.operators.joins import salted_join
from starload.operators.merging import latest_per_key
from starload.operators.validation import record_faults


def conform_to_silver(records: DataFrame) -> DataFrame:
    """Conform raw records to the silver schema: all six fields, with a numeric `outage`.

    Missing fields are added as nulls. Other columns, such as `seq`, pass through.
    """
    missing_columns = [name for name in RECORD_KEYS if name not in records.columns]
    conformed = records.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("string"))
    )
    return conformed.withColumn("outage", parse_outage(col("outage")))


def filter_loadable_rows(silver: DataFrame, dataset: DatasetSpec) -> DataFrame:
    """Return the silver rows that pass validation for the gold tables."""
    return silver.filter(~any_of(list(record_faults(dataset).values())))


def to_gold_columns(silver: DataFrame) -> DataFrame:
    """Rename silver columns to their gold names and parse `period` as a date (null if invalid)."""
    return silver.withColumn("period", parse_period(col("period"))).withColumnsRenamed(
        GOLD_COLUMN_NAMES
    )


def filter_complete_keys(silver: DataFrame, dataset: DatasetSpec) -> DataFrame:
    """Return the rows with a complete primary key, in the `to_gold_columns` schema."""
    valid_rows = silver.filter(is_valid_period(col("period")))
    for name in dataset.id_fields:
        valid_rows = valid_rows.filter(col(name).isNotNull())
    valid_rows = valid_rows.withColumn("period", col("period").try_cast("date"))
    return valid_rows.withColumnsRenamed(GOLD_COLUMN_NAMES)


def build_fact(
    silver: DataFrame, dataset: DatasetSpec, key: Sequence[str] | None = None
) -> DataFrame:
    """Build the dataset's fact rows from the latest record per key, retaining its `seq`.

    Pass a subset of the primary key as `key` to deduplicate at a coarser grain.
    """
    order_columns = _recency_columns(silver)
    rows = filter_complete_keys(silver, dataset).select(
        *dataset.fact.columns, *order_columns
    )
    return latest_per_key(rows, key or dataset.fact.key, order_columns)


def build_dimension(records: DataFrame) -> DataFrame:
    """Build one row per plant with the name (even if null) and `seq` of its latest record."""
    order_columns = _recency_columns(records)
    # Group by name first so the large aggregation stays a hash aggregate: a string in the
    # aggregation buffer would force a sort aggregate.
    plant_names = (
        records.withColumnsRenamed(GOLD_COLUMN_NAMES)
        .filter(col("facility_id").isNotNull())
        .groupBy(*FACILITY_DIM.columns, *order_columns[:-1])
        .agg(F.max("seq").alias("seq"))
    )
    return latest_per_key(plant_names, FACILITY_DIM.key, order_columns)


def with_facility_names(rows: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """Add `plant_name`, which is null for plants missing from the dimension."""
    return salted_join(
        rows, facility_dim.select(*FACILITY_DIM.columns), FACILITY_DIM.key, "left"
    )


def _recency_columns(records: DataFrame) -> list[str]:
    return ["run_id", "seq"] if "run_id" in records.columns else ["seq"]
