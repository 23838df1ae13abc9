"""Display-ready tables for every filter option in the dashboard and the monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from starload.datasets import DATASETS, FACILITY, DatasetSpec
from starload.functions.text import label, megawatt_text
from starload.operators.merging import union_by_name
from starload.operators.ordering import top_rows
from starload.plans.serve.single import DEFAULT_LIMIT, DataRequest, query_dataset
from starload.plans.serve.views import Star, read_dataset, newest_first
from starload.sources.landed import Landed

_LABELS = {"plant_name": "plant_label", "generator": "generator_label"}


def with_display_columns(df: DataFrame) -> DataFrame:
    """Add `outage_text`, plus `plant_label` and `generator_label` where their source columns exist."""
    labels = {
        label_name: label(col(name))
        for name, label_name in _LABELS.items()
        if name in df.columns
    }
    return df.withColumns({**labels, "outage_text": megawatt_text(col("outage"))})


def dashboard_pages(star: Star) -> DataFrame:
    """Return the first 100 rows per dataset and day, formatted for display."""

    def build_first_pages(dataset: DatasetSpec) -> DataFrame:
        df = read_dataset(star, dataset.name)
        order = newest_first(dataset.fact)
        pages = with_display_columns(
            top_rows(df, ["period"], order, DEFAULT_LIMIT, "row_no")
        )
        return pages.withColumn("dataset", lit(dataset.name))

    pages = union_by_name(map(build_first_pages, DATASETS))
    return pages.select("dataset", "period", "row_no", *_LABELS.values(), "outage_text")


def monitor_pages(star: Star) -> DataFrame:
    """Return the latest 100 readings per plant and overall (null `selected_id`), formatted for display."""
    df = read_dataset(star, FACILITY.name).withColumn("selected_id", col("facility_id"))
    per_plant = top_rows(df, ["facility_id"], [desc("period")], DEFAULT_LIMIT, "row_no")
    pages = with_display_columns(
        union_by_name([per_plant, query_dataset(star, DataRequest(FACILITY.name))])
    )
    return pages.select("selected_id", "row_no", "period", "plant_label", "outage_text")


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's first page for every dataset and day, labelled and formatted."""
    return dashboard_pages(Landed(spark, data_dir))


def monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monitor's table for every option in its plant selector, labelled and formatted."""
    return monitor_pages(Landed(spark, data_dir))
