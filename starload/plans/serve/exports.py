"""Export full datasets to downstream systems as stable pages or monthly CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starload.datasets import (
    BY_MONTH,
    FACILITY,
    GENERATOR,
    FACILITY_FACT,
    GENERATOR_FACT,
)
from starload.operators.ordering import with_row_position
from starload.plans.serve.single import MAX_LIMIT
from starload.plans.serve.views import read_dataset, newest_first
from starload.sources.landed import Landed
from starload.storage.files import NewFolder
from starload.storage.scratch import scratch_folder

_EXPORT_SCHEMA = "month_start date, period date, facility_id string, plant_name string, outage double"

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# if `nullValue` is a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": uuid.uuid4().hex,
}


def export_outage_pages(
    spark: SparkSession, data_dir: str, page_size: int = MAX_LIMIT
) -> DataFrame:
    """Return every generator reading with its page offset and row number in pagination order."""
    df = read_dataset(Landed(spark, data_dir), GENERATOR.name)
    index_in_page = col("position") % page_size
    return with_row_position(df, newest_first(GENERATOR_FACT)).select(
        (col("position") - index_in_page).alias("page_offset"),
        (index_in_page + 1).cast("int").alias("row_no"),
        *df.columns,
    )


def export_monthly_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export plant readings with plant names as CSV partitioned by month, and read them back.

    Partitions are published to `<target>/month_start=<day>` only after all of them have been staged.
    Any previous export is moved to a hidden `_replaced-<id>` backup folder.
    """
    target = target or scratch_folder(spark, "export")
    month_column = BY_MONTH.name
    df = read_dataset(Landed(spark, data_dir), FACILITY.name)
    by_month = df.withColumn(month_column, expr(BY_MONTH.expression)).hint(
        "rebalance", month_column
    )
    writer = by_month.sortWithinPartitions(
        month_column, *FACILITY_FACT.key
    ).write.options(**_CSV_DIALECT)
    staging = NewFolder(spark, target, "_unfinished")

    def list_partitions(folder: str) -> list[str]:
        return [
            name
            for name in staging.names(folder)
            if name.startswith(f"{month_column}=")
        ]

    try:
        writer.partitionBy(month_column).csv(staging.path, "append")
        if existing_partitions := list_partitions(target):
            backup = NewFolder(spark, target, "_replaced")
            for name in existing_partitions:
                backup.move(f"{target}/{name}", f"{backup.path}/{name}")
        for name in list_partitions(staging.path):
            staging.move(f"{staging.path}/{name}", f"{target}/{name}")
    finally:
        staging.remove()
    reader = spark.read.schema(_EXPORT_SCHEMA).options(
        **_CSV_DIALECT, **_CSV_READ_OPTIONS
    )
    return reader.csv(target).select(month_column, *df.columns)
