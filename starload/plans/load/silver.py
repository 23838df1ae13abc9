"""The silver layer: one table per dataset, all sharing the same schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starload.datasets import DATASETS, RECORD_KEYS, DatasetSpec
from starload.operators.merging import union_by_name
from starload.operators.modelling import conform_to_silver
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def write_silver(warehouse: Warehouse, dataset: DatasetSpec, raw_df: DataFrame) -> bool:
    """Conform `raw_df` and overwrite the dataset's silver table, unless the input is empty.

    Returns whether the table was overwritten.
    """
    if "run_id" not in raw_df.columns:
        raw_df = raw_df.withColumn("run_id", lit(None).cast("bigint"))
    table = warehouse.silver(dataset)
    staged_write = table.stage(conform_to_silver(raw_df))
    if table.preview(staged_write).isEmpty():
        logger.warning(
            "no records to load for %s; its tables stay as they are", dataset.name
        )
        staged_write.discard()
        return False
    table.publish(staged_write)
    return True


def load_silver_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every row of each feed to its silver table, and return the union of all three."""
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def load_dataset(dataset: DatasetSpec) -> DataFrame:
        write_silver(warehouse, dataset, landing_zone.read(dataset.feed))
        silver_df = warehouse.silver(dataset).read()
        return silver_df.select(lit(dataset.name).alias("dataset"), "seq", *RECORD_KEYS)

    return union_by_name(concurrently(spark, load_dataset, DATASETS))
