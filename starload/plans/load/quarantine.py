"""A load that quarantines invalid records instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from starload.datasets import GENERATOR, GENERATOR_FACT, TableSpec
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.modelling import (
    build_dimension,
    conform_to_silver,
    filter_loadable_rows,
    to_gold_columns,
)
from starload.operators.validation import record_fault
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage.publishing import replace_facts
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.warehouse import Warehouse

REJECTED_UNIT_RECORDS = TableSpec(
    "unit_records",
    {
        "seq": "bigint",
        "reason": "string",
        "period": "string",
        "facility": "string",
        "generator": "string",
        "outage": "string",
        "winner_seq": "bigint",
    },
)

# A valid period has only one string representation, so the raw value can be used in the key.
_RAW_KEY = ["period", "facility", "generator"]


@scratch_scope()
def load_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the latest valid generator records, and quarantine and return the rest.

    Nothing is published unless the loaded and quarantined counts reconcile with the feed.
    """
    feed_df = Landed(spark, data_dir).read(GENERATOR.feed)
    valid_df = filter_loadable_rows(feed_df, GENERATOR)
    warehouse = Warehouse(spark, target)
    quarantine_table = warehouse.table("quarantine", REJECTED_UNIT_RECORDS)

    latest_df = materialize(_latest_per_key(valid_df), "winners")
    staged_rejects = quarantine_table.stage(_rejected_records(feed_df, latest_df))
    dfs_to_count = [
        feed_df.select("seq").distinct(),
        latest_df,
        quarantine_table.preview(staged_rejects),
    ]
    source_count, loaded_count, quarantined_count = concurrently(
        spark, lambda df: df.count(), dfs_to_count
    )
    if loaded_count + quarantined_count != source_count:
        staged_rejects.discard()
        raise RuntimeError(
            f"{loaded_count} loaded and {quarantined_count} quarantined of {source_count} records"
        )
    quarantine_table.publish(staged_rejects)
    replace_facts(
        warehouse,
        {GENERATOR_FACT: to_gold_columns(latest_df)},
        build_dimension(valid_df),
    )
    return quarantine_table.read()


def _latest_per_key(valid_df: DataFrame) -> DataFrame:
    """Return each key's latest outage, its `winner_seq`, and whether it superseded any record."""
    rows_by_key = conform_to_silver(valid_df).groupBy(*_RAW_KEY)
    return rows_by_key.agg(
        max_by("outage", "seq").alias("outage"),
        F.max("seq").alias("winner_seq"),
        (F.min("seq") < F.max("seq")).alias("contested"),
    )


def _rejected_records(feed_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the distinct invalid or superseded records, with their rejection `reason`."""
    duplicate_keys_df = latest_df.filter("contested").select(*_RAW_KEY, "winner_seq")
    superseded_df = (
        salted_join(
            filter_loadable_rows(feed_df, GENERATOR),
            duplicate_keys_df,
            _RAW_KEY,
            counted_in=feed_df,
        )
        .filter(col("seq") < col("winner_seq"))
        .withColumn("reason", lit("superseded"))
    )
    invalid_df = feed_df.withColumn("reason", record_fault(GENERATOR)).dropna(
        subset="reason"
    )
    return (
        union_by_name([superseded_df, invalid_df])
        .select(*REJECTED_UNIT_RECORDS.columns)
        .distinct()
    )
