"""Delivery metrics for the unit feed: late-arriving data, revisions and point-in-time totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from starload.datasets import GENERATOR, GENERATOR_FACT
from starload.functions.values import percentile_position
from starload.operators.dealing import aggregate_small_groups
from starload.operators.joins import salted_join
from starload.operators.modelling import conform_to_silver, filter_complete_keys
from starload.operators.ordering import (
    max_before,
    sort_into_blocks,
    sum_before,
    with_running_aggregates,
)
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

VINTAGE_LAG_DAYS = (2, 7, 30)

# A reading is due the day after its reporting period.
ON_TIME_DAYS = 1


def _unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unit records with complete keys and add `delay`, the days from period to arrival."""
    records = filter_complete_keys(
        conform_to_silver(Landed(spark, data_dir).read(GENERATOR.feed)), GENERATOR
    )
    return records.withColumn(
        "delay", datediff(col("received_at").cast("date"), "period")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the first-arrival delay of unit readings per plant, in days.

    Percentiles are exact. They are computed from a histogram of delays, which stays small
    regardless of how many readings a plant has.
    """
    delay, count = col("delay"), col("count")
    plant_window = Window.partitionBy("facility_id")

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") >= percentile_position(col("all"), percent), delay)
        )

    return (
        _unit_records(spark, data_dir)
        .groupBy(*GENERATOR_FACT.key)
        .agg(F.min(delay).alias("delay"))
        .groupBy("facility_id", delay)
        .count()
        .withColumn("so_far", F.sum(count).over(plant_window.orderBy(delay)))
        .withColumn("all", F.sum(count).over(plant_window))
        .groupBy("facility_id")
        .agg(
            F.sum(count).alias("readings"),
            F.sum(when(delay > ON_TIME_DAYS, count).otherwise(0)).alias(
                "late_readings"
            ),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def fleet_total_vintages(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = VINTAGE_LAG_DAYS
) -> DataFrame:
    """Return each day's total fleet outage as of each lag, in days.

    All lags are computed in one pass, using two aggregates per lag instead of duplicating records.
    """
    unit_aggs, daily_aggs = [], []
    for lag in lags:
        has_arrived = col("delay") < lag
        unit_aggs += [
            bool_or(has_arrived).alias(f"seen_{lag}"),
            max_by("outage", when(has_arrived, col("seq"))).alias(f"outage_{lag}"),
        ]
        daily_aggs.append(
            struct(
                lit(lag).alias("lag_days"),
                count_if(f"seen_{lag}").alias("units"),
                F.sum(f"outage_{lag}").alias("outage_sum"),
            )
        )
    key = GENERATOR_FACT.key
    records = _unit_records(spark, data_dir).select(*key, "seq", "outage", "delay")
    unit_vintages = aggregate_small_groups(
        records, key, lambda df: df.groupBy(*key).agg(*unit_aggs)
    )
    daily_vintages = unit_vintages.groupBy("period").agg(
        array(*daily_aggs).alias("vintages")
    )
    return daily_vintages.select("period", inline("vintages"))


def outage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that revised a unit's daily outage, with the old and new values."""
    key = list(GENERATOR_FACT.key)
    records = _unit_records(spark, data_dir).select(*key, "seq", "outage")
    # Revisions are rare, so filter to the revised keys before sorting.
    is_revised = (F.min("outage") < F.max("outage")) | F.count("outage").between(
        1, F.count("*") - 1
    )
    revised_keys = (
        records.groupBy(*key).agg(is_revised.alias("varies")).filter("varies")
    )
    history = salted_join(records, revised_keys, key, "left_semi").distinct()
    history = sort_into_blocks(materialize(history, "revised"), [*key, "seq"])

    order_by = ["place_in_block"]
    history = with_running_aggregates(
        history, key, order_by, previous=max_before(struct("seq", "outage"))
    )
    previous = col("previous")
    has_changed = ~previous["outage"].eqNullSafe(col("outage"))
    revisions = materialize(
        history.filter(previous.isNotNull() & has_changed), "revisions"
    )
    return with_running_aggregates(
        revisions, key, order_by, earlier=sum_before(lit(1))
    ).select(
        "seq",
        *key,
        (col("earlier") + 1).cast("int").alias("revision_no"),
        previous["seq"].alias("previous_seq"),
        previous["outage"].alias("old_outage"),
        col("outage").alias("new_outage"),
    )
