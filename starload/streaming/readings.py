"""Streaming jobs that maintain the latest value of each reading and the tables derived from it.

For each reading, the stored record with the highest `seq` wins, so neither a late record nor a
retried batch can undo a correction. Records are partitioned by date, and a batch writes only to
the affected days or months.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from starload.datasets import (
    BY_MONTH,
    FACILITY,
    GENERATOR,
    FACILITY_FACT,
    FACILITY_DIM,
    GENERATOR_KEY,
    GENERATOR_FACT,
    TableSpec,
)
from starload.functions.values import is_period_in
from starload.operators.dealing import group_sizes_from_counts
from starload.operators.merging import (
    latest_per_key,
    latest_per_key_bounded,
    union_by_name,
)
from starload.operators.modelling import (
    build_dimension,
    conform_to_silver,
    filter_complete_keys,
    filter_loadable_rows,
)
from starload.operators.series import daily_window
from starload.plans.load.incremental import stage_merge, affected_partitions
from starload.plans.load.refresh import read_fact_with_names
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.warehouse import Warehouse
from starload.streaming.batches import append_once
from starload.streaming.replay import replay

# Each day's units are hashed into this many buckets, one for each bit of a long bitmask.
UNIT_BUCKETS = 64

_CELL_KEY = ("period", "unit_bucket")

UNIT_LOG = TableSpec(
    "unit_log",
    {**GENERATOR_FACT.columns, "seq": "bigint", "unit_bucket": "int"},
    _CELL_KEY,
    BY_MONTH,
)
PLANT_READINGS = replace(FACILITY_FACT.with_source_seq(), name="plant_readings")

FLEET_TOTALS = TableSpec(
    "fleet_totals",
    {
        "period": "date",
        "units": "bigint",
        "units_out": "bigint",
        "units_unknown": "bigint",
        "outage_sum": "double",
        "peak_outage": "double",
    },
    key=("period",),
)

# The same table plus each day's partial aggregates per unit bucket.
_FLEET_CELLS = replace(
    FLEET_TOTALS,
    columns={
        **FLEET_TOTALS.columns,
        "cells": f"array<struct<unit_bucket int, {FLEET_TOTALS.ddl}>>",
    },
)

OUTAGE_ALERTS = TableSpec(
    "outage_alerts",
    {
        "facility_id": "string",
        "period": "date",
        "alert": "string",
        "previous_period": "date",
        "outage": "double",
    },
    key=("facility_id", "period"),
    split=BY_MONTH,
)


def upsert_star(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert unit records into the gold star schema: the dimension first, then the unit fact.

    Every action on a batch reads and parses it in full, so a single summary provides its days,
    row counts and facility names.
    """
    dimension = warehouse.gold(FACILITY_DIM.with_source_seq())
    fact = warehouse.gold(GENERATOR_FACT.with_source_seq())

    @scratch_scope()
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        summary = materialize(_count_by_day_and_name(batch_df), "summary")
        daily_counts = summary.dropna(subset="period")
        table, partitions = affected_partitions(fact, daily_counts)
        if partitions:
            sizes = group_sizes_from_counts(batch_df, GENERATOR_FACT.key, daily_counts)
            merges = [
                (dimension, build_dimension(summary)),
                (table, batch_df, partitions, sizes),
            ]
            staged_dim, staged_fact = concurrently(
                warehouse.spark, lambda args: stage_merge(*args), merges
            )
            dimension.publish(staged_dim)
            fact.publish(staged_fact)

    return filter_complete_keys(
        filter_loadable_rows(conform_to_silver(feed), GENERATOR), GENERATOR
    ).writeStream.foreachBatch(process_batch)


def _count_by_day_and_name(records: DataFrame) -> DataFrame:
    """Return the record count and max `seq` per day and, separately, per facility and name."""
    grouped = records.groupingSets(
        [["period"], list(FACILITY_DIM.columns)], "period", *FACILITY_DIM.columns
    )
    return grouped.agg(count("*").alias("count"), F.max("seq").alias("seq"))


def total_fleet(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily fleet totals. A correction replaces the old value, including in the peak.

    A maximum cannot be retracted by subtraction, so records are appended to a log from which a
    batch recomputes the affected cells. A cell is one unit bucket on one day, so the date range
    bounds the number of cells. Daily totals are rolled up from the cells.
    """
    log = warehouse.table("silver", UNIT_LOG)
    totals = warehouse.report(_FLEET_CELLS)
    bucket_bit = expr("shiftleft(1L, unit_bucket)")
    is_affected = zeroifnull("buckets").bitwiseAND(bucket_bit) != 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary = (
            batch_df.groupBy("period")
            .agg(bit_or(bucket_bit).alias("buckets"))
            .toArrow()
        )
        if days := summary["period"].to_pylist():
            append_once({log: batch_df}, batch_id)
            months = {day.replace(day=1).isoformat() for day in days}
            bucket_masks = broadcast(warehouse.spark.createDataFrame(summary))
            log_df = (
                log.read(months).filter(is_period_in(days)).join(bucket_masks, "period")
            )
            recomputed = _cell_totals(
                latest_per_key_bounded(
                    log_df.filter(is_affected), GENERATOR_FACT.key, ["seq"]
                )
            )
            existing = (
                totals.read()
                .select(inline("cells"))
                .join(bucket_masks, "period", "left")
            )
            totals.overwrite(
                _day_totals(union_by_name([existing.filter(~is_affected), recomputed]))
            )

    bucket = pmod(F.hash(*GENERATOR_KEY), lit(UNIT_BUCKETS))
    records = filter_complete_keys(conform_to_silver(feed), GENERATOR).withColumn(
        "unit_bucket", bucket
    )
    return records.select(*UNIT_LOG.columns).writeStream.foreachBatch(process_batch)


def _cell_totals(readings: DataFrame) -> DataFrame:
    outage = col("outage")
    return readings.groupBy(*_CELL_KEY).agg(
        count("*").alias("units"),
        count_if(outage > 0).alias("units_out"),
        count_if(outage.isNull()).alias("units_unknown"),
        F.sum(outage).alias("outage_sum"),
        F.max(outage).alias("peak_outage"),
    )


def _day_totals(cells: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("units", "units_out", "units_unknown", "outage_sum")
    ]
    cell_array = collect_list(struct("unit_bucket", *FLEET_TOTALS.columns)).alias(
        "cells"
    )
    return cells.groupBy("period").agg(
        *sums, F.max("peak_outage").alias("peak_outage"), cell_array
    )


def raise_alerts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a table of alerts for the days on which facility outages started and ended.

    For each facility in a batch, alerts are recomputed from its earliest day in that batch onward,
    which retracts any that late or corrected records have invalidated. Only month partitions with
    changed alerts are rewritten.
    """
    readings = warehouse.table("silver", PLANT_READINGS)
    alerts = warehouse.report(OUTAGE_ALERTS)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table, partitions = affected_partitions(readings, batch_df)
        if not partitions:
            return
        table.publish(stage_merge(table, batch_df, partitions))
        facilities = batch_df.groupBy("facility_id").agg(F.min("period").alias("since"))
        changes = _alert_changes(
            readings.read(), alerts.read(), materialize(facilities, "plants")
        )
        changes = materialize(changes, "alert-changes")
        if months := alerts.parts_in(changes):
            unchanged = alerts.read(months).join(
                changes, [*OUTAGE_ALERTS.key], "left_anti"
            )
            alerts.overwrite(
                union_by_name([unchanged, changes.filter("raised")]), months
            )

    records = filter_complete_keys(conform_to_silver(feed), FACILITY).select(
        *FACILITY_FACT.columns, "seq"
    )
    return records.writeStream.foreachBatch(process_batch)


def _alert_changes(
    readings: DataFrame, alerts: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return the newly `raised` or retracted alerts of `facilities`, from their `since` date on."""
    is_affected = col("period") >= col("since")
    known_readings = readings.dropna(subset="outage").join(facilities, "facility_id")
    baseline = latest_per_key(
        known_readings.filter(~is_affected), FACILITY_DIM.key, ["period"]
    )
    recomputed = _state_changes(
        known_readings.filter(is_affected).unionByName(baseline)
    )
    existing = alerts.join(facilities, "facility_id").filter(is_affected)
    combined = union_by_name(
        [recomputed.withColumn("vote", lit(1)), existing.withColumn("vote", lit(-1))]
    )
    deltas = combined.groupBy(*OUTAGE_ALERTS.columns).agg(F.sum("vote").alias("vote"))
    return deltas.filter(col("vote") != 0).withColumn("raised", col("vote") > 0)


def _state_changes(readings: DataFrame) -> DataFrame:
    facility_window = daily_window(FACILITY_DIM.key)
    in_outage = col("outage") > 0
    with_previous = readings.withColumns(
        {
            "was_out": lag(in_outage).over(facility_window),
            "previous_period": lag("period").over(facility_window),
            "alert": when(in_outage, "started").otherwise("ended"),
        }
    )
    return with_previous.filter(in_outage != col("was_out")).select(
        *OUTAGE_ALERTS.columns
    )


def stream_star_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the unit feed into the gold star schema and return the fact with facility names."""
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(
        landing_zone, FACILITY_DIM, GENERATOR_FACT
    )
    tables = [GENERATOR.feed.without("outage_units")]
    replay(landing_zone, tables, upsert_star, warehouse)
    return read_fact_with_names(warehouse, GENERATOR)


def stream_fleet_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the unit feed and return the daily fleet totals with corrections applied."""
    warehouse = Warehouse(spark, target)
    tables = [GENERATOR.feed.without("facility_name", "outage_units")]
    replay(Landed(spark, data_dir), tables, total_fleet, warehouse)
    return warehouse.report(FLEET_TOTALS).read()


def stream_outage_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the facility feed and return the outage start and end alerts that remain valid."""
    warehouse = Warehouse(spark, target)
    tables = [FACILITY.feed.without("facility_name", "outage_units")]
    replay(Landed(spark, data_dir), tables, raise_alerts, warehouse)
    return warehouse.report(OUTAGE_ALERTS).read()
