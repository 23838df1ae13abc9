"""Incremental loads of gold tables, and a change preview for a full refresh."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by

from starload.datasets import (
    BY_DAY,
    BY_MONTH,
    FACILITY,
    GENERATOR,
    FACILITY_FACT,
    FACILITY_DIM,
    GENERATOR_FACT,
)
from starload.functions.values import date_literal, first_matching_label
from starload.operators.dealing import GroupSizes
from starload.operators.joins import salted_join
from starload.operators.merging import (
    latest_per_key,
    latest_per_key_bounded,
    union_by_name,
)
from starload.operators.modelling import (
    build_dimension,
    build_fact,
    conform_to_silver,
    filter_complete_keys,
    to_gold_columns,
)
from starload.sources.landed import Landed
from starload.storage.publishing import stage_plants
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.table import StagedWrite, Table
from starload.storage.warehouse import Warehouse

BACKFILL_FIRST_DAY = date(2024, 9, 15)
BACKFILL_LAST_DAY = date(2024, 11, 30)

_MIN_SEQ = -(2**63)
_MONTH_REWRITE_THRESHOLD_DAYS = 8


def affected_partitions(table: Table, updates_df: DataFrame) -> tuple[Table, list[str]]:
    """Return the fact table partitioned to limit rewrites, and the partitions to rewrite.

    Daily partitions are the default, so a month is split into days on its first correction. Whole
    months are rewritten only if `updates_df` affects enough days per month on average.
    """
    days = table.split_by(BY_DAY).parts_in(updates_df)
    months = sorted({f"{day[:-2]}01" for day in days})
    if len(days) >= _MONTH_REWRITE_THRESHOLD_DAYS * len(months):
        return table.split_by(BY_MONTH), months
    return table.split_by(BY_DAY), days


def stage_merge(
    table: Table,
    updates_df: DataFrame,
    partitions: Collection[str] | None = None,
    group_sizes: GroupSizes | None = None,
) -> StagedWrite:
    """Stage an upsert of typed records, keeping the row with the highest `source_seq` per key.

    The merge is idempotent, and rows with a null `source_seq` have the lowest precedence. If
    `partitions` is given, it must cover `updates_df`, and only those partitions are rewritten. If
    `group_sizes` is given for the incoming keys, existing rows are counted rather than sampled,
    because their keys are unique.
    """
    incoming_df = updates_df.withColumnRenamed("seq", "source_seq").select(
        *table.spec.columns
    )
    existing_df = table.read(partitions)
    combined_df = existing_df.unionByName(incoming_df)
    combined_df = combined_df.withColumn("rank", coalesce("source_seq", lit(_MIN_SEQ)))
    if table.spec.split not in (BY_DAY, BY_MONTH):
        return table.stage(
            latest_per_key(combined_df, table.spec.key, ["rank"]), partitions
        )
    if group_sizes:
        group_sizes = replace(
            group_sizes, total=group_sizes.total + existing_df.count()
        )
    # Fact keys start with the date, so one shuffle both deduplicates and range-partitions the rows.
    merged_df = latest_per_key_bounded(
        combined_df, table.spec.key, ["rank"], in_ranges=True, sizes=group_sizes
    )
    return table.taking_ranges().stage(merged_df, partitions)


def upsert_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert facilities from both feeds, generator feed last, and return each ID's change type."""
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(landing_zone, FACILITY_DIM)
    dim_table = warehouse.gold(FACILITY_DIM)
    candidates_df = union_by_name(
        build_dimension(landing_zone.read(dataset.feed)).withColumn(
            "turn", lit(priority)
        )
        for priority, dataset in enumerate((FACILITY, GENERATOR))
    )
    incoming_df = materialize(
        latest_per_key(candidates_df, FACILITY_DIM.key, ["turn"]).select(
            *FACILITY_DIM.columns
        ),
        "plants",
    )
    existing_df = dim_table.read()
    dim_table.publish(stage_plants(warehouse, incoming_df))

    old_df = existing_df.withColumnRenamed("plant_name", "old_name").withColumn(
        "existed", lit(True)
    )
    reported_df = incoming_df.select("facility_id", lit(True).alias("reported"))
    change_type = first_matching_label(
        {
            "inserted": col("existed").isNull(),
            "untouched": col("reported").isNull(),
            "same": col("plant_name").eqNullSafe(col("old_name")),
            "updated": lit(True),
        }
    )
    changes_df = (
        dim_table.read()
        .join(old_df, "facility_id", "left")
        .join(reported_df, "facility_id", "left")
    )
    return changes_df.select(
        *FACILITY_DIM.columns, "old_name", change_type.alias("change_type")
    )


def merge_fact_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the facility feed into its fact table, keeping history that an overwrite would lose.

    Facilities missing from the dimension are inserted first.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(
        landing_zone, FACILITY_DIM, FACILITY_FACT
    )
    dim_table, fact_table = (
        warehouse.gold(spec.with_source_seq()) for spec in (FACILITY_DIM, FACILITY_FACT)
    )
    updates_df = filter_complete_keys(
        conform_to_silver(landing_zone.read(FACILITY.feed)), FACILITY
    )

    new_facilities_df = build_dimension(updates_df).join(
        dim_table.read(), "facility_id", "left_anti"
    )
    dim_table.append(
        new_facilities_df.withColumn("source_seq", lit(None).cast("bigint"))
    )
    fact_table.publish(
        stage_merge(fact_table, updates_df, fact_table.parts_in(updates_df))
    )
    return fact_table.read()


@scratch_scope()
def backfill_period_range(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Backfill a date range of the generator fact from the feed, and return the full table.

    Only the monthly partitions overlapping the range are rewritten, in one atomic update. Readings
    for unknown facilities are dropped; if no readings remain, the table is left unchanged.
    """
    landing_zone = Landed(spark, data_dir)
    warehouse = Warehouse(spark, target).start_from(landing_zone, FACILITY_DIM)
    fact_table = warehouse.gold(GENERATOR_FACT)
    if not fact_table.exists():
        fact_table.overwrite(landing_zone.read(GENERATOR_FACT))

    # Valid periods sort correctly as strings, which allows predicate pushdown on the untyped feed.
    feed_df = landing_zone.read(GENERATOR.feed).filter(
        col("period").between(first_day.isoformat(), last_day.isoformat())
    )
    backfill_df = build_fact(conform_to_silver(feed_df), GENERATOR).drop("seq")
    matched_df = salted_join(
        backfill_df,
        warehouse.read(FACILITY_DIM),
        FACILITY_DIM.key,
        "left_semi",
        to_gold_columns(feed_df),
    )
    backfill_df = materialize(matched_df, "backfill")
    if not backfill_df.isEmpty():
        months = _months_between(first_day, last_day)
        in_range = col("period").between(
            date_literal(first_day), date_literal(last_day)
        )
        fact_table.overwrite(
            fact_table.read(months).filter(~in_range).unionByName(backfill_df), months
        )
    return fact_table.read()


def _months_between(first_day: date, last_day: date) -> list[str]:
    first_month, last_month = (
        day.year * 12 + day.month - 1 for day in (first_day, last_day)
    )
    return [
        date(month // 12, month % 12 + 1, 1).isoformat()
        for month in range(first_month, last_month + 1)
    ]


def refresh_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a full refresh of the generator fact would insert, update or delete."""
    landing_zone = Landed(spark, data_dir)
    existing_df = landing_zone.read(GENERATOR_FACT).withColumnRenamed(
        "outage", "old_outage"
    )
    incoming_df = filter_complete_keys(
        conform_to_silver(landing_zone.read(GENERATOR.feed)), GENERATOR
    ).select(*GENERATOR_FACT.columns, "seq")
    # One aggregation both selects the latest record per key and pairs it with the existing row.
    rows_by_key = union_by_name([existing_df, incoming_df]).groupBy(*GENERATOR_FACT.key)
    comparison_df = rows_by_key.agg(
        bool_or(col("seq").isNull()).alias("stored"),
        bool_or(col("seq").isNotNull()).alias("delivered"),
        F.max("old_outage").alias("old_outage"),
        max_by("outage", "seq").alias("new_outage"),
    )
    change_type = first_matching_label(
        {
            "insert": ~col("stored"),
            "delete": ~col("delivered"),
            "update": ~col("old_outage").eqNullSafe(col("new_outage")),
        }
    )
    changes_df = comparison_df.withColumn("change_type", change_type).dropna(
        subset="change_type"
    )
    return changes_df.select(
        *GENERATOR_FACT.key, "change_type", "old_outage", "new_outage"
    )
