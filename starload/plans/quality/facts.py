"""Reconciliation, gap detection and outlier checks for the published fact tables.

Null, NaN and infinite outages are treated as unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from starload.datasets import (
    NATIONAL_FACT,
    FACILITY_FACT,
    FACILITY_DIM,
    GENERATOR_KEY,
    GENERATOR_FACT,
    TableSpec,
)
from starload.functions.values import (
    finite_or_null,
    first_matching_label,
    is_finite,
    percentile_position,
    safe_divide,
)
from starload.operators.merging import union_by_name
from starload.operators.series import daily_window, known_readings
from starload.sources.landed import Landed

# Values are published to three decimals, so smaller differences are rounding error.
TOLERANCE_MW = 0.0005

# A unit's baseline is this percentile of its positive readings, given a minimum sample size.
BASELINE_PERCENTILE = 90
BASELINE_MIN_OUTAGES = 20
OUTLIER_FACTOR = 2


def _align_for_union(
    landing_zone: Landed, spec: TableSpec, column_name: str
) -> DataFrame:
    """Read a fact table for a union, moving `outage` to `column_name` (null if not finite)."""
    return (
        landing_zone.read(spec)
        .withColumn(column_name, finite_or_null(col("outage")))
        .drop("outage")
    )


def reconcile_generators_to_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant-days whose reported outage does not reconcile with the sum of the units."""
    landing_zone = Landed(spark, data_dir)
    combined = union_by_name(
        [
            _align_for_union(landing_zone, FACILITY_FACT, "plant"),
            _align_for_union(landing_zone, GENERATOR_FACT, "unit"),
        ]
    )
    plant_days = combined.groupBy(*FACILITY_FACT.key).agg(
        bool_or(col("generator").isNull()).alias("has_plant_row"),
        F.max("plant").alias("plant_outage"),
        count("generator").alias("units"),
        count("unit").alias("known_units"),
        F.sum("unit").alias("unit_sum"),
    )
    plant_outage = col("plant_outage")
    unit_count = col("units")
    problem = first_matching_label(
        {
            "no_plant_row": ~col("has_plant_row"),
            "no_unit_rows": unit_count == 0,
            "unknown_value": plant_outage.isNull() | (col("known_units") < unit_count),
            "mismatch": F.abs(plant_outage - col("unit_sum")) > TOLERANCE_MW,
        }
    )
    findings = plant_days.withColumn("problem", problem).dropna(subset="problem")
    return findings.select(
        *FACILITY_FACT.key, "problem", plant_outage, unit_count, "unit_sum"
    )


def reconcile_plants_to_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily national outage with plant-level and unit-level totals and coverage."""
    landing_zone = Landed(spark, data_dir)
    grains = {"national": NATIONAL_FACT, "plant": FACILITY_FACT, "unit": GENERATOR_FACT}
    national_outage = F.max("national")
    measures = [national_outage.alias("national_outage")]
    for grain in ("plant", "unit"):
        measures += [
            count(grain).alias(f"{grain}s"),
            F.sum(grain).alias(f"{grain}_sum"),
            safe_divide(F.sum(grain), national_outage).alias(f"{grain}_coverage"),
        ]
    combined = union_by_name(
        _align_for_union(landing_zone, spec, grain) for grain, spec in grains.items()
    )
    return combined.groupBy("period").agg(*measures)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch, where a unit's rows are missing or its outage is unknown.

    A gap ends the day before a known reading, or at the unit's last row. No date spine is built.
    """
    unit_window = daily_window(GENERATOR_KEY)
    period = col("period")
    is_known = is_finite(col("outage"))
    preceding_window = unit_window.rowsBetween(Window.unboundedPreceding, -1)
    readings = (
        Landed(spark, data_dir)
        .read(GENERATOR_FACT)
        .withColumn("row_no", row_number().over(unit_window))
    )
    readings = readings.withColumns(
        {
            "first_day": first(period).over(unit_window),
            "is_last": lead(period).over(unit_window).isNull(),
            "known_day": F.max(when(is_known, period)).over(preceding_window),
            "known_row_no": F.max(when(is_known, col("row_no"))).over(preceding_window),
        }
    )
    end_offset = is_known.eqNullSafe(True).cast("int")
    gap_start = coalesce(date_add("known_day", 1), "first_day")
    gap_end = date_sub(period, end_offset)
    gap_days = datediff(gap_end, gap_start) + 1
    unknown_row_count = col("row_no") - zeroifnull("known_row_no") - end_offset
    return readings.filter((is_known | col("is_last")) & (gap_days > 0)).select(
        *GENERATOR_KEY,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        gap_days.alias("gap_days"),
        (gap_days - unknown_row_count).alias("absent_days"),
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each plant's unit gaps into the fewest date ranges, with counts of missing readings.

    Gaps are aggregated into daily changes in the number of open gaps, so the sort size is bounded
    by the date range regardless of how many units a plant has.
    """
    boundaries = create_map(lit(1), "gap_start", lit(-1), date_add("gap_end", 1))
    plant_window = daily_window(FACILITY_DIM.key)
    open_gap_count = col("units")
    return (
        reporting_gaps(spark, data_dir)
        .select("facility_id", explode(boundaries).alias("change", "period"))
        .groupBy(*FACILITY_FACT.key)
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "units": F.sum("change").over(plant_window),
                "until": lead("period").over(plant_window),
            }
        )
        .withColumn("stretch", count_if(open_gap_count == 0).over(plant_window))
        .filter(open_gap_count > 0)
        .groupBy("facility_id", "stretch")
        .agg(
            F.min("period").alias("first_day"),
            date_sub(F.max("until"), 1).alias("last_day"),
            F.sum(open_gap_count * datediff("until", "period")).alias(
                "lacking_readings"
            ),
            F.max(open_gap_count).alias("peak_units"),
        )
        .drop("stretch")
    )


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit readings that are negative or more than twice the unit's baseline."""
    outage = col("outage")
    baseline = col("usual_high")
    unit_window = Window.partitionBy(*GENERATOR_KEY)
    outage_count = count_if(outage > 0)
    reaches_percentile = col("up_to") >= percentile_position(
        col("outages"), BASELINE_PERCENTILE
    )
    is_baseline_candidate = reaches_percentile & (
        col("outages") >= BASELINE_MIN_OUTAGES
    )
    exceeds_threshold = outage > OUTLIER_FACTOR * baseline
    reason = first_matching_label(
        {"negative": outage < 0, "too_high": exceeds_threshold}
    )
    return (
        known_readings(Landed(spark, data_dir).read(GENERATOR_FACT))
        .filter(outage != 0)
        .withColumn("up_to", outage_count.over(unit_window.orderBy(outage)))
        .withColumn("outages", outage_count.over(unit_window))
        .withColumn(
            "usual_high", F.min(when(is_baseline_candidate, outage)).over(unit_window)
        )
        .select(*GENERATOR_FACT.columns, baseline, reason.alias("reason"))
        .dropna(subset="reason")
    )
