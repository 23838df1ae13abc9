"""Outage trends: rollups, rolling windows, daily and yearly changes, and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
    zeroifnull,
)

from starload.datasets import (
    NATIONAL_FACT,
    FACILITY_FACT,
    FACILITY_DIM,
    GENERATOR_KEY,
    GENERATOR_FACT,
)
from starload.functions.values import finite_or_null, lost_mwh, month_start, safe_divide
from starload.operators.series import (
    daily_window,
    epoch_day,
    known_readings,
    adjacent_day_outage,
)
from starload.sources.landed import Landed

# Means at or below this threshold display as zero and are not used as ratio denominators.
MIN_BASE_MW = 0.0005


def outage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings and lost energy by unit, plant and fleet, per month, year and overall.

    All nine grouping sets use monthly unit aggregates, so each reading is aggregated only once.
    """
    outage = finite_or_null(col("outage"))
    date_parts = {"period_year": year("period"), "period_month": F.month("period")}
    unit_months = (
        Landed(spark, data_dir)
        .read(GENERATOR_FACT)
        .withColumns(date_parts)
        .groupBy(*GENERATOR_KEY, *date_parts)
        .agg(
            count("*").alias("rows"),
            count(outage).alias("known"),
            F.sum(outage).alias("total"),
            F.max(outage).alias("peak"),
        )
    )
    grouping_sets = [
        [*GENERATOR_KEY[:key_depth], *list(date_parts)[:date_depth]]
        for key_depth in range(3)
        for date_depth in range(3)
    ]
    return unit_months.groupingSets(grouping_sets, *GENERATOR_KEY, *date_parts).agg(
        F.sum("rows").alias("readings"),
        F.sum("known").alias("known_readings"),
        lost_mwh(F.sum("total")).alias("lost_mwh"),
        safe_divide(F.sum("total"), F.sum("known")).alias("mean_outage"),
        F.max("peak").alias("peak_outage"),
    )


def rolling_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 30-calendar-day statistics and YTD lost energy per plant reading."""
    plant_window = Window.partitionBy("facility_id").orderBy("day")
    window_7d = plant_window.rangeBetween(-6, 0)
    window_30d = plant_window.rangeBetween(-29, 0)
    ytd_window = daily_window(["facility_id", "year"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    readings = Landed(spark, data_dir).read(FACILITY_FACT)
    readings = readings.withColumns(
        {
            "day": epoch_day(),
            "year": year("period"),
            "outage": finite_or_null(col("outage")),
        }
    )
    rolling_stats = readings.withColumns(
        {
            "mean_7d": avg("outage").over(window_7d),
            "mean_30d": avg("outage").over(window_30d),
            "peak_30d": F.max("outage").over(window_30d),
            "known_30d": count("outage").over(window_30d).cast("int"),
        }
    )
    return rolling_stats.select(
        "facility_id",
        "period",
        "mean_7d",
        "mean_30d",
        "peak_30d",
        "known_30d",
        lost_mwh(F.sum("outage").over(ytd_window)).alias("ytd_mwh"),
    )


def daily_outage_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the day-over-day change in fleet outage into operational and reporting changes.

    Five components reconcile `opening_mw` to `closing_mw`: units that started or stopped reporting
    known readings, units whose outage started or ended, and units whose value changed without a
    state change. A day on which all units stop reporting closes at 0.
    """
    before = col("before")
    after = col("after")
    period = col("period")
    fact = Landed(spark, data_dir).read(GENERATOR_FACT)
    readings = known_readings(fact).withColumns(
        {
            "before": adjacent_day_outage(GENERATOR_KEY, -1),
            "tomorrow": adjacent_day_outage(GENERATOR_KEY, 1),
        }
    )
    # If the next day has no reading, emit an extra row for it to record the unit dropping out.
    day_offset = explode(sequence(lit(0), col("tomorrow").isNull().cast("int")))
    is_reading_day = col("days_on") == 0
    transitions = readings.withColumn("days_on", day_offset).select(
        date_add(period, "days_on").alias("period"),
        when(is_reading_day, before).otherwise(col("outage")).alias("before"),
        when(is_reading_day, col("outage")).alias("after"),
    )
    components = {
        "joined_mw": before.isNull(),
        "dropped_mw": after.isNull(),
        "went_out_mw": (before <= 0) & (after > 0),
        "came_back_mw": (before > 0) & (after <= 0),
        "moved_mw": (before > 0) == (after > 0),
    }
    delta = zeroifnull(after) - zeroifnull(before)
    daily_totals = transitions.groupBy(period).agg(
        zeroifnull(F.sum(before)).alias("opening_mw"),
        *[
            F.sum(when(condition, delta).otherwise(0.0)).alias(name)
            for name, condition in components.items()
        ],
        zeroifnull(F.sum(after)).alias("closing_mw"),
    )
    return daily_totals.filter(period <= fact.agg(F.max(period)).scalar())


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's monthly mean outage year over year, alongside the national ratio."""
    landing_zone = Landed(spark, data_dir)
    plant_yoy = _compare_to_prior_year(
        landing_zone.read(FACILITY_FACT), FACILITY_DIM.key, "plant_ratio"
    )
    national_yoy = _compare_to_prior_year(
        landing_zone.read(NATIONAL_FACT), (), "national_ratio"
    )
    joined = plant_yoy.join(
        national_yoy.select("month_start", "national_ratio"), "month_start", "left"
    )
    return joined.select(*plant_yoy.columns, "national_ratio")


def _compare_to_prior_year(
    fact: DataFrame, series_key: Sequence[str], ratio_name: str
) -> DataFrame:
    month = col("month_start")
    mean = col("mean_outage")
    prior_mean = col("prior_mean")
    month_window = Window.partitionBy(*series_key, F.month(month)).orderBy(month)
    has_prior_year = year(month) - year(lag(month).over(month_window)) == 1
    return (
        known_readings(fact)
        .groupBy(*series_key, month_start(col("period")).alias("month_start"))
        .agg(avg("outage").alias("mean_outage"))
        .withColumn("prior_mean", when(has_prior_year, lag(mean).over(month_window)))
        .withColumn(ratio_name, when(prior_mean > MIN_BASE_MW, mean / prior_mean))
    )


def fill_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing days between each plant's first and last known reading.

    Each known reading is exploded into the days up to the next one, avoiding a calendar join.
    """
    plant_window = daily_window(FACILITY_DIM.key)
    outage = col("outage")
    step = col("step")
    span = coalesce(datediff(lead("period").over(plant_window), "period"), lit(1))
    interpolated = outage + (col("next_outage") - outage) * step / col("span")
    return (
        known_readings(Landed(spark, data_dir).read(FACILITY_FACT))
        .withColumns({"span": span, "next_outage": lead(outage).over(plant_window)})
        .withColumn("step", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "facility_id",
            date_add("period", step).alias("period"),
            when(step == 0, outage).otherwise(interpolated).alias("outage"),
            (step > 0).alias("filled"),
        )
    )
