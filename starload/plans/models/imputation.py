"""Imputation of missing outage values in the generator fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofmonth,
    greatest,
    last,
    lit,
    percentile,
    struct,
    when,
    zeroifnull,
)

from starload.datasets import FACILITY_FACT, FACILITY_DIM, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.values import finite_or_null
from starload.operators.dealing import repartition_by_key, short_scans
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.series import daily_window, known_readings, next_non_null
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

HOLDOUT_DAY_OF_MONTH = 15

# Keeps the uncertainty positive between equal neighbours, so a residual can still be allocated.
_MIN_UNCERTAINTY_MW = 0.01


def impute_unit_outage(
    spark: SparkSession, data_dir: str, hidden_day: int | None = HOLDOUT_DAY_OF_MONTH
) -> DataFrame:
    """Impute all unknown unit outages, plus one holdout day per month for evaluation.

    Missing values are linearly interpolated between the unit's nearest known readings. The residual
    between the plant's reported outage and the sum of its units is then allocated to that day's
    missing values, in proportion to the difference between each one's neighbours. Units need not
    sum to their plant, so the residual is centred on its median and shrunk as its spread grows.
    """
    landing_zone = Landed(spark, data_dir)
    plant_day_key = list(FACILITY_FACT.key)
    actual = col("actual_outage")
    observed = col("seen")
    uncertainty = col("doubt")
    units = (
        landing_zone.read(GENERATOR_FACT)
        .withColumn("actual_outage", finite_or_null(col("outage")))
        .withColumn("seen", when(~dayofmonth("period").eqNullSafe(hidden_day), actual))
    )
    with short_scans(units):
        interpolated = materialize(
            _interpolate_missing(repartition_by_key(units, GENERATOR_KEY)), "blanks"
        )

    plants = known_readings(landing_zone.read(FACILITY_FACT))
    components = [
        plants.select(*plant_day_key, col("outage").alias("plant")),
        units.select(*plant_day_key, observed.alias("explained")),
        interpolated.select(
            *plant_day_key, col("on_the_line").alias("explained"), uncertainty
        ),
    ]
    combined = union_by_name(components)
    residual = F.max("plant") - F.sum("explained")
    plant_days = repartition_by_key(combined, plant_day_key).groupBy(*plant_day_key)
    plant_days = plant_days.agg(
        residual.alias("remainder"), F.sum(uncertainty).alias("doubt")
    )
    with short_scans(units):
        factors = materialize(
            _allocation_factors(
                repartition_by_key(plant_days, FACILITY_DIM.key, counted_in=combined)
            ),
            "shares",
        )

    corrected = finite_or_null(col("on_the_line") + uncertainty * col("share"))
    estimate = greatest(F.round(coalesce(corrected, "on_the_line"), 6), lit(0.0))
    return salted_join(
        interpolated, factors, plant_day_key, "left", may_broadcast=False
    ).select(*GENERATOR_KEY, "period", estimate.alias("estimated_outage"), actual)


def _allocation_factors(plant_days: DataFrame) -> DataFrame:
    """Return the correction per megawatt of uncertainty for each plant-day with missing values."""
    quartiles = percentile("remainder", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*FACILITY_DIM.key)
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    uncertainty = col("doubt")
    shrinkage_factor = uncertainty**2 / (uncertainty**2 + (q3 - q1) ** 2)
    allocation_factor = shrinkage_factor * (col("remainder") - median) / uncertainty
    with_quartiles = plant_days.withColumn("quartiles", quartiles)
    return with_quartiles.select(
        *FACILITY_FACT.key, allocation_factor.alias("share")
    ).dropna()


def _interpolate_missing(units: DataFrame) -> DataFrame:
    reading = when(col("seen").isNotNull(), struct("period", "seen"))
    left, right = col("left"), col("right")
    delta = right["seen"] - left["seen"]
    fraction = datediff("period", left["period"]) / datediff(
        right["period"], left["period"]
    )
    interpolated = coalesce(
        finite_or_null(left["seen"] + delta * fraction), left["seen"], right["seen"]
    )
    neighbours = {
        "left": last(reading, ignorenulls=True).over(daily_window(GENERATOR_KEY)),
        "right": next_non_null(reading, GENERATOR_KEY),
    }
    return (
        units.withColumns(neighbours)
        .filter(col("seen").isNull())
        .select(
            *GENERATOR_FACT.key,
            "actual_outage",
            greatest(interpolated, lit(0.0)).alias("on_the_line"),
            (zeroifnull(F.abs(delta)) + _MIN_UNCERTAINTY_MW).alias("doubt"),
        )
    )
