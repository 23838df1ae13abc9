"""Outage forecasts in megawatts, trained on data before `cutoff` and evaluated on the rest."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    first,
    floor,
    greatest,
    lag,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from starload.datasets import NATIONAL_FACT, FACILITY_FACT, FACILITY_DIM
from starload.functions.seasons import DAYS_PER_YEAR, fourier_terms
from starload.functions.values import band, date_literal, finite_or_null, safe_divide
from starload.operators.merging import union_by_name
from starload.operators.regression import (
    NormalEquations,
    fit_linear,
    predict_linear,
    build_normal_equations,
)
from starload.operators.series import (
    daily_window,
    epoch_day,
    days_since,
    known_readings,
)
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

TRAINING_CUTOFF = date(2024, 7, 1)
NATIONAL_HORIZON_DAYS = 184
PLANT_HORIZON_DAYS = 7

# Day-over-day ratios that classify a plant's outage as rising (+50%) or declining (-10%).
_RISE, _EASING = 1.5, 0.9
_AGE_BANDS = (3, 7, 14, 21, 28)

# Added to each plant's baseline RMSE so that a constant series does not get infinite weight.
_ERROR_FLOOR_MW = 50.0


def forecast_national_outage(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    days: int = NATIONAL_HORIZON_DAYS,
) -> DataFrame:
    """Return the forecast and actual national outage for `days` days starting at `cutoff`.

    The forecast is the historical national mean times a seasonal curve fitted jointly to the
    national series and the plant average. The curve is scaled by a shrinkage factor estimated with
    cross-validation, holding out one half-year at a time.
    """
    landing_zone = Landed(spark, data_dir)
    start_date = date_literal(cutoff)
    national, plants = (
        known_readings(landing_zone.read(spec))
        for spec in (NATIONAL_FACT, FACILITY_FACT)
    )
    training_facts = [
        fact.filter(col("period") < start_date) for fact in (national, plants)
    ]

    features = fourier_terms(2, 4, 6)
    half_year = floor(datediff("period", start_date) / (DAYS_PER_YEAR / 2))
    deviations = union_by_name(map(_relative_daily_deviations, training_facts))
    folds = list(
        build_normal_equations(
            deviations, features, col("swing"), lit(1.0), half_year
        ).values()
    )
    coefficients = sum(
        folds, NormalEquations.empty(len(features))
    ).solve() * _fit_shrinkage_factor(folds)

    national_mean = training_facts[0].agg(avg("outage")).scalar()
    calendar = spark.range(days).select(
        date_add(start_date, col("id").cast("int")).alias("period")
    )
    return calendar.join(national, "period", "left").select(
        "period",
        _as_forecast(national_mean * (1 + predict_linear(features, coefficients))),
        col("outage").alias("actual_outage"),
    )


def _relative_daily_deviations(readings: DataFrame) -> DataFrame:
    """Return the relative deviation of each daily mean from the mean across all days."""
    daily_means = readings.groupBy("period").agg(avg("outage").alias("outage"))
    deviation = safe_divide(col("outage"), daily_means.agg(avg("outage")).scalar()) - 1
    return daily_means.select(
        "period", finite_or_null(deviation).alias("swing")
    ).dropna()


def _fit_shrinkage_factor(folds: list[NormalEquations]) -> float:
    """Return the scaling factor in [0, 1] that minimises out-of-fold squared error."""
    numerator = denominator = 0.0
    for held_out in folds:
        training_folds = [fold for fold in folds if fold is not held_out]
        coefficients = sum(
            training_folds, NormalEquations.empty(len(held_out.moment))
        ).solve()
        numerator += coefficients @ held_out.moment
        denominator += coefficients @ held_out.gram @ coefficients
    return (
        round(float(np.clip(numerator / denominator, 0, 1)), 3)
        if denominator > 0
        else 0.0
    )


def forecast_plant_outage(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the week-ahead forecast and actual outage for each plant reading since `cutoff`.

    A single linear model pooled across plants predicts the weekly change. Its features are
    seasonality, the plant's running mean, and the current outage split by age and whether it is
    declining.
    """
    running_window = daily_window(FACILITY_DIM.key)
    current = col("now")
    actual = col("actual_outage")
    plant_window = Window.partitionBy(*FACILITY_DIM.key)
    date_window = plant_window.orderBy(epoch_day())
    horizon_window = date_window.rangeBetween(PLANT_HORIZON_DAYS, PLANT_HORIZON_DAYS)
    readings = (
        known_readings(Landed(spark, data_dir).read(FACILITY_FACT))
        .withColumn("now", greatest("outage", lit(0.0)))
        .withColumn("actual_outage", first("outage").over(horizon_window))
        .withColumns(
            {
                "before": lag(current, 1, 0.0).over(running_window),
                "usual": avg(current).over(running_window),
            }
        )
        .withColumn(
            "age",
            zeroifnull(days_since(current > _RISE * col("before"), FACILITY_DIM.key)),
        )
        .withColumn(
            "phase",
            when(current < _EASING * col("before"), -1).otherwise(
                band(col("age"), _AGE_BANDS)
            ),
        )
    )

    # Weight by the inverse RMSE of a no-change baseline so large plants do not dominate the fit.
    is_training_row = date_add("period", PLANT_HORIZON_DAYS) < date_literal(cutoff)
    baseline_rmse = sqrt(
        avg(when(is_training_row, (actual - current) ** 2)).over(plant_window)
    )
    readings = readings.withColumn("weight", 1 / (baseline_rmse + _ERROR_FLOOR_MW))
    readings = materialize(readings.drop("outage", "before", "age"), "plant-days")

    phases = range(-1, len(_AGE_BANDS) + 1)
    features = [
        lit(1.0),
        col("usual"),
        *fourier_terms(2, 4),
        *[current * term for term in fourier_terms(2)],
        *[when(col("phase") == phase, current).otherwise(0.0) for phase in phases],
    ]
    train_df = readings.filter(is_training_row & actual.isNotNull())
    predicted_change = fit_linear(train_df, features, actual - current, col("weight"))

    test_df = readings.filter(col("period") >= date_literal(cutoff))
    return test_df.select(
        "facility_id", "period", _as_forecast(current + predicted_change), actual
    )


def _as_forecast(outage: Column) -> Column:
    return greatest(F.round(finite_or_null(outage), 3), lit(0.0)).alias(
        "forecast_outage"
    )
