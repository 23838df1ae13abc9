"""Unit-level predictions: outage state, outage risk and time to return to service.

To avoid data leakage, the trained models use only outcomes known before `cutoff`, and each day's
features exclude later readings.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    month,
    sequence,
    when,
)

from starload.datasets import FACILITY_DIM, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.seasons import fourier_terms
from starload.functions.values import array_literal, band, date_literal
from starload.operators.dealing import repartition_by_key, short_scans
from starload.operators.joins import salted_join
from starload.operators.regression import fit_linear
from starload.operators.series import (
    daily_window,
    days_since,
    days_until,
    known_readings,
    adjacent_day_outage,
)
from starload.plans.models.forecasts import TRAINING_CUTOFF
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

STATES = ("clear", "minor", "major")
MAJOR_OUTAGE_MW = 250
OUTLOOK_DAYS = (1, 7, 30)

RISK_HORIZON_DAYS = 14
LAST_SCORED_DAY = date(2024, 12, 17)

# Prior for units with little history: two outage starts per hundred outage-free days.
_PRIOR_STARTS, _PRIOR_CLEAR_DAYS = 2, 100

# Days before a full outage counts as a refuelling, and days after it until the next can be due.
_REFUELLING_DAYS, _FUEL_CYCLE_DAYS = 18, 400

_MIN_RISK = 0.01

# Bucket boundaries for outage depth (fraction of the unit's highest level) and age (days).
_DEPTH_BANDS = (0.15, 0.95)
_AGE_BANDS = (1, 3, 6, 10, 15, 22, 30, 120, 365, 1000, 2000)

# Pseudo-count, in readings, used to smooth each segment towards its parent's distribution.
_PRIOR_WEIGHT = 150


def outage_state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's outage state probabilities at each horizon after its last reading.

    States follow a per-plant Markov chain, estimated from the daily transitions of all the plant's
    units with add-one (Laplace) smoothing.
    """
    readings = known_readings(Landed(spark, data_dir).read(GENERATOR_FACT))
    states = range(len(STATES))

    def classify_state(outage: Column) -> Column:
        return (outage > 0).cast("int") + (outage >= MAJOR_OUTAGE_MW).cast("int")

    def transition_probability(source: int, target: int) -> Column:
        is_from_source = col("source") == source
        transition_count = count_if(is_from_source & (col("target") == target))
        smoothed = (transition_count + 1) / (count_if(is_from_source) + len(STATES))
        return smoothed.alias(f"from_{source}_to_{target}")

    def apply_transition(distribution: Column, _day: Column) -> Column:
        return array(
            *[
                sum(distribution[old] * col(f"from_{old}_to_{new}") for old in states)
                for new in states
            ]
        )

    transition_matrices = (
        readings.withColumn("yesterday", adjacent_day_outage(GENERATOR_KEY, -1))
        .withColumns(
            {
                "source": classify_state(col("yesterday")),
                "target": classify_state(col("outage")),
            }
        )
        .groupBy("facility_id")
        .agg(
            *[
                transition_probability(source, target)
                for source in states
                for target in states
            ]
        )
    )
    latest_states = readings.groupBy(*GENERATOR_KEY).agg(
        F.max("period").alias("last_period"),
        classify_state(max_by("outage", "period")).alias("state"),
    )
    initial_distribution = array(
        *[(col("state") == state).cast("double") for state in states]
    )
    return (
        salted_join(
            latest_states, transition_matrices, FACILITY_DIM.key, counted_in=readings
        )
        .withColumn("days_ahead", explode(lit(list(OUTLOOK_DAYS))))
        .withColumn(
            "outlook",
            aggregate(
                sequence(lit(1), "days_ahead"), initial_distribution, apply_transition
            ),
        )
        .select(
            *GENERATOR_KEY,
            "days_ahead",
            "last_period",
            *[
                col("outlook")[state].alias(f"p_{name}")
                for state, name in enumerate(STATES)
            ],
        )
    )


def _unit_histories(fact: DataFrame) -> DataFrame:
    """Return known unit readings with features derived from each unit's history.

    `before` is the previous reading, `episode_age` the days since the last outage start, and
    `highest` the running maximum sustained for two readings, so a single outlier cannot set it.
    """
    unit_window = daily_window(GENERATOR_KEY)
    outage = col("outage")
    previous_outage = col("before")
    return (
        repartition_by_key(known_readings(fact), GENERATOR_KEY)
        .withColumn("before", lag(outage, 1, 0.0).over(unit_window))
        .withColumn("is_start", (outage > 0) & (previous_outage <= 0))
        .withColumns(
            {
                "episode_age": days_since(col("is_start"), GENERATOR_KEY),
                "highest": F.max(least(outage, previous_outage)).over(unit_window),
            }
        )
    )


def predict_outage_start(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    last_day: date = LAST_SCORED_DAY,
) -> DataFrame:
    """Return the 14-day outage risk and outcome for each outage-free unit-day since `cutoff`.

    The risk comes from a linear probability model using seasonality, the unit's historical outage
    start rate, and whether refuelling is due.
    """
    fact = Landed(spark, data_dir).read(GENERATOR_FACT)
    unit_window = daily_window(GENERATOR_KEY)
    outage = col("outage")
    period = col("period")
    is_refuelling = (col("episode_age") >= _REFUELLING_DAYS) & (
        outage > 0.9 * col("highest")
    )
    days_observed = datediff(period, first(period).over(unit_window))
    start_count = count_if("is_start").over(unit_window) + _PRIOR_STARTS
    clear_day_count = count_if(outage <= 0).over(unit_window) + _PRIOR_CLEAR_DAYS
    features_df = _unit_histories(fact).withColumns(
        {
            "start_rate": start_count / clear_day_count,
            "fuel_age": coalesce(
                days_since(is_refuelling, GENERATOR_KEY), days_observed
            ),
            "went_out": (
                days_until(outage > 0, GENERATOR_KEY) <= RISK_HORIZON_DAYS
            ).eqNullSafe(True),
        }
    )
    features_df = features_df.filter(outage <= 0).select(
        *GENERATOR_FACT.key, "start_rate", "fuel_age", "went_out"
    )
    with short_scans(fact):
        features_df = materialize(features_df, "clear-days")

    is_refuelling_due = (col("fuel_age") > _FUEL_CYCLE_DAYS).cast("double")
    features = [lit(1.0), log("start_rate"), *fourier_terms(1, 2, 4), is_refuelling_due]
    features += [is_refuelling_due * term for term in fourier_terms(2)]
    train_df = features_df.filter(
        date_add(period, RISK_HORIZON_DAYS) < date_literal(cutoff)
    )
    score = fit_linear(train_df, features, col("went_out"))

    risk = least(greatest(score, lit(_MIN_RISK)), lit(1 - _MIN_RISK))
    test_df = features_df.filter(
        period.between(date_literal(cutoff), date_literal(last_day))
    )
    return test_df.select(*GENERATOR_KEY, period, risk.alias("risk"), "went_out")


def predict_return_to_service(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual days to recovery for each unit-day in outage since `cutoff`.

    The prediction is the median remaining duration of historical readings in the same segment,
    defined by the month of the half-year and the outage's depth, direction, ramp-up and age.
    """
    fact = Landed(spark, data_dir).read(GENERATOR_FACT)
    outage, period, previous_outage, age = map(
        col, ("outage", "period", "before", "level_age")
    )
    features_df = _unit_histories(fact).withColumns(
        {
            "level_age": days_since(
                col("is_start") | (outage > 2.5 * previous_outage), GENERATOR_KEY
            ),
            "earlier": lag(outage, 3, 0.0).over(daily_window(GENERATOR_KEY)),
            "actual_days": days_until(outage <= 0, GENERATOR_KEY),
        }
    )
    with short_scans(fact):
        features_df = materialize(features_df.filter(outage > 0), "outage-days")

    depth = outage / greatest("highest", outage)
    is_ramping_up = (
        (outage >= previous_outage) & (outage > 1.15 * col("earlier")) & (age > 0)
    )
    features = {
        "month": (month(period) % 6, 6),
        "depth": (band(depth, _DEPTH_BANDS), len(_DEPTH_BANDS) + 1),
        "direction": (
            when(outage < 0.9 * previous_outage, 0).when(is_ramping_up, 1).otherwise(2),
            3,
        ),
        "had_run_up": ((col("episode_age") - age >= 6).cast("int"), 2),
        "age": (band(age, _AGE_BANDS), len(_AGE_BANDS) + 1),
    }
    train_df = features_df.filter(
        date_add(period, "actual_days") < date_literal(cutoff)
    )
    predicted = _fit_median_wait(train_df, features).alias("predicted_days")
    return features_df.filter(period >= date_literal(cutoff)).select(
        *GENERATOR_KEY, period, predicted, "actual_days"
    )


def _fit_median_wait(
    train_df: DataFrame, features: Mapping[str, tuple[Column, int]]
) -> Column:
    """Estimate the median `actual_days` per segment and return a lookup expression.

    A segment is a combination of categorical features, each given as a zero-based index and its
    cardinality, coarsest first. Sparse segments are smoothed towards their parent segment, which
    omits the last feature.
    """
    segment_id = lit(0)
    cardinalities = [cardinality for _, cardinality in features.values()]
    for feature, cardinality in features.values():
        segment_id = segment_id * cardinality + feature
    # Safe to collect: at most one row per segment and duration, so the date range bounds the size.
    histogram = train_df.groupBy(segment_id, "actual_days").count().toArrow()
    if not histogram.num_rows:
        return lit(1.0)
    segment_ids, days, reading_counts = map(np.asarray, histogram.columns)
    durations, duration_indices = np.unique(days, return_inverse=True)
    counts = np.zeros((int(np.prod(cardinalities)), len(durations)))
    counts[segment_ids, duration_indices] = reading_counts
    counts = counts.reshape(*cardinalities, -1)

    probabilities = np.zeros(len(durations))
    for level in range(len(cardinalities) + 1):
        level_counts = counts.sum(
            axis=tuple(range(level, len(cardinalities))), keepdims=True
        )
        smoothed = level_counts + _PRIOR_WEIGHT * probabilities
        probabilities = smoothed / np.maximum(smoothed.sum(axis=-1, keepdims=True), 1)
    medians = durations[(probabilities.cumsum(axis=-1) >= 0.5).argmax(axis=-1)]
    return array_literal(medians.ravel().tolist(), "double")[segment_id]
