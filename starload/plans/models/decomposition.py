"""Time series decomposition: trend and seasonality, generator and day effects, and level shifts."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    inline_outer,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from starload.datasets import FACILITY_FACT, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.seasons import fourier_terms, years_since_origin
from starload.functions.values import array_literal, safe_divide
from starload.operators.series import epoch_day, known_readings, stretch_id
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

# Half a year of readings covers one full seasonal cycle, from spring to autumn.
MIN_READINGS_FOR_TREND = 180


def fit_seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an intercept, linear trend and semiannual seasonality per facility by least squares.

    The fit needs only means and covariances, so readings are aggregated map-side, and the three
    coefficients are computed with Cramer's rule.
    """
    features = ("yearly_trend", "season_sin", "season_cos")
    readings_df = known_readings(Landed(spark, data_dir).read(FACILITY_FACT))
    readings_df = readings_df.withColumns(
        dict(zip(features, [years_since_origin(), *fourier_terms(2)]))
    )

    def compute_covariances(name: str) -> Column:
        return array(*[covar_pop(*sorted((name, feature))) for feature in features])

    facility_stats_df = readings_df.groupBy("facility_id").agg(
        count("*").alias("readings"),
        when(F.min("outage") == F.max("outage"), F.min("outage")).alias("constant"),
        var_pop("outage").alias("variance"),
        *[avg(name).alias(f"mean_{name}") for name in (*features, "outage")],
        *[
            compute_covariances(name).alias(f"with_{name}")
            for name in (*features, "outage")
        ],
    )
    cov_matrix = [col(f"with_{name}") for name in features]
    target_cov = col("with_outage")
    is_constant = col("constant").isNotNull()

    def solve_coefficient(index: int) -> Column:
        substituted_matrix = [*cov_matrix[:index], target_cov, *cov_matrix[index + 1 :]]
        coefficient = safe_divide(
            _determinant(substituted_matrix), _determinant(cov_matrix)
        )
        return when(is_constant, 0.0).otherwise(coefficient)

    intercept = col("mean_outage") - sum(
        col(name) * col(f"mean_{name}") for name in features
    )
    residual_variance = col("variance") - sum(
        col(name) * target_cov[index] for index, name in enumerate(features)
    )
    return (
        facility_stats_df.where(col("readings") >= MIN_READINGS_FOR_TREND)
        .withColumns(
            {name: solve_coefficient(index) for index, name in enumerate(features)}
        )
        .select(
            "facility_id",
            "readings",
            coalesce("constant", intercept).alias("base_level"),
            *features,
            when(is_constant | (residual_variance < 0), 0.0)
            .otherwise(sqrt(residual_variance))
            .alias("rmse"),
        )
    )


def _determinant(matrix: Sequence[Column]) -> Column:
    row1, row2, row3 = matrix
    cyclic_permutations = ((0, 1, 2), (1, 2, 0), (2, 0, 1))
    return sum(
        row1[i] * (row2[j] * row3[k] - row2[k] * row3[j])
        for i, j, k in cyclic_permutations
    )


def season_adjusted_unit_outage(
    spark: SparkSession, data_dir: str, passes: int = 10
) -> DataFrame:
    """Return each generator's mean outage, adjusted for fleet-wide effects on its reporting days.

    Generator levels and day effects are fitted by alternating means. Besides the raw means, a pass
    only needs each generator's reporting dates, so it scans a few contiguous date ranges instead
    of every reading. The effects, one per calendar day, are embedded in the query as a literal.
    """
    readings_df = known_readings(Landed(spark, data_dir).read(GENERATOR_FACT))
    readings_df = readings_df.withColumn("day", epoch_day())
    daily_stats = sorted(
        readings_df.groupBy("day").agg(count("*"), avg("outage")).collect()
    )
    days, day_counts, day_means = np.array(daily_stats, dtype=float).reshape(-1, 3).T

    calendar = array_literal(days.astype(int).tolist(), "int")
    day_index_range = struct(
        (array_position(calendar, F.min("day")) - 1).cast("int").alias("start"),
        array_position(calendar, F.max("day")).cast("int").alias("stop"),
    )
    generators_df = (
        readings_df.withColumn("stretch_id", stretch_id(GENERATOR_KEY))
        .groupBy(*GENERATOR_KEY, "stretch_id")
        .agg(
            day_index_range.alias("stretch"),
            count("*").alias("days"),
            F.sum("outage").alias("total"),
        )
        .groupBy(*GENERATOR_KEY)
        .agg(
            F.sum("days").alias("readings"),
            (F.sum("total") / F.sum("days")).alias("mean_outage"),
            collect_list("stretch").alias("stretches"),
        )
    )
    generators_df = materialize(generators_df, "unit-stretches")

    day_effects = np.zeros(len(days))
    for _ in range(passes):
        generator_level = _unit_level(day_effects)
        day_effects = (
            day_means
            - _sum_per_day(generators_df, generator_level, len(days)) / day_counts
        )
    mean_day_effect = float(day_effects.mean()) if len(day_effects) else 0.0
    adjusted_outage = (generator_level + mean_day_effect).alias("adjusted_outage")
    return generators_df.select(
        *GENERATOR_KEY, "readings", "mean_outage", adjusted_outage
    )


def _unit_level(day_effects: np.ndarray) -> Column:
    """Return the generator's mean outage minus the mean effect of its reporting days."""
    prefix_sums = array_literal([0.0, *np.cumsum(day_effects).tolist()], "double")
    total_effect = aggregate(
        "stretches",
        lit(0.0),
        lambda acc, span: acc + (prefix_sums[span.stop] - prefix_sums[span.start]),
    )
    return col("mean_outage") - total_effect / col("readings")


def _sum_per_day(generators_df: DataFrame, value: Column, num_days: int) -> np.ndarray:
    """Sum `value` for each day over the generators that reported on that day."""
    sign = 1 - 2 * col("is_stop")
    deltas_df = (
        generators_df.withColumn("value", value)
        .select("value", inline("stretches"))
        .select("value", posexplode(array("start", "stop")).alias("is_stop", "place"))
        .groupBy("place")
        .agg(F.sum(sign * col("value")))
    )
    deltas = np.zeros(num_days + 1)
    for day_index, delta in deltas_df.collect():
        deltas[day_index] = delta
    return np.cumsum(deltas)[:-1]


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each facility's readings into constant-mean segments using change point detection.

    The cost of a segmentation is the sum of squared deviations from the segment means, plus a
    per-segment penalty of 3 ln(n) times the facility's variance. The minimum is found exactly.
    """
    segments_udf = pandas_udf(
        lambda series: pd.Series([_segments(values) for values in series]),
        "array<struct<first:int, readings:int, mean_outage:double>>",
    )
    history = col("history")
    start_index = col("first")
    return (
        known_readings(Landed(spark, data_dir).read(FACILITY_FACT))
        .groupBy("facility_id")
        .agg(sort_array(collect_list(struct("period", "outage"))).alias("history"))
        .select("*", inline_outer(segments_udf(history["outage"])))
        .select(
            "facility_id",
            history[start_index]["period"].alias("start_period"),
            history[start_index + col("readings") - 1]["period"].alias("end_period"),
            "readings",
            "mean_outage",
        )
    )


def _segments(values: np.ndarray) -> list[dict]:
    bounds = find_optimal_segments(values)
    return [
        {
            "first": start,
            "readings": stop - start,
            "mean_outage": values[start:stop].mean(),
        }
        for start, stop in zip(bounds, bounds[1:])
    ]


def find_optimal_segments(values: np.ndarray) -> list[int]:
    """Return the boundaries, from 0 to `len(values)`, of the minimum-cost segmentation.

    Uses the PELT algorithm of Killick, Fearnhead and Eckley (2012). An optimal segmentation never
    needs to split a run of equal values, so only the ends of such runs are candidate breakpoints.
    """
    breakpoints = np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )
    if len(breakpoints) == 2:
        return breakpoints.tolist()
    scaled = values / np.abs(values).max()
    penalty = 3 * math.log(len(values)) * scaled.var()
    prefix_sums = np.concatenate([[0], np.cumsum(scaled - scaled.mean())])[breakpoints]

    # Costs omit the total sum of squares, which is the same for every segmentation.
    min_costs = np.zeros(len(breakpoints))
    backpointers = np.zeros(len(breakpoints), dtype=int)
    starts = np.array([0])
    for end in range(1, len(breakpoints)):
        costs = min_costs[starts] - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (
            breakpoints[end] - breakpoints[starts]
        )
        best_index = costs.argmin()
        min_costs[end], backpointers[end] = (
            costs[best_index] + penalty,
            starts[best_index],
        )
        starts = np.append(starts[costs <= min_costs[end]], end)

    optimal_path = [len(breakpoints) - 1]
    while optimal_path[-1]:
        optimal_path.append(backpointers[optimal_path[-1]])
    return breakpoints[optimal_path[::-1]].tolist()
