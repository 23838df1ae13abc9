"""Test model fits against brute-force references, and predictions against holdout baselines."""

import math
from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starload.datasets import (
    NATIONAL_FACT,
    FACILITY_FACT,
    GENERATOR_KEY,
    GENERATOR_FACT,
)
from starload.plain_sql import load_statement
from starload.plans.models.causes import classify_outage_causes, refuelling_cycles
from starload.plans.models.decomposition import (
    find_optimal_segments,
    detect_level_shifts,
    fit_seasonal_trend,
    season_adjusted_unit_outage,
)
from starload.plans.models.forecasts import (
    TRAINING_CUTOFF,
    forecast_national_outage,
    forecast_plant_outage,
)
from starload.plans.models.imputation import impute_unit_outage
from starload.plans.models.unit_outlook import (
    outage_state_outlook,
    predict_outage_start,
    predict_return_to_service,
)
from tests.awkward_tables import make_edge_case_tables
from tests.building import read_known_readings, read_table, make_series
from tests.comparing import assert_same_rows, sorted_rows, run_sql

CUTOFF = pd.Timestamp(TRAINING_CUTOFF)
UNIT_DAY_KEY = [*GENERATOR_KEY, "period"]
FACT_TABLES = (FACILITY_FACT, GENERATOR_FACT, NATIONAL_FACT)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df, index_cols: list[str]) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas(date_as_object=False).set_index(index_cols).sort_index()
    )


def days_until(readings: pd.DataFrame, is_event: pd.Series) -> pd.Series:
    next_event_day = (
        readings.period.where(is_event)
        .groupby([readings[name] for name in GENERATOR_KEY])
        .bfill()
    )
    return (next_event_day - readings.period).dt.days


def segmentation_cost(values: np.ndarray, bounds) -> float:
    penalty = 3 * math.log(len(values)) * values.var()
    return sum(
        (end - start) * values[start:end].var() + penalty
        for start, end in pairwise(bounds)
    )


def min_segmentation_cost(values: np.ndarray) -> float:
    """Return the minimum segmentation cost, using dynamic programming without pruning."""
    penalty = 3 * math.log(len(values)) * values.var()
    min_costs = [0.0]
    cum_sum, cum_sq = (
        np.concatenate([[0], np.cumsum(terms)]) for terms in (values, values**2)
    )
    for end in range(1, len(values) + 1):
        lengths = np.arange(end, 0, -1)
        sse = cum_sq[end] - cum_sq[:end] - (cum_sum[end] - cum_sum[:end]) ** 2 / lengths
        min_costs.append((min_costs + sse).min() + penalty)
    return min_costs[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-5, 900), st.integers(1, 15)), min_size=1, max_size=12
    )
)
def test_pruned_search_finds_optimal_segmentation(segments):
    values = np.repeat(*zip(*segments)).astype(float)
    cost = segmentation_cost(values, find_optimal_segments(values))
    assert cost == pytest.approx(min_segmentation_cost(values), abs=1e-6)


def test_level_shift_segments_cover_each_plant_at_minimum_cost(spark, data_dir):
    result = to_indexed_pandas(
        detect_level_shifts(spark, data_dir), ["facility_id", "start_period"]
    )
    for plant, history in read_known_readings(data_dir, FACILITY_FACT).groupby(
        "facility_id"
    ):
        values, segments = history.outage.to_numpy(), result.loc[plant]
        bounds = np.array([0, *segments.readings.cumsum()])
        assert bounds[-1] == len(values)
        assert segments.index.tolist() == history.period.iloc[bounds[:-1]].tolist()
        assert (
            segments.end_period.tolist() == history.period.iloc[bounds[1:] - 1].tolist()
        )
        means = [values[start:end].mean() for start, end in pairwise(bounds)]
        assert segments.mean_outage.tolist() == pytest.approx(means)
        min_cost = pytest.approx(min_segmentation_cost(values), rel=1e-12, abs=1e-6)
        assert segmentation_cost(values, bounds) == min_cost


def test_seasonal_trend_matches_least_squares(spark, data_dir):
    expected = {}
    for plant, history in read_known_readings(data_dir, FACILITY_FACT).groupby(
        "facility_id"
    ):
        if len(history) >= 180:
            years = (history.period - pd.Timestamp("2024-01-01")).dt.days / 365.25
            angle = 4 * np.pi * years
            features = np.column_stack(
                [np.ones(len(years)), years, np.sin(angle), np.cos(angle)]
            )
            coefs = np.linalg.lstsq(features, history.outage, rcond=None)[0]
            rmse = math.sqrt(((features @ coefs - history.outage) ** 2).mean())
            expected[plant] = pytest.approx(
                [len(history), *coefs, rmse], rel=1e-8, abs=1e-8
            )
    actual = {
        plant: fit for plant, *fit in sorted_rows(fit_seasonal_trend(spark, data_dir))
    }
    assert expected and actual == expected


def test_constant_series_has_exactly_zero_trend(spark, land):
    data_dir = land(
        fact_facility_outages=make_series(["p"], date(2024, 1, 1), [0.1] * 180)
    )
    assert sorted_rows(fit_seasonal_trend(spark, data_dir)) == [
        ("p", 180, 0.1, 0, 0, 0, 0)
    ]


def test_seasonal_adjustment_matches_ten_backfitting_iterations(spark, data_dir):
    readings = (
        read_known_readings(data_dir, GENERATOR_FACT).set_index(UNIT_DAY_KEY).outage
    )
    day_effects = readings * 0
    for _ in range(10):
        unit_levels = (
            (readings - day_effects).groupby(list(GENERATOR_KEY)).transform("mean")
        )
        day_effects = (readings - unit_levels).groupby("period").transform("mean")
    expected = readings.groupby(list(GENERATOR_KEY)).agg(["size", "mean"])
    mean_day_effect = day_effects.groupby("period").mean().mean()
    expected["adjusted"] = (
        unit_levels.groupby(list(GENERATOR_KEY)).mean() + mean_day_effect
    )
    result = to_indexed_pandas(
        season_adjusted_unit_outage(spark, data_dir), list(GENERATOR_KEY)
    )
    assert result.index.equals(expected.index)
    assert result.to_numpy() == pytest.approx(expected.to_numpy(), rel=1e-9, abs=1e-9)


def test_state_outlook_matches_transition_matrix_powers(spark, data_dir):
    readings = read_known_readings(data_dir, GENERATOR_FACT)
    readings["state"] = np.select(
        [readings.outage <= 0, readings.outage < 250], [0, 1], 2
    )
    previous = readings.groupby(list(GENERATOR_KEY)).shift()
    readings["source"] = previous.state.where(
        (readings.period - previous.period).dt.days == 1
    )
    expected = {}
    for plant, history in readings.groupby("facility_id"):
        counts = np.ones((3, 3))
        transitions = history.dropna()
        np.add.at(counts, (transitions.source.astype(int), transitions.state), 1)
        for latest in history.groupby("generator").tail(1).itertuples():
            for horizon in (1, 7, 30):
                probs = np.linalg.matrix_power(
                    counts / counts.sum(axis=1)[:, None], horizon
                )
                key = (plant, latest.generator, horizon, latest.period.date())
                expected[key] = pytest.approx(probs[latest.state].tolist())
    assert {
        row[:4]: row[4:] for row in sorted_rows(outage_state_outlook(spark, data_dir))
    } == expected


@pytest.mark.parametrize(
    ("tables", "bound"), [("sample_dir", 1.25), ("large_dir", 0.85)]
)
def test_national_forecast_mae_is_within_bound_of_mean_baseline(
    spark, request, tables, bound
):
    data_dir = request.getfixturevalue(tables)
    outages = read_known_readings(data_dir, NATIONAL_FACT).set_index("period").outage
    result = to_indexed_pandas(forecast_national_outage(spark, data_dir), ["period"])
    assert result.index.tolist() == pd.date_range(CUTOFF, "2024-12-31").tolist()
    np.testing.assert_array_equal(result.actual_outage, outages.reindex(result.index))
    baseline_mae = (
        (outages[outages.index < CUTOFF].mean() - result.actual_outage).abs().mean()
    )
    assert (
        result.forecast_outage - result.actual_outage
    ).abs().mean() <= bound * baseline_mae


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_plant_forecast_beats_persistence_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    key = ["facility_id", "period"]
    readings = read_known_readings(data_dir, FACILITY_FACT)
    targets = (
        readings.assign(period=readings.period - pd.Timedelta(days=7))
        .set_index(key)
        .outage
    )
    current_outage = readings[readings.period >= CUTOFF].set_index(key).outage
    result = to_indexed_pandas(forecast_plant_outage(spark, data_dir), key)
    assert result.index.equals(current_outage.index)
    np.testing.assert_array_equal(
        result.actual_outage, targets.reindex(current_outage.index)
    )

    def mean_plant_rmse(forecast: pd.Series) -> float:
        return np.sqrt(
            ((forecast - result.actual_outage) ** 2).groupby("facility_id").mean()
        ).mean()

    assert mean_plant_rmse(result.forecast_outage) <= 0.97 * mean_plant_rmse(
        current_outage
    )


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_dir", 0.55), ("large_dir", 0.62)]
)
def test_outage_risk_meets_minimum_roc_auc(spark, request, tables, least_area):
    data_dir = request.getfixturevalue(tables)
    readings = read_known_readings(data_dir, GENERATOR_FACT)
    readings["went_out"] = days_until(readings, readings.outage > 0) <= 14
    is_scored = (readings.outage <= 0) & readings.period.between(CUTOFF, "2024-12-17")
    labels = readings[is_scored].set_index(UNIT_DAY_KEY).went_out
    result = to_indexed_pandas(predict_outage_start(spark, data_dir), UNIT_DAY_KEY)
    assert (
        result.index.equals(labels.index)
        and result.went_out.tolist() == labels.tolist()
    )
    mean_positive_rank = result.risk.rank()[result.went_out].mean()
    assert (mean_positive_rank - (labels.sum() + 1) / 2) / (~labels).sum() >= least_area


@pytest.mark.parametrize(
    ("tables", "bound"), [("sample_dir", 1.0), ("large_dir", 0.95)]
)
def test_return_to_service_prediction_beats_median_baseline(
    spark, request, tables, bound
):
    data_dir = request.getfixturevalue(tables)
    readings = read_known_readings(data_dir, GENERATOR_FACT)
    outages = readings.assign(wait=days_until(readings, readings.outage <= 0)).query(
        "outage > 0"
    )
    median_days = outages.wait[
        outages.wait < (CUTOFF - outages.period).dt.days
    ].median()
    days_to_return = outages[outages.period >= CUTOFF].set_index(UNIT_DAY_KEY).wait
    result = to_indexed_pandas(predict_return_to_service(spark, data_dir), UNIT_DAY_KEY)
    assert result.index.equals(days_to_return.index)
    np.testing.assert_array_equal(result.actual_days, days_to_return)
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= bound * (median_days - days_to_return).abs().mean()


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_imputation_beats_forward_fill_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = read_table(data_dir, GENERATOR_FACT).astype({"period": "datetime64[ms]"})
    actual = readings.set_index(UNIT_DAY_KEY).sort_index().outage.where(np.isfinite)
    observed = actual.where(actual.index.get_level_values("period").day != 15)
    result = to_indexed_pandas(impute_unit_outage(spark, data_dir), UNIT_DAY_KEY)
    assert result.index.equals(observed.index[observed.isna()])
    np.testing.assert_array_equal(result.actual_outage, actual[observed.isna()])
    baseline_mae = (
        (observed.groupby(list(GENERATOR_KEY)).ffill().fillna(0) - actual)[
            observed.isna()
        ]
        .abs()
        .mean()
    )
    assert (
        result.estimated_outage - result.actual_outage
    ).abs().mean() <= 0.6 * baseline_mae


def from_cutoff(_spec, day: date) -> bool:
    return day >= TRAINING_CUTOFF


def after_cutoff(_spec, day: date) -> bool:
    return day > TRAINING_CUTOFF


def hidden_unit_day(spec, day: date) -> bool:
    return spec is GENERATOR_FACT and day.day == 15


@pytest.mark.parametrize(
    ("job", "prediction", "allowed", "is_secret", "last_day"),
    [
        (forecast_national_outage, "forecast_outage", (0, 1e9), from_cutoff, date.max),
        (
            forecast_plant_outage,
            "forecast_outage",
            (0, 1e9),
            after_cutoff,
            TRAINING_CUTOFF,
        ),
        (predict_outage_start, "risk", (0, 1), after_cutoff, TRAINING_CUTOFF),
        (
            predict_return_to_service,
            "predicted_days",
            (1, 1e9),
            after_cutoff,
            TRAINING_CUTOFF,
        ),
        (impute_unit_outage, "estimated_outage", (0, 1e9), hidden_unit_day, date.max),
    ],
    ids=["national", "plant", "start", "return", "impute"],
)
def test_held_out_readings_do_not_leak(
    spark, land, job, prediction, allowed, is_secret, last_day
):
    """Predictions are in range, and those up to `last_day` do not depend on held-out readings."""

    def predict(facts: dict):
        result_df = job(
            spark, land(**{spec.name: rows for spec, rows in facts.items()})
        )
        assert result_df.where(
            ~col(prediction).between(*allowed).eqNullSafe(True)
        ).isEmpty()
        comparison_df = result_df.where(col("period") <= last_day.isoformat())
        return comparison_df.select(result_df.columns[:-1]).toArrow()

    def perturb(spec, row: tuple) -> tuple:
        return (*row[:-1], row[0].day % 2 * 777.0) if is_secret(spec, row[0]) else row

    tables = make_edge_case_tables(seed=7)
    original = predict({spec: tables[spec.name] for spec in FACT_TABLES})
    perturbed = predict(
        {
            spec: [perturb(spec, row) for row in tables[spec.name]]
            for spec in FACT_TABLES
        }
    )
    assert original.num_rows
    assert_same_rows(perturbed, original)


def test_imputation_uses_plant_total_when_some_units_never_report(spark, land):
    start = date(2024, 3, 10)
    unit_outages = [0.0] * 5 + [300.0] + [0.0] * 5
    data_dir = land(
        fact_generator_outages=make_series(["p", "1"], start, unit_outages),
        fact_facility_outages=make_series(
            ["p"], start, [outage + 900 for outage in unit_outages]
        ),
    )
    assert sorted_rows(impute_unit_outage(spark, data_dir)) == [
        ("p", "1", date(2024, 3, 15), 300, 300)
    ]


def test_causes_are_classified_by_magnitude_duration_and_season(spark, land):
    episodes = {
        date(2024, 1, 10): [900.0, 900.0, 400.0],
        date(2024, 2, 10): [120.0] * 6 + [None, float("nan")],
        date(2024, 4, 1): [20.0, 40.0] + [900.0] * 16 + [500.0],
        date(2024, 7, 1): [900.0] * 16,
    }
    readings = [
        row
        for start, values in episodes.items()
        for row in make_series(["p", ""], start, values)
    ]
    causes_df = classify_outage_causes(spark, land(fact_generator_outages=readings))
    causes = ["forced_trip", "derate", "refuelling", "forced_trip"]
    assert sorted_rows(causes_df.select("start_period", "cause")) == list(
        zip(episodes, causes)
    )


def test_every_episode_has_exactly_one_cause(spark, data_dir):
    causes_df = classify_outage_causes(spark, data_dir).dropna(subset="cause")
    episodes = run_sql(load_statement("outage_episodes"), data_dir)
    common_cols = [name for name in episodes.column_names if name in causes_df.columns]
    assert_same_rows(causes_df.select(*common_cols), episodes.select(common_cols))


def test_refuelling_spans_missing_readings_but_not_in_service_days(spark, land):
    episodes = {
        date(2021, 4, 1): [100.0] * 8 + [None, float("inf")] + [100.0] * 8,
        date(2021, 10, 1): [100.0] * 8 + [-1.0] + [100.0] * 8,
        date(2023, 4, 1): [100.0] * 20,
    }
    readings = [
        row
        for start, values in episodes.items()
        for row in make_series(["p", ""], start, values)
    ]
    cycles_df = refuelling_cycles(spark, land(fact_generator_outages=readings))
    assert sorted_rows(cycles_df.drop(*GENERATOR_KEY)) == [
        (date(2021, 4, 1), date(2021, 4, 18), 16 * 2400.0, None, date(2023, 4, 1)),
        (date(2023, 4, 1), date(2023, 4, 20), 20 * 2400.0, 730, date(2025, 3, 31)),
    ]


@pytest.mark.parametrize(("level", "fleet"), [(5.0, ""), (100.0, "abc")])
def test_single_unit_without_full_shutdown_is_classified_as_derate(
    spark, land, level, fleet
):
    readings = make_series(["lone", ""], date(2024, 4, 1), [level] * 15)
    readings += [
        row
        for plant in fleet
        for row in make_series([plant, ""], date(2024, 1, 1), [900.0] * 3)
    ]
    causes_df = classify_outage_causes(spark, land(fact_generator_outages=readings))
    assert sorted_rows(causes_df.where("facility_id = 'lone'").select("cause")) == [
        ("derate",)
    ]


def test_shutdown_soon_after_refuelling_does_not_start_new_cycle(spark, land):
    starts = {
        "a": [date(2023, 3, 1), date(2023, 10, 1), date(2024, 4, 4)],
        "b": [date(2024, 3, 1)],
    }
    readings = [
        row
        for unit, days in starts.items()
        for day in days
        for row in make_series(["p", unit], day, [900.0] * 20)
    ]
    cycles_df = refuelling_cycles(spark, land(fact_generator_outages=readings))
    assert sorted_rows(
        cycles_df.select("generator", "shutdown_start", "cycle_days", "next_due")
    ) == [
        ("a", date(2023, 3, 1), None, date(2024, 4, 4)),
        ("a", date(2024, 4, 4), 400, date(2025, 5, 9)),
        ("b", date(2024, 3, 1), None, date(2025, 4, 5)),
    ]


def test_multi_year_outage_predictions_are_no_worse_than_median_baseline(spark, land):
    outage = [500.0] * 3000 + [0.0]
    readings = make_series(["p", ""], date(2010, 1, 1), outage) + make_series(
        ["q", ""], TRAINING_CUTOFF, outage
    )
    result = predict_return_to_service(
        spark, land(fact_generator_outages=readings)
    ).toPandas()
    assert (result.predicted_days - result.actual_days).abs().mean() <= 750


@pytest.mark.parametrize(
    "job",
    [
        classify_outage_causes,
        detect_level_shifts,
        fit_seasonal_trend,
        forecast_plant_outage,
        impute_unit_outage,
        outage_state_outlook,
        predict_outage_start,
        predict_return_to_service,
        refuelling_cycles,
        season_adjusted_unit_outage,
    ],
)
def test_empty_fact_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_national_forecast_is_zero_without_history(spark, empty_dir):
    forecasts_df = forecast_national_outage(spark, empty_dir).drop("period")
    assert sorted_rows(forecasts_df) == [(0.0, None)] * 184
