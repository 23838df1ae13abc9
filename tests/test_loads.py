"""Tests for warehouse state after successful, rejected, interrupted and repeated loads."""

from datetime import date
from pathlib import Path

import pytest

from starload.datasets import (
    API_PAGES,
    FACILITY,
    GENERATOR,
    GOLD_TABLES,
    NATIONAL,
    NATIONAL_FACT,
    FACILITY_FACT,
    FACILITY_DIM,
    RECORD_KEYS,
    GENERATOR_FACT,
)
from starload.operators.constraints import ConstraintError
from starload.plans.load import refresh
from starload.plans.load.gold import SKIPPED_ROWS, LoadStopped, load_gold_star
from starload.plans.load.incremental import (
    backfill_period_range,
    merge_fact_incremental,
    upsert_dimension,
)
from starload.plans.load.quarantine import load_with_quarantine
from starload.plans.load.refresh import (
    refresh_dataset,
    refresh_generator_outages,
    refresh_run_outcomes,
)
from starload.plans.load.silver import load_silver_tables
from starload.storage.publishing import replace_facts, resume_load
from starload.storage.table import Table
from starload.storage.warehouse import Warehouse
from tests.building import NOON, answer, delivery, make_df, page_body, record
from tests.comparing import assert_same_rows, sorted_rows

OLD_DAY, DAY = date(2024, 1, 1), date(2025, 3, 1)
OLD_PLANTS = [("p1", "Alder"), ("p2", "Birch")]
OLD_READINGS = [(OLD_DAY, "p1", 1.0), (OLD_DAY, "p2", 2.0)]


@pytest.fixture
def star(spark, warehouse) -> Warehouse:
    warehouse.gold(FACILITY_DIM).overwrite(make_df(spark, FACILITY_DIM, OLD_PLANTS))
    warehouse.gold(FACILITY_FACT).overwrite(make_df(spark, FACILITY_FACT, OLD_READINGS))
    return warehouse


def load_plant_readings(star: Warehouse, readings: list, plants: list, **options):
    facts = {FACILITY_FACT: make_df(star.spark, FACILITY_FACT, readings)}
    return replace_facts(
        star, facts, make_df(star.spark, FACILITY_DIM, plants), **options
    )


def read_plant_tables(star: Warehouse) -> tuple[list, list]:
    return sorted_rows(star.read(FACILITY_DIM)), sorted_rows(star.read(FACILITY_FACT))


def test_load_upserts_dimension_and_replaces_fact(star):
    load_plant_readings(star, [(DAY, "p3", None)], [("p1", None), ("p3", "Cedar")])
    plants = [("p1", None), ("p2", "Birch"), ("p3", "Cedar")]
    assert read_plant_tables(star) == (plants, [(DAY, "p3", None)])


def test_rejected_load_reports_violations_and_leaves_no_files(star):
    files_before = set(Path(star.root).rglob("*"))
    readings = [
        (DAY, plant, 1.0) for plant in ("p1", "p1", "p2", None, "stranger", "x" * 51)
    ]
    with pytest.raises(ConstraintError) as exc_info:
        load_plant_readings(
            star, readings, [("p2", "n" * 256), ("x" * 50 + " ", "Padded")]
        )
    audits = exc_info.value.audits
    assert audits[FACILITY_DIM].violations == {"too_long": 1}
    violations = {"duplicate": 2, "null_key": 1, "unknown_plant": 1, "too_long": 1}
    assert (audits[FACILITY_FACT].rows, audits[FACILITY_FACT].violations) == (
        6,
        violations,
    )
    assert set(Path(star.root).rglob("*")) == files_before


def test_interrupted_load_keeps_previous_fact_until_resumed(spark, star):
    def interrupt_load():
        raise LoadStopped

    with pytest.raises(LoadStopped):
        load_plant_readings(
            star, [(DAY, "p3", 3.0)], [("p3", "Cedar")], after_dimension=interrupt_load
        )
    reopened = Warehouse(spark, star.root)
    plants = [*OLD_PLANTS, ("p3", "Cedar")]
    assert read_plant_tables(reopened) == (plants, OLD_READINGS)
    assert resume_load(reopened) == [FACILITY_FACT.name]
    assert resume_load(reopened) == []
    assert read_plant_tables(reopened) == (plants, [(DAY, "p3", 3.0)])


@pytest.mark.parametrize(
    "published", [True, False], ids=["after the dimension", "before it"]
)
def test_crash_during_dimension_publish_leaves_no_orphan_facts(
    star, monkeypatch, published
):
    original_publish = Table.publish

    def crash_on_publish(table, draft):
        if published:
            original_publish(table, draft)
        raise LoadStopped

    with monkeypatch.context() as patch, pytest.raises(LoadStopped):
        patch.setattr(Table, "publish", crash_on_publish)
        load_plant_readings(star, [(DAY, "p3", 3.0)], [("p3", "Cedar")])
    load_plant_readings(star, [], [("p4", "Dogwood")])
    resume_load(star)
    assert sorted_rows(star.read(FACILITY_FACT)) == (
        [(DAY, "p3", 3.0)] if published else OLD_READINGS
    )


def test_failed_load_does_not_write_run_report(spark, star, monkeypatch):
    def fail_load(*_):
        raise LoadStopped

    monkeypatch.setattr(refresh, "replace_facts", fail_load)
    with pytest.raises(LoadStopped):
        refresh_dataset(
            star,
            FACILITY,
            make_df(spark, API_PAGES, [answer(page_body([record()], 1))]),
        )
    assert not star.report(refresh.run_report(FACILITY)).exists()


def test_refresh_without_valid_run_only_updates_report(spark, star):
    pages = [
        answer(page_body([], 0), run_id=1),
        answer(page_body([{"outage": 100}], 1), run_id=2),
        answer(page_body([record(facility=None)], 1), run_id=3),
        answer(page_body([record(period="2025-02-30")], 1), run_id=4),
        answer('{"error": {"message": "expired"}}', status=403, run_id=5),
    ]
    report_df = refresh_dataset(star, FACILITY, make_df(spark, API_PAGES, pages))
    assert sorted_rows(report_df) == [
        (1, "empty", "empty", 0, None, None),
        (2, "rejected", "missing_keys", 0, 200, None),
        (3, "refused", "null_key", 1, None, None),
        (4, "refused", "bad_period", 1, None, None),
        (5, "rejected", "auth", 0, 403, "expired"),
    ]
    assert read_plant_tables(star) == (OLD_PLANTS, OLD_READINGS)
    assert not star.silver(FACILITY).exists()


def test_refresh_casts_measure_and_sets_missing_fields_to_null(spark, warehouse):
    records = [
        {"period": "2025-03-01", "outage": "450.5"},
        {"period": "2024-01-01", "outage": "?"},
    ]
    page = answer(page_body(records, 2), dataset=NATIONAL.name)
    refresh_dataset(warehouse, NATIONAL, make_df(spark, API_PAGES, [page]))
    assert sorted_rows(warehouse.silver(NATIONAL).read().select(*RECORD_KEYS)) == [
        ("2024-01-01", None, None, None, None, None),
        ("2025-03-01", None, None, None, 450.5, None),
    ]
    assert sorted_rows(warehouse.read(NATIONAL_FACT)) == [(OLD_DAY, None), (DAY, 450.5)]


def test_coarser_fact_key_deduplicates_by_plant_and_day(spark, warehouse):
    units = [record(generator="1", outage="1"), record(generator="2", outage="2")]
    pages_df = make_df(
        spark, API_PAGES, [answer(page_body(units, 2), dataset=GENERATOR.name)]
    )
    refresh_dataset(warehouse, GENERATOR, pages_df, fact_key=FACILITY_FACT.key)
    assert sorted_rows(warehouse.read(GENERATOR_FACT)) == [(DAY, "p0", "2", 2.0)]


def test_triggered_runs_keep_latest_valid_facts_and_accumulate_plants(
    spark, land, warehouse
):
    runs = {
        1: (FACILITY, [record(1), record(2)]),
        2: (GENERATOR, [record(2, facilityName="Renamed")]),
        3: (FACILITY, [record(3)]),
        4: (FACILITY, [record(4, period="")]),
    }
    data_dir = land(
        refresh_runs=[
            (run_id, dataset.name, NOON, True) for run_id, (dataset, _) in runs.items()
        ],
        api_pages=[
            answer(
                page_body(records, len(records)), run_id=run_id, dataset=dataset.name
            )
            for run_id, (dataset, records) in runs.items()
        ],
    )
    refresh_run_outcomes(spark, data_dir, warehouse.root)
    assert [sorted_rows(warehouse.read(spec)) for spec in GOLD_TABLES] == [
        [("p1", "Plant 1"), ("p2", "Renamed"), ("p3", "Plant 3")],
        [(DAY, "p3", 3.0)],
        [(DAY, "p2", "1", 2.0)],
        [],
    ]
    assert warehouse.gold(NATIONAL_FACT).exists()


def test_silver_is_overwritten_unless_feed_is_empty(spark, land, warehouse):
    initial_dir = land(facility_feed=[delivery(1)], national_feed=[delivery(2)])
    load_silver_tables(spark, initial_dir, warehouse.root)
    silver_df = load_silver_tables(
        spark, land(facility_feed=[delivery(3)] * 2), warehouse.root
    )
    expected = [(2, NATIONAL.name), (3, FACILITY.name), (3, FACILITY.name)]
    assert sorted_rows(silver_df.select("seq", "dataset")) == expected


def test_gold_load_reports_skipped_rows(spark, land, warehouse):
    invalid_rows = [
        delivery(2, period=""),
        delivery(3, period=None),
        delivery(4, facility=None),
    ]
    load_gold_star(
        spark, land(facility_feed=[delivery(1), *invalid_rows]), warehouse.root
    )
    assert sorted_rows(warehouse.report(SKIPPED_ROWS).read()) == [
        ("facility_feed", "bad_period", 2),
        ("facility_feed", "null_key", 1),
    ]


def test_fact_contains_only_non_quarantined_records(spark, land, warehouse):
    feed = [
        delivery(1, outage="1"),
        *[delivery(2, outage="2")] * 2,
        delivery(3, outage="3", facility_name="n" * 256),
        delivery(4, generator="2", outage="n/a"),
    ]
    quarantine_df = load_with_quarantine(
        spark, land(generator_feed=feed), warehouse.root
    )
    reasons = sorted_rows(quarantine_df.select("seq", "reason", "winner_seq"))
    assert reasons == [(1, "superseded", 2), (3, "too_long", None)]
    assert sorted_rows(warehouse.read(GENERATOR_FACT)) == [
        (DAY, "p", "1", 2.0),
        (DAY, "p", "2", None),
    ]


def test_merge_inserts_new_plants_and_preserves_existing_names(spark, land, star):
    feed = [
        delivery(1, facility="p1", outage="5"),
        delivery(2, facility="p3", outage="6"),
    ]
    merge_fact_incremental(spark, land(facility_feed=feed), star.root)
    readings = [*OLD_READINGS, (DAY, "p1", 5.0), (DAY, "p3", 6.0)]
    assert read_plant_tables(star) == ([*OLD_PLANTS, ("p3", "Plant")], readings)


def test_backfill_rewrites_only_month_partitions_in_range(
    spark, awkward_dir, warehouse
):
    backfill_period_range(spark, awkward_dir, warehouse.root)
    partition_dirs = warehouse.gold(GENERATOR_FACT).version().folders
    rewritten_months = [
        path[-10:] for path in partition_dirs if path.startswith("v00000002")
    ]
    assert rewritten_months == ["2024-09-01", "2024-10-01", "2024-11-01"]
    assert len(partition_dirs) > len(rewritten_months)


@pytest.mark.parametrize(
    "load",
    [
        refresh_generator_outages,
        upsert_dimension,
        merge_fact_incremental,
        backfill_period_range,
    ],
)
def test_load_is_idempotent(spark, awkward_dir, warehouse, load):
    load(spark, awkward_dir, warehouse.root)
    first_load_dfs = [warehouse.read(spec) for spec in GOLD_TABLES]
    load(spark, awkward_dir, warehouse.root)
    for spec, expected_df in zip(GOLD_TABLES, first_load_dfs):
        assert_same_rows(warehouse.read(spec), expected_df)


@pytest.mark.parametrize(
    "load", [refresh_generator_outages, load_gold_star, load_with_quarantine]
)
def test_load_cleans_up_checkpoints(spark, awkward_dir, warehouse, load):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.iterdir())
    assert load(spark, awkward_dir, warehouse.root).count()
    assert set(checkpoint_dir.iterdir()) == files_before
