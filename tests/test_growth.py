"""Test the safeguards that bound memory use, shuffles and runtime as tables grow."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starload.catalog import jobs
from starload.datasets import GENERATOR_FACT
from starload.operators import dealing
from starload.plain_sql import load_statement
from starload.plans.load.incremental import stage_merge
from tests.building import (
    NOON,
    answer,
    delivery,
    make_df,
    page_body,
    record,
    make_series,
)
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.test_plans import get_query_plan

JOBS = jobs()


def test_staleness_does_not_broadcast_even_small_fact_tables(spark, land, writes):
    data_dir = land(
        data_requests=[{"request_id": 1, "requested_at": NOON}],
        facility_feed=[delivery(1, outage="5"), delivery(2, facility="q")],
        fact_facility_outages=[(NOON.date(), "p", 4.0)],
    )
    assert sorted_rows(JOBS["request_staleness"](spark, data_dir)) == [
        (1, 1, 1, NOON.date())
    ]
    assert "Broadcast" not in writes.last("starload-compared").plan


@pytest.mark.parametrize("name", ["stream_delivery_sessions", "stream_drop_repeats"])
def test_streams_do_not_use_state_store(spark, land, tmp_path, name):
    feed = [
        delivery(seq, outage=str(seq % 4), received_at=NOON + timedelta(seq))
        for seq in range(9)
    ]
    data_dir = land(generator_feed=feed * 2)
    assert_same_rows(
        JOBS[name](spark, data_dir, str(tmp_path)),
        run_sql(load_statement(name), data_dir),
    )
    (checkpoint,) = tmp_path.glob("_replays/*/checkpoint")
    assert not list(checkpoint.glob("state/*"))


def test_feed_match_shuffles_each_feed_once_then_only_pending_units(
    spark, land, writes, monkeypatch
):
    """Both feeds report the same facility and day every 12 hours; the facility feed stops early."""
    monkeypatch.setattr(dealing, "TASK_ROWS", 20)
    feed = [
        delivery(seq, received_at=NOON + timedelta(hours=12 * seq)) for seq in range(60)
    ]
    data_dir = land(generator_feed=feed * 2, facility_feed=feed[:45])
    name = "stream_feed_match"
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(load_statement(name), data_dir)
    )
    assert "Exchange" not in writes.last("seen_records").plan
    assert writes.last("starload-meetings").plan.count("Exchange") == 2
    assert "is_unit" not in writes.last("unmatched_units").plan


def test_fetch_parses_json_once_and_scans_only_latest_run_for_silver(
    spark, land, writes, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    data_dir = land(
        refresh_runs=[(run_id, None, NOON, True) for run_id in (1, 2)],
        api_pages=[
            answer(page_body([record(run_id)], 1), run_id=run_id) for run_id in (1, 2)
        ],
    )
    report = JOBS["fetch_and_load_runs"](spark, data_dir)
    assert sorted_rows(report) == [(1, 1, True, 1, 1.0), (2, 1, True, 1, 2.0)]
    assert sum("from_json" in write.plan for write in writes) == 1
    scans = [
        line
        for line in writes.last("silver/facility").plan.split("\n")
        if "FileScan" in line
    ]
    assert scans and all("EqualTo(run_id,2)" in scan for scan in scans)


@pytest.fixture
def fleet_dir(land, monkeypatch) -> str:
    """Write 3,000 readings for 300 units, every other one an outage, and cap tasks at 300 rows."""
    monkeypatch.setattr(dealing, "TASK_ROWS", 300)
    unit_series = [
        make_series((str(plant), "1"), date(2024, 6, 10), [0.0, 5.0] * 5)
        for plant in range(300)
    ]
    return land(
        fact_generator_outages=[reading for series in unit_series for reading in series]
    )


def test_imputation_uses_bounded_partitions(spark, fleet_dir, writes):
    assert JOBS["impute_unit_outage"](spark, fleet_dir).count() == 300
    assert max(writes.last("starload-blanks").file_rows) <= 60


def test_outage_days_are_computed_in_bounded_partitions(spark, fleet_dir, writes):
    JOBS["predict_return_to_service"](spark, fleet_dir)
    rows_per_task = writes.last("starload-outage-days").file_rows
    assert sum(rows_per_task) == 1500 and max(rows_per_task) <= 300


def test_fleet_totals_do_not_buffer_input_splits_in_memory(
    spark, land, writes, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 2)
    feed = [
        delivery(seq, generator=str(seq % 6), received_at=NOON + timedelta(seq))
        for seq in range(9)
    ]
    totals = JOBS["stream_fleet_totals"](spark, land(generator_feed=feed))
    assert sorted_rows(totals.select("units")) == [(6,)]
    assert (
        "partial_max_by"
        not in writes.last("reports/fleet_totals").plan.split("REPARTITION")[-1]
    )
    assert (
        sum(sum(writes.last(f"delivery={batch_id}").file_rows) for batch_id in range(3))
        == 9
    )


def test_outage_free_days_are_computed_in_bounded_partitions(spark, fleet_dir, writes):
    JOBS["predict_outage_start"](spark, fleet_dir)
    rows_per_task = writes.last("starload-clear-days").file_rows
    assert sum(rows_per_task) == 1500 and max(rows_per_task) <= 300


@pytest.mark.parametrize(
    "name", ["predict_outage_start", "predict_return_to_service", "impute_unit_outage"]
)
def test_readings_are_repartitioned_from_bounded_input_splits(
    spark, fleet_dir, monkeypatch, name
):
    """With byte-based splitting, each split would hold a core's full share of the 3,000 readings."""
    monkeypatch.setattr(dealing, "TASK_ROWS", 25)
    path = f"{fleet_dir}/{GENERATOR_FACT.name}.parquet"
    readings = pq.read_table(path)
    os.remove(path)
    pq.write_to_dataset(readings, path, max_rows_per_file=20, row_group_size=20)
    original_parquet = DataFrameWriter.parquet
    max_split_sizes = []

    def spy_parquet(writer, output_path):
        split_counts = spark.read.parquet(path).groupBy(spark_partition_id()).count()
        max_split_sizes.append(split_counts.agg(F.max("count")).first()[0])
        original_parquet(writer, output_path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = JOBS[name](spark, fleet_dir)
    assert max(max_split_sizes) <= 120
    assert not any(GENERATOR_FACT.name in file for file in result_df.inputFiles())


@pytest.mark.parametrize(
    ("before", "inside"), [(None, "1000"), ("3", "1000"), ("5000", "5000")]
)
def test_short_scans_never_lowers_min_partitions_and_restores_config(
    spark, request, monkeypatch, before, inside
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 1)
    conf_key = "spark.sql.files.minPartitionNum"
    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    if before:
        spark.conf.set(conf_key, before)
    with pytest.raises(OSError), dealing.short_scans(spark.range(4000)):
        assert spark.conf.get(conf_key) == inside
        raise OSError
    assert spark.conf.get(conf_key, None) == before


def test_merge_shuffles_affected_partitions_once(spark, warehouse, writes):
    fact = warehouse.gold(GENERATOR_FACT.with_source_seq())
    days = [date(2025, month, 1) for month in (1, 2, 3)]
    fact.overwrite(make_df(spark, fact.spec, [(day, "p", "1", 1.0, 5) for day in days]))
    updates = make_df(
        spark, fact.spec, [(days[0], "p", "1", 2.0, 4), (days[1], "p", "1", None, 6)]
    )
    fact.publish(stage_merge(fact, updates, fact.parts_in(updates)))
    assert sorted_rows(fact.read().select("period", "outage")) == list(
        zip(days, [1.0, None, 1.0])
    )
    assert writes.last(GENERATOR_FACT.name).plan.count("Exchange") == 1


@pytest.mark.parametrize(("units", "merges_first"), [(90, False), (1, True)])
def test_vintages_aggregate_before_shuffle_only_for_skewed_key(
    spark, land, monkeypatch, units, merges_first
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 30)
    feed = [
        delivery(seq, generator=str(seq % units), outage=str(seq)) for seq in range(90)
    ]
    data_dir = land(generator_feed=feed)
    name = "fleet_total_vintages"
    vintages = JOBS[name](spark, data_dir)
    assert (
        "Aggregate" in get_query_plan(vintages).split("Exchange")[-1]
    ) == merges_first
    assert_same_rows(vintages, run_sql(load_statement(name), data_dir))


def test_skips_repartition_when_rows_fit_in_one_task(spark, land):
    vintages = JOBS["fleet_total_vintages"](spark, land(generator_feed=[delivery(1)]))
    assert "REPARTITION" not in get_query_plan(vintages)
