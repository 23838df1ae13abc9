"""Tests for streaming jobs with out-of-order data, replayed batches and restarts."""

import os
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import floor, rand

from starload.catalog import jobs, build_stream_writer
from starload.datasets import (
    API_PAGES,
    FACILITY_FEED,
    GENERATOR_FEED,
    FACILITY_DIM,
    GENERATOR_FACT,
    TableSpec,
)
from starload.operators import dealing
from starload.plain_sql import load_statement
from starload.storage import table as tables
from starload.storage.publishing import replace_facts
from starload.storage.table import Table
from starload.streaming import arrivals, replay
from starload.streaming.arrivals import (
    DELIVERY_SESSIONS,
    SEEN_RECORDS,
    UNIT_REPORTS,
    read_matched_and_unmatched,
    publish_unmatched,
)
from starload.streaming.pages import RUN_STATUS
from starload.streaming.readings import (
    FLEET_TOTALS,
    OUTAGE_ALERTS,
    PLANT_READINGS,
    UNIT_LOG,
)
from starload.streaming.replay import catch_up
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
from tests.watching import count_scanned_rows, count_stream_input_rows

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends source records and runs the named stream to process them."""

    def ingest(
        stream: str, units=(), plants=(), pages=(), checkpoint: str = "checkpoint"
    ) -> None:
        for spec, records in (
            (GENERATOR_FEED, units),
            (FACILITY_FEED, plants),
            (API_PAGES, pages),
        ):
            make_df(spark, spec, records).write.parquet(
                f"{tmp_path}/{spec.name}", "append"
            )
        catch_up(
            build_stream_writer(stream, str(tmp_path), warehouse),
            f"{tmp_path}/{checkpoint}",
        )

    return ingest


@pytest.fixture
def samples(spark, monkeypatch) -> list:
    """Record every DataFrame that `sample` is called on during the test."""
    df_class, sampled_dfs = type(spark.range(0)), []
    original_sample = df_class.sample

    def sample_spy(df, *args, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(df_class, "sample", sample_spy)
    return sampled_dfs


def read_final_matches(warehouse) -> list[tuple]:
    publish_unmatched(warehouse)
    return sorted_rows(
        read_matched_and_unmatched(warehouse).select("unit_seq", "plant_seq")
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_tolerates_out_of_order_data_and_crashes(
    spark, awkward_dir, monkeypatch, name
):
    """Rows arrive in random order, and the second batch fails once after each table's commit."""
    original_publish = Table.publish
    crashed_paths = []
    catch_up_calls = []

    def assign_random_batches(df, _arrival, num_batches):
        return df.withColumn("delivery", floor(rand(5) * num_batches))

    def publish_and_crash(table, staged):
        original_publish(table, staged)
        if len(catch_up_calls) == 2 and table.path not in crashed_paths:
            crashed_paths.append(table.path)
            raise RuntimeError("crashed on purpose")

    def restart_until_done(writer, checkpoint):
        catch_up_calls.append(checkpoint)
        while True:
            try:
                return catch_up(writer, checkpoint)
            except StreamingQueryException as exc:
                assert "crashed on purpose" in str(exc)

    monkeypatch.setattr(replay, "_with_delivery", assign_random_batches)
    monkeypatch.setattr(replay, "catch_up", restart_until_done)
    monkeypatch.setattr(Table, "publish", publish_and_crash)
    assert_same_rows(
        STREAMING_JOBS[name](spark, awkward_dir),
        run_sql(load_statement(name), awkward_dir),
    )
    assert crashed_paths


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_interrupted_job_resumes_from_checkpoint(
    spark, land, tmp_path, monkeypatch, name
):
    class StreamInterrupted(Exception):
        pass

    def stop_after_first_batch(writer, checkpoint):
        catch_up(writer, checkpoint)
        raise StreamInterrupted

    def read_all_tables(root: Path) -> dict:
        paths = [versions_dir.parent for versions_dir in root.glob("*/*/_versions")]
        locations = [
            Table(spark, str(path), TableSpec("", {})).locations() for path in paths
        ]
        return {
            path.name: dirs and sorted_rows(spark.read.parquet(*dirs))
            for path, dirs in zip(paths, locations)
        }

    timestamps = [NOON + timedelta(days=3 * day) for day in range(6)]
    feed = [
        delivery(
            i, period=f"2025-03-0{i % 3 + 1}", outage=str(i % 2), received_at=timestamp
        )
        for i, timestamp in enumerate(timestamps)
    ]
    pages = [
        answer(page_body([record()] * 2, 99), 2 * i, fetched_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    data_dir = land(generator_feed=feed, facility_feed=feed[1:], api_pages=pages)
    baseline_dir = tmp_path / "unbroken"
    resumed_dir = tmp_path / "resumed"
    STREAMING_JOBS[name](spark, data_dir, str(baseline_dir))
    with monkeypatch.context() as patch, pytest.raises(StreamInterrupted):
        patch.setattr(replay, "catch_up", stop_after_first_batch)
        STREAMING_JOBS[name](spark, data_dir, str(resumed_dir))
    STREAMING_JOBS[name](spark, data_dir, str(resumed_dir))
    assert read_all_tables(resumed_dir) == read_all_tables(baseline_dir) != {}


@pytest.mark.parametrize(
    ("stream", "layer", "spec", "most_rows"),
    [
        ("upsert_star", "gold", GENERATOR_FACT, 40),
        ("raise_alerts", "silver", PLANT_READINGS, 40),
        ("raise_alerts", "reports", OUTAGE_ALERTS, 44),
        ("total_fleet", "silver", UNIT_LOG, 1),
        ("follow_sessions", "reports", DELIVERY_SESSIONS, 8),
        ("track_runs", "reports", RUN_STATUS, 3),
    ],
)
def test_single_record_rewrites_only_affected_partition(
    spark, deliver, warehouse, stream, layer, spec, most_rows
):
    """Forty plants have outages in alternate months. One is then corrected for two days in turn."""
    days = [date(2025, 1, 1) + timedelta(day) for day in range(120)]
    history = [
        delivery(
            seq, period=day.isoformat(), facility=str(plant), outage=str(day.month % 2)
        )
        for seq, (day, plant) in enumerate(product(days, range(40)))
    ]
    deliver(
        stream, history, history, [answer(None, run_id=1024 * run) for run in range(40)]
    )
    table = warehouse.table(layer, spec)
    for day in (10, 20):
        files_before = set(table.read().inputFiles())
        correction = [
            delivery(10_000 + day, period=f"2025-02-{day}", facility="7", outage="5")
        ]
        deliver(stream, correction, correction, [answer(None, day, run_id=0)])
    assert (
        0
        < spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
        <= most_rows
    )


def test_backlog_is_fully_processed_in_bounded_batches(
    spark, deliver, warehouse, request
):
    spark.conf.set(replay.BATCH_BYTES_SETTING, 1)
    request.addfinalizer(lambda: spark.conf.unset(replay.BATCH_BYTES_SETTING))
    deliver("total_fleet", [delivery(seq, generator=str(seq)) for seq in range(3)])
    assert warehouse.table("silver", UNIT_LOG).version().number > 1
    assert sorted_rows(warehouse.report(FLEET_TOTALS).read().select("units")) == [(3,)]


def test_upsert_collects_days_size_and_names_in_one_pass(
    spark, warehouse, tmp_path, samples
):
    """The merge itself is the second pass."""
    records = [delivery(seq, generator=str(seq)) for seq in range(5)]
    make_df(spark, GENERATOR_FEED, records).write.parquet(
        f"{tmp_path}/{GENERATOR_FEED.name}"
    )
    writer = build_stream_writer("upsert_star", str(tmp_path), warehouse)
    assert count_stream_input_rows(writer, f"{tmp_path}/checkpoint") == 2 * 5
    assert not samples
    assert warehouse.read(GENERATOR_FACT).count() == 5


def test_adopted_fact_table_scans_only_requested_months(spark, warehouse, tmp_path):
    for start_date in (
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 3, 1),
        date(2025, 5, 1),
    ):
        month_df = make_df(
            spark, GENERATOR_FACT, make_series(["p", "1"], start_date, [0.0] * 31)
        )
        month_df.write.parquet(f"{tmp_path}/landed", "append")
    fact_table = warehouse.gold(GENERATOR_FACT)
    fact_table.adopt(f"{tmp_path}/landed")
    df = fact_table.read(["2025-05-01", "2024-12-01", "2025-01-01"])
    assert count_scanned_rows(df) == df.count() == 3 * 31
    assert (
        fact_table.read([f"{year}-03-01" for year in range(1980, 2030)]).count() == 31
    )


def test_hot_key_is_partially_aggregated_before_shuffle(
    deliver, warehouse, writes, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 30)
    deliver("upsert_star", [delivery(seq, outage=str(seq)) for seq in range(90)])
    assert (
        "partial_max_by" in writes.last(GENERATOR_FACT.name).plan.split("Exchange")[-1]
    )
    assert sorted_rows(warehouse.read(GENERATOR_FACT).select("outage")) == [(89.0,)]


def test_upsert_drops_invalid_and_duplicate_records(deliver, warehouse):
    # The defects in these records are synthetic.
    invalid = [
        delivery(7, facility=None),
        delivery(8, generator=None),
        delivery(9, period=None),
    ]
    blank = delivery(3, facility_name=None, outage=None)
    deliver("upsert_star", invalid)
    assert not warehouse.gold(FACILITY_DIM).exists()
    deliver(
        "upsert_star", [delivery(1), blank, blank, delivery(2, facility="q"), *invalid]
    )
    assert sorted_rows(warehouse.read(FACILITY_DIM)) == [("p", None), ("q", "Plant")]
    assert sorted_rows(warehouse.read(GENERATOR_FACT).drop("period")) == [
        ("p", "1", None),
        ("q", "1", 0.0),
    ]


def test_stale_name_is_ignored_after_batch_load(spark, deliver, warehouse):
    deliver("upsert_star", [delivery(9, facility_name="New")])
    replace_facts(warehouse, {}, make_df(spark, FACILITY_DIM, [("other", "Birch")]))
    deliver("upsert_star", [delivery(1, facility_name="Old")])
    assert sorted_rows(warehouse.read(FACILITY_DIM)) == [
        ("other", "Birch"),
        ("p", "New"),
    ]


def test_correction_retracts_peak_and_stale_record_is_ignored(deliver, warehouse):
    def read_totals():
        return sorted_rows(warehouse.report(FLEET_TOTALS).read().drop("period"))

    deliver(
        "total_fleet",
        [delivery(1, outage="1e300"), delivery(2, generator="2", outage="5")],
    )
    assert read_totals() == [(2, 2, 0, 1e300, 1e300)]
    deliver("total_fleet", [delivery(9, outage="n/a")])
    assert read_totals() == [(2, 1, 1, 5.0, 5.0)]
    deliver("total_fleet", [delivery(8, outage="70")])
    assert read_totals() == [(2, 1, 1, 5.0, 5.0)]


def test_late_reading_updates_alert(deliver, warehouse):
    def read_alerts():
        return sorted_rows(warehouse.report(OUTAGE_ALERTS).read().drop("facility_id"))

    deliver(
        "raise_alerts",
        plants=[delivery(1, period="2025-01-05"), delivery(2, outage="9")],
    )
    assert read_alerts() == [(date(2025, 3, 1), "started", date(2025, 1, 5), 9.0)]
    deliver("raise_alerts", plants=[delivery(3, period="2025-02-10", outage="4")])
    assert read_alerts() == [(date(2025, 2, 10), "started", date(2025, 1, 5), 4.0)]


def test_late_record_merges_two_sessions(deliver, warehouse):
    def read_sessions():
        return sorted_rows(
            warehouse.report(DELIVERY_SESSIONS).read().drop("facility_id")
        )

    middle = NOON + timedelta(hours=48)
    end = NOON + timedelta(hours=96)
    deliver("follow_sessions", [delivery(1), delivery(2, received_at=end)])
    assert read_sessions() == [(NOON, NOON, 1), (end, end, 1)]
    deliver("follow_sessions", [delivery(1), delivery(3, received_at=middle)])
    assert read_sessions() == [(NOON, end, 3)]


def test_gap_just_over_48_hours_splits_sessions_across_unix_epoch(deliver, warehouse):
    first = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    second = first + timedelta(hours=48, microseconds=1)
    deliver(
        "follow_sessions",
        [delivery(1, received_at=first), delivery(2, received_at=second)],
    )
    assert warehouse.report(DELIVERY_SESSIONS).read().count() == 2


def test_unit_record_is_unmatched_until_plant_record_arrives(spark, deliver, warehouse):
    def read_matches():
        publish_unmatched(warehouse)
        return sorted_rows(
            read_matched_and_unmatched(warehouse).select("unit_seq", "plant_seq")
        )

    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(shared_dir.iterdir())
    deliver("match_feeds", units=[delivery(1)])
    assert read_matches() == [(1, None)]
    deliver("match_feeds", plants=[delivery(7, received_at=NOON + timedelta(hours=24))])
    assert read_matches() == [(1, 7)]
    assert set(shared_dir.iterdir()) == scratch_before


def test_matching_reads_source_once_and_samples_once(
    spark, warehouse, tmp_path, samples
):
    records = [delivery(seq, facility=str(seq)) for seq in range(5)]
    for spec in (GENERATOR_FEED, FACILITY_FEED):
        make_df(spark, spec, records).write.parquet(f"{tmp_path}/{spec.name}")
    writer = build_stream_writer("match_feeds", str(tmp_path), warehouse)
    assert count_stream_input_rows(writer, f"{tmp_path}/checkpoint") == 10
    assert len(samples) == 1
    assert read_final_matches(warehouse) == [(seq, seq) for seq in range(5)]


def test_matching_skips_files_outside_join_window(deliver, monkeypatch):
    original_match = arrivals._new_meetings
    scan_counts = []

    def match_spy(new_df, history_df):
        scan_counts.append(count_scanned_rows(history_df))
        return original_match(new_df, history_df)

    deliver("match_feeds", [delivery(seq) for seq in range(20)])
    deliver("match_feeds", [delivery(20, received_at=NOON + timedelta(9))])
    monkeypatch.setattr(arrivals, "_new_meetings", match_spy)
    deliver("match_feeds", plants=[delivery(1, received_at=NOON + timedelta(10))])
    assert scan_counts == [1]


def test_records_stored_without_arrival_date_still_match(spark, deliver, warehouse):
    stored_df = make_df(
        spark, SEEN_RECORDS, [(False, 7, NOON.date(), "p", None, 0.0, NOON)]
    )
    warehouse.table("silver", SEEN_RECORDS).append(stored_df)
    deliver("match_feeds", [delivery(1)], [delivery(7)])
    assert read_final_matches(warehouse) == [(1, 7)]


def test_matching_drops_invalid_and_duplicate_records_across_compactions(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_APPENDS_PER_MERGE", 2)
    # The defects in these records are synthetic.
    invalid = [delivery(8, facility=None), delivery(9, period="2025-02-30")]
    units = [
        delivery(1, generator=None, outage=None),
        delivery(2, received_at=None),
        *invalid,
    ]
    deliver("match_feeds", units * 2, [delivery(5), *invalid])
    deliver("match_feeds", [delivery(3)], [delivery(6, received_at=None)])
    deliver("match_feeds", invalid)
    deliver("match_feeds", units, [delivery(5)])
    assert read_final_matches(warehouse) == [(1, 5), (2, None), (3, 5)]


def test_stream_resumes_after_table_compaction(deliver, warehouse):
    reports_table = warehouse.table("bronze", UNIT_REPORTS)
    deliver("drop_repeats", [delivery(1, outage="5")])
    reports_table.overwrite(reports_table.read())
    deliver("drop_repeats", [delivery(2, outage="5"), delivery(3, outage="5.000")])
    assert sorted_rows(reports_table.read().select("outage")) == [("5",), ("5.000",)]


def test_file_with_old_modification_time_is_still_read(
    spark, deliver, warehouse, tmp_path
):
    deliver("drop_repeats", [delivery(1)])
    backlog_dir = tmp_path / GENERATOR_FEED.name / "backlog"
    make_df(spark, GENERATOR_FEED, [delivery(2, outage="5")]).write.parquet(
        str(backlog_dir)
    )
    for file in backlog_dir.iterdir():
        os.utime(file, (NOON.timestamp(), NOON.timestamp()))
    deliver("drop_repeats")
    assert warehouse.table("bronze", UNIT_REPORTS).read().count() == 2


def test_table_rejects_stream_with_different_checkpoint(deliver):
    deliver("drop_repeats", [delivery(1)])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver("drop_repeats", [delivery(2, outage="5")], checkpoint="fresh")
