"""Tests for atomic table writes and scratch storage."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from starload.datasets import BY_DAY, FACILITY_FACT
from starload.session import concurrently
from starload.sources.landed import Landed
from starload.storage import scratch
from starload.storage import table as tables
from starload.storage.table import Table
from tests.building import make_df
from tests.comparing import sorted_rows

JANUARY, FEBRUARY, MARCH = [
    (date(2025, month, 9), "p", float(month)) for month in (1, 2, 3)
]


@pytest.fixture
def rows(spark):
    return lambda *readings: make_df(spark, FACILITY_FACT, readings)


@pytest.fixture
def table(warehouse, rows) -> Table:
    fact_table = warehouse.gold(FACILITY_FACT)
    fact_table.overwrite(rows(JANUARY, FEBRUARY))
    return fact_table


def test_missing_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(FACILITY_FACT)
    assert (dict(df.dtypes), df.count()) == (FACILITY_FACT.columns, 0)


def test_readers_have_snapshot_isolation(table, rows):
    staged = table.stage(rows(MARCH))
    snapshot_df = table.read()
    table.publish(staged)
    assert sorted_rows(snapshot_df) == [JANUARY, FEBRUARY]
    assert sorted_rows(table.read()) == [MARCH]


def test_failed_write_preserves_data_and_leaves_no_orphan_files(table, rows):
    files_before = set(Path(table.path).rglob("*"))
    with pytest.raises(Exception, match="broken on purpose"):
        table.overwrite(rows(MARCH).filter(raise_error("broken on purpose").isNull()))
    assert sorted_rows(table.read()) == [JANUARY, FEBRUARY]
    assert set(Path(table.path).rglob("*")) == files_before


def test_second_concurrent_writer_is_rejected(table, rows):
    first = table.stage(rows(MARCH))
    second = table.stage(rows(JANUARY))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert not table.publish_sealed()
    assert sorted_rows(table.read()) == [MARCH]


def test_recovery_publishes_staged_write_only_if_sealed(table, rows):
    staged = table.stage(rows(MARCH))
    assert not table.publish_sealed()
    staged.seal()
    assert table.publish_sealed()
    assert sorted_rows(table.read()) == [MARCH]


def test_partition_overwrite_preserves_files_of_other_partitions(table, rows):
    january_files = table.read(["2025-01-01"]).inputFiles()
    table.overwrite(rows(MARCH), ["2025-02-01", "2025-03-01"])
    assert sorted_rows(table.read()) == [JANUARY, MARCH]
    assert table.read(["2025-01-01"]).inputFiles() == january_files


def test_writing_to_clone_does_not_modify_source(spark, land, warehouse, rows):
    source = Landed(spark, land(fact_facility_outages=[JANUARY, FEBRUARY]))
    clone = warehouse.start_from(source, FACILITY_FACT).gold(FACILITY_FACT)
    assert sorted_rows(clone.read(["2025-02-01"])) == [FEBRUARY]
    clone.overwrite(rows(MARCH), ["2025-02-01", "2025-03-01"])
    assert sorted_rows(clone.read()) == [JANUARY, MARCH]
    assert sorted_rows(source.read(FACILITY_FACT)) == [JANUARY, FEBRUARY]


def test_daily_and_monthly_partitions_can_be_mixed(table, rows):
    daily_table = table.split_by(BY_DAY)
    new_row = (date(2025, 1, 10), "p", 7.0)
    daily_table.overwrite(rows(new_row), ["2025-01-10"])
    assert sorted_rows(table.read(["2025-01-01"])) == [JANUARY, new_row]
    assert sorted_rows(daily_table.read(["2025-01-09", "2025-02-08"])) == [JANUARY]
    table.overwrite(rows(new_row), ["2025-01-01"])
    assert sorted_rows(table.read()) == [new_row, FEBRUARY]


def test_appends_are_compacted_incrementally(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "_APPENDS_PER_MERGE", 2)
    fact_table = warehouse.gold(FACILITY_FACT)
    dir_counts = []
    for _ in range(9):
        fact_table.append(rows(MARCH))
        dir_counts.append(len(fact_table.locations()))
    assert dir_counts == [1, 1, 2, 1, 2, 2, 3, 1, 2]
    assert sorted_rows(fact_table.read()) == [MARCH] * 9


def test_replaced_directories_are_deleted_after_grace_period(table, rows, monkeypatch):
    january_dir, february_dir = map(Path, table.locations())
    for _ in range(2):
        table.overwrite(rows(JANUARY), ["2025-01-01"])
    assert january_dir.exists()
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    table.overwrite(rows(MARCH))
    assert not january_dir.exists() and february_dir.exists()
    table.append(rows(JANUARY))
    assert not february_dir.parent.exists()
    assert sorted_rows(table.read()) == [JANUARY, MARCH]


def test_directories_of_another_application_are_never_deleted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    monkeypatch.setattr(tables, "_own_folders", {})
    original_dirs = table.locations()
    for _ in range(2):
        table.overwrite(rows(MARCH))
    assert all(Path(directory).exists() for directory in original_dirs)


def test_scratch_tables_stay_in_shared_directory_until_scope_exits(spark, rows):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.scratch_scope():
        (scratch_df,) = concurrently(
            spark, partial(scratch.materialize, rows(MARCH)), ["probe"]
        )
        assert sorted_rows(scratch_df) == [MARCH]
        assert all(
            file.startswith(shared_dir.as_uri()) for file in scratch_df.inputFiles()
        )
    assert not list(shared_dir.glob("*probe*"))


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.starload.unset")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.scratch_folder(spark, "probe")
