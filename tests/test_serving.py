from datetime import date
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql.functions import spark_partition_id

from starload.datasets import (
    DATA_REQUESTS,
    FACILITY,
    GENERATOR,
    NATIONAL,
    FACILITY_FACT,
    FACILITY_DIM,
)
from starload.plain_sql import load_statement
from starload.plans.serve import batch, single, views
from starload.plans.serve.exports import export_monthly_files
from starload.plans.serve.reports import dashboard_report, monitor_report
from starload.plans.serve.single import ALL_PLANTS, DataRequest, query_dataset
from starload.sources.landed import Landed
from tests.building import NOON, make_df, make_series
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "arguments",
    [
        {"dataset": "invalid-set"},
        {"dataset": FACILITY.name.upper()},
        {"limit": 0},
        {"limit": 1001},
        {"offset": -1},
        {"period": "2025-02-30"},
        {"period": "20250301"},
        {"dataset": FACILITY_DIM.name, "period": "2025-03-01"},
        {"dataset": NATIONAL.name, "facility_id": "730"},
    ],
    ids=str,
)
def test_invalid_request_is_rejected_before_reading(arguments):
    with pytest.raises(ValueError):
        DataRequest(**arguments)


@pytest.mark.parametrize("choice", [None, "", ALL_PLANTS])
def test_none_empty_and_all_plants_disable_facility_filter(spark, land, choice):
    source = Landed(spark, land(fact_us_outages=[(date(2025, 3, 1), 100.0)]))
    request = DataRequest(NATIONAL.name, period="", facility_id=choice)
    assert sorted_rows(query_dataset(source, request)) == [(1, date(2025, 3, 1), 100.0)]


def test_new_warehouse_serves_empty_pages(warehouse):
    warehouse.initialise()
    for name in views.SERVED_TABLES:
        assert query_dataset(warehouse, DataRequest(name)).isEmpty()


def test_dimension_can_be_filtered_by_plant(spark, land):
    source = Landed(spark, land(dim_facilities=[("1", "Alder"), ("01", "Birch")]))
    request = DataRequest(FACILITY_DIM.name, facility_id="01")
    assert sorted_rows(query_dataset(source, request)) == [(1, "01", "Birch")]


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        ({}, "true"),
        ({"period": "2024-10-15"}, "period = '2024-10-15'"),
        ({"facility_id": "730"}, "facility_id = '730'"),
    ],
)
def test_pages_are_contiguous_past_top_k_limit(
    spark, awkward_dir, monkeypatch, filters, condition
):
    monkeypatch.setattr(single, "_DEEPEST_TOP_K", 14)
    source = Landed(spark, awkward_dir)
    requests = [
        DataRequest(GENERATOR.name, 7, offset, **filters)
        for offset in (0, 7, 14, 2**40)
    ]
    actual = [
        row[1:]
        for request in requests
        for row in sorted_rows(query_dataset(source, request))
    ]
    query = f"SELECT * FROM ({load_statement('generator_outages')}) WHERE {condition}"
    expected = run_sql(
        f"{query} ORDER BY period DESC, facility_id, generator LIMIT 21", awkward_dir
    )
    assert str(actual) == str([tuple(row.values()) for row in expected.to_pylist()])


@pytest.mark.parametrize(
    "tables", ["small_dir", "awkward_dir"], ids=["sound", "unknown plants"]
)
@pytest.mark.parametrize("job", [dashboard_report, monitor_report])
def test_reports_on_large_fact_tables_match_sql(
    spark, request, large_tables, tables, job
):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        job(spark, data_dir), run_sql(load_statement(job.__name__), data_dir)
    )


def test_pagination_prunes_month_partitions(spark, warehouse, large_tables):
    readings = make_series(["p"], date(2025, 1, 1), map(float, range(152)))
    warehouse.gold(FACILITY_DIM).overwrite(
        make_df(spark, FACILITY_DIM, [("p", "Alder")])
    )
    warehouse.gold(FACILITY_FACT).overwrite(make_df(spark, FACILITY_FACT, readings))
    assert views.read_latest_rows(warehouse, FACILITY.name, 20).count() == 32
    page_df = query_dataset(warehouse, DataRequest(limit=2, offset=18))
    assert sorted_rows(page_df.select("row_no", "outage")) == [(1, 133.0), (2, 132.0)]


def test_request_batch_too_large_to_broadcast_matches_sql(
    spark, awkward_dir, large_tables
):
    expected = run_sql(load_statement("serve_data_requests"), awkward_dir)
    assert_same_rows(batch.serve_data_requests(spark, awkward_dir), expected)


@pytest.mark.parametrize("small_day_rows", [0, 4, 50_000])
def test_deep_pagination_within_day_matches_sql(
    spark, awkward_dir, monkeypatch, small_day_rows
):
    monkeypatch.setattr(batch, "_BLOCK_ROWS", 3)
    monkeypatch.setattr(batch, "_SMALL_DAY_ROWS", small_day_rows)
    expected = run_sql(load_statement("serve_data_requests"), awkward_dir)
    assert_same_rows(batch.serve_data_requests(spark, awkward_dir), expected)


def test_pages_have_no_missing_or_duplicate_rows_at_any_offset(spark, land):
    plants = [f"p{i:03}" for i in range(130)]
    start_date = date(2025, 1, 1)
    readings = [
        row for plant in plants for row in make_series([plant], start_date, [0.0] * 8)
    ]
    dim_rows = [(plant, "") for plant in plants]
    source = Landed(
        spark, land(dim_facilities=dim_rows, fact_facility_outages=readings)
    )
    pages = [
        (100, 0),
        (2, 99),
        (1, 100),
        (1000, 0),
        (402, 299),
        (50, 1030),
        (1000, 2**63 - 1),
    ]
    requests = [
        (request_id, NOON, None, None, None, *page)
        for request_id, page in enumerate(pages)
    ]
    result_df = batch.serve_requests(source, make_df(spark, DATA_REQUESTS, requests))
    ordered_rows = [
        (date(2025, 1, day), plant) for day in range(8, 0, -1) for plant in plants
    ]
    actual = result_df.select("request_id", "row_no", "period", "facility_id").collect()
    assert sorted(map(tuple, actual)) == [
        (request_id, row_no, *row)
        for request_id, (limit, offset) in enumerate(pages)
        for row_no, row in enumerate(ordered_rows[offset : offset + limit], 1)
    ]


def test_identical_requests_are_distributed_across_tasks(spark, land, large_tables):
    readings = make_series(["p"], date(2025, 1, 1), [0.0])
    source = Landed(
        spark, land(dim_facilities=[("p", "")], fact_facility_outages=readings)
    )
    requests_df = make_df(
        spark, DATA_REQUESTS, [(request_id, NOON) for request_id in range(2000)]
    )
    result_df = batch.serve_requests(source, requests_df).withColumn(
        "task", spark_partition_id()
    )
    result_pdf = result_df.select("request_id", "task").toPandas()
    assert sorted(result_pdf.request_id) == list(range(2000))
    assert result_pdf.task.value_counts(normalize=True).max() < 0.6


def test_ranks_only_days_covered_by_requested_pages(spark, land, monkeypatch):
    top_rows, ranking_inputs = batch.top_rows, []
    monkeypatch.setattr(
        batch,
        "top_rows",
        lambda df, *args: ranking_inputs.append(df) or top_rows(df, *args),
    )
    readings = [
        row
        for plant in "pq"
        for row in make_series([plant], date(2025, 1, 1), [0.0] * 30)
    ]
    source = Landed(
        spark,
        land(dim_facilities=[("p", ""), ("q", "")], fact_facility_outages=readings),
    )
    requests = [(1, NOON, None, "2025-01-05"), (2, NOON, None, None, None, 2, 21)]
    assert (
        batch.serve_requests(source, make_df(spark, DATA_REQUESTS, requests)).count()
        == 4
    )
    assert [day.day for (day,) in sorted_rows(ranking_inputs[0].select("period"))] == [
        5,
        5,
        19,
        19,
        20,
        20,
    ]


@pytest.mark.parametrize(("small_day_rows", "plant_days"), [(50_000, 31), (50, 1)])
def test_shuffles_only_ranges_covered_by_requested_pages(
    spark, land, configure, monkeypatch, small_day_rows, plant_days
):
    """The pages need one day for 32 plants, plus one plant's month (or day, if the month is large)."""
    monkeypatch.setattr(batch, "_SMALL_DAY_ROWS", small_day_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    number_days = batch._number_days
    shuffle_inputs = []
    monkeypatch.setattr(
        batch,
        "_number_days",
        lambda df, *args: shuffle_inputs.append(df) or number_days(df, *args),
    )
    plants = [f"p{i:03}" for i in range(320)]
    readings = [
        row
        for plant in plants
        for row in make_series([plant], date(2025, 1, 1), [0.0] * 60)
    ]
    dim_rows = [(plant, "") for plant in plants]
    source = Landed(
        spark, land(dim_facilities=dim_rows, fact_facility_outages=readings)
    )
    requests = [
        (1, NOON, None, None, None, 1, 100),
        (2, NOON, None, None, "p007", 1, 59),
    ]
    result_df = batch.serve_requests(source, make_df(spark, DATA_REQUESTS, requests))
    assert sorted_rows(result_df.select("request_id", "period", "facility_id")) == [
        (1, date(2025, 3, 1), "p100"),
        (2, date(2025, 1, 1), "p007"),
    ]
    assert shuffle_inputs[0].count() == 32 + plant_days
    window_subplan = get_query_plan(result_df).partition("Window")[2]
    assert window_subplan.index("SortMergeJoin") < window_subplan.index("Exchange")


def test_pagination_across_many_plant_ranges_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(batch, "_SAMPLED_PLANTS_PER_BAND", 1)
    expected = run_sql(load_statement("serve_data_requests"), awkward_dir)
    assert_same_rows(batch.serve_data_requests(spark, awkward_dir), expected)


def test_pagination_handles_null_keys_and_duplicate_ids(spark, land, monkeypatch):
    monkeypatch.setattr(batch, "_SAMPLED_PLANTS_PER_BAND", 1, raising=False)
    # The invalid keys in these tables are synthetic.
    day = NOON.date()
    plants = [("a", None), ("b", "Birch"), ("b", "Birch"), (None, "Alder")]
    units = [
        (day, "a", None),
        (day, "b", "1"),
        (day, "b", "2"),
        (day, None, "1"),
        (day, "c", "1"),
    ]
    source = Landed(spark, land(dim_facilities=plants, fact_generator_outages=units))
    requests = [
        (1, NOON, GENERATOR.name),
        (2, NOON, GENERATOR.name, None, "b", 2, 1),
        *[(3, NOON, GENERATOR.name, day.isoformat(), "a")] * 2,
        (4, NOON, FACILITY_DIM.name, None, "b"),
    ]
    expected = {
        1: [("a", None), ("b", "1"), ("b", "1"), ("b", "2"), ("b", "2")],
        2: [("b", "1"), ("b", "2")],
        3: [("a", None)],
        4: [("b", None)] * 4,
    }
    result_df = batch.serve_requests(source, make_df(spark, DATA_REQUESTS, requests))
    assert sorted_rows(
        result_df.select("request_id", "row_no", "facility_id", "generator")
    ) == [
        (key, row_no, *row)
        for key, *_ in requests
        for row_no, row in enumerate(expected[key], 1)
    ]


@pytest.mark.parametrize(
    "job", [single.latest_facility_outages, dashboard_report, monitor_report]
)
def test_reading_large_fact_table_writes_no_scratch_files(
    spark, awkward_dir, large_tables, job
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    assert job(spark, awkward_dir).count()
    assert set(shared_dir.iterdir()) == paths_before


def test_export_overwrites_previous_export(spark, land, tmp_path):
    for start_date in (date(2024, 5, 1), date(2025, 1, 31)):
        readings = make_series(["007"], start_date, [0.1, None])
        data_dir = land(
            dim_facilities=[("007", 'a,"b"')], fact_facility_outages=readings
        )
        exported_df = export_monthly_files(spark, data_dir, str(tmp_path))
    assert sorted_rows(exported_df) == [
        (date(2025, 1, 1), date(2025, 1, 31), "007", 'a,"b"', 0.1),
        (date(2025, 2, 1), date(2025, 2, 1), "007", 'a,"b"', None),
    ]
    assert pyarrow.dataset.dataset(tmp_path, format="csv").count_rows() == 2
    (february_file,) = tmp_path.glob("month_start=2025-02-01/*.csv")
    assert february_file.read_text().splitlines() == [
        "period,facility_id,plant_name,outage",
        '2025-02-01,007,"a,""b""",',
    ]
