import json

import pytest

from starload.datasets import API_PAGES, FACILITY, FACILITY_FACT, REFRESH_RUNS
from starload.operators.paging import PagingRules
from starload.plans.extract import fetching
from starload.plans.extract.fetching import (
    configured_service,
    extract_live_api,
    fetch_runs,
)
from starload.plans.extract.runs import FAILED_RUNS
from starload.plans.load.refresh import fetch_and_load_runs, refresh_run_outcomes
from starload.sources.landed import Landed
from starload.sources.service import HttpService
from tests.building import NOON, answer, make_df, page_body, record
from tests.comparing import sorted_rows
from tests.fake_service import ACCESS_KEY, URL, fake_service


def fetch(spark, service: HttpService, **paging_options):
    run_df = make_df(spark, REFRESH_RUNS, [(1, FACILITY.name)])
    responses_df, summary_df = fetch_runs(
        service, run_df, PagingRules(**paging_options)
    )
    (summary,) = sorted_rows(
        summary_df.select("stop_reason", "pages", "retries", "records_kept")
    )
    return responses_df.sort("page_offset", "response_id").collect(), summary


def test_paginates_to_total_in_growing_batches(spark, monkeypatch):
    monkeypatch.setattr(fetching, "_FIRST_LOOK_AHEAD", 2)
    responses, summary = fetch(spark, fake_service(total=65))
    assert [response.page_offset for response in responses] == list(range(0, 70, 10))
    assert summary == ("total", 7, 0, 65)


def test_empty_dataset_takes_one_request_and_redacts_access_key(spark):
    (response,), summary = fetch(spark, fake_service(total=0))
    assert summary == ("empty", 1, 0, 0)
    assert json.loads(response.body)["request"] == {
        "address": f"{URL}/{FACILITY.name}/data",
        "timeout": 10,
        "api_key": "[redacted]",
        "frequency": "daily",
        "data[0]": "outage",
        "offset": 0,
        "length": 10,
    }


def test_retries_only_transient_errors_and_only_once(spark):
    faults = {0: [503], 10: [None], 20: [500, 502], 30: [429]}
    responses, summary = fetch(spark, fake_service(40, faults))
    assert [response.status for response in responses] == [
        503,
        200,
        None,
        200,
        500,
        502,
        429,
    ]
    assert summary == ("error", 4, 3, 20)
    assert ACCESS_KEY not in str(responses)


def test_pagination_respects_start_offset_and_max_rows(spark):
    responses, summary = fetch(
        spark, fake_service(total=999), start_offset=20, max_rows=45
    )
    assert [response.page_offset for response in responses] == [20, 30, 40]
    assert summary == ("cap", 3, 0, 30)


def test_service_requires_access_key_and_omits_it_from_repr():
    with pytest.raises(ValueError, match="access key"):
        HttpService(URL, "")
    assert ACCESS_KEY not in repr(fake_service(total=0))


def test_uses_http_service_when_url_is_configured(
    spark, empty_dir, monkeypatch, request
):
    monkeypatch.setenv(fetching.ACCESS_KEY_VARIABLE, ACCESS_KEY)
    spark.conf.set(fetching.SERVICE_URL_SETTING, URL)
    request.addfinalizer(lambda: spark.conf.unset(fetching.SERVICE_URL_SETTING))
    assert configured_service(Landed(spark, empty_dir)) == HttpService(URL, ACCESS_KEY)


def test_recorded_page_length_of_zero_does_not_stall_run(spark, land):
    page = answer(page_body([record()], 3), page_length=0)
    report = extract_live_api(
        spark, land(refresh_runs=[(1, None, NOON, True)], api_pages=[page])
    )
    assert sorted_rows(report.select("stop_reason", "records_kept")) == [
        ("unanswered", 1)
    ]


def test_fetches_only_runs_with_access_key_and_known_dataset(spark, land, warehouse):
    runs = [(1, None, NOON, True), (2, None, NOON, False), (3, "../gold", NOON, True)]
    body = page_body([record(), record()], 4)
    pages = [
        answer(body, offset, run_id=run[0]) for run in runs for offset in (0, 2, 4)
    ]
    report = extract_live_api(
        spark, land(refresh_runs=runs, api_pages=pages), warehouse.root
    )
    assert sorted_rows(report.drop("dataset")) == [
        (1, "total", 2, 0, 4, False),
        (2, "no_key", 0, 0, 0, False),
        (3, "unknown_dataset", 0, 0, 0, False),
    ]
    bronze_df = warehouse.table("bronze", API_PAGES).read()
    assert sorted_rows(bronze_df.select("run_id", "page_offset", "body")) == [
        (1, 0, body),
        (1, 2, body),
    ]


def test_no_further_batches_are_fetched_after_page_fails_validation(spark):
    responses, summary = fetch(spark, fake_service(total=999, incomplete=4))
    assert (len(responses), summary) == (1, ("missing_keys", 1, 0, 0))


@pytest.mark.parametrize(
    ("service", "offsets"),
    [
        (fake_service(30), [0, 10, 20]),
        (fake_service(99, incomplete=14), [0, 10]),
        (fake_service(99, {0: [None], 20: [500, 500]}), [0, 0, 10, 20, 20]),
    ],
)
def test_page_through_stops_after_last_page(spark, service, offsets):
    responses_df = service.page_through(
        make_df(spark, REFRESH_RUNS, [(1, FACILITY.name)])
    )
    assert sorted(row.page_offset for row in responses_df.collect()) == offsets


def test_replay_lands_only_requested_pages_and_preserves_existing_ones(
    spark, land, warehouse
):
    body = page_body([record(), record()], 99)
    pages = [answer(body, offset) for offset in (0, 2, 4, 1, -2, 8)] + [
        answer(body, run_id=2)
    ]
    for run_ids in ([1, 3], [1, 2, 3]):
        runs = [(run_id, None, NOON, True) for run_id in run_ids]
        report = extract_live_api(
            spark, land(refresh_runs=runs, api_pages=pages), warehouse.root
        )
    assert sorted_rows(report.select("stop_reason", "pages")) == [
        ("unanswered", n) for n in (0, 1, 3)
    ]
    expected_df = make_df(spark, API_PAGES, [*pages[:3], pages[-1]])
    assert sorted_rows(warehouse.table("bronze", API_PAGES).read()) == sorted_rows(
        expected_df
    )


def test_live_extract_can_be_loaded_later(spark, land, warehouse):
    data_dir = land(refresh_runs=[(1, None, NOON, True)])
    report = extract_live_api(spark, data_dir, warehouse.root, fake_service(12))
    assert sorted_rows(report.select("stop_reason", "live")) == [("total", True)]
    outcomes = refresh_run_outcomes(spark, data_dir, warehouse.root)
    assert sorted_rows(outcomes.select("outcome", "records")) == [("loaded", 12)]
    assert warehouse.read(FACILITY_FACT).count() == 12


def test_fetch_and_load_runs_end_to_end(spark, land, warehouse):
    pages = [
        answer(page_body([record(3), record(3, outage="4")], 9), run_id=1),
        answer("slow down", 2, status=429, run_id=1),
        answer(page_body([record(5, period="soon")], 1), run_id=2),
    ]
    data_dir = land(
        refresh_runs=[(run_id, None, NOON, True) for run_id in (1, 2)], api_pages=pages
    )
    report = fetch_and_load_runs(spark, data_dir, warehouse.root)
    assert sorted_rows(report) == [(1, 2, True, 1, 4.0), (2, 1, False, 0, 0.0)]
    assert sorted_rows(warehouse.silver(FACILITY).read().select("run_id")) == [(2,)]
    assert sorted_rows(warehouse.read(FACILITY_FACT)) == [(NOON.date(), "p3", 4.0)]
    failed_runs_df = (
        warehouse.report(FAILED_RUNS).read().select("run_id", "status", "message")
    )
    assert sorted_rows(failed_runs_df) == [(1, 429, "slow down")]
