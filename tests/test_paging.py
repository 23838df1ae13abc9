"""Tests for pagination stop conditions and record retention. All pages are synthetic."""

import pytest

from starload.datasets import API_PAGES
from starload.operators.paging import PagingRules
from starload.plans.extract.runs import (
    FAILED_RUNS,
    extract,
    extract_bronze_records,
    refresh_failure_report,
)
from tests.building import answer, make_df, page_body, record
from tests.comparing import sorted_rows

LENGTH, BRAKE = 10, 50

FORBIDDEN_RESPONSE = {"status": 403, "body": '{"error": {"message": "key revoked"}}'}
SERVER_ERROR_RESPONSE = {"status": 500, "body": "<html>down</html>"}


def make_page(size: int = LENGTH, total: object = 99, **overrides) -> dict:
    return {"body": page_body(map(record, range(size)), total), **overrides}


# Case name -> (pages in order, expected stop reason, expected records kept with max_rows=BRAKE).
PAGINATION_CASES = {
    "exact total": (
        [make_page(total=20), make_page(total="20"), make_page()],
        "total",
        20,
    ),
    "short page": ([make_page(), make_page(4), make_page()], "short", 14),
    "empty page": ([make_page(), make_page(0), make_page()], "empty", 10),
    "empty first page": ([make_page(0, total=0)], "empty", 0),
    "no total": ([make_page(total=None), make_page(total=None)], "total", 10),
    "blank total": ([make_page(total=""), make_page()], "total", 10),
    "shrinking total": ([make_page(), make_page(total=15), make_page()], "total", 20),
    "non-integer total": ([make_page(), make_page(total="many")], "bad_total", 0),
    "empty page with such a total": (
        [make_page(), make_page(0, total="many")],
        "empty",
        10,
    ),
    "brake": ([make_page()] * 7, "cap", 50),
    "brake on whole pages": ([make_page(30, page_length=30)] * 3, "cap", 60),
    "server error": (
        [make_page(), make_page(), SERVER_ERROR_RESPONSE, make_page()],
        "error",
        20,
    ),
    "timeout": ([make_page(), {"status": None, "body": None}], "error", 10),
    "cut-off body": ([make_page(), {"body": '{"response": {"data": [{'}], "error", 10),
    "refused key": ([make_page(), make_page(), FORBIDDEN_RESPONSE], "auth", 0),
    "refusal by a proxy": (
        [make_page(), {**SERVER_ERROR_RESPONSE, "status": 403}],
        "error",
        10,
    ),
    "missing key": (
        [make_page(), {"body": page_body([{"outage": 100}], 99)}],
        "missing_keys",
        0,
    ),
    "refusal after the end": (
        [make_page(), make_page(4), FORBIDDEN_RESPONSE],
        "short",
        14,
    ),
    "unfinished": ([make_page(), make_page()], "unfinished", 20),
}


def make_run_responses(
    pages: list[dict], run_id: int = 1, stride: int | None = None
) -> list[dict]:
    length = pages[0].get("page_length", LENGTH)
    return [
        answer(
            offset=i * (stride or length),
            run_id=run_id,
            **{"page_length": length, **page},
        )
        for i, page in enumerate(pages)
    ]


def make_all_run_responses() -> list[dict]:
    runs = [
        make_run_responses(pages, run_id)
        for run_id, (pages, *_) in enumerate(PAGINATION_CASES.values())
    ]
    return [row for run in runs for row in run]


def get_run_outcomes(spark, rows: list[dict], rules: PagingRules) -> list[tuple]:
    runs_df = extract(make_df(spark, API_PAGES, rows), rules).runs()
    return [
        row[1:]
        for row in sorted_rows(runs_df.select("run_id", "stop_reason", "records_kept"))
    ]


@pytest.fixture(scope="module")
def braked(spark) -> dict[str, tuple]:
    return dict(
        zip(
            PAGINATION_CASES,
            get_run_outcomes(
                spark, make_all_run_responses(), PagingRules(max_rows=BRAKE)
            ),
        )
    )


@pytest.mark.parametrize("case", PAGINATION_CASES)
def test_run_ends_at_first_page_matching_stop_condition(braked, case):
    assert braked[case] == PAGINATION_CASES[case][1:]


def test_partial_runs_can_be_discarded(spark):
    outcomes = get_run_outcomes(
        spark, make_all_run_responses(), PagingRules(max_rows=BRAKE, keep_partial=False)
    )
    assert outcomes == [
        (reason, 0 if reason in ("error", "cap", "unfinished") else records_kept)
        for _, reason, records_kept in PAGINATION_CASES.values()
    ]


def test_sampled_validation_rejects_run_only_if_invalid_record_is_sampled(spark):
    half_invalid_body = page_body([record(), {"outage": 100}], 2)
    pages = [answer(half_invalid_body, run_id=i, response_id=i) for i in range(200)]
    runs_df = extract(make_df(spark, API_PAGES, pages), sample_rate=0.5).runs()
    (_, num_rejected), (_, num_passed) = sorted_rows(
        runs_df.groupBy("stop_reason").count()
    )
    assert num_rejected + num_passed == 200 and 70 < num_rejected < 130


def test_retry_replaces_previous_attempt(spark):
    rows = make_run_responses(
        [make_page(), SERVER_ERROR_RESPONSE]
    ) + make_run_responses([make_page(), make_page(3)])
    assert get_run_outcomes(spark, rows[::-1], PagingRules()) == [("short", 13)]


def test_start_offset_counts_towards_total(spark):
    rows = make_run_responses([make_page(total=35)] * 3)
    assert get_run_outcomes(spark, rows, PagingRules(start_offset=15)) == [
        ("total", 20)
    ]


def test_long_run_has_contiguous_sequence_numbers_across_blocks(spark, large_tables):
    rows = make_run_responses([make_page(total=65)] * 9, stride=600_000)
    records_df = extract(make_df(spark, API_PAGES, rows)).records()
    assert sorted_rows(records_df.select("seq")) == [(seq,) for seq in range(70)]


def test_failed_runs_are_reported_with_stop_reason(spark, land, warehouse):
    rows = (
        make_run_responses([make_page(3)], 1)
        + make_run_responses([make_page(), SERVER_ERROR_RESPONSE], 2)
        + make_run_responses([make_page(), FORBIDDEN_RESPONSE], 3)
    )
    assert (
        extract_bronze_records(spark, land(api_pages=rows), warehouse.root).count()
        == 13
    )
    report_df = warehouse.report(FAILED_RUNS).read().drop("dataset")
    assert sorted_rows(report_df) == [
        (2, "error", 10, False, 10, 500, "<html>down</html>"),
        (3, "auth", 10, True, 0, 403, "key revoked"),
    ]


def test_empty_page_total_is_validated_when_enabled(spark):
    rows = make_run_responses([make_page(), make_page(0, total="many")])
    assert get_run_outcomes(spark, rows, PagingRules(checks_empty_pages=True)) == [
        ("bad_total", 0)
    ]


def test_failure_report_includes_error_type_and_message(spark, land):
    report_df = refresh_failure_report(
        spark, land(api_pages=make_all_run_responses())
    ).drop("dataset")
    assert {
        list(PAGINATION_CASES)[run_id]: details
        for run_id, *details in sorted_rows(report_df)
    } == {
        "non-integer total": [10, "bad_total", 200, None, 10],
        "server error": [20, "http_error", 500, "<html>down</html>", 20],
        "timeout": [10, "timeout", None, None, 10],
        "cut-off body": [10, "corrupt", 200, '{"response": {"data": [{', 10],
        "refused key": [20, "auth", 403, "key revoked", 20],
        "refusal by a proxy": [10, "http_error", 403, "<html>down</html>", 10],
        "missing key": [10, "missing_keys", 200, None, 10],
    }
