"""Test page parsing, required-key validation and sampling against Python's JSON parser.

All page bodies, including the malformed ones, are synthetic.
"""

import json
import math
from collections import defaultdict

import pytest

from starload.datasets import API_PAGES, NATIONAL, RECORD_KEYS
from starload.plans.extract.records import (
    CORRUPT_PAGES,
    page_sample,
    required_fields_audit,
    sampled_validation_gate,
    validate_sample,
    unnest_landed_pages,
)
from starload.sources.pages import parse_pages, unnest_records
from tests.building import answer, make_df, page_body, read_table, record
from tests.comparing import sorted_rows


def make_data_page(elements: str, **overrides) -> dict:
    return answer('{"response": {"data": [' + elements + "]}}", **overrides)


def read_parsed_pages(data_dir: str) -> dict[int, tuple]:
    """Map response ID to (page row, data elements) for HTTP 200 pages with a JSON object body."""
    pages = {}
    for page in (
        read_table(data_dir, API_PAGES).query("status == 200").dropna().itertuples()
    ):
        try:
            body = json.loads(page.body, parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(body, dict):
            response = body.get("response")
            data = response.get("data") if isinstance(response, dict) else None
            pages[page.response_id] = page, data if isinstance(data, list) else []
    return pages


def is_complete(element: object, dataset: str) -> bool:
    required_keys = {"period", "outage"} | (
        set() if dataset == NATIONAL.name else {"facility"}
    )
    return isinstance(element, dict) and required_keys <= set(element)


@pytest.mark.parametrize(
    "neighbour", ["{}", '"withheld"'], ids=["regular", "misshapen"]
)
def test_parsing_preserves_raw_field_values(spark, neighbour):
    element = r"""{"outage" : 1.50, "facility":1e3, "generator": -0, "period": "é",
        "Period": "x", "facilityName": "a\"outage\": 2.50", "extra": {"outage-units": "MW"}}"""
    pages_df = make_df(spark, API_PAGES, [make_data_page(f"{element}, {neighbour}")])
    assert sorted_rows(unnest_records(parse_pages(pages_df))) == [
        (0, "é", "1e3", 'a"outage": 2.50', "-0", "1.50", None),
        (1, *[None] * len(RECORD_KEYS)),
    ]


@pytest.mark.parametrize(
    "neighbour", ["{}", '"withheld"'], ids=["regular", "misshapen"]
)
def test_numeric_literals_are_preserved_under_escaped_keys_and_in_nested_values(
    spark, neighbour
):
    element = r'{"outag\u0065": 1.50, "facility": {"outage":1e3}, "period": ": 2.50"}'
    pages_df = make_df(spark, API_PAGES, [make_data_page(f"{element}, {neighbour}")])
    first_row, _ = sorted_rows(unnest_records(parse_pages(pages_df)))
    assert first_row == (0, ": 2.50", '{"outage":1e3}', None, None, "1.50", None)


def test_trailing_content_after_json_object_is_rejected(spark):
    suffixes = ['],"x":[1', '],"values":[{}', ',null],"x":[{}', "]}", ",{}", " \n"]
    pages = [
        answer(page_body([record()]) + suffix, offset)
        for offset, suffix in enumerate(suffixes)
    ]
    parsed_df = parse_pages(make_df(spark, API_PAGES, pages))
    assert sorted_rows(parsed_df.filter("is_json").select("page_offset")) == [(5,)]


def test_duplicate_json_key_uses_last_value(spark):
    page = make_data_page('{"outage": 1, "outage": 2.0}, {"outage": 1, "outage": null}')
    records_df = unnest_records(parse_pages(make_df(spark, API_PAGES, [page])))
    assert sorted_rows(records_df.select("record_no", "outage")) == [
        (0, "2.0"),
        (1, None),
    ]


def test_key_with_null_value_is_not_reported_missing(spark, land):
    elements = [
        '{"period": null, "outage": null, "facility": null}',
        '{"outage": 100}',
        '{"period": "", "Outage": 1, "facility": {"outage": 1}}',
        r'"{\"period\": 1, \"outage\": 1, \"facility\": 1}"',
    ]
    pages = [
        make_data_page(",".join(elements), run_id=1),
        make_data_page(
            '{"period": 1, "outage": null}, {"period": 1}',
            run_id=2,
            dataset=NATIONAL.name,
        ),
    ]
    audit_df = required_fields_audit(spark, land(api_pages=pages))
    assert sorted_rows(audit_df.select("run_id", "record_no", "missing_keys")) == [
        (1, 1, "facility,period"),
        (1, 2, "outage"),
        (1, 3, "facility,outage,period"),
        (2, 1, "outage"),
    ]


def test_corrupt_bodies_are_quarantined_unchanged(spark, land, warehouse):
    bodies = [None, "<html>\r\n busy é </html>", '{"response": {"data": [']
    pages = [
        *map(answer, bodies),
        answer("<html>", status=503),
        answer(page_body([record()])),
    ]
    result_df = unnest_landed_pages(spark, land(api_pages=pages), warehouse.root)
    assert sorted_rows(result_df.select("corrupt")) == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]
    quarantine_df = warehouse.table("quarantine", CORRUPT_PAGES).read()
    assert sorted_rows(quarantine_df.select("body")) == [(body,) for body in bodies]


def test_sample_rounds_size_down_and_ignores_page_order(spark, land):
    pages = [
        answer(page_body(map(record, range(size)))) for size in (0, 1, 19, 20, 30, 1000)
    ]
    sample_df = page_sample(spark, land(api_pages=pages))
    sizes_df = sample_df.distinct().groupBy("page_records").count()
    assert sorted_rows(sizes_df) == [(1, 1), (19, 1), (20, 2), (30, 3), (1000, 100)]
    assert sorted_rows(sample_df) == sorted_rows(
        page_sample(spark, land(api_pages=pages[::-1]))
    )


def test_full_validation_passes_only_pages_without_missing_keys(spark):
    pages = [
        answer(page_body([record(outage=100)]), run_id=1),
        answer(page_body([]), run_id=2),
        answer(page_body([*map(record, range(50)), {"outage": 100}]), run_id=2),
    ]
    validation_df = validate_sample(make_df(spark, API_PAGES, pages), rate=1.0).drop(
        "response_id"
    )
    assert sorted_rows(validation_df) == [
        (1, 1, 1, 0, True, True),
        (2, 0, 0, 0, True, False),
        (2, 51, 51, 1, False, False),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_validation_gate_checks_uniform_sample(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pages = read_parsed_pages(data_dir)
    samples_by_page = defaultdict(dict)
    positions = []
    for response_id, record_no, size, *fields in sorted_rows(
        page_sample(spark, data_dir)
    ):
        elements = pages[response_id][1]
        element = samples_by_page[response_id][record_no] = elements[record_no]
        raw_fields = element if isinstance(element, dict) else {}
        assert [size, *fields] == [
            len(elements),
            raw_fields.get("period"),
            raw_fields.get("outage"),
        ]
        positions.append((record_no + 0.5) / size)
    assert abs(sum(positions) / len(positions) - 0.5) < 1.5 / math.sqrt(len(positions))

    expected = []
    for response_id, (page, elements) in sorted(pages.items()):
        sample = samples_by_page[response_id].values()
        assert len(sample) == min(len(elements), max(1, len(elements) // 10))
        num_failed = sum(not is_complete(element, page.dataset) for element in sample)
        expected.append(
            (
                response_id,
                page.run_id,
                len(elements),
                len(sample),
                num_failed,
                not num_failed,
            )
        )
    failed_runs = {run_id for _, run_id, *_, passed in expected if not passed}
    actual = sorted_rows(sampled_validation_gate(spark, data_dir))
    assert actual == [(*page, page[1] not in failed_runs) for page in expected]
