"""Generators for small landing-zone tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed page bodies.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from starload.datasets import DATASET_NAMES, NATIONAL
from tests.building import answer, page_body

KNOWN_IDS = ["730", "1100", "01100", " 1100", "", "é", "z", "😀", "￮", "x" * 50 + "  "]
IDS = [*KNOWN_IDS, "730", "730", "730", "730", "stranger", "y" * 51]
LABELS = ["1", "1", "2", "", "01", "ü" * 100, "g" * 101]
NAMES = [
    "Alder Point",
    "ALDER POINT ",
    'Birch, "North"',
    "Line\nbreak\r\nplant\r",
    "back\\slash\\",
    "Rivière",
    "Rivière",
    "null",
    "",
    "   ",
    None,
    "😀" * 255 + " ",
    "n" * 256,
]
DAYS = [
    "2024-09-14",
    "2024-09-15",
    "2024-10-15",
    "2024-10-16",
    "2024-11-30",
    "2024-12-01",
]
BOUNDARY_DAYS = ["2024-02-29", "0001-01-01", "1582-10-04", "9999-12-30"]
BAD_DAYS = [
    None,
    "",
    "2025-02-30",
    "2024-9-15",
    "2024-10-15 ",
    "2024-10-15\n",
    "0000-01-01",
    "٢٠٢٤-10-15",
]
OUTAGES = [
    "0",
    "0",
    "0",
    "5",
    "5.000",
    " 7.25 ",
    "+.5",
    "1e3",
    "-3",
    "12.",
    "-0",
    "250",
]
BAD_OUTAGES = [
    None,
    "",
    "n/a",
    "12,50",
    "9 MW",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "\t4",
    "0x1",
    ".",
]
OUTAGE_VALUES = [0.0] * 9 + [
    0.25,
    10.0,
    10.0,
    249.9,
    250.0,
    1204.5,
    1204.5,
    -3.0,
    -0.0001,
    -0.0,
]
UNKNOWN_OUTAGE_VALUES = [None, float("nan"), float("inf"), float("-inf")]

MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"response":{"total":4,"data":[{"period":',
    "[]",
    '[{"response":{"data":[]}}]',
    "null",
    '"{}"',
    "{} trailing",
    "{}{}",
    "{'response':{}}",
]
NO_DATA_BODIES = [
    "{}",
    ' {"response": null}\n',
    '{"response":5}',
    '{"response":{"total":"3","data":{"period":"2024-10-15"}}}',
    '{"response":{"data":"[{}]","total":2}}',
    '{"response":"{\\"total\\":1,\\"data\\":[{}]}"}',
    '{"error":{"message":"key revoked"}}',
    '{"error":"denied"}',
    '{"error":{"message":null}}',
]
INVALID_ELEMENTS = [
    None,
    0,
    "",
    "withheld",
    [],
    True,
    '{"period":1,"outage":1,"facility":1}',
    {},
]

# Falls in the North American daylight saving gap, when clocks jump from 02:00 to 03:00.
DST_TRANSITION = datetime(2025, 3, 9, 2, 30)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    runs = [_random_run(rng, run_id) for run_id in rng.sample(range(-20, 4000), 150)]
    pages = [page for run in runs[5:] for page in _random_pages(rng, run)]
    facilities = [*KNOWN_IDS[:-1], "stranger"]
    units = [("730", str(unit)) for unit in range(12)]
    units += [(facility, label) for facility in facilities[1:] for label in ("", "1")]
    return {
        "refresh_runs": runs[:-5],
        "api_pages": rng.sample(pages, len(pages)),
        "generator_feed": _random_feed(rng, 1500),
        "facility_feed": _random_feed(rng, 400),
        "national_feed": _random_feed(rng, 14),
        "dim_facilities": list(
            zip([*KNOWN_IDS, "idle"], rng.sample(NAMES, len(NAMES)))
        ),
        "fact_facility_outages": [
            row for facility in facilities for row in _random_series(rng, facility)
        ],
        "fact_generator_outages": [
            row for unit in units for row in _random_series(rng, *unit)
        ],
        "fact_us_outages": _random_series(rng),
        "data_requests": [
            _random_request(rng, request_id) for request_id in range(400)
        ],
    }


def _choose_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp a whole number of days from `DST_TRANSITION`, within one microsecond."""
    return DST_TRANSITION + timedelta(
        days=rng.randint(-9, 30), microseconds=rng.randint(-1, 1)
    )


def _random_feed(rng: Random, size: int) -> list[dict]:
    rows = [
        {
            "seq": seq * 1_000_003,
            "period": _choose_with_edge_cases(
                rng, DAYS * 3 + BOUNDARY_DAYS + ["2025-03-08", "2025-03-10"], BAD_DAYS
            ),
            "facility": _choose_with_edge_cases(rng, IDS, [None], 0.03),
            "facility_name": rng.choice(NAMES),
            "generator": _choose_with_edge_cases(rng, LABELS, [None], 0.03),
            "outage": _choose_with_edge_cases(rng, OUTAGES, BAD_OUTAGES, 0.2),
            "outage_units": rng.choice(["megawatts", "kilowatts", " ", None]),
            "received_at": _random_timestamp(rng),
        }
        for seq in rng.sample(range(-size, 3 * size), size)
    ]
    rows += rng.choices(rows, k=size // 5) + rows[:1] * (size // 3)
    return rng.sample(rows, len(rows))


def _random_series(rng: Random, *ids: str) -> list[tuple]:
    num_days = rng.choice([1, 3, 40, 420, 420]) if ids and ids[0] != "730" else 420
    start = date(2024, 12, 5) - timedelta(num_days + rng.randint(0, 2))
    unknown_rate = 1.0 if ids[:1] == ("z",) else 0.05
    rows, base_value = [], 0.0
    for day in range(num_days):
        base_value = _choose_with_edge_cases(rng, [base_value], OUTAGE_VALUES, 0.3)
        reported_value = _choose_with_edge_cases(rng, [base_value], [99_000.125], 0.01)
        if day == 0 or rng.random() > 0.05:
            outage = _choose_with_edge_cases(
                rng, [reported_value], UNKNOWN_OUTAGE_VALUES, unknown_rate
            )
            rows.append((start + timedelta(day), *ids, outage))
    return rows


def _random_run(rng: Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "dataset": _choose_with_edge_cases(
            rng, [*DATASET_NAMES, None], ["", "../gold", "US-nuclear-outages"]
        ),
        "requested_at": _random_timestamp(rng),
        "has_key": rng.random() > 0.05,
    }


def _random_pages(rng: Random, run: dict) -> list[dict]:
    dataset = _choose_with_edge_cases(
        rng, [run["dataset"] or DATASET_NAMES[0]], list(DATASET_NAMES), 0.05
    )
    page_length = rng.choice([1, 2, 3])
    stride = rng.choice([page_length, page_length, 2499, 700_000])
    num_pages = rng.randint(1, 2 if dataset == NATIONAL.name else 5)
    pages = []
    for page_index in range(num_pages):
        for _ in range(_choose_with_edge_cases(rng, [1], [2, 3], 0.15)):
            num_records = _choose_with_edge_cases(
                rng, [page_length], [0, page_length - 1, page_length + 1]
            )
            edge_case_totals = [
                None,
                "",
                0,
                1,
                -2,
                999,
                *(["unknown", "2.5", True] if num_records else []),
            ]
            total = _choose_with_edge_cases(
                rng,
                [num_pages * page_length, str(num_pages * page_length)],
                edge_case_totals,
                0.15,
            )
            body = page_body([_random_record(rng) for _ in range(num_records)], total)
            indented_body = json.dumps(json.loads(body), indent=1, ensure_ascii=False)
            body = _choose_with_edge_cases(rng, [body], [indented_body])
            pages.append(
                answer(
                    _choose_with_edge_cases(
                        rng, [body], MALFORMED_BODIES + NO_DATA_BODIES, 0.15
                    ),
                    page_index * stride,
                    _choose_with_edge_cases(
                        rng, [200], [None, 403, 403, 404, 429, 500, 501, 503], 0.15
                    ),
                    run_id=run["run_id"],
                    dataset=dataset,
                    page_length=page_length,
                    fetched_at=_random_timestamp(rng),
                )
            )
    return pages


def _random_record(rng: Random) -> object:
    fields = {
        "period": _choose_with_edge_cases(rng, DAYS + BOUNDARY_DAYS, BAD_DAYS, 0.03),
        "facility": _choose_with_edge_cases(
            rng, [*KNOWN_IDS, 730], [None, "y" * 51], 0.03
        ),
        "facilityName": _choose_with_edge_cases(
            rng, [*NAMES[:-1], '"outage": 1.50'], NAMES[-1:], 0.02
        ),
        "generator": _choose_with_edge_cases(
            rng, LABELS[:-1], [None, LABELS[-1]], 0.03
        ),
        "outage": _choose_with_edge_cases(
            rng, [*OUTAGES, 7, 0.25, 12345678.5], BAD_OUTAGES
        ),
        "outage-units": "megawatts",
        **rng.choice(
            [{}, {"remark": {"period": "night", "text": "},{"}}, {"flags": [1, "true"]}]
        ),
        **rng.choice(
            [{}, *[{"checked": value} for value in (False, "false", "[1]")], {"": None}]
        ),
    }
    if rng.random() < 0.04:
        key = rng.choice(list(fields))
        fields[key.upper()] = fields.pop(key)
    return _choose_with_edge_cases(rng, [fields], INVALID_ELEMENTS, 0.025)


def _random_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng),
        "dataset": _choose_with_edge_cases(
            rng, [*DATASET_NAMES, "dim_facilities", None], ["", "fact_us_outages"]
        ),
        "period": _choose_with_edge_cases(
            rng, [None, None, None, "", *DAYS[:4]], BAD_DAYS + BOUNDARY_DAYS
        ),
        "facility_id": _choose_with_edge_cases(
            rng, [None, "", DATASET_NAMES[0]], IDS, 0.5
        ),
        "row_limit": _choose_with_edge_cases(
            rng, [None, 1, 3, 7, 1000], [0, -1, 1001, 2**63 - 1]
        ),
        "row_offset": _choose_with_edge_cases(
            rng, [None, 0, 1, 5, 390], [-1, -(2**63), 2**32, 2**63 - 1]
        ),
    }
