from datetime import date

import pytest
from pyspark.sql.functions import col

from starload.functions.casts import parse_count, parse_outage, parse_period
from starload.functions.json_text import is_json_object
from starload.functions.text import exceeds_length, label, megawatt_text
from tests.awkward_tables import BAD_DAYS, BAD_OUTAGES, MALFORMED_BODIES, NO_DATA_BODIES


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Assert that an expression maps each key of `cases` to its value, with ANSI mode on or off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        actual = [row[0] for row in df.select(expression(col("value"))).collect()]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_parse_period_accepts_only_valid_iso_dates(check):
    dates = {day.isoformat(): day for day in (date.min, date(2024, 2, 29), date.max)}
    check(
        parse_period,
        {**dates, **dict.fromkeys([*BAD_DAYS, "2023-02-29", "2024-10", "20241015"])},
    )


def test_parse_outage_accepts_only_finite_decimals(check):
    numbers = {
        "450.5": 450.5,
        "0": 0.0,
        " 7 ": 7.0,
        "+.5": 0.5,
        "12.": 12.0,
        "-1E3": -1000.0,
    }
    check(parse_outage, {**numbers, **dict.fromkeys(BAD_OUTAGES)})


def test_parse_count_clamps_to_int64_range(check):
    counts = {
        "57": 57,
        "007": 7,
        "-2": -2,
        "9" * 30: 2**63 - 1,
        "-" + "9" * 30: -(2**63),
    }
    check(parse_count, {**counts, **dict.fromkeys([None, "", "2.5", "1e3", "many"])})


def test_exceeds_length_counts_code_points_and_ignores_trailing_spaces(check):
    cases = {
        "abc": False,
        "abc   ": False,
        "😀😀😀": False,
        " abc": True,
        "abc\t": True,
    }
    check(lambda text: exceeds_length(text, 3), cases)


def test_label_replaces_only_null_and_empty_names(check):
    check(label, {None: "N/A", "": "N/A", "  ": "  ", "Alder": "Alder"})


def test_megawatt_text_uses_thousands_separators_and_at_most_three_decimals(check):
    cases = {
        1204.5: "1,204.5",
        0.25: "0.25",
        -0.0001: "0",
        2.00049: "2",
        -1e6: "-1,000,000",
    }
    check(
        megawatt_text,
        {**cases, None: None, float("nan"): None, float("inf"): None},
        "double",
    )


def test_is_json_object_accepts_only_a_single_object(check):
    cases = {
        **dict.fromkeys(NO_DATA_BODIES, True),
        **dict.fromkeys(MALFORMED_BODIES, False),
    }
    check(is_json_object, cases)
