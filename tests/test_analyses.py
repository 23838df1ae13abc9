"""Test analytics jobs on small inputs with hand-computed expected results."""

from datetime import date, timedelta

from starload.datasets import FACILITY
from starload.plans.analytics.trends import daily_outage_bridge
from starload.plans.quality.spellings import outage_unit_audit
from starload.plans.serve.staleness import request_staleness
from tests.building import NOON, delivery, make_series
from tests.comparing import sorted_rows


def test_unit_audit_counts_only_loaded_records(spark, land):
    kilowatt_fields = {"outage": "900000", "outage_units": "kilowatts"}
    feed = [
        delivery(1, **kilowatt_fields),
        delivery(2, outage="900"),
        delivery(3, period="never", **kilowatt_fields),
        delivery(4, facility="q"),
        *[delivery(5, facility="q", outage="2000", outage_units="kilowatts")] * 2,
    ]
    audit_df = outage_unit_audit(spark, land(facility_feed=feed))
    assert sorted_rows(audit_df) == [("facility_feed", "kilowatts", 1, 2000.0, 1998.0)]


def test_outage_bridge_includes_day_with_only_null_readings(spark, land):
    readings = make_series(["p", "1"], date(2025, 1, 1), [100.0, None, 40.0])
    bridge_df = daily_outage_bridge(spark, land(fact_generator_outages=readings))
    movements_df = bridge_df.select(
        "period", "opening_mw", "joined_mw", "dropped_mw", "closing_mw"
    )
    assert sorted_rows(movements_df) == [
        (date(2025, 1, 1), 0, 100, 0, 100),
        (date(2025, 1, 2), 100, 0, -100, 0),
        (date(2025, 1, 3), 0, 40, 0, 40),
    ]


def test_staleness_is_computed_as_of_request_time(spark, land):
    day = NOON.date()
    timestamps = [NOON + timedelta(hours=hour) for hour in range(5)]
    feed = [
        delivery(5, outage="7", received_at=timestamps[1]),
        delivery(4, outage="1", received_at=timestamps[2]),
        delivery(6, outage="1.0", received_at=timestamps[3]),
        delivery(7, period="2025-03-02", received_at=timestamps[4]),
    ]
    requests = [*enumerate(timestamps), (5, timestamps[4], FACILITY.name, str(day))]
    data_dir = land(
        facility_feed=feed,
        fact_facility_outages=[(day, "p", 1.0)],
        data_requests=requests,
    )
    assert sorted_rows(request_staleness(spark, data_dir)) == [
        (0, 0, 0, None),
        (1, 0, 1, day),
        (2, 0, 1, day),
        (3, 0, 0, day),
        (4, 1, 0, date(2025, 3, 2)),
        (5, 0, 0, day),
    ]
