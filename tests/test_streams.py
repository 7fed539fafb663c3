"""Stream jobs on small hand-built deliveries, and the batch statements of what they emit."""

import datetime as dt
import json

import pytest

from tests.oracle import assert_same
from tidewater.plans import telemetry as T
from tidewater.streaming import window_totals as wt

UTC = dt.timezone.utc


def _message(offset, sensor, when, volume):
    # Made-up telemetry for the test.
    value = json.dumps({"record_id": f"r{offset}", "atd_device_id": sensor, "read_date": when,
                        "intersection_name": "A ST / B ST", "direction": "", "movement": "THRU",
                        "heavy_vehicle": False, "volume": volume, "speed_average": None, "bin_duration": 900})
    return (sensor, value, 0, offset, dt.datetime(2024, 7, 8, tzinfo=UTC))


def _reading(seq, station, when, value):
    # Made-up readings for the test.
    t = dt.datetime.fromisoformat(when).replace(tzinfo=UTC)
    return (seq, "climate", station, None, "temperature_c", t, value, t)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_late_data_report(spark, data_root, where):
    tables = f"{data_root}/{where}"
    assert_same(T.stream_late_data(spark, tables), tables, T.STREAM_LATE_DATA_SQL)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_replayed_topic_totals(spark, data_root, where):
    tables = f"{data_root}/{where}"
    assert_same(T.replay_totals(spark, tables), tables, T.TELEMETRY_REPLAY_TOTALS_SQL)
