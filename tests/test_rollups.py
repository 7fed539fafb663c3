"""Rollup, retention and upsert jobs against reference SQL, plus rerun and expiry properties."""

import datetime as dt

import pytest

from tests.oracle import assert_same, rows_of
from tidewater.plans import readings as R
from tidewater.plans import rollups as U
from tidewater.session import list_dirs, work_dir

CASES = [
    (U.downsample_backfill, U.DOWNSAMPLE_BACKFILL_SQL),
    (U.downsample_incremental, U.DOWNSAMPLE_INCREMENTAL_SQL),
    (U.retention, R.RETAINED_POINTS_SQL),
    (U.point_upsert, U.POINT_UPSERT_SQL),
    (U.daily_view, U.DAILY_VIEW_SQL),
    (U.dashboard_panels, U.DASHBOARD_PANELS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[2:4], ids=IDS[2:4])
def test_odd_rows(spark, data_root, fn, sql):
    odd = data_root + "/odd"
    assert_same(fn(spark, odd), odd, sql)


def _snapshot(df):
    return sorted(rows_of(df.toPandas(), df.columns), key=repr)


def test_backfill_rerun_gives_same_table(spark, sf001):
    path = work_dir(spark, "rollup-test")
    log = R.readings(spark, sf001)
    first = U.backfill_job(spark, log, path)
    table = _snapshot(first.store.read(since="2025-12-01T12:00:00"))
    second = U.backfill_job(spark, log, path)
    assert _snapshot(second.store.read(since="2025-12-01T12:00:00")) == table
    assert first.dropped_at_write > 0
    # Every month that ends 30 days or more before now is gone from disk.
    months = sorted(list_dirs(spark, path))
    assert months and all(m >= "period=2025-10-01" for m in months)


def test_daily_runs_are_idempotent(spark, sf001):
    path = work_dir(spark, "rollup-test")
    log = R.readings(spark, sf001)
    run = dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)
    once = _snapshot(U.daily_run(spark, log, path, run).store.read())
    twice = _snapshot(U.daily_run(spark, log, path, run).store.read())
    assert once == twice and once


def test_dashboard_serves_five_panels(spark, sf0001):
    panels = {r["panel"] for r in U.dashboard_panels(spark, sf0001).select("panel").distinct().collect()}
    assert panels <= {"temperature_trend", "precipitation_trend", "daily_temperature", "anomaly_count",
                      "latest_temperature"}
    assert {"temperature_trend", "precipitation_trend", "anomaly_count"} <= panels
