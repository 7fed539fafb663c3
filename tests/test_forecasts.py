"""Week-ahead forecasts: accuracy, and what they may learn from. Small series are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_frame
from tidewater.operators import forecasts
from tidewater.plans import readings as R

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hourly(spark, series):
    rows = [(s, START + dt.timedelta(hours=h), float(v)) for s, hours in series.items() for h, v in hours.items()]
    return spark.createDataFrame(rows, "station string, window_start timestamp, value double")


def test_beats_repeating_the_last_week(spark, data_root):
    week = forecasts.last_week(R.hourly_mean(spark, f"{data_root}/sf0.1")).cache()
    report = forecasts.errors(week).first()
    assert report.n_hours > 1000 and report.forecast_error <= 0.85 * report.repeat_error
    assert week.where("forecast is null or isnan(forecast)").count() == 0


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_returns_every_hour_of_the_last_week(spark, data_root, where):
    tables = f"{data_root}/{where}"
    want = duckdb_frame(tables, f"""SELECT station, epoch(window_start) AS t, value FROM ({R.HOURLY_MEAN_SQL})
        QUALIFY window_start > max(window_start) OVER (PARTITION BY station) - INTERVAL 168 HOUR""")
    got = {(r.station, r.t): r.actual for r in R.temperature_forecast(spark, tables).select(
        "station", F.unix_seconds("window_start").alias("t"), "actual").collect()}
    assert got == pytest.approx({(s, int(t)): v for s, t, v in want.itertuples(index=False, name=None)})


def test_learns_only_from_before_the_week(spark):
    old = {h: h % 24 for h in range(1000)}
    first = {"a": old | {h: 0 for h in range(1000, 1168)}, "new": {1100: 5, 1101: 6}}
    second = {"a": old | {h: 1e6 for h in range(1000, 1168)}, "new": {1100: 7, 1101: float("nan")}}
    one, two = ({(r.station, r.window_start): r.forecast for r in forecasts.last_week(hourly(spark, s)).collect()}
                for s in (first, second))
    at = lambda station, hour: one[station, (START + dt.timedelta(hours=hour)).astimezone().replace(tzinfo=None)]
    assert len(one) == 170 and at("a", 1005) == pytest.approx(1005 % 24)
    own = {k: v for k, v in one.items() if k[0] == "a"}
    assert own == {k: v for k, v in two.items() if k[0] == "a"}


def test_stations_without_a_history(spark):
    alone = forecasts.last_week(hourly(spark, {"a": {0: 1, 1: 2}}))
    assert [r.forecast for r in alone.collect()] == [None, None]
    # "b" starts after two values of "a", one of them at its own hour of the day.
    both = forecasts.last_week(hourly(spark, {"a": {0: 1, 1: 2}, "b": {24: 9, 26: 9}}))
    got = {(r.station, r.actual, r.window_start.hour): r.forecast for r in both.where("station = 'b'").collect()}
    assert sorted(got.values()) == [1.0, 1.5]
    assert forecasts.last_week(hourly(spark, {"a": {0: 1}}).where("false")).count() == 0
