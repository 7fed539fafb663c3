"""Readings analyses against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same
from tidewater.plans import readings as R

CASES = [
    (R.stale_rollup_days, R.STALE_ROLLUP_DAYS_SQL),
    (R.last_write_wins, R.LAST_WRITE_WINS_SQL),
    (R.series_stats, R.SERIES_STATS_SQL),
    (R.latest_reading, R.LATEST_READING_SQL),
    (R.range_filter, R.RANGE_FILTER_SQL),
    (R.trailing, R.TRAILING_RANGE_SQL),
    (R.retained_points, R.RETAINED_POINTS_SQL),
    (R.sigma_anomalies, R.SIGMA_ANOMALIES_SQL),
    (R.anomaly_count, R.ANOMALY_COUNT_SQL),
    (R.view_anomaly_count, R.VIEW_ANOMALY_COUNT_SQL),
    (R.anomaly_summary, R.ANOMALY_SUMMARY_SQL),
    (R.most_extreme_anomaly, R.MOST_EXTREME_ANOMALY_SQL),
    (R.hourly_mean, R.HOURLY_MEAN_SQL),
    (R.hourly_rollup, R.HOURLY_ROLLUP_SQL),
    (R.adaptive_mean, R.ADAPTIVE_MEAN_SQL),
    (R.daily_mean, R.DAILY_MEAN_SQL),
    (R.temperature_trend, R.TEMPERATURE_TREND_SQL),
    (R.precipitation_trend, R.PRECIPITATION_TREND_SQL),
    (R.latest_temperature, R.LATEST_TEMPERATURE_SQL),
    (R.coverage, R.COVERAGE_SQL),
    (R.gaps, R.GAPS_SQL),
    (R.daily_extremes, R.DAILY_EXTREMES_SQL),
    (R.anomaly_episodes, R.ANOMALY_EPISODES_SQL),
    (R.gaps_by_station, R.GAPS_BY_STATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_odd_rows(spark, data_root, fn, sql):
    odd = data_root + "/odd"
    assert_same(fn(spark, odd), odd, sql)
