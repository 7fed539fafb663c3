"""Analyses of the readings write log: stored points, ranges, windows, anomalies, quality.

Every function takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame. Filters on series keys and event time commute with the
last-write-wins reduction (they are part of its key), so they are applied
first and reach the Parquet scan; the reduction then runs on the selected
rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timebuckets import bucket_start
from tidewater.operators import anomalies, forecasts, quality, windows
from tidewater.operators.joins import materialize
from tidewater.operators.points import (
    SERIES_KEYS,
    select_series,
    stored_points,
    time_range,
    trailing_range,
)
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

CLIMATE = "climate"
TEMPERATURE = "temperature_c"
PRECIPITATION = "precipitation_mm"
SIX_HOURS = dt.timedelta(hours=6)
THIRTY_DAYS = dt.timedelta(days=30)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw write log of the time-series store."""
    return read_table(spark, tables_dir, "readings")


def points(spark: SparkSession, tables_dir: str, where=None, carry=("value",)) -> DataFrame:
    """Stored points (latest write per series and obs_time) of the rows matching ``where``."""
    log = readings(spark, tables_dir)
    if where is not None:
        log = log.where(where)
    return stored_points(log, carry)


def climate_temperature(spark, tables_dir, start=None, stop=None) -> DataFrame:
    """Stored climate temperature points with ``start <= obs_time < stop``."""
    return points(spark, tables_dir, select_series(CLIMATE, TEMPERATURE) & time_range(start, stop))


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series and obs_time: value and point_seq of the latest write."""
    return points(spark, tables_dir).select(*SERIES_KEYS, "obs_time", "value", "point_seq")


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of every stored series."""
    return anomalies.series_stats(points(spark, tables_dir), SERIES_KEYS)


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored reading of every series by event time."""
    pts = points(spark, tables_dir)
    return pts.groupBy(*SERIES_KEYS).agg(F.max("obs_time").alias("obs_time"),
                                         F.max_by("value", "obs_time").alias("value"))


def range_filter(spark: SparkSession, tables_dir: str, start="2025-03-01T00:00:00",
                 stop="2025-03-08T00:00:00") -> DataFrame:
    """Climate temperature points with ``start <= obs_time < stop``."""
    return climate_temperature(spark, tables_dir, start, stop).select("station", "obs_time", "value")


def trailing(spark: SparkSession, tables_dir: str, now="2025-12-31T12:00:00", span=SIX_HOURS) -> DataFrame:
    """All stored points of the ``span`` before ``now``, every series."""
    pts = points(spark, tables_dir, trailing_range(now, span))
    return pts.select(*SERIES_KEYS, "obs_time", "value")


def retained_points(spark: SparkSession, tables_dir: str, now="2025-12-31T12:00:00",
                    keep=THIRTY_DAYS) -> DataFrame:
    """Points a retention of ``keep`` holds at ``now`` (by event time, later points included)."""
    from tidewater.operators.points import retained
    return points(spark, tables_dir, retained(now, keep)).select(*SERIES_KEYS, "obs_time", "value")


def sigma_anomalies(spark: SparkSession, tables_dir: str, start="2024-01-01T00:00:00",
                    stop="2026-01-01T00:00:00", k: float = 2.0) -> DataFrame:
    """Climate temperature points more than ``k`` sample standard deviations from their station's mean."""
    pts = climate_temperature(spark, tables_dir, start, stop)
    return anomalies.flag_anomalies(pts, ["station"], k, time_col="obs_time").select("station", "obs_time", "value")


def anomaly_episodes(spark: SparkSession, tables_dir: str, start="2024-01-01T00:00:00",
                     stop="2026-01-01T00:00:00", k: float = 2.0) -> DataFrame:
    """Cold snaps and heat waves: anomalies of a station that follow each other within 24 hours."""
    pts = climate_temperature(spark, tables_dir, start, stop)
    return anomalies.episodes(anomalies.flag_anomalies(pts, ["station"], k), ["station"])


def anomaly_count(spark: SparkSession, tables_dir: str, start="2025-06-01T00:00:00",
                  stop="2025-07-01T00:00:00", k: float = 2.0) -> DataFrame:
    """Anomalies per station in a view, statistics over that view only."""
    return anomalies.anomaly_count(climate_temperature(spark, tables_dir, start, stop), ["station"], k,
                                   time_col="obs_time")


def anomaly_summary(spark: SparkSession, tables_dir: str, k: float = 2.0) -> DataFrame:
    """Statistics, thresholds, flagged count and share, and the most extreme anomaly per station."""
    return anomalies.anomaly_summary(climate_temperature(spark, tables_dir), ["station"], "obs_time", k)


def most_extreme_anomaly(spark: SparkSession, tables_dir: str, k: float = 2.0) -> DataFrame:
    """The single most extreme anomaly per station, with its z-score."""
    return anomalies.most_extreme(climate_temperature(spark, tables_dir), ["station"], "obs_time", k)


def hourly_mean(spark: SparkSession, tables_dir: str, start="2024-01-01T00:00:00",
                stop="2026-01-01T00:00:00") -> DataFrame:
    """Hourly mean climate temperature per station, windows stamped with their end."""
    pts = climate_temperature(spark, tables_dir, start, stop)
    return windows.window_mean(pts, ["station"], windows.HOUR)


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean and count of every field of every series."""
    return windows.window_mean(points(spark, tables_dir), SERIES_KEYS, windows.HOUR, with_count=True)


def adaptive_mean(spark: SparkSession, tables_dir: str, start="2024-07-01T00:00:00",
                  stop="2024-07-08T00:00:00", max_points: int = 500) -> DataFrame:
    """Window means of every series at the width that draws the view in ``max_points`` windows."""
    width = windows.view_width(start, stop, max_points)
    pts = points(spark, tables_dir, time_range(start, stop))
    return windows.window_mean(pts, SERIES_KEYS, width, stop=stop)


def daily_mean(spark: SparkSession, tables_dir: str, start="2024-01-01T00:00:00",
               now="2025-12-31T12:00:00") -> DataFrame:
    """Daily mean of every climate field per station up to ``now``, the last day clipped at ``now``."""
    pts = points(spark, tables_dir, select_series(CLIMATE) & time_range(start, now))
    return windows.window_mean(pts, ["station", "field"], windows.DAY, stop=now)


def view_trend(spark: SparkSession, tables_dir: str, field: str, start="2015-12-31T12:00:00",
               stop="2025-12-31T12:00:00", max_points: int = 1000) -> DataFrame:
    """A dashboard trend: climate means of ``field`` per station at view resolution."""
    width = windows.view_width(start, stop, max_points)
    pts = points(spark, tables_dir, select_series(CLIMATE, field) & time_range(start, stop))
    return windows.window_mean(pts, ["station"], width, stop=stop).select("station", "time", "value")


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard panel: climate temperature means over the ten-year view at 1000-point resolution."""
    return view_trend(spark, tables_dir, TEMPERATURE)


def precipitation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation is averaged, like every trend, not summed."""
    return view_trend(spark, tables_dir, PRECIPITATION)


def view_anomaly_count(spark: SparkSession, tables_dir: str, start="2015-12-31T12:00:00",
                       stop="2025-12-31T12:00:00") -> DataFrame:
    """Dashboard panel: two-sigma temperature anomalies per station within the view."""
    return anomaly_count(spark, tables_dir, start, stop)


def latest_temperature(spark: SparkSession, tables_dir: str, now="2025-12-31T12:00:00",
                       span=SIX_HOURS) -> DataFrame:
    """Latest climate temperature per station within the ``span`` before ``now``."""
    pts = points(spark, tables_dir, select_series(CLIMATE, TEMPERATURE) & trailing_range(now, span))
    return pts.groupBy("station").agg(F.max("obs_time").alias("obs_time"),
                                      F.max_by("value", "obs_time").alias("value"))


def daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per climate station and UTC day: the lowest and highest temperature and when they occurred.

    Ties go to the earlier time. One hash aggregate: ``min_by``/``max_by`` keep
    fixed-width buffers, so a station with many readings costs no extra shuffle.
    """
    pts = climate_temperature(spark, tables_dir)
    day = bucket_start("obs_time", windows.DAY).alias("day")
    t = F.unix_micros("obs_time")
    return pts.groupBy("station", day).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("value").alias("min_value"),
        F.min_by("obs_time", F.struct("value", t)).alias("min_time"),
        F.max("value").alias("max_value"),
        F.max_by("obs_time", F.struct("value", -t)).alias("max_time"))


def stale_rollup_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose daily climate means, rolled up at the day's end, are outdated by later writes.

    Both states of a point, as the rollup saw it and as it is now, come out of
    one aggregation of the write log with fixed-width buffers.
    """
    log = readings(spark, tables_dir).where(select_series(CLIMATE))
    day = F.floor(F.unix_seconds("obs_time") / F.lit(windows.DAY))
    seen = F.when(F.unix_micros("written_at") <= (day + 1) * windows.DAY * 1_000_000, F.col("point_seq"))
    pts = log.groupBy("station", "precip_type", "field", "obs_time").agg(
        F.max("point_seq").alias("now_seq"), F.max_by("value", "point_seq").alias("now"),
        F.max_by("written_at", "point_seq").alias("written_at"),
        F.max(seen).alias("then_seq"), F.max_by("value", seen).alias("then"))
    late, changed = F.col("then_seq").isNull(), F.coalesce(F.col("then_seq") != F.col("now_seq"), F.lit(False))
    days = pts.groupBy("station", "field", F.date_from_unix_date(day.cast("int")).alias("day")).agg(
        F.avg("then").alias("rolled_up"), F.avg("now").alias("current"),
        F.count_if(late).cast("bigint").alias("n_late"), F.count_if(changed).cast("bigint").alias("n_changed"),
        F.max(F.when(late | changed, F.col("written_at"))).alias("last_change"))
    return days.where("n_late + n_changed > 0")


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's last week of hourly temperatures, forecast from what came before, beside the measured ones.

    The errors of the forecast and of repeating the week before are written to a table of their own.
    """
    root = work_dir(spark, "forecast")
    week = materialize(forecasts.last_week(materialize(hourly_mean(spark, tables_dir), "hourly")), "forecast")
    forecasts.errors(week).write.parquet(f"{root}/errors")
    return week.select("station", "window_start", "forecast", "actual")


def coverage(spark: SparkSession, tables_dir: str, now="2025-12-31T12:00:00", keep=THIRTY_DAYS) -> DataFrame:
    """Span, freshness and retention survival of every series."""
    return quality.coverage(points(spark, tables_dir), SERIES_KEYS, now, keep)


def gaps(spark: SparkSession, tables_dir: str, cadence_seconds: int = 3600) -> DataFrame:
    """Gaps longer than the hourly cadence inside every series."""
    return quality.gaps(points(spark, tables_dir), SERIES_KEYS, cadence_seconds)


def gaps_by_station(spark: SparkSession, tables_dir: str, cadence_seconds: int = 3600) -> DataFrame:
    """Times when a station reported nothing at all, over all of its fields together."""
    times = readings(spark, tables_dir).select("station", "obs_time").distinct()
    return quality.gaps(times, ["station"], cadence_seconds)


# Reference SQL (DuckDB dialect, tables as views of the same names) stating what
# each analysis returns; the tests compare the Spark plans with it.
_STORED_POINTS_SQL = """
WITH pts AS (
  SELECT measurement, station, precip_type, field, obs_time,
         arg_max(value, point_seq) AS value, max(point_seq) AS point_seq
  FROM readings GROUP BY measurement, station, precip_type, field, obs_time)
"""

_CLIMATE_TEMPERATURE_SQL = """
WITH pts AS (
  SELECT station, obs_time, arg_max(value, point_seq) AS value
  FROM readings
  WHERE measurement = 'climate' AND field = 'temperature_c'
    AND obs_time >= TIMESTAMPTZ '{start}' AND obs_time < TIMESTAMPTZ '{stop}'
  GROUP BY measurement, station, precip_type, field, obs_time),
stats AS (
  SELECT station, avg(value) AS m, stddev_samp(value) AS s FROM pts GROUP BY station)
"""

LAST_WRITE_WINS_SQL = _STORED_POINTS_SQL + "SELECT * FROM pts"

SERIES_STATS_SQL = _STORED_POINTS_SQL + """
SELECT measurement, station, precip_type, field, count(*) AS n_points,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM pts GROUP BY ALL"""

LATEST_READING_SQL = _STORED_POINTS_SQL + """
SELECT measurement, station, precip_type, field, max(obs_time) AS obs_time,
       arg_max(value, obs_time) AS value
FROM pts GROUP BY ALL"""

RANGE_FILTER_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="2025-03-01 00:00:00+00", stop="2025-03-08 00:00:00+00") + \
    "SELECT station, obs_time, value FROM pts"

TRAILING_RANGE_SQL = _STORED_POINTS_SQL + """
SELECT measurement, station, precip_type, field, obs_time, value FROM pts
WHERE obs_time >= TIMESTAMPTZ '2025-12-31 06:00:00+00' AND obs_time < TIMESTAMPTZ '2025-12-31 12:00:00+00'"""

RETAINED_POINTS_SQL = _STORED_POINTS_SQL + """
SELECT measurement, station, precip_type, field, obs_time, value FROM pts
WHERE obs_time >= TIMESTAMPTZ '2025-12-01 12:00:00+00'"""

SIGMA_ANOMALIES_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="2024-01-01 00:00:00+00", stop="2026-01-01 00:00:00+00") + """
SELECT p.station, p.obs_time, p.value FROM pts p JOIN stats USING (station)
WHERE s > 0 AND (p.value > m + 2 * s OR p.value < m - 2 * s)"""

ANOMALY_EPISODES_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="2024-01-01 00:00:00+00", stop="2026-01-01 00:00:00+00") + """,
a AS (SELECT station, CASE WHEN value > m THEN 'high' ELSE 'low' END AS kind, obs_time, value
      FROM pts JOIN stats USING (station) WHERE s > 0 AND (value > m + 2 * s OR value < m - 2 * s)),
b AS (SELECT *, CASE WHEN obs_time - lag(obs_time) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
      FROM a WINDOW w AS (PARTITION BY station, kind ORDER BY obs_time)),
e AS (SELECT *, sum(begins) OVER (PARTITION BY station, kind ORDER BY obs_time) AS episode FROM b)
SELECT station, kind, min(obs_time) AS start_time, max(obs_time) AS end_time, count(*) AS n_points,
       arg_max(obs_time, (CASE kind WHEN 'high' THEN value ELSE -value END, -epoch_us(obs_time))) AS peak_time,
       CASE kind WHEN 'high' THEN max(value) ELSE min(value) END AS peak_value
FROM e GROUP BY station, kind, episode"""


def _anomaly_count_sql(start: str, stop: str) -> str:
    return _CLIMATE_TEMPERATURE_SQL.format(start=start, stop=stop) + """
SELECT p.station, count(*) FILTER (WHERE s > 0 AND (p.value > m + 2 * s OR p.value < m - 2 * s))
       AS anomaly_count
FROM pts p JOIN stats USING (station) GROUP BY p.station"""


ANOMALY_COUNT_SQL = _anomaly_count_sql("2025-06-01 00:00:00+00", "2025-07-01 00:00:00+00")
VIEW_ANOMALY_COUNT_SQL = _anomaly_count_sql("2015-12-31 12:00:00+00", "2025-12-31 12:00:00+00")

ANOMALY_SUMMARY_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="1970-01-01 00:00:00+00", stop="2100-01-01 00:00:00+00") + """,
flagged AS (
  SELECT p.station, p.obs_time, p.value, abs(p.value - m) AS dev FROM pts p JOIN stats USING (station)
  WHERE s > 0 AND (p.value > m + 2 * s OR p.value < m - 2 * s)),
best AS (
  SELECT station, count(*) AS n_flagged,
         arg_max(obs_time, (dev, -epoch_us(obs_time))) AS extreme_time,
         arg_max(value, (dev, -epoch_us(obs_time))) AS extreme_value
  FROM flagged GROUP BY station)
SELECT station, n_points, mean_value, stddev_value,
       mean_value - 2 * stddev_value AS lower, mean_value + 2 * stddev_value AS upper,
       coalesce(n_flagged, 0) AS n_flagged, coalesce(n_flagged, 0) / n_points AS flagged_share,
       extreme_time, extreme_value
FROM (SELECT station, count(*) AS n_points, avg(value) AS mean_value,
             stddev_samp(value) AS stddev_value FROM pts GROUP BY station)
LEFT JOIN best USING (station)"""

MOST_EXTREME_ANOMALY_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="1970-01-01 00:00:00+00", stop="2100-01-01 00:00:00+00") + """
SELECT p.station, arg_max(p.obs_time, (abs(p.value - m), -epoch_us(p.obs_time))) AS obs_time,
       arg_max(p.value, (abs(p.value - m), -epoch_us(p.obs_time))) AS value,
       arg_max((p.value - m) / s, (abs(p.value - m), -epoch_us(p.obs_time))) AS z_score
FROM pts p JOIN stats USING (station)
WHERE s > 0 AND (p.value > m + 2 * s OR p.value < m - 2 * s)
GROUP BY p.station"""


def _window_sql(keys: str, width: int, where: str, stop: str | None, extra: str = "") -> str:
    end = f"to_timestamp((floor(epoch(obs_time) / {width}) + 1) * {width})"
    if stop:
        end = f"least({end}, TIMESTAMPTZ '{stop}')"
    return _STORED_POINTS_SQL + f"""
SELECT {keys}, to_timestamp(floor(epoch(obs_time) / {width}) * {width}) AS window_start,
       {end} AS time, avg(value) AS value{extra}
FROM pts WHERE {where}
GROUP BY ALL"""


HOURLY_MEAN_SQL = _window_sql(
    "station", 3600,
    "measurement = 'climate' AND field = 'temperature_c' AND obs_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"
    " AND obs_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'", None)
HOURLY_ROLLUP_SQL = _window_sql("measurement, station, precip_type, field", 3600, "true", None,
                                ", count(*) AS n_points")
ADAPTIVE_MEAN_SQL = _window_sql(
    "measurement, station, precip_type, field", 1210,
    "obs_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND obs_time < TIMESTAMPTZ '2024-07-08 00:00:00+00'",
    "2024-07-08 00:00:00+00")
DAILY_MEAN_SQL = _window_sql(
    "station, field", 86400,
    "measurement = 'climate' AND obs_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"
    " AND obs_time < TIMESTAMPTZ '2025-12-31 12:00:00+00'", "2025-12-31 12:00:00+00")


def _trend_sql(field: str) -> str:
    return f"""SELECT station, time, value FROM ({_window_sql(
        "station", 315620,
        f"measurement = 'climate' AND field = '{field}' AND obs_time >= TIMESTAMPTZ '2015-12-31 12:00:00+00'"
        " AND obs_time < TIMESTAMPTZ '2025-12-31 12:00:00+00'", "2025-12-31 12:00:00+00")})"""


TEMPERATURE_TREND_SQL = _trend_sql("temperature_c")
PRECIPITATION_TREND_SQL = _trend_sql("precipitation_mm")

LATEST_TEMPERATURE_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="2025-12-31 06:00:00+00", stop="2025-12-31 12:00:00+00") + """
SELECT station, max(obs_time) AS obs_time, arg_max(value, obs_time) AS value FROM pts GROUP BY station"""

COVERAGE_SQL = _STORED_POINTS_SQL + """
SELECT measurement, station, precip_type, field, min(obs_time) AS first_time, max(obs_time) AS last_time,
       count(*) AS n_points,
       CAST(epoch(TIMESTAMPTZ '2025-12-31 12:00:00+00') - epoch(max(obs_time)) AS BIGINT) AS age_seconds,
       count(*) FILTER (WHERE obs_time >= TIMESTAMPTZ '2025-12-01 12:00:00+00') AS n_retained,
       count(*) FILTER (WHERE obs_time >= TIMESTAMPTZ '2025-12-01 12:00:00+00') > 0 AS survives
FROM pts GROUP BY ALL"""

DAILY_EXTREMES_SQL = _CLIMATE_TEMPERATURE_SQL.format(
    start="1970-01-01 00:00:00+00", stop="2100-01-01 00:00:00+00") + """
SELECT station, to_timestamp(floor(epoch(obs_time) / 86400) * 86400) AS day, count(*) AS n_points,
       min(value) AS min_value, arg_min(obs_time, (value, epoch_us(obs_time))) AS min_time,
       max(value) AS max_value, arg_max(obs_time, (value, -epoch_us(obs_time))) AS max_time
FROM pts GROUP BY ALL"""

GAPS_SQL = _STORED_POINTS_SQL + """
SELECT * FROM (
  SELECT measurement, station, precip_type, field,
         lag(obs_time) OVER (PARTITION BY measurement, station, precip_type, field ORDER BY obs_time) AS gap_start,
         obs_time AS gap_end,
         CAST(epoch(obs_time) - epoch(lag(obs_time) OVER (
             PARTITION BY measurement, station, precip_type, field ORDER BY obs_time)) AS BIGINT) AS gap_seconds
  FROM pts)
WHERE gap_seconds > 3600"""

GAPS_BY_STATION_SQL = """
SELECT * FROM (
  SELECT station, lag(obs_time) OVER w AS gap_start, obs_time AS gap_end,
         CAST(epoch(obs_time) - epoch(lag(obs_time) OVER w) AS BIGINT) AS gap_seconds
  FROM (SELECT DISTINCT station, obs_time FROM readings) WINDOW w AS (PARTITION BY station ORDER BY obs_time))
WHERE gap_seconds > 3600"""

STALE_ROLLUP_DAYS_SQL = """
WITH r AS (SELECT *, CAST(obs_time AT TIME ZONE 'UTC' AS DATE) AS day,
                  written_at <= to_timestamp((floor(epoch(obs_time) / 86400) + 1) * 86400) AS seen
           FROM readings WHERE measurement = 'climate'),
p AS (SELECT station, field, day, obs_time, max(point_seq) AS seq, max(point_seq) FILTER (WHERE seen) AS seen_seq,
             arg_max(value, point_seq) AS value, arg_max(value, point_seq) FILTER (WHERE seen) AS seen_value,
             arg_max(written_at, point_seq) AS written_at
      FROM r GROUP BY station, precip_type, field, day, obs_time)
SELECT station, field, day, avg(seen_value) AS rolled_up, avg(value) AS current,
       count(*) FILTER (WHERE seen_seq IS NULL) AS n_late, count(*) FILTER (WHERE seen_seq <> seq) AS n_changed,
       max(written_at) FILTER (WHERE seen_seq IS NULL OR seen_seq <> seq) AS last_change
FROM p GROUP BY station, field, day HAVING n_late + n_changed > 0"""
