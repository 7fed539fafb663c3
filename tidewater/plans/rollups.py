"""Daily climate rollups with retention, point upserts and the climate dashboard.

The rollup table holds one row per series and UTC day (``window_start``),
stamped ``time`` = the window end clipped at the job's ``now``. It is kept in
a ``PointStore`` partitioned by month, keyed by series and ``window_start``,
so the day a partial window is later completed replaces the partial row.
Retention looks at the stamp: rows stamped before ``now - keep`` are dropped
when written, whole expired months are deleted, and reads filter the rest.

``daily_run`` is the unit a scheduler calls once per UTC midnight; it is
idempotent, so a repeated or late run converges to the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timebuckets import to_instant
from tidewater.operators import windows
from tidewater.operators.points import SERIES_KEYS, as_utc_datetime, select_series, stored_points, time_range
from tidewater.plans import readings as R
from tidewater.session import work_dir
from tidewater.sources.store import PointStore

ROLLUP_KEYS = ["measurement", "station", "field"]
DAY = dt.timedelta(days=1)
KEEP = dt.timedelta(days=30)
NOW = "2025-12-31T12:00:00"


@dataclass
class RollupReport:
    store: PointStore
    dropped_at_write: int
    expired_rows: int
    removed_periods: list


def rollup_store(spark: SparkSession, path: str) -> PointStore:
    return PointStore(spark, path, ROLLUP_KEYS, "window_start", expire_col="time", expire_slack=DAY)


def daily_rollup(points: DataFrame, stop) -> DataFrame:
    """Daily means of every field of every series, stamped at the day's end clipped at ``stop``."""
    return windows.window_mean(points, ROLLUP_KEYS, windows.DAY, stop=stop)


def write_retained(store: PointStore, rows: DataFrame, now, keep: dt.timedelta,
                   earliest_stamp=None) -> RollupReport:
    """Upsert ``rows`` stamped within ``keep`` of ``now``; count and drop the rest; expire old months.

    ``earliest_stamp``, when known, lets a run whose rows are all recent skip
    the count of rows dropped at write.
    """
    cutoff = as_utc_datetime(now) - keep
    if earliest_stamp is not None and as_utc_datetime(earliest_stamp) >= cutoff:
        dropped = 0
        store.upsert(rows)
    else:
        flagged = rows.withColumn("_keep", F.col("time") >= to_instant(cutoff)).cache()
        dropped = flagged.where(~F.col("_keep")).count()
        store.upsert(flagged.where("_keep").drop("_keep"))
        flagged.unpersist()
    expiry = store.expire(cutoff)
    return RollupReport(store, dropped, expiry.expired_rows, expiry.removed_periods)


def backfill_job(spark: SparkSession, log: DataFrame, rollup_path: str, start="2024-01-01T00:00:00",
                 now=NOW, keep: dt.timedelta = KEEP) -> RollupReport:
    """Roll up all climate history in ``[start, now)`` into the retained rollup table."""
    pts = stored_points(log.where(select_series(R.CLIMATE) & time_range(start, now)))
    return write_retained(rollup_store(spark, rollup_path), daily_rollup(pts, now), now, keep)


def daily_run(spark: SparkSession, log: DataFrame, rollup_path: str, run_at, keep: dt.timedelta = KEEP) -> RollupReport:
    """One scheduled run at UTC midnight ``run_at``: roll up the previous day as written by then."""
    run_at = as_utc_datetime(run_at)
    seen = log.where(F.col("written_at") <= to_instant(run_at))
    pts = stored_points(seen.where(select_series(R.CLIMATE) & time_range(run_at - DAY, run_at)))
    return write_retained(rollup_store(spark, rollup_path), daily_rollup(pts, run_at), run_at, keep,
                          earliest_stamp=run_at)


def _rollup_columns(df: DataFrame) -> DataFrame:
    return df.select("measurement", "station", "field", "window_start", "time", "value")


def downsample_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained daily climate rollup after a backfill over all history."""
    report = backfill_job(spark, R.readings(spark, tables_dir), work_dir(spark, "rollup-backfill"))
    cutoff = as_utc_datetime(NOW) - KEEP
    return _rollup_columns(report.store.read(since=cutoff))


def downsample_incremental(spark: SparkSession, tables_dir: str, first_run="2025-12-02T00:00:00",
                           last_run="2026-01-01T00:00:00") -> DataFrame:
    """The retained rollup after one daily run per UTC midnight from ``first_run`` to ``last_run``."""
    path = work_dir(spark, "rollup-daily")
    log = R.readings(spark, tables_dir)
    run = as_utc_datetime(first_run)
    last = as_utc_datetime(last_run)
    report = None
    while run <= last:
        report = daily_run(spark, log, path, run)
        run += DAY
    return _rollup_columns(report.store.read(since=last - KEEP))


def retention(spark: SparkSession, tables_dir: str, now=NOW, keep: dt.timedelta = KEEP) -> DataFrame:
    """Stored points after a retention of ``keep`` at ``now``: expired months deleted, reads filtered.

    The number of expired points is written beside the store.
    """
    root = work_dir(spark, "retention")
    store = PointStore(spark, f"{root}/points", SERIES_KEYS, "obs_time", order_col="point_seq")
    store.upsert(R.points(spark, tables_dir))
    cutoff = as_utc_datetime(now) - keep
    expiry = store.expire(cutoff)
    spark.createDataFrame([(cutoff, expiry.expired_rows)], "cutoff timestamp, expired_points bigint").write.parquet(
        f"{root}/expired")
    return store.read(since=cutoff).select(*SERIES_KEYS, "obs_time", "value")


def point_upsert(spark: SparkSession, tables_dir: str, split_at="2025-07-01T00:00:00") -> DataFrame:
    """Stored points after merging the writes made from ``split_at`` on into those made before."""
    log = R.readings(spark, tables_dir).select(*SERIES_KEYS, "obs_time", "value", "point_seq", "written_at")
    store = PointStore(spark, work_dir(spark, "points"), SERIES_KEYS, "obs_time", order_col="point_seq")
    store.upsert(log.where(F.col("written_at") < to_instant(split_at)))
    store.upsert(log.where(F.col("written_at") >= to_instant(split_at)))
    return store.read().select(*SERIES_KEYS, "obs_time", "value", "point_seq", "written_at")


def daily_view(spark: SparkSession, tables_dir: str, view_at="2025-12-31T13:00:00",
               span: dt.timedelta = dt.timedelta(days=31)) -> DataFrame:
    """Dashboard panel: the last ``span`` of daily mean temperature, read from the retained rollup."""
    rollup = downsample_backfill(spark, tables_dir)
    view_at = as_utc_datetime(view_at)
    return (rollup.where((F.col("field") == R.TEMPERATURE) & time_range(view_at - span, view_at, "time"))
                  .select("station", "time", "value"))


def dashboard_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The climate dashboard's five result sets for one view, as ``(panel, station, time, value)``."""
    def panel(name, df, time_col="time", value_col="value"):
        return df.select(F.lit(name).alias("panel"), "station",
                         (F.col(time_col) if time_col else F.lit(None).cast("timestamp")).alias("time"),
                         F.col(value_col).cast("double").alias("value"))
    return (panel("temperature_trend", R.temperature_trend(spark, tables_dir))
            .unionByName(panel("precipitation_trend", R.precipitation_trend(spark, tables_dir)))
            .unionByName(panel("daily_temperature", daily_view(spark, tables_dir)))
            .unionByName(panel("anomaly_count", R.view_anomaly_count(spark, tables_dir), None, "anomaly_count"))
            .unionByName(panel("latest_temperature", R.latest_temperature(spark, tables_dir), "obs_time")))


# Reference SQL (DuckDB dialect, tables as views of the same names); the tests
# compare the Spark jobs' final tables with it.
DOWNSAMPLE_BACKFILL_SQL = """
WITH pts AS (
  SELECT measurement, station, field, obs_time, arg_max(value, point_seq) AS value
  FROM readings WHERE measurement = 'climate' AND obs_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND obs_time < TIMESTAMPTZ '2025-12-31 12:00:00+00'
  GROUP BY measurement, station, precip_type, field, obs_time),
day AS (
  SELECT measurement, station, field, to_timestamp(floor(epoch(obs_time) / 86400) * 86400) AS window_start,
         least(to_timestamp(floor(epoch(obs_time) / 86400) * 86400 + 86400),
               TIMESTAMPTZ '2025-12-31 12:00:00+00') AS time, avg(value) AS value
  FROM pts GROUP BY ALL)
SELECT * FROM day WHERE time >= TIMESTAMPTZ '2025-12-01 12:00:00+00'"""

DOWNSAMPLE_INCREMENTAL_SQL = """
WITH runs AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-12-02 00:00:00+00',
                                            TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 1 DAY)) AS r),
pts AS (
  SELECT r, measurement, station, field, obs_time, arg_max(value, point_seq) AS value
  FROM readings JOIN runs ON written_at <= r AND obs_time >= r - INTERVAL 1 DAY AND obs_time < r
  WHERE measurement = 'climate'
  GROUP BY r, measurement, station, precip_type, field, obs_time)
SELECT measurement, station, field, r - INTERVAL 1 DAY AS window_start, r AS time, avg(value) AS value
FROM pts GROUP BY ALL"""

POINT_UPSERT_SQL = """
SELECT measurement, station, precip_type, field, obs_time,
       arg_max(value, (written_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00', point_seq)) AS value,
       arg_max(point_seq, (written_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00', point_seq)) AS point_seq,
       arg_max(written_at, (written_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00', point_seq)) AS written_at
FROM readings GROUP BY measurement, station, precip_type, field, obs_time"""

DAILY_VIEW_SQL = f"""
SELECT station, time, value FROM ({DOWNSAMPLE_BACKFILL_SQL})
WHERE field = 'temperature_c' AND time >= TIMESTAMPTZ '2025-11-30 13:00:00+00'
  AND time < TIMESTAMPTZ '2025-12-31 13:00:00+00'"""

DASHBOARD_PANELS_SQL = f"""
SELECT 'temperature_trend' AS panel, station, time, value FROM ({R.TEMPERATURE_TREND_SQL})
UNION ALL SELECT 'precipitation_trend', station, time, value FROM ({R.PRECIPITATION_TREND_SQL})
UNION ALL SELECT 'daily_temperature', station, time, value FROM ({DAILY_VIEW_SQL})
UNION ALL SELECT 'anomaly_count', station, NULL::TIMESTAMPTZ, CAST(anomaly_count AS DOUBLE)
          FROM ({R.VIEW_ANOMALY_COUNT_SQL})
UNION ALL SELECT 'latest_temperature', station, obs_time, value FROM ({R.LATEST_TEMPERATURE_SQL})"""
