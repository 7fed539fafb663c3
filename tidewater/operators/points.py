"""Points of a time-series store: last-write-wins reduction and time ranges.

The store's raw input is a write log: every write of a field value, with a
write sequence. A stored point is the latest write of one series at one
instant. Series keys may hold NULL tags (a tag a measurement lacks), and NULL
groups with NULL, exactly as a series key should.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timebuckets import to_instant

#: The tags and field naming one series in the readings log.
SERIES_KEYS = ["measurement", "station", "precip_type", "field"]


def latest_writes(log: DataFrame, keys: list[str], time_col: str = "obs_time",
                  order_col: str = "point_seq", carry: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per ``keys`` + ``time_col``: the values of the row with the largest ``order_col``.

    ``max_by`` with a scalar ordering keeps a fixed-width buffer, so Spark runs
    it as a hash aggregate with a map-side partial step: repeated writes are
    collapsed before the shuffle and a hot series costs no more than others.
    """
    aggs = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in carry]
    aggs.append(F.max(order_col).alias(order_col))
    return log.groupBy(*keys, time_col).agg(*aggs)


def stored_points(readings: DataFrame, carry: tuple[str, ...] = ("value",)) -> DataFrame:
    """Reduce the readings log to stored points (series, obs_time, value, point_seq)."""
    return latest_writes(readings, SERIES_KEYS, "obs_time", "point_seq", carry)


def time_range(start=None, stop=None, time_col: str = "obs_time") -> Column:
    """``start <= t < stop``; either bound may be omitted."""
    t = F.col(time_col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= to_instant(start))
    if stop is not None:
        cond = cond & (t < to_instant(stop))
    return cond


def trailing_range(now, span: dt.timedelta, time_col: str = "obs_time") -> Column:
    """The last ``span`` before ``now``: ``now - span <= t < now``."""
    now = as_utc_datetime(now)
    return time_range(now - span, now, time_col)


def retained(now, keep: dt.timedelta, time_col: str = "obs_time") -> Column:
    """Points a retention of ``keep`` still holds at ``now`` (event time; later points kept)."""
    return time_range(as_utc_datetime(now) - keep, None, time_col)


def select_series(measurement: str | None = None, field: str | None = None) -> Column:
    """Rows of one measurement and, optionally, one field."""
    cond = F.lit(True)
    if measurement is not None:
        cond = cond & (F.col("measurement") == measurement)
    if field is not None:
        cond = cond & (F.col("field") == field)
    return cond


def as_utc_datetime(value) -> dt.datetime:
    """A datetime from ISO text or a datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value
