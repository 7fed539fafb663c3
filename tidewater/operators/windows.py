"""Fixed-width, epoch-aligned window aggregates over points.

A window ``[k*w, (k+1)*w)`` seconds from 1970-01-01 UTC is computed with
integer arithmetic on the timestamp, so the plan is one hash aggregate with a
partial step before the shuffle. Windows without points give no row.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timebuckets import bucket_start, to_instant


def view_width(start, stop, max_points: int) -> int:
    """Window width, in whole seconds, that draws a view in at most ``max_points`` windows."""
    start, stop = (dt.datetime.fromisoformat(x) if isinstance(x, str) else x for x in (start, stop))
    return int(math.ceil((stop - start).total_seconds() / max_points))


def window_mean(points: DataFrame, keys: list[str], width_seconds: int, time_col: str = "obs_time",
                value_col: str = "value", stop=None, with_count: bool = False) -> DataFrame:
    """Mean of ``value_col`` per ``keys`` and window.

    ``window_start`` is the window's start and ``time`` its end, clipped to
    ``stop`` when given (the last window of a view ending mid-window).
    """
    start = bucket_start(time_col, width_seconds)
    grouped = points.groupBy(*keys, start.alias("window_start"))
    aggs = [F.avg(value_col).alias("value")]
    if with_count:
        aggs.append(F.count(value_col).alias("n_points"))
    out = grouped.agg(*aggs)
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(width_seconds))
    if stop is not None:
        end = F.least(end, to_instant(stop))
    return out.select(*keys, "window_start", end.alias("time"), *[a for a in ("value", "n_points")
                                                                  if a in out.columns])


def window_sum(rows: DataFrame, keys: list[str], width_seconds: int, time_col: str,
               value_col: str, total_name: str) -> DataFrame:
    """64-bit total of ``value_col`` per window and key; NULLs ignored, NULL if all are NULL."""
    start = bucket_start(time_col, width_seconds)
    out = rows.groupBy(start.alias("window_start"), *keys).agg(
        F.sum(F.col(value_col).cast("bigint")).alias(total_name))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(width_seconds))
    return out.select("window_start", end.alias("window_end"), *keys, total_name)


DAY = int(dt.timedelta(days=1).total_seconds())
HOUR = 3600
