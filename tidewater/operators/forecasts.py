"""Forecasts of hourly series one week ahead.

An hour is forecast from earlier values at the same hour of the day, recent
days counting most. A station that has no earlier values takes the means of all
stations. No forecast sees anything from the week that it is for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 168
#: Days after which a value counts only 1/e of a new one.
MEMORY_DAYS = 7
#: Days of all stations that a station without a history is forecast from, if they hold any value.
RECENT_DAYS = 28


def _recent_mean(usable: Column, group: Window) -> Column:
    """Mean of the usable values of ``group``, weighted by age. The newest has weight 1, however old it is."""
    newest = F.max(F.when(usable, F.col("hour"))).over(group)
    weight = F.when(usable, F.exp((F.col("hour") - newest) / F.lit(24.0 * MEMORY_DAYS)))
    return F.sum(weight * F.col("value")).over(group) / F.sum(weight).over(group)


def _means_of_all(hourly: DataFrame, starts: DataFrame) -> DataFrame:
    """``first, clock, common``: for each of ``starts(first)`` and hour of the day, the mean of all stations before it.

    Stations are summed up by hour first, so the ordered part grows only with the calendar.
    """
    known = hourly.groupBy("clock", "hour").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    asked = starts.distinct().select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("clock"),
                                     F.col("first").alias("hour"), F.lit(True).alias("asked"))
    before = Window.partitionBy("clock").orderBy("hour")
    recent, ever = before.rangeBetween(-24 * RECENT_DAYS, -1), before.rangeBetween(Window.unboundedPreceding, -1)
    sums = known.unionByName(asked, allowMissingColumns=True).select(
        "clock", "hour", "asked", F.try_divide(F.sum("total").over(recent), F.sum("n").over(recent)).alias("recent"),
        F.sum("total").over(ever).alias("total"), F.sum("n").over(ever).alias("n")).where("asked")
    whole_day = Window.partitionBy("hour")
    common = F.coalesce("recent", F.try_divide("total", "n"),
                        F.try_divide(F.sum("total").over(whole_day), F.sum("n").over(whole_day)))
    return sums.select(F.col("hour").alias("first"), "clock", common.alias("common"))


def last_week(hourly: DataFrame) -> DataFrame:
    """``station, window_start, forecast, actual, week_ago`` for the last 168 hours of every station.

    ``hourly(station, window_start, value)`` has one row for each station and hour. ``week_ago`` is
    the value 168 hours earlier, if there is one. Values that are no finite numbers are forecast but not learnt from.
    The forecast is NULL if no station has an earlier value.
    """
    hour = F.floor(F.unix_seconds("window_start") / F.lit(3600))
    rows = hourly.select("station", "window_start", "value", hour.alias("hour"), F.pmod(hour, F.lit(24)).alias("clock"),
                         F.coalesce(F.abs("value") < float("inf"), F.lit(False)).alias("finite"))
    station = Window.partitionBy("station")
    rows = rows.withColumn("tested", F.col("hour") > F.max("hour").over(station) - WEEK)
    rows = rows.withColumn("first", F.min(F.when(F.col("tested"), F.col("hour"))).over(station))
    usable = ~F.col("tested") & F.col("finite")
    at_week_ago = station.orderBy("hour").rangeBetween(-WEEK, -WEEK)
    own = rows.select("station", "window_start", "hour", "clock", "first", "tested", F.col("value").alias("actual"),
                      F.first("value").over(at_week_ago).alias("week_ago"),
                      F.coalesce(_recent_mean(usable, Window.partitionBy("station", "clock")),
                                 _recent_mean(usable, station)).alias("own")).where("tested")
    common = _means_of_all(rows.where("finite"), own.where("own is null").select("first"))
    return own.join(common, ["first", "clock"], "left").select(
        "station", "window_start", F.coalesce("own", "common").alias("forecast"), "actual", "week_ago")


def errors(week: DataFrame) -> DataFrame:
    """One row: mean absolute errors of the forecast and of repeating the week before, over hours that have both."""
    off = lambda guess: F.avg(F.abs(F.col("actual") - F.col(guess)))
    return week.where("forecast is not null and week_ago is not null").agg(
        F.count("*").alias("n_hours"), off("forecast").alias("forecast_error"), off("week_ago").alias("repeat_error"))
