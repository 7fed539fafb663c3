"""k-sigma anomaly isolation, counting and summaries.

Statistics are per series over the selected points, outliers included: the
mean and the sample standard deviation (divisor n - 1). A point is an anomaly
when it lies strictly outside ``[mean - k*s, mean + k*s]``. A series with one
point (s is NULL) or with no spread (s = 0) flags nothing.

Plan shape: the points are joined with their own statistics in one plan, so
Spark reads them once and reuses their shuffle. The statistics have one row per
series, and adaptive execution broadcasts them if their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_summary, join_summary


def series_stats(points: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """Count, mean and sample standard deviation per series."""
    return points.groupBy(*keys).agg(
        F.count(value_col).alias("n_points"),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("stddev_value"),
    )


def with_bounds(stats: DataFrame, k: float) -> DataFrame:
    """Add the band ``[mean - k*s, mean + k*s]`` (NULL bounds when s is NULL)."""
    s = F.col("stddev_value")
    return (stats.withColumn("lower", F.col("mean_value") - F.lit(k) * s)
                 .withColumn("upper", F.col("mean_value") + F.lit(k) * s))


def _outside(value_col: str):
    """Strictly outside the band, and only for series with spread (s > 0)."""
    v = F.col(value_col)
    return F.coalesce((F.col("stddev_value") > 0) & ((v > F.col("upper")) | (v < F.col("lower"))), F.lit(False))


def _with_band(points: DataFrame, keys: list[str], k: float, value_col: str, time_col: str | None = None,
               **join_options) -> DataFrame:
    """The points with the statistics and the band of their series.

    With ``join_options`` (see ``attach_summary``) the statistics are written
    and counted first, and ``time_col`` spreads the rows of very large series.
    """
    stats = with_bounds(series_stats(points, keys, value_col), k)
    if join_options:
        return attach_summary(points, stats, keys, weight_col="n_points", salt_cols=[time_col] if time_col else None,
                              **join_options)
    return join_summary(points, stats, keys)


def flag_anomalies(points: DataFrame, keys: list[str], k: float = 2.0, value_col: str = "value",
                   time_col: str | None = None, **join_options) -> DataFrame:
    """The points strictly outside their series' k-sigma band, with the band's statistics."""
    joined = _with_band(points, keys, k, value_col, time_col, **join_options)
    return joined.where(_outside(value_col)).drop("n_points")


def anomaly_summary(points: DataFrame, keys: list[str], time_col: str = "obs_time", k: float = 2.0,
                    value_col: str = "value") -> DataFrame:
    """Per series: statistics, thresholds, flagged count and share, and the most extreme anomaly.

    The most extreme anomaly is the flagged point farthest from the mean,
    ties going to the earlier time; its time and value are NULL when nothing
    is flagged. Series without anomalies keep a row with a count of 0.
    """
    stats = ["n_points", "mean_value", "stddev_value", "lower", "upper"]
    per_series = _with_band(points, keys, k, value_col).groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in stats),  # the same on every row of a series
        F.count_if(_outside(value_col)).cast("bigint").alias("n_flagged"),
        _extreme(time_col, value_col, _outside(value_col)).alias("_x"))
    return per_series.select(
        *keys, *stats, "n_flagged", (F.col("n_flagged") / F.col("n_points")).alias("flagged_share"),
        F.col("_x.t").alias(f"extreme_{time_col}" if time_col != "obs_time" else "extreme_time"),
        F.col("_x.v").alias("extreme_value"),
    )


def _extreme(time_col: str, value_col: str, among: Column | None = None):
    order = F.struct(F.abs(F.col(value_col) - F.col("mean_value")), -F.unix_micros(F.col(time_col)))
    if among is not None:
        order = F.when(among, order)  # rows without an order are passed over
    return F.max_by(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v"),
                             F.col("mean_value").alias("m"), F.col("stddev_value").alias("s")), order)


def most_extreme(points: DataFrame, keys: list[str], time_col: str = "obs_time", k: float = 2.0,
                 value_col: str = "value") -> DataFrame:
    """Per series with an anomaly: the most extreme one, its time and its z-score."""
    flagged = flag_anomalies(points, keys, k, value_col, time_col=time_col)
    per_series = flagged.groupBy(*keys).agg(_extreme(time_col, value_col).alias("_x"))
    return per_series.select(*keys, F.col("_x.t").alias(time_col), F.col("_x.v").alias(value_col),
                             ((F.col("_x.v") - F.col("_x.m")) / F.col("_x.s")).alias("z_score"))


def episodes(flagged: DataFrame, keys: list[str], time_col: str = "obs_time", value_col: str = "value",
             quiet_seconds: int = 86400) -> DataFrame:
    """Runs of anomalies on the same side of the mean, ended by more than ``quiet_seconds`` without one.

    ``flagged`` comes from ``flag_anomalies``. Anomalies in one slice of
    ``quiet_seconds`` always share an episode, so each slice shrinks to one row
    first, and only those rows are put in order: a series with very many
    anomalies brings one row for each slice to its task.
    """
    high = F.col(value_col) > F.col("mean_value")
    height = F.when(high, F.col(value_col)).otherwise(-F.col(value_col))
    kind = F.when(high, F.lit("high")).otherwise(F.lit("low")).alias("kind")
    part = F.floor(F.unix_seconds(time_col) / F.lit(quiet_seconds)).alias("_slice")
    slices = flagged.groupBy(*keys, kind, part).agg(
        F.min(time_col).alias("start_time"), F.max(time_col).alias("end_time"), F.count(F.lit(1)).alias("n_points"),
        F.max(F.struct(height.alias("height"), (-F.unix_micros(time_col)).alias("before"))).alias("_peak"))
    in_order = Window.partitionBy(*keys, "kind").orderBy("_slice")
    quiet = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(in_order))
    begins = F.coalesce((quiet > quiet_seconds * 1_000_000).cast("int"), F.lit(1))
    numbered = slices.withColumn("_begins", begins).withColumn("_episode", F.sum("_begins").over(in_order))
    found = numbered.groupBy(*keys, "kind", "_episode").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("n_points").alias("n_points"), F.max("_peak").alias("_peak"))
    peak = F.when(F.col("kind") == "high", F.col("_peak.height")).otherwise(-F.col("_peak.height"))
    return found.select(*keys, "kind", "start_time", "end_time", "n_points",
                        F.timestamp_micros(-F.col("_peak.before")).alias("peak_time"), peak.alias("peak_value"))


def anomaly_count(points: DataFrame, keys: list[str], k: float = 2.0, value_col: str = "value",
                  time_col: str | None = None, **join_options) -> DataFrame:
    """Per series holding points: how many are anomalies (0 when none, or when s is NULL)."""
    joined = _with_band(points, keys, k, value_col, time_col, **join_options)
    return joined.groupBy(*keys).agg(F.count_if(_outside(value_col)).cast("bigint").alias("anomaly_count"))
