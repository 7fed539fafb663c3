"""Alerts on sensors that fall silent, kept right while late messages arrive.

The state of a sensor is its active times: stretches in which no two messages in
a row lie more than the allowed silence apart. A message, however late, starts a stretch, makes one
longer or joins two, so the outages between them always follow from all messages so far. Each
delivery writes the new state and the alerts that changed into folders named by
its number. Running it again after a failure writes the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.session import list_dirs, path_exists, remove_tree
from tidewater.sources import traffic

SILENCE_SECONDS = 86400
_ACTIVE = "atd_device_id string, active_from timestamp, active_to timestamp"


def _in_order() -> WindowSpec:
    return Window.partitionBy("atd_device_id").orderBy("active_from", "active_to")


def active_times(rows: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Join the stretches ``(atd_device_id, active_from, active_to)`` that at most ``silence_seconds`` part.

    Stretches that start in one slice of that length always join, so each sensor
    shrinks to one row for each slice before its rows meet in a task.
    """
    slice_ = F.floor(F.unix_seconds("active_from") / F.lit(silence_seconds))
    ends = [F.min("active_from").alias("active_from"), F.max("active_to").alias("active_to")]
    rows = rows.groupBy("atd_device_id", slice_.alias("_slice")).agg(*ends)
    until = F.max("active_to").over(_in_order().rowsBetween(Window.unboundedPreceding, -1))
    quiet = F.unix_micros("active_from") - F.unix_micros(until)
    begins = F.coalesce((quiet > silence_seconds * 1_000_000).cast("int"), F.lit(1))
    numbered = rows.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(_in_order()))
    return numbered.groupBy("atd_device_id", "_stretch").agg(*ends).drop("_stretch")


def outages(active: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``atd_device_id, silent_since, back_at`` between active times; NULL if the sensor is still silent.

    A sensor is silent if its last message is too old beside the latest of all sensors.
    """
    latest = active.agg(F.max("active_to").alias("_latest"))  # one row
    back = active.withColumn("back_at", F.lead("active_from").over(_in_order())).crossJoin(F.broadcast(latest))
    silent = F.unix_micros("_latest") - F.unix_micros("active_to") > silence_seconds * 1_000_000
    return back.where(F.col("back_at").isNotNull() | silent).select(
        "atd_device_id", F.col("active_to").alias("silent_since"), "back_at")


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a delivery did to the alerts: ``raised``, ``closed``, ``corrected`` (another end) or ``withdrawn``."""
    old = before.select("atd_device_id", "silent_since", F.col("back_at").alias("_was"), F.lit(True).alias("_old"))
    new = after.withColumn("_new", F.lit(True))
    change = (F.when(F.col("_new").isNull(), "withdrawn").when(F.col("_old").isNull(), "raised")
              .when(F.col("_was").isNull() & F.col("back_at").isNotNull(), "closed")
              .when(~F.col("_was").eqNullSafe(F.col("back_at")), "corrected"))
    return old.join(new, ["atd_device_id", "silent_since"], "full").select(
        "atd_device_id", "silent_since", F.when(F.col("_new").isNull(), F.col("_was")).otherwise(F.col("back_at")).alias("back_at"),
        change.alias("change")).where("change is not null")


def _state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The active times after the last finished delivery, or the last one ``before`` another."""
    numbers = sorted((int(name.split("=")[1]) for name in list_dirs(spark, path)), reverse=True)
    for number in numbers:
        if (before is None or number < before) and path_exists(spark, f"{path}/batch={number}/_SUCCESS"):
            return spark.read.schema(_ACTIVE).parquet(f"{path}/batch={number}")
    return spark.createDataFrame([], _ACTIVE)


def current_outages(spark: SparkSession, state_path: str) -> DataFrame:
    """All outages by the messages that have arrived so far."""
    return outages(_state(spark, state_path))


def start_outage_alerts(spark: SparkSession, topic: DataFrame, state_path: str, alerts_path: str, checkpoint: str):
    """Keep sensors' active times in ``state_path`` and append each delivery's changed alerts to ``alerts_path``.

    Messages that don't decode or have no sensor or time are passed over.
    """
    written: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        seen = traffic.decoded(traffic.decode(batch)).where("atd_device_id is not null and read_date is not null").select(
            "atd_device_id", F.col("read_date").alias("active_from"), F.col("read_date").alias("active_to"))
        before, path = _state(spark, state_path, batch_id), f"{state_path}/batch={batch_id}"
        active_times(before.unionByName(seen)).write.mode("overwrite").parquet(path)
        after = spark.read.schema(_ACTIVE).parquet(path)
        alert_changes(outages(before), outages(after)).write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
        written.append(path)
        if len(written) > 2:  # a retry needs the state before its own
            remove_tree(spark, written.pop(0))

    return (topic.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
