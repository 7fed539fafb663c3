"""Continuous 15-minute volume totals per sensor, with a 10-second watermark.

Decoded telemetry goes through ``withWatermark`` and a tumbling-window
aggregation in append mode: a window is emitted once, when the watermark (the
largest event time seen in earlier deliveries, minus the delay) passes its
end, and its state is then dropped. A row whose window has already closed is
dropped as late; Spark counts these per micro-batch. The file sink and the
checkpoint make the output exactly-once across stops and restarts.

Spark moves its watermark once a micro-batch. Where micro-batches hold several
deliveries, ``start_delivery_totals`` judges each delivery by those before it.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_summary, materialize
from tidewater.session import remove_tree, work_dir
from tidewater.sources import traffic

WATERMARK = "10 seconds"
WINDOW = "15 minutes"
_WINDOW_KEYS = ["window_start", "window_end", "atd_device_id"]


def windowed_totals(decoded: DataFrame, watermark: str = WATERMARK, width: str = WINDOW,
                    need_sensor: bool = True) -> DataFrame:
    """Event-time window totals of ``volume`` per ``atd_device_id`` (batch or stream).

    Messages without a sensor id have no total unless ``need_sensor`` is false,
    but they move the watermark like others.
    """
    usable = decoded.where(F.col("read_date").isNotNull()).withWatermark("read_date", watermark)
    if need_sensor:
        # A condition on the event time, too, is not moved below the watermark.
        usable = usable.where(F.when(F.col("atd_device_id").isNotNull(), F.col("read_date")).isNotNull())
    agg = usable.groupBy(F.window("read_date", width).alias("w"), "atd_device_id").agg(
        F.sum(F.col("volume").cast("bigint")).alias("window_total_volume"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "atd_device_id", "window_total_volume")


@dataclass
class StreamReport:
    batches: int
    rows_dropped_late: int


def _dropped(progress) -> int:
    total = 0
    for op in progress.get("stateOperators", []) if isinstance(progress, dict) else []:
        total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


_PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"
# With several stateful operators allowed, Spark judges late rows against the
# watermark of the batch before last; with one operator it can use the
# watermark in force for the batch, which is what "late" means here.
_SINGLE_STATEFUL = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    """Apply session settings for the duration of a block, then put the old values back."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_window_totals(spark: SparkSession, topic: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True, need_sensor: bool = True):
    """Start the totals stream over ``topic`` rows into a Parquet table; returns the query.

    The stream has a single stateful operator and judges late rows against the
    current watermark (see ``_SINGLE_STATEFUL``). It copies the session's settings
    when it starts, so the session itself keeps its own.
    """
    decoded = traffic.decoded(traffic.decode(topic))
    writer = (windowed_totals(decoded, need_sensor=need_sensor).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with session_settings(spark, _SINGLE_STATEFUL):
        return writer.start()


def start_delivery_totals(spark: SparkSession, topic: DataFrame, delivery_col: str, out_path: str, checkpoint: str,
                          dropped: list[int] | None = None, delay_seconds: int = 10):
    """The totals stream for micro-batches of several whole deliveries, numbered in order by ``delivery_col``.

    It gives the windows that the deliveries give one by one. Each micro-batch writes the windows it closes to
    a folder of ``out_path`` named by its number, and those still open beside the checkpoint, for the next
    one to go on from; running it again writes the same folders. ``dropped`` takes the number of late messages of each.
    """
    written: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        staged, state = work_dir(spark, "delivered"), f"{checkpoint}/windows/batch={batch_id}"
        (traffic.decoded(traffic.decode(batch, carry=[delivery_col])).where("read_date is not null")
         .select(delivery_col, "read_date", "atd_device_id", "volume").write.parquet(f"{staged}/messages"))
        messages = spark.read.parquet(f"{staged}/messages")
        latest, before = messages.agg(F.unix_micros(F.max("read_date"))).first()[0], None
        # The state holds the open windows and one more row, with the largest event time so far.
        if batch_id:
            before = spark.read.parquet(f"{checkpoint}/windows/batch={batch_id - 1}")
        seen = before.agg(F.max("latest")).first()[0] if before else None
        judged = judge_messages(messages, delivery_col, delay_seconds, latest=seen)
        if dropped is not None:
            dropped.append(judged.where("late").count())
        windows = windowed_totals(judged.where("not late"))
        if before:
            windows = windows.unionByName(before.where("latest is null").drop("latest"))
        windows.groupBy(_WINDOW_KEYS).agg(F.sum("window_total_volume").alias("window_total_volume")).write.parquet(
            f"{staged}/windows")
        windows = spark.read.parquet(f"{staged}/windows")
        latest = max((t for t in (latest, seen) if t is not None), default=None)
        closed = F.coalesce(F.unix_micros("window_end") <= F.lit(latest).cast("bigint") - delay_seconds * 1_000_000, F.lit(False))
        windows.where(closed).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        mark = spark.range(1).select(F.lit(latest).cast("bigint").alias("latest"))
        (windows.where(~closed).unionByName(mark.where("latest is not null"), allowMissingColumns=True)
         .write.mode("overwrite").parquet(state))
        remove_tree(spark, staged)
        written.append(state)
        if len(written) > 2:  # a retry needs the state before its own
            remove_tree(spark, written.pop(0))

    return (topic.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def state_partitions_for(rows_per_delivery: float, rows_per_partition: int = 200_000,
                         most: int | None = None) -> int:
    """State partitions for a stream: enough that one delivery gives each about ``rows_per_partition`` rows.

    The count is fixed in the checkpoint at the first run, so size it for the
    deliveries the stream will see, not for the first one.
    """
    n = max(1, int(-(-rows_per_delivery // rows_per_partition)))
    return min(n, most) if most else n


def run_window_totals(spark: SparkSession, topic: DataFrame, out_path: str, checkpoint: str,
                      keep_progress: int = 1_000_000, state_partitions: int | None = None,
                      need_sensor: bool = True, delivery_col: str | None = None) -> StreamReport:
    """Process everything the topic holds now, then stop; report batches and late rows.

    Progress reports of every micro-batch are kept while the run lasts so the
    late-row counts can be summed at the end. ``state_partitions`` sets the
    number of state-store partitions of a new stream (an existing checkpoint
    keeps its own). With ``delivery_col`` a micro-batch may hold several
    deliveries (see ``start_delivery_totals``).
    """
    if delivery_col and not need_sensor:
        raise ValueError("messages without a sensor are only totalled where each micro-batch is a delivery")
    dropped: list[int] = []
    settings = {_PROGRESS_KEPT: str(keep_progress)}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        if delivery_col:
            query = start_delivery_totals(spark, topic, delivery_col, out_path, checkpoint, dropped)
        else:
            query = start_window_totals(spark, topic, out_path, checkpoint, need_sensor=need_sensor)
        query.awaitTermination()
        progress = query.recentProgress
    batches = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
    return StreamReport(batches=batches, rows_dropped_late=sum(dropped) + sum(_dropped(p) for p in progress))


def judge_messages(timed: DataFrame, delivery_col: str, delay_seconds: int = 10, width_seconds: int = 900,
                   latest: int | None = None) -> DataFrame:
    """The messages of a sensor with ``late``: whether their window had closed when their delivery came.

    The watermark in force for a delivery is the largest event time of all
    earlier deliveries minus the delay; a row is late when its window ends at
    or before it. The per-delivery table (one row per delivery) carries the
    running maximum and is attached back with a size-checked broadcast.
    ``latest`` is the largest event time before all of these deliveries, in microseconds.
    """
    per = timed.groupBy(delivery_col).agg(F.max("read_date").alias("_max"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(delivery_col).rowsBetween(Window.unboundedPreceding, -1)
    largest = F.greatest(F.max("_max").over(before), F.timestamp_micros(F.lit(latest).cast("bigint")))
    marks = per.select(delivery_col, "_n", (largest - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_wm"))
    rows = attach_summary(timed.where(F.col("atd_device_id").isNotNull()), marks, [delivery_col],
                          weight_col="_n", salt_cols=["read_date", "atd_device_id"]).drop("_n")
    us = F.unix_micros("read_date")
    width = F.lit(width_seconds * 1_000_000)
    window_end = F.timestamp_micros(us - F.pmod(us, width) + width)
    return rows.withColumn("late", F.coalesce(window_end <= F.col("_wm"), F.lit(False))).drop("_wm")


def late_messages(decoded: DataFrame, delivery_col: str, delay_seconds: int = 10,
                  width_seconds: int = 900) -> DataFrame:
    """Rows the totals stream drops as late when deliveries arrive in ``delivery_col`` order."""
    # Decoding is the costly part; the decoded rows are written once for both passes.
    timed = materialize(decoded.where(F.col("read_date").isNotNull()), "decoded")
    return judge_messages(timed, delivery_col, delay_seconds, width_seconds).where("late").drop("late")


def late_by_sensor(decoded: DataFrame, delivery_col: str) -> DataFrame:
    """Per sensor: how many messages the stream drops as late, and their total volume."""
    narrow = decoded.select(delivery_col, "read_date", "atd_device_id", "volume")
    late = late_messages(narrow, delivery_col)
    return late.groupBy("atd_device_id").agg(
        F.count(F.lit(1)).alias("n_dropped"),
        F.coalesce(F.sum(F.col("volume").cast("bigint")), F.lit(0)).cast("bigint").alias("dropped_volume"))
