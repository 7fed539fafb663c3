"""Telemetry analyses: typed payloads, publishing, decoding, window totals and topic checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timebuckets import bucket_start
from tidewater.operators import quality
from tidewater.operators.joins import materialize
from tidewater.operators.ordering import first_rows
from tidewater.operators.windows import window_sum
from tidewater.session import work_dir
from tidewater.sources import traffic
from tidewater.sources.tables import read_table

WINDOW_SECONDS = 15 * 60
TOPIC_PARTITIONS = 3


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_counts")


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_messages")


def telemetry_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payload rows of the count rows whose required numbers are readable."""
    good, quarantine = traffic.payloads(counts(spark, tables_dir))
    quarantine.write.mode("overwrite").parquet(work_dir(spark, "payload-quarantine"))
    return good


def earliest_rows(spark: SparkSession, tables_dir: str, n: int = 5000) -> DataFrame:
    """The ``n`` earliest count rows by read_date text, ties in file order (``n = 0``: all rows)."""
    rows = counts(spark, tables_dir).select("row_no", "atd_device_id", "read_date")
    return first_rows(rows, traffic.event_order(), n)


def publish_job(payload: DataFrame, topic_path: str, n_partitions: int = TOPIC_PARTITIONS,
                sink: str = "files", kafka_options: dict | None = None) -> DataFrame:
    """Publish keyed JSON messages in event order within each partition.

    ``sink="files"`` writes a topic folder with one sub-folder per partition;
    ``sink="kafka"`` writes to a Kafka topic (connector and ``kafka_options``
    such as ``kafka.bootstrap.servers`` and ``topic`` required).
    """
    msgs = traffic.messages(payload, n_partitions)
    # Range-partitioned on (partition, position): many writers, each file one
    # contiguous, ordered run of one topic partition (adaptive execution sizes them).
    ordered = (msgs.repartitionByRange("msg_partition", "position")
                   .sortWithinPartitions("msg_partition", "position"))
    if sink == "kafka":
        (ordered.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"),
                        F.col("msg_partition").alias("partition"))
                .write.format("kafka").options(**(kafka_options or {})).save())
    else:
        ordered.write.mode("overwrite").partitionBy("msg_partition").parquet(topic_path)
    return msgs


def telemetry_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every passing count row as a keyed JSON message; returns what was written."""
    good, quarantine = traffic.payloads(counts(spark, tables_dir))
    root = work_dir(spark, "telemetry-topic")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    publish_job(good, f"{root}/topic")
    return spark.read.parquet(f"{root}/topic").select("row_no", "msg_key", "msg_value", "msg_partition", "position")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the delivered messages; undecodable ones go to a quarantine table."""
    messages = materialize(traffic.decode(topic(spark, tables_dir)), "messages")
    traffic.quarantined(messages).write.parquet(work_dir(spark, "message-quarantine"))
    return traffic.decoded(messages)


def decoded_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the delivered messages that decode."""
    return traffic.decoded(traffic.decode(topic(spark, tables_dir)))


def totals(rows: DataFrame, width_seconds: int = WINDOW_SECONDS, need_sensor: bool = True) -> DataFrame:
    """Volume per sensor and event-time window; a hot sensor is pre-summed before the shuffle.

    Rows without a sensor id are left out, or with ``need_sensor=False`` totalled under a NULL id.
    """
    usable = rows.where(F.col("read_date").isNotNull())
    if need_sensor:
        usable = usable.where(F.col("atd_device_id").isNotNull())
    return window_sum(usable, ["atd_device_id"], width_seconds, "read_date", "volume", "window_total_volume")


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute volume totals per sensor over all delivered messages (batch)."""
    return totals(decoded_telemetry(spark, tables_dir))


def csv_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute volume totals per sensor straight from the count rows."""
    good, _ = traffic.payloads(counts(spark, tables_dir))
    return totals(good.withColumn("read_date", traffic.read_instant()), need_sensor=False)


def late_data(raw: DataFrame, delivery: Column) -> DataFrame:
    """Per sensor, the messages of ``raw`` that the windowed stream drops as late if they come in these deliveries.

    The watermark in force for a delivery is the largest event time of the earlier ones minus 10 seconds.
    """
    from tidewater.streaming.window_totals import late_by_sensor
    good = traffic.decoded(traffic.decode(raw, carry=["publish_time"]))
    return late_by_sensor(good.withColumn("_delivery", delivery), "_delivery")


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the messages the windowed stream drops as late under daily (UTC) deliveries."""
    return late_data(topic(spark, tables_dir), F.floor(F.unix_seconds("publish_time") / F.lit(86400)))


def replay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the count rows to a topic folder, then total them with the watermarked stream."""
    from tidewater.streaming.topics import read_files
    from tidewater.streaming.window_totals import run_window_totals, state_partitions_for
    root = work_dir(spark, "telemetry-replay")
    good, _ = traffic.payloads(counts(spark, tables_dir))
    publish_job(good, f"{root}/topic")
    # Row count from the written files' footers; the replay is a single delivery.
    n_messages = spark.read.parquet(f"{root}/topic").count()
    published = read_files(spark, f"{root}/topic", PUBLISHED_SCHEMA)
    run_window_totals(spark, published, f"{root}/totals", f"{root}/checkpoint",
                      state_partitions=state_partitions_for(
                          n_messages, most=int(spark.conf.get("spark.sql.shuffle.partitions"))), need_sensor=False)
    return spark.read.parquet(f"{root}/totals")


PUBLISHED_SCHEMA = "row_no bigint, msg_key string, msg_value string, position bigint, msg_partition int"


def heavy_vehicle_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: total volume, heavy-vehicle volume and its share of the total.

    Built from the typed payload rows with a readable read_date; repeated rows
    count each time, as they do in the window totals.
    """
    good, _ = traffic.payloads(counts(spark, tables_dir))
    timed = good.withColumn("t", traffic.read_instant()).where(F.col("t").isNotNull())
    day = bucket_start("t", 86400).alias("day")
    agg = timed.groupBy("atd_device_id", day).agg(
        F.sum(F.col("volume").cast("bigint")).alias("total_volume"),
        F.sum(F.when(F.col("heavy_vehicle"), F.col("volume")).otherwise(0).cast("bigint")).alias("heavy_volume"))
    share = F.when(F.col("total_volume") != 0, F.col("heavy_volume") / F.col("total_volume"))
    return agg.withColumn("heavy_share", share)


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: the busiest hour, starting at any quarter, and how evenly it flows.

    A day has at most 96 quarter-hour totals for each sensor, so they are laid
    out as one array and its 93 possible hours are compared in place.
    """
    quarters, in_hour = 86400 // WINDOW_SECONDS, 3600 // WINDOW_SECONDS
    since = F.unix_seconds("window_start")
    day = F.date_from_unix_date(F.floor(since / F.lit(86400)).cast("int"))
    slot = (F.pmod(since, F.lit(86400)) / F.lit(WINDOW_SECONDS)).cast("int")
    days = csv_window_totals(spark, tables_dir).groupBy("atd_device_id", day.alias("day")).agg(
        F.sum("window_total_volume").alias("day_volume"),
        F.map_from_entries(F.collect_list(F.struct(slot, "window_total_volume"))).alias("_filled"))
    flow = F.transform(F.sequence(F.lit(0), F.lit(quarters - 1)),
                       lambda i: F.coalesce(F.col("_filled")[i], F.lit(0).cast("bigint")))

    def hour(i):
        volumes = [F.col("_flow")[i + q] for q in range(in_hour)]
        return F.struct(sum(volumes[1:], volumes[0]).alias("volume"), (-i).alias("before"),
                        F.greatest(*volumes).alias("largest"))

    hours = F.transform(F.sequence(F.lit(0), F.lit(quarters - in_hour)), hour)
    best = days.withColumn("_flow", flow).withColumn("_peak", F.array_max(hours))
    start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 - F.col("_peak.before") * WINDOW_SECONDS)
    return best.select("atd_device_id", "day", "day_volume", start.alias("peak_start"),
                       F.col("_peak.volume").alias("peak_volume"),
                       F.when(F.col("_peak.largest") > 0, F.col("_peak.volume") / (in_hour * F.col("_peak.largest")))
                       .alias("peak_factor"))


def congestion_episodes(spark: SparkSession, tables_dir: str, free_share: float = 0.85,
                        slow_share: float = 0.6) -> DataFrame:
    """Stretches of 15-minute windows in which a sensor's traffic moved far below its free-flow speed.

    A window's speed is the mean over its vehicles. The free-flow speed is the
    smallest one that ``free_share`` of the sensor's windows don't exceed, and
    traffic below ``slow_share`` of it is congested. A window without measured
    speeds ends an episode. Rows shrink to one for each sensor and window
    before any sensor's windows meet in a task.
    """
    good, _ = traffic.payloads(counts(spark, tables_dir))
    measured = good.withColumn("t", traffic.read_instant()).where("t is not null and volume > 0 and speed_average > 0")
    slot = F.floor(F.unix_seconds("t") / F.lit(WINDOW_SECONDS)).alias("_slot")
    flow = measured.groupBy("atd_device_id", slot).agg(
        (F.sum(F.col("speed_average") * F.col("volume")) / F.sum("volume")).alias("speed"),
        F.sum("volume").cast("bigint").alias("volume"))
    sensor = Window.partitionBy("atd_device_id")
    up_to = F.count("*").over(sensor.orderBy("speed").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = flow.withColumn("_enough", up_to >= free_share * F.count("*").over(sensor))
    slow = ranked.withColumn("free_speed", F.min(F.when(F.col("_enough"), F.col("speed"))).over(sensor)).where(
        F.col("speed") < slow_share * F.col("free_speed"))
    episode = (F.col("_slot") - F.row_number().over(sensor.orderBy("_slot"))).alias("_episode")  # the same in adjacent windows
    edge = lambda slot: F.timestamp_seconds(slot * WINDOW_SECONDS)
    return slow.select("*", episode).groupBy("atd_device_id", "_episode").agg(
        edge(F.min("_slot")).alias("start_time"), edge(F.max("_slot") + 1).alias("end_time"),
        F.max("free_speed").alias("free_speed"), F.min("speed").alias("lowest_speed"),
        F.sum("volume").alias("volume")).drop("_episode")


def key_spread(spark: SparkSession, tables_dir: str, n: int = TOPIC_PARTITIONS) -> DataFrame:
    """How message keys spread over ``n`` hashed partitions, empty partitions included."""
    return quality.key_spread(spark, topic(spark, tables_dir), "msg_key", "msg_partition", n)


def window_fit(spark: SparkSession, tables_dir: str, width_minutes: int = 10) -> DataFrame:
    """Empty ``width_minutes`` windows per sensor across its span of 15-minute bins."""
    good, _ = traffic.payloads(counts(spark, tables_dir))
    timed = good.select("atd_device_id", traffic.read_instant().alias("t")).where(F.col("t").isNotNull())
    return quality.window_fit(timed, "atd_device_id", "t", width_minutes * 60)


# Reference SQL (DuckDB dialect, tables as views of the same names); the tests
# compare the Spark plans with it.
_INT_OK = "coalesce(regexp_matches({c}, '^[+-]?[0-9]+$') AND try_cast({c} AS INTEGER) IS NOT NULL, false)"
_DEC_OK = "coalesce(regexp_matches({c}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false)"
_PAYLOAD_SQL = f"""
WITH pay AS (
  SELECT row_no, record_id, atd_device_id, read_date, intersection_name, direction, movement,
         coalesce(lower(heavy_vehicle) = 'true', false) AS heavy_vehicle,
         CAST(volume AS INTEGER) AS volume,
         CASE WHEN speed_average = '' THEN NULL ELSE CAST(speed_average AS DOUBLE) END AS speed_average,
         CAST(bin_duration AS INTEGER) AS bin_duration
  FROM traffic_counts
  WHERE {_INT_OK.format(c='volume')} AND {_INT_OK.format(c='bin_duration')}
    AND (coalesce(speed_average = '', true) OR {_DEC_OK.format(c='speed_average')}))
"""

TELEMETRY_PAYLOAD_SQL = _PAYLOAD_SQL + "SELECT * FROM pay"

EARLIEST_ROWS_SQL = """
SELECT row_no, atd_device_id, read_date,
       row_number() OVER (ORDER BY read_date ASC NULLS LAST, row_no) AS position
FROM traffic_counts ORDER BY read_date ASC NULLS LAST, row_no LIMIT 5000"""

_WINDOW_SQL = """
SELECT to_timestamp(floor(epoch(t) / 900) * 900) AS window_start,
       to_timestamp(floor(epoch(t) / 900) * 900 + 900) AS window_end,
       atd_device_id, CAST(sum(volume) AS BIGINT) AS window_total_volume
FROM rows WHERE t IS NOT NULL GROUP BY ALL"""

CSV_WINDOW_TOTALS_SQL = _PAYLOAD_SQL + """, rows AS (
  SELECT atd_device_id, volume,
         CAST(try_strptime(read_date, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM pay)
""" + _WINDOW_SQL

WINDOW_FIT_SQL = _PAYLOAD_SQL + """, t AS (
  SELECT atd_device_id, floor(epoch(CAST(try_strptime(read_date, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP)
                                    AT TIME ZONE 'UTC') / 600) AS k FROM pay)
SELECT atd_device_id, CAST(max(k) - min(k) + 1 AS BIGINT) AS n_windows, count(DISTINCT k) AS n_filled,
       CAST(max(k) - min(k) + 1 - count(DISTINCT k) AS BIGINT) AS n_empty,
       (max(k) - min(k) + 1 - count(DISTINCT k)) / (max(k) - min(k) + 1) AS empty_share
FROM t WHERE k IS NOT NULL GROUP BY atd_device_id"""

_TYPED = {"volume": "('BIGINT', 'UBIGINT')", "bin_duration": "('BIGINT', 'UBIGINT')",
          "heavy_vehicle": "('BOOLEAN')", "speed_average": "('DOUBLE', 'BIGINT', 'UBIGINT')",
          "record_id": "('VARCHAR')", "atd_device_id": "('VARCHAR')", "read_date": "('VARCHAR')",
          "intersection_name": "('VARCHAR')", "direction": "('VARCHAR')", "movement": "('VARCHAR')"}
_TYPES_OK = " AND ".join(
    f"coalesce(json_type(v, '$.{f}') IN {t} OR json_type(v, '$.{f}') = 'NULL', true)"
    for f, t in _TYPED.items())
_DECODED_SQL = f"""
WITH src AS (
  SELECT msg_partition, msg_offset, msg_key, publish_time,
         CASE WHEN coalesce(json_valid(msg_value), false) THEN CAST(msg_value AS JSON) END AS v
  FROM traffic_messages),
dec AS (
  SELECT msg_partition, msg_offset, msg_key, publish_time,
         v ->> '$.record_id' AS record_id, v ->> '$.atd_device_id' AS atd_device_id,
         CAST(strptime(v ->> '$.read_date', '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AT TIME ZONE 'UTC'
           AS read_date,
         v ->> '$.intersection_name' AS intersection_name, v ->> '$.direction' AS direction,
         v ->> '$.movement' AS movement, CAST(v ->> '$.heavy_vehicle' AS BOOLEAN) AS heavy_vehicle,
         CAST(v ->> '$.volume' AS INTEGER) AS volume,
         CAST(v ->> '$.speed_average' AS DOUBLE) AS speed_average,
         CAST(v ->> '$.bin_duration' AS INTEGER) AS bin_duration
  FROM src
  WHERE v IS NOT NULL AND json_type(v) = 'OBJECT' AND {_TYPES_OK})
"""

MESSAGE_DECODE_SQL = _DECODED_SQL + "SELECT * EXCLUDE (publish_time) FROM dec"

WINDOW_TOTALS_SQL = (_DECODED_SQL + ", rows AS (SELECT atd_device_id, volume, read_date AS t FROM dec "
                     "WHERE atd_device_id IS NOT NULL)" + _WINDOW_SQL)

_DELIVERY_MARKS_SQL = """,
d AS (SELECT *, floor(epoch(publish_time) / 86400) AS day,
             to_timestamp(floor(epoch(read_date) / 900) * 900 + 900) AS wend
      FROM dec WHERE read_date IS NOT NULL),
per AS (SELECT day, max(read_date) AS mx FROM d GROUP BY day),
wm AS (SELECT day, max(mx) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 10 SECOND AS wm FROM per)
"""

STREAM_LATE_DATA_SQL = _DECODED_SQL + _DELIVERY_MARKS_SQL + """
SELECT atd_device_id, count(*) AS n_dropped, CAST(coalesce(sum(volume), 0) AS BIGINT) AS dropped_volume
FROM d JOIN wm USING (day)
WHERE atd_device_id IS NOT NULL AND wend <= wm
GROUP BY atd_device_id"""

#: What the daily-delivered totals stream emits, stated as a batch query.
STREAM_WINDOW_TOTALS_SQL = _DECODED_SQL + _DELIVERY_MARKS_SQL + """
SELECT wend - INTERVAL 15 MINUTE AS window_start, wend AS window_end, atd_device_id,
       CAST(sum(volume) AS BIGINT) AS window_total_volume
FROM d JOIN wm USING (day)
WHERE atd_device_id IS NOT NULL AND (wm IS NULL OR wend > wm)
  AND wend <= (SELECT max(read_date) FROM d) - INTERVAL 10 SECOND
GROUP BY ALL"""

#: What the outage stream has found once all messages have arrived.
STREAM_SENSOR_OUTAGES_SQL = _DECODED_SQL + """,
t AS (SELECT DISTINCT atd_device_id, read_date FROM dec WHERE atd_device_id IS NOT NULL AND read_date IS NOT NULL),
n AS (SELECT *, lead(read_date) OVER (PARTITION BY atd_device_id ORDER BY read_date) AS back_at FROM t)
SELECT atd_device_id, read_date AS silent_since, back_at FROM n
WHERE coalesce(back_at, (SELECT max(read_date) FROM t)) - read_date > INTERVAL 24 HOUR"""

TELEMETRY_REPLAY_TOTALS_SQL = f"""
SELECT * FROM ({CSV_WINDOW_TOTALS_SQL})
WHERE window_end <= (SELECT max(CAST(try_strptime(read_date, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP)
                                AT TIME ZONE 'UTC') - INTERVAL 10 SECOND
                     FROM ({_PAYLOAD_SQL} SELECT * FROM pay))"""

HEAVY_VEHICLE_SHARE_SQL = _PAYLOAD_SQL + """, rows AS (
  SELECT atd_device_id, volume, heavy_vehicle,
         CAST(try_strptime(read_date, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AT TIME ZONE 'UTC' AS t FROM pay)
SELECT atd_device_id, to_timestamp(floor(epoch(t) / 86400) * 86400) AS day,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(CASE WHEN heavy_vehicle THEN volume ELSE 0 END) AS BIGINT) AS heavy_volume,
       CASE WHEN sum(volume) <> 0 THEN sum(CASE WHEN heavy_vehicle THEN volume ELSE 0 END) / sum(volume) END
         AS heavy_share
FROM rows WHERE t IS NOT NULL GROUP BY ALL"""

PEAK_HOURS_SQL = f"""
WITH w AS (SELECT atd_device_id, window_start, window_total_volume AS v,
                  CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day FROM ({CSV_WINDOW_TOTALS_SQL})),
days AS (SELECT atd_device_id, day, CAST(sum(v) AS BIGINT) AS day_volume FROM w GROUP BY ALL),
q AS (SELECT d.*, i, coalesce(v, 0) AS v FROM days d CROSS JOIN range(96) t(i)
      LEFT JOIN w ON w.atd_device_id IS NOT DISTINCT FROM d.atd_device_id AND w.day = d.day
                 AND epoch(w.window_start) % 86400 = i * 900),
h AS (SELECT atd_device_id, day, day_volume, i, sum(v) OVER hour AS volume, max(v) OVER hour AS largest FROM q
      WINDOW hour AS (PARTITION BY atd_device_id, day ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING))
SELECT atd_device_id, day, day_volume,
       to_timestamp(epoch(day) + i * 900) AS peak_start,
       CAST(volume AS BIGINT) AS peak_volume, CASE WHEN largest > 0 THEN volume / (4 * largest) END AS peak_factor
FROM h WHERE i <= 92 QUALIFY row_number() OVER (PARTITION BY atd_device_id, day ORDER BY volume DESC, i) = 1"""

CONGESTION_EPISODES_SQL = _PAYLOAD_SQL + """, t AS (
  SELECT *, floor(epoch(CAST(try_strptime(read_date, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMP) AT TIME ZONE 'UTC') / 900) AS k
  FROM pay WHERE volume > 0 AND speed_average > 0),
w AS (SELECT atd_device_id, k, sum(speed_average * volume) / sum(volume) AS speed, sum(volume) AS volume
      FROM t WHERE k IS NOT NULL GROUP BY atd_device_id, k),
c AS (SELECT *, count(*) OVER (PARTITION BY atd_device_id ORDER BY speed) AS n_up_to,
             count(*) OVER (PARTITION BY atd_device_id) AS n FROM w),
f AS (SELECT atd_device_id, min(speed) AS free_speed FROM c WHERE 100 * n_up_to >= 85 * n GROUP BY atd_device_id),
s AS (SELECT w.*, free_speed, k - row_number() OVER (PARTITION BY w.atd_device_id ORDER BY k) AS episode
      FROM w JOIN f ON w.atd_device_id IS NOT DISTINCT FROM f.atd_device_id WHERE speed < 0.6 * free_speed)
SELECT atd_device_id, to_timestamp(min(k) * 900) AS start_time, to_timestamp((max(k) + 1) * 900) AS end_time,
       max(free_speed) AS free_speed, min(speed) AS lowest_speed, CAST(sum(volume) AS BIGINT) AS volume
FROM s GROUP BY atd_device_id, episode"""
