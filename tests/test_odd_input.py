"""Input at the edge of what jobs accept. All rows, JSON texts included, are made up for these tests."""

import datetime as dt
import json
import struct

import pytest
from pyspark.sql import functions as F

from tidewater.functions.encoding import line_protocol_number
from tidewater.plans import rollups, telemetry
from tidewater.session import work_dir
from tidewater.sources import traffic
from tidewater.sources.tables import read_table
from tidewater.streaming.window_totals import session_settings


def test_numbers_keep_every_digit(spark):
    values = [1.5e-19, 1.234567890123456e-05, 1e22, -1e7, 12345678.9, -1.2345678e10, 5e-324, 1.7976931348623157e308,
              0.0, 101.24, -1.8, 1e-3, 123456789012345680.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", line_protocol_number("v").alias("t")).collect()
    for r in rows:
        assert "E" not in r.t and "." in r.t and not r.t.endswith(".")
        assert struct.pack("d", float(r.t)) == struct.pack("d", r.v), r
    text = {r.v: r.t for r in rows}
    assert text[1.5e-19] == "0.00000000000000000015" and text[-1e7] == "-10000000.0" and text[12345678.9] == "12345678.9"


@pytest.mark.parametrize("message, fine", [
    ('{"record_id": "a"}', True), ('\n {"record_id": "a"} \n', True), ('{"record_id":"a","extra":{"direction":5}}', True),
    ('{}', True), ('{"volume": null, "speed_average": 3}', True), ('{"speed_average": 3.25, "heavy_vehicle": true}', True),
    ('{"read_date": "2024-07-08T12:30:00.000"}', True),
    ("{'record_id': 'a'}", False), ('{"record_id": "a"} trailing', False), ('{"record_id":"a"} {"record_id":"b"}', False),
    ('{"record_id":"a"},{"record_id":"b"}', False), ('{"speed_average": "NaN"}', False), ('{"direction": 5}', False),
    ('{"volume": "3"}', False), ('{"volume": 99999999999}', False), ('[1]', False), ('7', False), ('', False),
    ('{"record_id":"a"}] trailing', False), ('{"record_id":"a"}],[1', False), ('{"record_id":"a"},"b"]', False),
    ('{"record_id":"a","record_id":"b"}', False), ('{"read_date": "2024-07-08T12:30"}', True),
    ('{"record_id": "a"', False), (None, False), ('{"read_date": "yesterday"}', False), ('null', False)])
def test_messages_are_decoded_strictly(spark, message, fine):
    raw = spark.createDataFrame([(0, 1, "k", message)], "msg_partition int, msg_offset bigint, msg_key string, msg_value string")
    messages = traffic.decode(raw)
    assert [traffic.decoded(messages).count(), traffic.quarantined(messages).count()] == [int(fine), int(not fine)]


def test_message_times_are_utc_in_any_session(spark):
    times = {"2024-07-08T12:30:00.250": 250_000, "2024-07-08T12:30": 0, "2024-07-08T12:30:00": 0}
    raw = spark.createDataFrame([(json.dumps({"read_date": t}),) for t in times], "msg_value string")
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        found = traffic.decode(raw).select(F.unix_micros("read_date")).collect()
    start = int(dt.datetime(2024, 7, 8, 12, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert sorted(r[0] for r in found) == sorted(start + after for after in times.values())


def test_rows_without_a_sensor_are_published_and_totalled(spark, data_root):
    tables = f"{data_root}/odd"
    good, _ = traffic.payloads(telemetry.counts(spark, tables))
    assert good.where("atd_device_id is null").count() > 0
    sent = telemetry.telemetry_publish(spark, tables)
    assert sent.count() == good.count()
    places = sent.groupBy("msg_partition").agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"),
                                               F.max("position").alias("last"), F.min("position").alias("first")).collect()
    assert all(r.n == r.d == r.last + 1 and r["first"] == 0 and r.msg_partition is not None for r in places)
    timed = good.where(traffic.read_instant().isNotNull())
    volume = telemetry.csv_window_totals(spark, tables).agg(F.sum("window_total_volume")).first()[0]
    assert volume == timed.agg(F.sum("volume")).first()[0]


def points(spark, *days):
    rows = [("s", dt.datetime(2024, m, d, tzinfo=dt.timezone.utc), 1.0) for m, d in days]
    return spark.createDataFrame(rows, "station string, time timestamp, value double")


def test_backfill_with_nothing_retained(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "readings").where("obs_time < timestamp'2024-03-01 00:00:00Z'")
    report = rollups.backfill_job(spark, log, work_dir(spark, "test-rollup"))
    assert report.store.read().count() == 0
