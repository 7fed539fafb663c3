"""Hand-checkable cases built in the test: loaders, payload rules, anomalies, windows and graphs.

All rows below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.functions.encoding import line_protocol_number
from tidewater.operators import anomalies, graph, windows
from tidewater.sources import traffic

UTC = dt.timezone.utc


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


PREAMBLE = ["latitude,longitude,elevation", "12.5,-34.25,90.0", ""]


def test_line_protocol_numbers_are_shortest_plain_decimals(spark):
    values = [0.0, -1.8, 101.24, 1e7, 12345678.5, 0.0005, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(line_protocol_number("v")).collect()]
    assert got == ["0.0", "-1.8", "101.24", "10000000.0", "12345678.5", "0.0005", "7.0"]
    assert [float(x) for x in got] == values


def test_payload_rules_order_and_messages(spark):
    cols = ("row_no bigint, record_id string, atd_device_id string, read_date string, intersection_name string, "
            "direction string, movement string, heavy_vehicle string, volume string, speed_average string, "
            "bin_duration string")
    rows = [(0, "r3", "6882", "2024-07-08T12:45:00.000", "A ST / B ST", "SOUTHBOUND", "THRU", "1", "350", "0", "900"),
            (1, "r1", "6653", "2024-07-08T12:30:00.000", "C ST / D ST", "NORTHBOUND", "THRU", "false", "300",
             "31.5", "900"),
            (2, "r2", "6653", "2024-07-08T12:30:00.000", "C ST / D ST", "NORTHBOUND", "LEFT TURN", "TRUE", "13", "",
             "900"),
            (3, "r4", "6653", "2024-07-08T12:30:00.000", "", "", "", "", "12.5", "", "900"),
            (4, "r5", "6653", "2024-07-08T12:30:00.000", "", "", "", "", "n/a", "", "900"),
            (5, "r6", "6653", "2024-07-08T12:30:00.000", "", "", "", "", "1", "fast", "900")]
    good, quarantine = traffic.payloads(spark.createDataFrame(rows, cols))
    assert sorted(r["row_no"] for r in quarantine.collect()) == [3, 4, 5]
    by_id = {r["record_id"]: r for r in good.collect()}
    assert [k for k, r in by_id.items() if r["heavy_vehicle"]] == ["r2"]
    assert by_id["r2"]["speed_average"] is None and by_id["r3"]["speed_average"] == 0.0
    msgs = {r["row_no"]: r for r in traffic.messages(good).collect()}
    assert json.loads(msgs[2]["msg_value"])["speed_average"] is None
    assert "speed_average" in json.loads(msgs[2]["msg_value"])
    assert msgs[0]["msg_partition"] == 1 and msgs[1]["msg_partition"] == 2
    assert (msgs[1]["position"], msgs[2]["position"]) == (0, 1)
    timed = good.withColumn("read_date", traffic.read_instant())
    totals = {(r["atd_device_id"], r["window_start"].astimezone(UTC).strftime("%H:%M")): r["window_total_volume"]
              for r in windows.window_sum(timed, ["atd_device_id"], 900, "read_date", "volume",
                                          "window_total_volume").collect()}
    assert totals == {("6653", "12:30"): 313, ("6882", "12:45"): 350}


def test_crc32_partitions_of_published_sensor_ids(spark):
    from tidewater.functions.encoding import crc32_partition
    ids = ["6882", "7038", "6808", "6653", "7343", "6382", "6881"]
    df = spark.createDataFrame([(i,) for i in ids], "k string").select("k", crc32_partition("k", 3).alias("p"))
    got = {r["k"]: r["p"] for r in df.collect()}
    assert got == {"6882": 1, "7038": 1, "6808": 1, "6653": 2, "7343": 2, "6382": 2, "6881": 2}


def test_anomaly_rules(spark):
    rows = ([("high", i, 0.0) for i in range(9)] + [("high", 9, 10.0)]
            + [("low", i, 0.0) for i in range(9)] + [("low", 9, -10.0)]
            + [("sample", i, v) for i, v in enumerate([0.0, 0.0, 0.0, 1.0, 2.0, 10.0])]
            + [("flat", i, 5.0) for i in range(3)] + [("single", 0, 7.0)])
    df = spark.createDataFrame(rows, "series string, i int, value double").withColumn(
        "obs_time", F.timestamp_seconds(F.col("i") * 3600))
    flagged = sorted((r["series"], r["value"]) for r in anomalies.flag_anomalies(df, ["series"]).collect())
    assert flagged == [("high", 10.0), ("low", -10.0)]
    counts = {r["series"]: r["anomaly_count"] for r in anomalies.anomaly_count(df, ["series"]).collect()}
    assert counts == {"high": 1, "low": 1, "sample": 0, "flat": 0, "single": 0}
    summary = {r["series"]: r for r in anomalies.anomaly_summary(df, ["series"]).collect()}
    assert abs(summary["high"]["stddev_value"] - 3.16227766) < 1e-6
    assert summary["single"]["stddev_value"] is None and summary["single"]["extreme_time"] is None
    extreme = {r["series"]: r for r in anomalies.most_extreme(df, ["series"]).collect()}
    assert set(extreme) == {"high", "low"} and abs(extreme["high"]["z_score"] - 9 / 3.16227766) < 1e-6


def test_hourly_and_daily_windows_stamped_with_end(spark):
    rows = [("s", "2015-01-01T00:00:00", -1.8), ("s", "2015-01-01T01:00:00", -2.2), ("s", "2015-01-01T03:00:00", -5.0)]
    df = spark.createDataFrame(rows, "station string, t string, value double").withColumn(
        "obs_time", F.to_timestamp(F.concat("t", F.lit("+0000")), "yyyy-MM-dd'T'HH:mm:ssZ"))
    hourly = sorted((r["time"].astimezone(UTC).strftime("%H:%M"), r["value"])
                    for r in windows.window_mean(df, ["station"], windows.HOUR).collect())
    assert hourly == [("01:00", -1.8), ("02:00", -2.2), ("04:00", -5.0)]
    daily = windows.window_mean(df, ["station"], windows.DAY, stop="2015-01-01T12:00:00").collect()
    assert len(daily) == 1 and abs(daily[0]["value"] + 3.0) < 1e-9
    assert daily[0]["time"].astimezone(UTC) == dt.datetime(2015, 1, 1, 12, tzinfo=UTC)


def test_graph_fixture(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1), (6, 4)], "src long, dst long")
    deg = {r["vertex"]: r["in_degree"] for r in graph.in_degree(edges).collect()}
    assert deg == {1: 1, 2: 1, 3: 1, 4: 3, 5: 1, 6: 0}
    top = [r["vertex"] for r in graph.top_by_degree(graph.in_degree(edges), 2).orderBy("rank").collect()]
    assert top == [4, 1]
    ids = spark.createDataFrame([(4,)], "vertex long")
    nb = sorted((r["neighbor"], r["direction"]) for r in graph.neighbors(edges, ids).collect())
    assert nb == [(2, "in"), (3, "in"), (5, "out"), (6, "in")]
    src = spark.createDataFrame([(1,)], "vertex long")
    directed = {r["vertex"]: list(r["path"]) for r in graph.bfs(edges, src, with_paths=True).collect()}
    assert directed[5] == [1, 2, 4, 5] and 6 not in directed
    both = {r["vertex"]: list(r["path"]) for r in graph.bfs(graph.undirected(edges), src, with_paths=True).collect()}
    assert both[5] == [1, 5] and both[6] == [1, 2, 4, 6]


def test_salted_join_matches_broadcast_join(spark):
    from tidewater.operators.joins import attach_summary
    # One hot series and a few small ones, made up for the test.
    rows = [("hot", i, float(i % 17)) for i in range(400)] + [(f"s{j}", i, float(i)) for j in range(5)
                                                               for i in range(3)]
    df = spark.createDataFrame(rows, "series string, i int, value double").withColumn(
        "obs_time", F.timestamp_seconds(F.col("i") * 60))
    stats = anomalies.series_stats(df, ["series"])
    plain = attach_summary(df, stats, ["series"])
    salted = attach_summary(df, stats, ["series"], max_rows=0, weight_col="n_points", salt_cols=["obs_time"],
                            rows_per_salt=50)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.select(*plain.columns).collect()))
    flagged = anomalies.flag_anomalies(df, ["series"], time_col="obs_time", max_rows=0, rows_per_salt=50)
    assert sorted(map(tuple, flagged.collect())) == sorted(
        map(tuple, anomalies.flag_anomalies(df, ["series"]).select(*flagged.columns).collect()))


def test_decode_quarantines_wrong_json_types(spark):
    # Made-up delivered messages for the test.
    good = ('{"record_id": "a", "atd_device_id": "1", "read_date": "2024-01-03T21:15:00.000", '
            '"heavy_vehicle": false, "volume": 5, "speed_average": null, "bin_duration": 900, "extra": [1]}')
    values = [good,
              '{"record_id": 5, "atd_device_id": "1", "read_date": "2024-01-03T21:15:00.000"}',
              '{"record_id": "a", "volume": 12.5}',
              '{"record_id": "a", "heavy_vehicle": "true"}',
              '{"record_id": "a", "read_date": "2024-01-03T21:15',
              '[1, 2]', '', None, '{}']
    raw = spark.createDataFrame([(0, i, "k", v) for i, v in enumerate(values)],
                                "msg_partition int, msg_offset long, msg_key string, msg_value string")
    messages = traffic.decode(raw)
    ok, bad = traffic.decoded(messages), traffic.quarantined(messages)
    assert sorted(r["msg_offset"] for r in ok.collect()) == [0, 8]
    assert sorted(r["msg_offset"] for r in bad.collect()) == [1, 2, 3, 4, 5, 6, 7]
    row = [r for r in ok.collect() if r["msg_offset"] == 0][0]
    assert row["volume"] == 5 and row["speed_average"] is None and row["heavy_vehicle"] is False


def test_summary_bounds_for_a_flat_series(spark):
    # Made-up readings: a flat series has bounds equal to its mean and flags nothing.
    df = spark.createDataFrame([("flat", i, 0.1) for i in range(3)], "series string, i int, value double").withColumn(
        "obs_time", F.timestamp_seconds(F.col("i") * 3600))
    row = anomalies.anomaly_summary(df, ["series"]).first()
    assert row["stddev_value"] == 0.0 and row["n_flagged"] == 0
    assert abs(row["lower"] - 0.1) < 1e-12 and abs(row["upper"] - 0.1) < 1e-12


def test_ordered_positions_across_many_partitions(spark):
    from tidewater.operators.ordering import ordered_position
    # Made-up rows: three groups, repeated sort keys, a unique tie-breaker.
    rows = [(i % 3, (i * 7919) % 101, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k int, id int").repartition(5)
    got = {r["id"]: r["position"] for r in
           ordered_position(df, [F.col("k"), F.col("id")], group=["g"], start=0, partitions=7).collect()}
    for g in range(3):
        ordered = sorted((k, i) for gg, k, i in rows if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))
