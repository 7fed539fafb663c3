"""Telemetry analyses against reference SQL and brute-force checks."""

import json
import zlib

import pytest

from tests.oracle import assert_same, duckdb_frame
from tidewater.plans import telemetry as T

CASES = [
    (T.telemetry_payload, T.TELEMETRY_PAYLOAD_SQL),
    (T.earliest_rows, T.EARLIEST_ROWS_SQL),
    (T.csv_window_totals, T.CSV_WINDOW_TOTALS_SQL),
    (T.window_fit, T.WINDOW_FIT_SQL),
    (T.message_decode, T.MESSAGE_DECODE_SQL),
    (T.window_totals, T.WINDOW_TOTALS_SQL),
    (T.heavy_vehicle_share, T.HEAVY_VEHICLE_SHARE_SQL),
    (T.peak_hours, T.PEAK_HOURS_SQL),
    (T.congestion_episodes, T.CONGESTION_EPISODES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_rows(spark, data_root, fn, sql):
    odd = data_root + "/odd"
    assert_same(fn(spark, odd), odd, sql)


def _crc_partition(key, n=3):
    return zlib.crc32(key.encode("utf-8")) % n


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_key_spread_matches_zip_checksum(spark, data_root, where):
    tables = f"{data_root}/{where}"
    got = {r["partition"]: r.asDict() for r in T.key_spread(spark, tables).collect()}
    msgs = duckdb_frame(tables, "SELECT msg_key, msg_partition FROM traffic_messages WHERE msg_key IS NOT NULL")
    want = {p: {"n": 0, "keys": set(), "mis": 0} for p in range(3)}
    for key, part in msgs.itertuples(index=False, name=None):
        p = _crc_partition(key)
        want[p]["n"] += 1
        want[p]["keys"].add(key)
        want[p]["mis"] += int(part != p)
    total = len(msgs)
    assert sorted(got) == [0, 1, 2]
    for p in range(3):
        assert got[p]["n_messages"] == want[p]["n"]
        assert got[p]["n_keys"] == len(want[p]["keys"])
        assert got[p]["n_misplaced"] == want[p]["mis"]
        assert abs(got[p]["share"] - (want[p]["n"] / total if total else 0.0)) < 1e-12


def test_published_messages_round_trip(spark, sf001):
    payload = {r["row_no"]: r.asDict() for r in T.telemetry_payload(spark, sf001).collect()}
    msgs = T.telemetry_publish(spark, sf001).collect()
    assert len(msgs) == len(payload)
    by_part = {}
    for m in msgs:
        row = payload[m["row_no"]]
        assert m["msg_key"] == row["atd_device_id"]
        assert m["msg_partition"] == _crc_partition(m["msg_key"])
        decoded = json.loads(m["msg_value"])
        assert set(decoded) == set(row) - {"row_no"}
        for k, v in decoded.items():
            assert v == row[k] or (isinstance(v, float) and abs(v - row[k]) < 1e-12)
        by_part.setdefault(m["msg_partition"], []).append((row["read_date"], m["row_no"], m["position"]))
    for rows in by_part.values():
        rows.sort(key=lambda r: r[2])
        assert [r[2] for r in rows] == list(range(len(rows)))
        assert [r[:2] for r in rows] == sorted(r[:2] for r in rows)
