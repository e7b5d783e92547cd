"""Event-log decoding checked line by line against Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from feedwarden.catalog import ENABLED_EVENT_TYPES
from feedwarden.sources.events import event_log_scan
from feedwarden.sources.tables import Tables

TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}[+-]\d{4}$")
INT_FIELDS = ("flow_id", "src_port", "dest_port")
STR_FIELDS = ("event_type", "src_ip", "dest_ip", "proto", "app_proto", "in_iface")


def _is_int(v) -> bool:
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _expected(line: str):
    """(corrupt, event_type, ts) by an independent reading of the decoding rules."""
    if not line.strip():
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return (True, None, None)
    if not isinstance(obj, dict):
        return (True, None, None)
    ts = obj.get("timestamp")
    if not isinstance(ts, str) or not TS.match(ts):
        return (True, None, None)
    if not all(_is_int(obj.get(f)) for f in INT_FIELDS):
        return (True, None, None)
    alert = obj.get("alert")
    if alert is not None:
        if not isinstance(alert, dict) or not _is_int(alert.get("signature_id")):
            return (True, None, None)
    when = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (False, obj.get("event_type"), when)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_json_module(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    lines = {(r["log_file"], r["line_no"]): r["line"] for r in t.event_lines.collect()}
    got = {
        (r["log_file"], r["line_no"]): (r["corrupt"], r["event_type"], r["ts"])
        for r in event_log_scan(t.event_lines).collect()
    }
    expected = {}
    for key, line in lines.items():
        e = _expected(line)
        if e is None:
            continue
        if e[0] or e[1] in ENABLED_EVENT_TYPES:
            expected[key] = e
    assert set(got) == set(expected)
    for key, (corrupt, etype, ts) in expected.items():
        g = got[key]
        assert g[0] == corrupt, lines[key]
        if not corrupt:
            assert g[1] == etype
            assert g[2].replace(tzinfo=None) == ts


def test_invented_corrupt_lines(spark):
    # Made-up log lines for the test: one good event and three kinds of damage.
    good = '{"timestamp":"2026-03-02T10:00:00.000001+0000","flow_id":1,"event_type":"drop","alert":{"signature_id":9000001}}'
    rows = [
        ("f", 1, good),
        ("f", 2, '{"timestamp":"2026-03-02T10:00:00.000001+0000","flow_id":"1","event_type":"drop"}'),
        ("f", 3, good[:40]),
        ("f", 4, '{"timestamp":"2026-03-02 10:00:00","event_type":"drop"}'),
        ("f", 5, "   "),
        ("f", 6, '{"timestamp":"2026-03-02T10:00:00.000001+0000","event_type":"stats"}'),
    ]
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, line string")
    got = {r["line_no"]: (r["corrupt"], r["signature_id"]) for r in event_log_scan(df).collect()}
    assert got == {1: (False, 9000001), 2: (True, None), 3: (True, None), 4: (True, None)}
