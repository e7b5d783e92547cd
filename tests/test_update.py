"""The whole update run on a small invented set of tables, with the published rules worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedwarden.operators.ruleset import with_generated_file
from tests.helpers import HOME_GROUPS, SOURCE_COLUMNS

SOURCES = [(0, "tracker", "tracker_ips.txt", 9000000, 9099999, "[IPS] Tracker", "trojan-activity", "hosts", None, "https://p/t", None, None)]
PAYLOAD_COLUMNS = "payload_id bigint, run_id bigint, source string, attempt int, url string, fetched_at timestamp, http_status int, body string"
RULES = [
    ("b.rules", 1, 'drop tcp any any -> any 23 (msg:"b"; sid:50; rev:1;)'),
    ("b.rules", 2, "# a comment"),
    ("a.rules", 1, 'alert TCP any any -> any 22 (msg:"a"; content:"x"; sid:50; rev:1;)'),
    ("a.rules", 2, 'drop dnp3 any any -> any any (msg:"off"; sid:51; rev:1;)'),
    ("a.rules", 3, 'drop udp $NOWHERE any -> any any (msg:"unknown group"; sid:52; rev:1;)'),
    ("other.rules", 1, 'drop udp any any -> any any (msg:"not listed"; sid:53; rev:1;)'),
]
PASS_SIDS = [8000001, 8000002, 8000003, 8000005, 8000006]


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, body="", files=(("a.rules", 3), ("b.rules", 5)), more_rules=()):
        data = str(tmp_path / name)
        at = dt.datetime(2026, 3, 1)
        for table, rows, columns in [
            ("ioc_sources", SOURCES, SOURCE_COLUMNS),
            ("feed_payloads", [(1, 1, "tracker", 0, "https://p/t", at, 200, body)], PAYLOAD_COLUMNS),
            ("rule_lines", [*RULES, *more_rules], "file string, line_no bigint, line string"),
            ("rule_files", list(files), "file string, file_priority int"),
            ("address_groups", HOME_GROUPS, "name string, kind string, value string"),
            ("app_protocols", [("dnp3", False, None)], "proto string, enabled boolean, detection_enabled boolean"),
        ]:
            spark.createDataFrame(rows, columns).write.parquet(os.path.join(data, f"{table}.parquet"))
        return data

    return write


@pytest.mark.parametrize(
    "listed, expected",
    [
        ([], [("ioc_generated.rules", 1)]),
        ([("x", 4), ("x", 2)], [("ioc_generated.rules", 1), ("x", 2), ("x", 4)]),
        ([("ioc_generated.rules", 7), ("x", 2)], [("ioc_generated.rules", 7), ("x", 2)]),
    ],
)
def test_generated_file_is_registered_once(spark, listed, expected):
    files = spark.createDataFrame(listed, "file string, file_priority int")
    assert sorted(tuple(r) for r in with_generated_file(files).collect()) == expected
