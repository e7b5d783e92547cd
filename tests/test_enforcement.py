"""The outputs of one enforcement run agree with each other and with the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedwarden.operators import traffic as ops
from feedwarden.sources.events import event_log_scan


def test_candidates_of_any_size_are_ranked(spark):
    big = (1 << 63) - 1
    rows = [(1, "drop", 5, 0), (1, "pass", big, None), (2, "drop", big, 3), (2, "drop", 1, 4), (2, "drop", 2, None), (3, "alert", 1, 1)]
    df = spark.createDataFrame(rows, "record_id int, action string, sid bigint, file_priority int")
    best = df.groupBy("record_id").agg(F.min(ops.candidate_code()).alias("code"))
    action, sid = ops.decode_verdict(F.col("code"))
    got = {r[0]: (r[1], r[2]) for r in best.select("record_id", action, sid).collect()}
    assert got == {1: ("pass", big), 2: ("drop", big), 3: ("pass", None)}


@pytest.mark.parametrize(
    ("change", "corrupt"),
    [
        (("", ""), False),
        (("}", "}{}"), True),
        (("}", "} x}"), True),
        (("}", "}\r"), False),
        (('"10.0.0.1"', "7"), True),
        (('"10.0.0.1"', "null"), False),
        (("}", ', "severity": "high"}'), False),
        (("2026-03-02", "2026-13-02"), True),
    ],
)
def test_strict_event_lines(spark, change, corrupt):
    # A made-up log line, changed in one place for each case.
    line = '{"timestamp": "2026-03-02T10:00:00.123456+0000", "event_type": "drop", "src_ip": "10.0.0.1"}'
    lines = spark.createDataFrame([("a", 1, line.replace(*change, 1) if change[0] else line)], "log_file string, line_no bigint, line string")
    assert [r.corrupt for r in event_log_scan(lines).collect()] == [corrupt]
