"""Flows, first appearances and matches stay right over several batches and for rules with equal headers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwarden.operators import traffic

START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
RECORD = "record_id bigint, ts timestamp, src_ip string, src_port int, dest_ip string, dest_port int, proto string, app_proto string, bytes bigint"


def records(spark, rows):
    """Made-up records from (id, seconds after the start, source address)."""
    full = [(i, START + dt.timedelta(seconds=s), src, None, "172.16.0.1", 80, "TCP", None, 10) for i, s, src in rows]
    return spark.createDataFrame(full, RECORD)


# The second batch holds a repeated delivery and goes on with a flow; the third comes a day later.
BATCHES = [
    [(1, 0, "192.0.2.1"), (2, 100, "192.0.2.1"), (3, 500, "192.0.2.1")],
    [(2, 100, "192.0.2.1"), (4, 220, "192.0.2.1"), (5, 0, "192.0.2.2")],
    [(6, 86_400, "192.0.2.1")],
]


def windows(spark, writer):
    """Value of the key, minutes from the start, records and bytes of each window."""
    minute = ((F.unix_micros("window_start") / 1_000_000 - START.timestamp()) / 60).cast("int")
    return sorted(map(tuple, writer.windows(spark).select(writer.key, minute, "n", "n_bytes").collect()))


def test_records_are_dealt_out_before_they_are_matched(spark, index, capsys):
    """Traffic in a single file is matched by all tasks, and moved only once."""
    deciding = traffic.deciding_index(index).cache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        traffic.judged_records(records(spark, BATCHES[0]).coalesce(1), deciding, ["record_id"]).explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        deciding.unpersist()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(record_id") == 1
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning(record_id")


@pytest.fixture
def index(spark):
    """500 rules with one header, and one whose source blocks lie inside each other."""
    blocks = "array<struct<lo:bigint,hi:bigint>>"
    schema = f"sid bigint, action string, file_priority int, file string, proto string, evaluable boolean, src_ranges {blocks}, dest_ranges {blocks}, src_ports {blocks}, dest_ports {blocks}"
    web = [(n, "alert" if n % 2 else "drop", 3, "v", "tcp", True, None, [(0xAC100000, 0xAC1FFFFF)], None, [(80, 80)]) for n in range(1, 501)]
    nested = (999, "pass", 9, "v", "ip", True, [(0xC0000200, 0xC00002FF), (0xC0000201, 0xC0000201)], None, None, None)
    return traffic.rule_index(spark.createDataFrame([*web, nested], schema))


def test_rules_with_one_header_are_met_once(spark, index):
    rows = records(spark, [(1, 0, "192.0.2.1"), (1, 0, "192.0.2.1"), (2, 0, "198.51.100.1")])
    assert traffic.deciding_index(index).count() == 2
    pairs = traffic.traffic_policy_match(rows, index)
    got = sorted((r.record_id, r.sid) for r in pairs.collect())
    assert got == sorted([(i, n) for i in (1, 2) for n in range(1, 501)] + [(1, 999)])
    counts = {r.sid: r.n_matches for r in traffic.rule_match_counts(rows.dropDuplicates(["record_id"]), index).collect()}
    assert counts == {n: 2 for n in range(1, 501)} | {999: 1}
    ranges = spark.createDataFrame([("all", 0, 10_000)], "owner string, lo bigint, hi bigint")
    verdicts = traffic.traffic_verdict(rows, index, ranges, ["record_id"]).collect()
    assert {(r.record_id, r.action, r.sid) for r in verdicts} == {(1, "pass", 999), (2, "drop", 2)} and len(verdicts) == 2


def test_rules_of_the_same_versions_are_met_once(index):
    rules = index.withColumn("versions", F.array(F.col("sid") % 4))
    found = traffic.deciding_index(rules, by=["versions"])
    assert sorted(r.sid for r in found.select(traffic.decode_verdict(F.col("code"))[1].alias("sid")).collect()) == [2, 4, 999]
