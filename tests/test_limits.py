"""Inputs at the edge of what feeds, rules, events and configuration can hold."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedwarden.functions.joins import within_rows
from feedwarden.operators import owners
from feedwarden.sources import events, payloads, rules


def test_rule_with_a_very_long_option(spark):
    line = f'drop tcp any any -> any any (msg:"x; y"; pcre:"/{"a" * 100_000}/"; content:{"b" * 100_000}; sid:7; rev:1;)'
    row = rules.rule_scan(spark.createDataFrame([("f", 1, line)], "file string, line_no bigint, line string")).first()
    assert (row.msg, row.sid, row.other_options) == ("x; y", 7, ["pcre", "content"])


@pytest.mark.parametrize("folded", [True, False])
def test_owner_of_thousands_of_nested_ranges(spark, monkeypatch, folded):
    """The same owners whether the ranges become an expression or are joined."""
    monkeypatch.setattr(owners, "small_rows", lambda df: df.collect() if folded else None)
    ranges = [("all", 0, 60_000)] + [(f"o{i}", 10 * i, 10 * i + 6) for i in range(5_000)] + [("in", 12, 13)]
    probes = [-1, 0, 6, 7, 12, 14, 49_996, 49_997, 60_000, 60_001, None]
    df = spark.createDataFrame([(p,) for p in probes], "sid bigint")
    df = owners.attribute_sids(df, "sid", spark.createDataFrame(ranges, "owner string, lo bigint, hi bigint"))

    def owner(p):
        held = [(hi - lo, o) for o, lo, hi in ranges if p is not None and lo <= p <= hi]
        return min(held)[1] if held else None

    assert {r.sid: r.owner for r in df.collect()} == {p: owner(p) for p in probes}


def test_documents_that_end_in_a_line_break_or_are_empty(spark):
    bodies = [(1, '{"prefixes": [{"k": "1.2.3.0/24"}]}\n'), (2, '{"prefixes": [{"k": "1.2'), (3, ""), (4, "a\n")]
    df = spark.createDataFrame(bodies, "id int, body string").select(
        "id",
        payloads.json_prefixes_array(F.col("body"), F.lit("k")).alias("json"),
        F.size(payloads._lines_without_terminator(F.col("body"))).alias("lines"),
    )
    got = {r.id: r for r in df.collect()}
    assert [got[i].json for i in (1, 2, 3)] == [["1.2.3.0/24"], [], []]
    assert (got[3].lines, got[4].lines) == (0, 1)


def test_event_lines_with_carriage_return_and_impossible_month(spark):
    line = '{"timestamp":"2026-%s-05T01:02:03.000004+0000","event_type":"drop"}'
    rows = [("f", 1, line % "03" + "\r"), ("f", 2, line % "13")]
    out = events.decode_events(spark.createDataFrame(rows, "log_file string, line_no bigint, line string")).collect()
    assert {r.line_no: r.corrupt for r in out} == {1: False, 2: True}


def test_size_is_checked_again_when_a_table_has_grown(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    assert within_rows(spark.read.parquet(path), 10)
    spark.range(1000).write.mode("append").parquet(path)
    assert not within_rows(spark.read.parquet(path), 10)
