"""Rule generation, the published file layout, rule parsing and group resolution."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from feedwarden.operators import addresses
from feedwarden.plans.pipeline import Pipeline
from feedwarden.sources.rules import RULE_LINE, rule_scan
from tests.helpers import feed_lines, groups, two_feed_catalogue


class FixedPipeline(Pipeline):
    """Pipeline over invented tables instead of a data folder."""

    def __init__(self, spark, sources, lines, max_rules=1000, rule_files=None):
        super().__init__(spark, "/nonexistent", max_rules, feed_lines=lines)
        self._sources = sources
        self._rule_files = rule_files

    @property
    def t(self):
        outer = self

        class _T:
            ioc_sources = outer._sources
            feed_lines = outer._feed_lines
            rule_files = outer._rule_files

        return _T()

    @t.setter
    def t(self, value):
        pass


EXPECTED_FILE = """# Autogenerated IoC-based rules from multiple sources
# Generated: 2024-01-01T00:00:00
# Total rules: 3
# Sources: tracker, cloud
#
# - tracker: 2 rules
# - cloud: 1 rules

# Allow rules (processed first)
pass http any any -> $HOME_NET any (msg:"Allow HTTP traffic to HOME_NET"; sid:8000001; rev:1;)
pass tcp any any -> $HOME_NET 80 (msg:"Allow HTTP on port 80"; sid:8000002; rev:1;)
pass tcp any any -> $HOME_NET 443 (msg:"Allow HTTPS on port 443"; sid:8000003; rev:1;)
pass tcp any any -> $HOME_NET any (msg:"Allow TCP traffic to HOME_NET"; sid:8000005; rev:1;)
pass udp any any -> $HOME_NET any (msg:"Allow UDP traffic to HOME_NET"; sid:8000006; rev:1;)

# Blocking rules (IoC-based)

drop ip 192.0.2.9 any -> $HOME_NET any (msg:"[IPS] Tracker C&C 192.0.2.9 -> HOME_NET"; classtype:trojan-activity; sid:9000000; rev:1;)
drop ip 192.0.2.10 any -> $HOME_NET any (msg:"[IPS] Tracker C&C 192.0.2.10 -> HOME_NET"; classtype:trojan-activity; sid:9000001; rev:1;)
drop ip 198.51.100.0/24 any -> $HOME_NET any (msg:"[IPS] Cloud IP 198.51.100.0/24 -> HOME_NET"; classtype:policy-violation; sid:9400000; rev:1;)
"""


def _fixture_pipeline(spark):
    lines = feed_lines(
        spark,
        [
            ("tracker_ips.txt", 1, "192.0.2.10"),
            ("tracker_ips.txt", 2, "192.0.2.9"),
            ("tracker_ips.txt", 3, "192.0.2.9"),
            ("cloud_ips.txt", 1, "198.51.100.77/24"),
            ("stray.txt", 1, "203.0.113.1"),
        ],
    )
    files = spark.createDataFrame([("ioc_generated.rules", 1), ("local.rules", 2)], "file string, file_priority int")
    return FixedPipeline(spark, two_feed_catalogue(spark), lines, rule_files=files)


def test_cap_keeps_lowest_addresses(spark):
    rows = [("tracker_ips.txt", i + 1, f"10.0.{i // 256}.{i % 256}") for i in range(1001)]
    p = FixedPipeline(spark, two_feed_catalogue(spark), feed_lines(spark, rows))
    gen = p.generated
    assert gen.count() == 1000
    assert gen.agg(F.max("sid")).collect()[0][0] == 9000999
    assert gen.where(F.col("indicator") == "10.0.3.232").count() == 0
    uncapped = FixedPipeline(spark, two_feed_catalogue(spark), feed_lines(spark, rows), max_rules=None)
    assert uncapped.generated.count() == 1001


def test_rule_scan_fields_and_flags(spark):
    # Made-up rule lines for the test.
    lines = [
        ("r", 1, "# alert ip any any -> any any (sid:1;)"),
        ("r", 2, "   "),
        ("r", 3, 'drop icmp any any -> any any (msg:"ICMP; blocked"; sid:1000001; rev:1;)'),
        ("r", 4, 'alert tcp $EXTERNAL_NET any -> $HOME_NET 80 (msg:"x"; flow:established; content:"a;b"; sid:5; rev:2;)'),
        ("r", 5, 'alert tcp any any => any any (msg:"bad dir"; sid:6;)'),
        ("r", 6, 'alert tcp any any -> any any (msg:"unclosed"; sid:7;'),
        ("r", 7, 'alert ip any any <> any any (msg:"both"; sid:8; rev:1;)'),
        ("r", 8, 'ALERT TCP any any -> any any (msg:"upper"; sid:9; rev:1;)  '),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in rule_scan(df).collect()}
    assert set(got) == {3, 4, 5, 6, 7, 8}
    assert got[3]["msg"] == "ICMP; blocked" and got[3]["sid"] == 1000001 and got[3]["evaluable"]
    assert got[4]["other_options"] == ["flow", "content"] and not got[4]["evaluable"]
    assert got[5]["malformed"] and got[5]["sid"] is None
    assert got[6]["malformed"]
    assert not got[7]["malformed"] and not got[7]["evaluable"]
    assert got[8]["evaluable"] and got[8]["text"].endswith("rev:1;)")


def test_group_resolution_statuses(spark):
    rows = [
        ("HOME_NET", "address", "[172.16.0.0/12]"),
        ("DNS", "address", "[172.24.0.53, 172.24.1.53]"),
        ("DMZ", "address", "[172.24.10.0/24,$DNS]"),
        ("DEEP", "address", "$DMZ"),
        ("MISSING", "address", "$NOPE"),
        ("LOOP_A", "address", "$LOOP_B"),
        ("LOOP_B", "address", "[10.0.0.1,$LOOP_A]"),
        ("NEG", "address", "[10.0.0.0/8,!10.1.0.0/16]"),
        ("BAD", "address", "[10.0.0.256]"),
        ("ANY", "address", "any"),
        ("PORTS", "port", "[80,443, 1024:, :10, 20:30]"),
        ("BAD_PORT", "port", "70000"),
    ]
    got = {r["name"]: (r["status"], r["ranges"]) for r in addresses.address_group_expand(groups(spark, rows)).collect()}
    dmz = [(r["lo"], r["hi"]) for r in got["DEEP"][1]]
    assert got["DEEP"][0] == "ok" and dmz == [(2887254069, 2887254069), (2887254325, 2887254325), (2887256576, 2887256831)]
    assert got["MISSING"][0] == "unresolved"
    assert got["LOOP_A"][0] == "unresolved" and got["LOOP_B"][0] == "unresolved"
    assert got["NEG"][0] == "unsupported"
    assert got["BAD"][0] == "invalid"
    assert got["ANY"] == ("any", None)
    ports = [(r["lo"], r["hi"]) for r in got["PORTS"][1]]
    assert ports == [(0, 10), (20, 30), (80, 80), (443, 443), (1024, 65535)]
    assert got["BAD_PORT"][0] == "invalid"


def test_line_separators_may_stand_inside_an_option(spark):
    text = 'alert tcp any any -> any any (msg:"one\u0085two\rthree"; sid:7;)'
    row = rule_scan(spark.createDataFrame([("f", 1, text)], "file string, line_no bigint, line string")).first()
    assert (row["malformed"], row["msg"], row["sid"]) == (False, "one\u0085two\rthree", 7)


def test_long_chains_and_loops_of_groups(spark, monkeypatch):
    """A chain of 300 groups ends at its address, and a loop of 300 is found, in a few steps each."""
    chain = [(f"C{i}", "address", f"$C{i + 1}") for i in range(300)] + [("C300", "address", "192.0.2.0/31")]
    loop = [(f"L{i}", "address", f"[192.0.2.9, $L{(i + 1) % 300}]") for i in range(300)]
    others = [("INTO_LOOP", "address", "$L7"), ("BOTH", "address", "[$C5, 192.0.2.0/31, 192.0.2.7]"), ("LOST", "port", "[80, $NONE]")]
    steps = []
    written = addresses.materialize
    monkeypatch.setattr(addresses, "materialize", lambda df, *name: steps.append(name) or written(df, *name))
    got = {r["name"]: (r["status"], r["ranges"]) for r in addresses.address_group_expand(groups(spark, chain + loop + others)).collect()}
    pair = (0xC0000200, 0xC0000201)
    assert {got[name] == ("ok", [pair]) for name, *_ in chain} == {True}
    assert {got[name][0] for name, *_ in loop} | {got["INTO_LOOP"][0], got["LOST"][0]} == {"unresolved"}
    assert got["BOTH"] == ("ok", [pair, (0xC0000207, 0xC0000207)])
    assert len(steps) < 25


def test_header_fields_equal_the_groups_of_the_pattern(spark):
    """Made-up lines with odd spaces, signs and brackets."""
    lines = [
        'drop  tcp\tany 1: -> $HOME_NET [80,443]   (msg:"a  $1 \\ (b) c"; sid:7; rev:2;)',
        "pass ip any any <> any any ()",
        "alert udp any any -> any any (sid:8;) # note",
        "alert udp any any (sid:9;)",
        'drop ip $1 any -> any any (msg:"two\nlines"; sid:10;)',
    ]
    got = {r.line_no: r for r in rule_scan(feed_lines(spark, [("x.rules", i, x) for i, x in enumerate(lines)])).collect()}
    for i, line in enumerate(lines):
        found = re.match(RULE_LINE, line)
        r = got[i]
        assert (r.action, r.proto, r.src, r.src_port, r.direction, r.dest, r.dest_port) == (found.groups()[:7] if found else (None,) * 7)
        assert r.malformed == (found is None)
    assert (got[0].msg, got[0].sid, got[0].rev, got[4].msg) == ("a  $1 \\ (b) c", 7, 2, "two\nlines")


def test_lines_landed_in_one_file_are_parsed_by_all_tasks(spark, tmp_path):
    rules = [("x.rules", i, f'drop ip 192.0.2.{i} any -> any any (msg:"m"; sid:{i}; rev:1;)') for i in range(1, 200)]
    feed = [("tracker_ips.txt", i, f"192.0.2.{i % 200}") for i in range(1, 400)]
    for name, df in (("rule_lines", feed_lines(spark, rules)), ("feed_lines", feed_lines(spark, feed)), ("ioc_sources", two_feed_catalogue(spark))):
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    p = Pipeline(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert len(p.rule_scan.inputFiles()) > 1 and len(p.dedup.inputFiles()) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (p.rule_scan.count(), p.dedup.count()) == (199, 200)
