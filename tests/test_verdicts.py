"""Verdicts: documented scenarios, and the masked hash join against a brute-force oracle."""

from __future__ import annotations

import datetime as dt
import ipaddress

import duckdb
import pytest
from pyspark.sql import functions as F

from feedwarden.functions import ipv4
from feedwarden.operators import addresses, indicators, rulegen, ruleset, traffic
from feedwarden.plans.pipeline import Pipeline
from feedwarden.sources.feeds import feed_scan_lines
from feedwarden.sources.rules import rule_scan
from tests.helpers import HOME_GROUPS, feed_lines, groups, two_feed_catalogue

RULE_FILES = [("ioc_generated.rules", 1), ("local.rules", 2)]
LOCAL_RULES = [("local.rules", 1, 'drop icmp any any -> any any (msg:"ICMP blocked"; sid:1000001; rev:1;)')]
SID_RANGES = [("tracker", 9000000, 9099999), ("cloud", 9400000, 9499999), ("pass_policy", 8000001, 8000006), ("local", 1000000, 1999999)]

# (src_ip, dest_ip, proto, app_proto, dest_port, action, sid)
SCENARIOS = [
    ("172.20.0.3", "172.20.0.2", "icmp", None, None, "drop", 1000001),
    ("172.20.0.3", "172.20.0.2", "tcp", "http", 80, "pass", 8000001),
    ("192.0.2.9", "172.20.0.2", "gre", None, None, "drop", 9000000),
    ("192.0.2.9", "172.20.0.2", "tcp", None, 22, "pass", 8000005),
    ("192.0.2.9", "172.20.0.2", "udp", "dns", 53, "pass", 8000006),
    ("192.0.2.9", "172.20.0.2", "icmp", None, None, "drop", 9000000),
    ("172.20.0.2", "192.0.2.9", "tcp", None, 443, "pass", None),
    ("198.51.100.255", "172.31.255.255", "gre", None, None, "drop", 9400000),
    ("198.51.101.0", "172.20.0.2", "gre", None, None, "pass", None),
    ("192.0.2.9", "172.32.0.0", "gre", None, None, "pass", None),
    ("2001:db8::1", "172.20.0.2", "GRE", None, None, "pass", None),
    ("192.0.2.9", "172.20.0.2", "TCP", None, 22, "pass", 8000005),
]


def _index(spark):
    sources = two_feed_catalogue(spark)
    lines = feed_lines(
        spark,
        [("tracker_ips.txt", 1, "192.0.2.10"), ("tracker_ips.txt", 2, "192.0.2.9"), ("cloud_ips.txt", 1, "198.51.100.77/24")],
    )
    dedup = indicators.indicator_dedup(feed_scan_lines(lines, sources))
    gen = rulegen.rule_generate(indicators.rule_assign_sids(indicators.indicator_cap(dedup), sources), sources)
    assembled = rulegen.ruleset_assemble(gen, sources)
    g = addresses.address_group_expand(groups(spark, HOME_GROUPS))
    files = spark.createDataFrame(RULE_FILES, "file string, file_priority int")
    merged = ruleset.ruleset_merge(rule_scan(feed_lines(spark, LOCAL_RULES).withColumnRenamed("file", "file")), assembled, files)
    protos = spark.createDataFrame([("modbus", False, False)], "proto string, enabled boolean, detection_enabled boolean")
    kept = ruleset.rule_filter_protocols(merged, protos)
    resolved = ruleset.rule_resolve_variables(kept, g)
    published = ruleset.published_rules(kept, resolved)
    home = traffic.home_ranges(g)
    ioc = traffic.ioc_rule_index(gen, home, 1)
    return ioc.unionByName(traffic.policy_rule_index(published))


def test_scenarios(spark):
    index = _index(spark)
    ts = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [
        (i, ts, src, 1234 if proto.lower() in ("tcp", "udp") else None, dst, port, proto, app, 100)
        for i, (src, dst, proto, app, port, _, _) in enumerate(SCENARIOS)
    ]
    cols = "record_id bigint, ts timestamp, src_ip string, src_port int, dest_ip string, dest_port int, proto string, app_proto string, bytes bigint"
    records = spark.createDataFrame(rows + rows[:2], cols)  # two repeated deliveries
    ranges = spark.createDataFrame(SID_RANGES, "owner string, lo bigint, hi bigint")
    v = traffic.traffic_verdict(records, index, ranges, traffic.VERDICT_TRAFFIC_COLUMNS)
    got = {r["record_id"]: (r["action"], r["sid"]) for r in v.collect()}
    assert len(got) == len(SCENARIOS) and v.count() == len(SCENARIOS)
    for i, (*_, action, sid) in enumerate(SCENARIOS):
        assert got[i] == (action, sid), SCENARIOS[i]


def test_rules_are_keyed_by_their_most_telling_field(spark):
    idx = _index(spark).where(F.col("kind") == "policy")
    keys = {(r["sid"], r["plen"], r["key"]) for r in idx.select("sid", "plen", "key").collect()}
    home = ipaddress.ip_network(HOME_GROUPS[0][2].strip("[]"))
    first = int(home[0])
    assert keys == {
        (8000001, traffic.DEST_BLOCK - home.prefixlen, first),
        (8000002, traffic.DEST_PORT_BLOCK - home.prefixlen, first * 65536 + 80),
        (8000003, traffic.DEST_PORT_BLOCK - home.prefixlen, first * 65536 + 443),
        (8000005, traffic.DEST_BLOCK - home.prefixlen, first),
        (8000006, traffic.DEST_BLOCK - home.prefixlen, first),
        (1000001, traffic.PROTOCOL_BLOCKS["icmp"], 0),
    }


def _made_up_rules(n):
    """Invented rules of every header shape, ``n`` of each, and what each matches in plain Python."""
    for i in range(n):
        dest = f"10.{i // 250 % 250}.{i % 250}.0/24"
        yield "any", "any", dest, "any", "tcp"
        yield "any", "any", dest, str(i % 60_000), "udp"
        yield "any", "any", "any", str(i % 60_000), "tcp"
        yield "any", str(i % 60_000), "any", "any", "udp"
        yield "172.16.0.0/12", "any", dest, "[1:60000]", "ip"
        yield f"192.{i // 250 % 250}.{i % 250}.0/24", "any", "172.16.0.0/12", "any", "ip"


def test_candidates_per_record_do_not_grow_with_the_rules(spark):
    """Tens of thousands of rules for any source: same matches as brute force, few candidates."""
    made = list(_made_up_rules(10_000)) + [("any", "any", "any", "any", "icmp"), ("any", "any", "any", "any", "ip")]
    text = [("x.rules", i, f'drop {p} {s} {sp} -> {d} {dp} (msg:"m"; sid:{i}; rev:1;)') for i, (s, sp, d, dp, p) in enumerate(made, 1)]
    scanned = rule_scan(feed_lines(spark, text)).withColumn("file_priority", F.lit(1)).withColumn("gen_source", F.lit(None).cast("string"))
    resolved = ruleset.rule_resolve_variables(scanned, addresses.address_group_expand(groups(spark, HOME_GROUPS)))
    index = traffic.rule_index(ruleset.published_rules(scanned, resolved)).cache()
    cols = "record_id bigint, src_ip string, dest_ip string, src_port int, dest_port int, proto string, app_proto string"
    records = [
        (1, "172.16.0.9", "10.3.7.1", 4000, 757, "udp", None),
        (2, "192.0.44.1", "172.16.0.9", 44, 9999, "TCP", "http"),
        (3, "192.0.44.1", "10.0.44.1", None, None, "icmp", None),
        (4, "fe80::1", "10.0.44.1", 70, 80, "tcp", None),
        (5, "fe80::1", "fe80::2", 70, 80, "udp", None),
    ]
    df = spark.createDataFrame(records, cols)

    def side(rule, port_rule, addr, port):
        if rule != "any" and (":" in addr or ipaddress.ip_address(addr) not in nets[rule]):
            return False
        lo, _, hi = port_rule.strip("[]").partition(":")
        return port_rule == "any" or (port is not None and int(lo) <= port <= int(hi or lo))

    nets = {x: ipaddress.ip_network(x) for s, _, d, _, _ in made for x in (s, d) if x != "any"}
    expected = {
        (r, sid)
        for sid, (s, sp, d, dp, p) in enumerate(made, 1)
        for r, src, dst, src_port, dst_port, proto, _ in records
        if p in ("ip", proto.lower()) and side(s, sp, src, src_port) and side(d, dp, dst, dst_port)
    }
    assert {(r.record_id, r.sid) for r in traffic.match_rules(df, index).select("record_id", "sid").collect()} == expected
    met = traffic._probed(df, traffic.index_block_lengths(index)).join(index, ["plen", "key"]).groupBy("record_id").count().collect()
    assert len(met) == len(records) and max(r["count"] for r in met) < 20
    index.unpersist()


def test_unbroadcast_index_gives_same_verdicts(spark, monkeypatch):
    index = _index(spark)
    rows = [
        (i, dt.datetime(2026, 3, 2, 12, 0, 0), src, 1234, dst, port, proto, app, 100)
        for i, (src, dst, proto, app, port, _, _) in enumerate(SCENARIOS)
    ]
    cols = "record_id bigint, ts timestamp, src_ip string, src_port int, dest_ip string, dest_port int, proto string, app_proto string, bytes bigint"
    records = spark.createDataFrame(rows, cols)

    no_ranges = spark.createDataFrame([], "owner string, lo bigint, hi bigint")

    def verdicts():
        v = traffic.traffic_verdict(records, index, no_ranges, traffic.VERDICT_TRAFFIC_COLUMNS)
        return sorted((r["record_id"], r["action"], r["sid"]) for r in v.collect())

    broadcast = verdicts()
    # A bound below the index size but above its six broad keys forces the split path.
    monkeypatch.setattr(traffic, "INDEX_BROADCAST_ROWS", 7)
    assert verdicts() == broadcast
    assert [(a, s) for _, a, s in broadcast] == [(a, s) for *_, a, s in SCENARIOS]


ORACLE = """
WITH rec AS (
  SELECT DISTINCT record_id, src_ip, dest_ip, src_port, dest_port, lower(proto) AS proto, lower(app_proto) AS app,
         CASE WHEN regexp_full_match(src_ip, '{host}') THEN
           CAST(split_part(src_ip,'.',1) AS BIGINT)*16777216 + CAST(split_part(src_ip,'.',2) AS BIGINT)*65536
           + CAST(split_part(src_ip,'.',3) AS BIGINT)*256 + CAST(split_part(src_ip,'.',4) AS BIGINT) END AS s,
         CASE WHEN regexp_full_match(dest_ip, '{host}') THEN
           CAST(split_part(dest_ip,'.',1) AS BIGINT)*16777216 + CAST(split_part(dest_ip,'.',2) AS BIGINT)*65536
           + CAST(split_part(dest_ip,'.',3) AS BIGINT)*256 + CAST(split_part(dest_ip,'.',4) AS BIGINT) END AS d
  FROM traffic
),
cand AS (
  SELECT r.record_id, i.sid, i.action, coalesce(i.file_priority, 4194303) AS prio
  FROM rec r JOIN rules i
    ON (i.block IS NULL OR (r.s IS NOT NULL AND r.s BETWEEN i.block.lo AND i.block.hi))
   AND (i.rule_proto = 'ip' OR (i.rule_proto IN ('tcp','udp','icmp') AND i.rule_proto = r.proto)
        OR (i.rule_proto = 'http' AND r.app = 'http'))
   AND (i.dest_ranges IS NULL OR (r.d IS NOT NULL AND len(list_filter(i.dest_ranges, lambda x: r.d BETWEEN x.lo AND x.hi)) > 0))
   AND (i.src_ports IS NULL OR (r.src_port IS NOT NULL AND len(list_filter(i.src_ports, lambda x: r.src_port BETWEEN x.lo AND x.hi)) > 0))
   AND (i.dest_ports IS NULL OR (r.dest_port IS NOT NULL AND len(list_filter(i.dest_ports, lambda x: r.dest_port BETWEEN x.lo AND x.hi)) > 0))
  WHERE i.action IN ('pass', 'drop')
)
SELECT r.record_id,
       coalesce(arg_min(c.action, (CASE WHEN c.action = 'pass' THEN 0 ELSE 1 END, c.prio, c.sid)), 'pass') AS action,
       arg_min(c.sid, (CASE WHEN c.action = 'pass' THEN 0 ELSE 1 END, c.prio, c.sid)) AS sid
FROM rec r LEFT JOIN cand c USING (record_id)
GROUP BY r.record_id
""".replace("{host}", ipv4.STRICT_HOST[1:-1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_masked_join_matches_between_oracle(spark, data_root, folder):
    p = Pipeline(spark, f"{data_root}/{folder}")
    rules = p.published.where("evaluable and (src_ranges is null or size(src_ranges) > 0)")
    rules = rules.select("*", F.explode_outer("src_ranges").alias("block"), F.col("proto").alias("rule_proto")).toArrow()
    tr = p.t.traffic_records.select("record_id", "src_ip", "dest_ip", "src_port", "dest_port", "proto", "app_proto").toArrow()
    con = duckdb.connect()
    con.register("rules", rules)
    con.register("traffic", tr)
    expected = {r[0]: (r[1], r[2]) for r in con.execute(ORACLE).fetchall()}
    got = {r["record_id"]: (r["action"], r["sid"]) for r in p.verdicts.select("record_id", "action", "sid").collect()}
    assert len(got) == len(expected)
    mismatches = [k for k in expected if expected[k] != got.get(k)]
    assert not mismatches, [(k, expected[k], got.get(k)) for k in mismatches[:5]]
    assert sum(1 for a, _ in got.values() if a == "drop") > 0


def test_unmatched_probes_leave_no_rows(spark, capsys):
    """Each record keeps one row without a rule, and the join that finds the others runs in generated code."""
    text = [("x.rules", 1, 'drop tcp [192.0.2.0/24,198.51.100.0/24] any -> any [22,80] (msg:"m"; sid:1; rev:1;)')]
    scanned = rule_scan(feed_lines(spark, text)).withColumn("file_priority", F.lit(1)).withColumn("gen_source", F.lit(None).cast("string"))
    resolved = ruleset.rule_resolve_variables(scanned, addresses.address_group_expand(groups(spark, HOME_GROUPS)))
    index = traffic.deciding_index(traffic.rule_index(ruleset.published_rules(scanned, resolved)))
    cols = "record_id bigint, src_ip string, dest_ip string, src_port int, dest_port int, proto string, app_proto string"
    records = [
        (1, "198.51.100.7", "172.16.0.9", 4000, 80, "tcp", None),
        (2, "198.51.100.7", "172.16.0.9", 4000, 81, "tcp", None),
        (3, "fe80::1", "fe80::2", None, None, "gre", None),
    ]
    held = traffic.match_rules(spark.createDataFrame(records, cols), index, how="left")
    assert sorted((r.record_id, r.code is not None) for r in held.collect()) == [(1, False), (1, True), (2, False), (3, False)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        held.select("record_id", "code").explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin [((cast(plen" in line]
    assert joins and all("*(" in line and "Inner" in line for line in joins)
