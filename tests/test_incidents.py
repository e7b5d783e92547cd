"""Audit and incident jobs against plain loops over small invented inputs."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
import re
from itertools import groupby

from pyspark.sql import functions as F

from feedwarden.operators import addresses, analytics, incidents, ruleset, shadowing
from feedwarden.sources.rules import rule_scan
from feedwarden.storage import materialize
from tests.helpers import HOME_GROUPS, feed_lines, groups
from tests.test_verdicts import SCENARIOS, _index

START = dt.datetime(2026, 3, 2)
HOME = [(int(n[0]), int(n[-1])) for n in [ipaddress.ip_network("172.16.0.0/12")]]
RECORDS = "record_id bigint, ts timestamp, src_ip string, dest_ip string, bytes bigint"


def at(minute):
    return START + dt.timedelta(minutes=minute)


def test_logged_outcomes_that_contradict_the_rules(spark):
    cols = "record_id bigint, src_ip string, dest_ip string, src_port int, dest_port int, proto string, app_proto string"
    rows = [(i, src, dst, 1234, port, proto, app) for i, (src, dst, proto, app, port, _, _) in enumerate(SCENARIOS)]
    # Made-up log: even records were passed by the engine, odd ones dropped or blocked, the last has no event.
    events = []
    for i in range(len(SCENARIOS) - 1):
        events += [(i, "alert", "blocked" if i % 4 == 1 else "allowed", 7), (i, "drop" if i % 4 == 3 else "alert", None, None)] * 2
    events += [(None, "drop", "blocked", 5), (999, "drop", "blocked", 5), (0, "alert", None, 3)]
    logged = incidents.logged_outcomes(spark.createDataFrame(events, "flow_id bigint, event_type string, alert_action string, signature_id bigint"))
    no_ranges = spark.createDataFrame([], "owner string, lo bigint, hi bigint")
    found = incidents.contradicted_records(spark.createDataFrame(rows + rows[:3], cols), logged, _index(spark), no_ranges).collect()
    expected = set()
    for i, (src, dst, *_, action, sid) in enumerate(SCENARIOS[:-1]):
        seen = "drop" if i % 2 else "pass"
        if seen != action:
            expected.add((i, src, dst, action, sid, seen, (3, 7) if i == 0 else (7,)))
    assert {(*r[:6], tuple(r[6])) for r in found} == expected and len(found) == len(expected) > 3


def test_contacts_before_the_first_listing(spark):
    rng = random.Random(3)
    life = [(rng.choice("abc"), f"198.51.100.{rng.randrange(0, 64, 4)}{rng.choice(['', '/32', '/30'])}", at(rng.randrange(100))) for _ in range(30)]
    life.append(("c", "198.51.100.0/26", at(70)))
    life = list({x[:2]: x for x in life}.values())
    home = ["172.16.0.1", "172.20.0.2", "fe80::1"]
    remote = [f"198.51.100.{i}" for i in range(80)] + ["fe80::2"]
    rows = []
    for i in range(1500):
        pair = [rng.choice(home), rng.choice(remote if i % 7 else home)]
        rng.shuffle(pair)
        rows.append((i, at(rng.randrange(100)), *pair, rng.choice([None, 10, 25])))
    expected = {}
    for _, ts, src, dst, size in rows:
        inner = [x in home[:2] for x in (src, dst)]
        if sum(inner) != 1:
            continue
        host, other = (src, dst) if inner[0] else (dst, src)
        holding = [] if ":" in other else [(seen, s) for s, ind, seen in life if ipaddress.ip_address(other) in ipaddress.ip_network(ind)]
        if holding and ts < min(holding)[0]:
            first = min(holding)[0]
            e = expected.setdefault((host, other), [first, sorted({s for seen, s in holding if seen == first}), 0, 0, 0, ts, ts])
            e[3 if inner[0] else 2] += 1
            e[4:] = [e[4] + (size or 0), min(e[5], ts), max(e[6], ts)]
    df = spark.createDataFrame(rows + rows[:200], RECORDS)
    found = incidents.contacts_before_listing(df, spark.createDataFrame(life, "source string, indicator string, first_seen timestamp"), HOME)
    assert {(r[0], r[1]): list(r)[2:] for r in found.collect()} == expected and len(expected) > 40


def test_addresses_of_records_are_not_parsed_for_each_record(spark, monkeypatch):
    plans = []

    def noted(df, name="intermediate"):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(incidents, "materialize", noted)
    df = spark.createDataFrame([(1, at(0), "198.51.100.1", "172.16.0.1", 5)], RECORDS)
    life = spark.createDataFrame([("a", "198.51.100.1", at(9))], "source string, indicator string, first_seen timestamp")
    found = incidents.contacts_before_listing(df, life, HOME)
    plans.append(found._jdf.queryExecution().optimizedPlan().toString())
    assert found.count() == 1 and not any(re.search(r"(?i)(src|dest)_ip#\d+ RLIKE|RLIKE\((src|dest)_ip", p) for p in plans)


def test_spread_follows_traffic_in_time(spark):
    """Random traffic and one long chain, against a walk through all records in order of time."""
    rng = random.Random(11)
    hosts = [f"172.16.0.{i}" for i in range(40)]
    listed = ["198.51.100.1", "198.51.100.9", "172.16.0.39"]
    rows = [(i, at(rng.randrange(60)), rng.choice([*hosts, "198.51.100.77"]), rng.choice([*hosts, "192.0.2.1"]), 1) for i in range(300)]
    rows += [(1000 + i, at(rng.randrange(20, 60)), rng.choice(listed), rng.choice(hosts[:20]), 1) for i in range(6)]
    chain = ["198.51.100.1", *[f"172.17.0.{i}" for i in range(12)]]
    rows += [(2000 + i, at(i), a, b, 1) for i, (a, b) in enumerate(zip(chain, chain[1:]))]
    dropped = {i for i, *_ in rows if i % 9 == 5 and i < 2000}
    reached = {}
    for ts, same in groupby(sorted(rows, key=lambda r: (r[1], r[0])), key=lambda r: r[1]):
        before = dict(reached)
        for i, _, src, dst, _ in same:
            if i in dropped or not dst.startswith("172.") or dst in reached:
                continue
            if src in listed:
                reached[dst] = (ts, i, src, 1, src)
            elif src in before:
                reached[dst] = (ts, i, src, before[src][3] + 1, before[src][4])
    df = spark.createDataFrame(rows + rows[:50], RECORDS)
    stopped = spark.createDataFrame([(i,) for i in dropped], "record_id bigint")
    ranges = [("198.51.100.0/28",), ("198.51.100.1",), ("172.16.0.39",)]
    blocks = spark.createDataFrame(ranges, "i string").select(incidents.indicator_block(F.col("i")).alias("b")).select("b.*")
    found = incidents.reached_hosts(incidents.possible_steps(df, stopped, blocks, HOME)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == reached and len(found) == len(reached)
    assert max(r.hops for r in found) >= 12
    nothing = incidents.possible_steps(df.limit(0), stopped, blocks, HOME)
    assert incidents.reached_hosts(nothing).count() == 0


def test_shadowed_rules_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    nets = ["any", "10.0.0.0/29", "[10.0.0.0/30,10.0.0.4/30]", "10.0.0.0/30", "10.0.0.5", "[10.0.0.1,10.0.0.6]", "$HOME_NET"]
    ports = ["any", "any", "80", "[80,81]", "80:90", "[80:85,86:90]", "88"]
    rules = []
    for i in range(1, 260):
        action, proto = rng.choice(["pass", "drop", "DROP", "alert"]), rng.choice(["ip", "tcp", "TCP", "udp", "http"])
        rules.append((i, rng.choice(["a.rules", "b.rules"]), action, proto, *[rng.choice(x) for x in (nets, ports, nets, ports)]))
    text = [(f, i, f'{a} {p} {s} {sp} -> {d} {dp} (msg:"m"; sid:{i}; rev:1;)') for i, f, a, p, s, sp, d, dp in rules]
    files = spark.createDataFrame([("a.rules", 2), ("b.rules", 1)], "file string, file_priority int")
    scanned = rule_scan(feed_lines(spark, text)).join(files, "file").withColumn("gen_source", F.lit(None).cast("string"))
    resolved = ruleset.rule_resolve_variables(scanned, addresses.address_group_expand(groups(spark, HOME_GROUPS)))
    found = shadowing.shadowed_rules(ruleset.published_rules(scanned, resolved)).collect()

    def values(field):
        """All values of a field; of the protected network two stand for the rest."""
        if field == "any":
            return None
        out = set()
        for x in field.strip("[]").split(","):
            if x == "$HOME_NET":
                out |= {"first", "last"}
            elif "." in x:
                out |= set(ipaddress.ip_network(x))
            else:
                lo, _, hi = x.partition(":")
                out |= set(range(int(lo), int(hi or lo) + 1))
        return out

    def covers(a, b):
        fields = [(values(x), values(y)) for x, y in zip(a[4:], b[4:])]
        return a[3].lower() in ("ip", b[3].lower()) and all(x is None or (y is not None and y <= x) for x, y in fields)

    def rank(r):
        return r[2].lower() != "pass", 2 if r[1] == "a.rules" else 1, r[0]

    deciding = sorted((r for r in rules if r[2] != "alert"), key=rank)
    expected = set()
    for k, b in enumerate(deciding):
        if a := next((a for a in deciding[:k] if covers(a, b)), None):
            expected.add((b[0], b[1], b[2].lower(), a[0], a[2].lower() != b[2].lower()))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50


def test_use_of_id_ranges(spark):
    rng = random.Random(8)
    ranges = [(f"o{i}", lo := rng.randrange(5000), lo + rng.choice([-1, -5, 0, 3, 40, 700, 10**12])) for i in range(60)]
    made, own = ([rng.randrange(6000) for _ in range(800)] for _ in range(2))
    df = spark.createDataFrame(ranges, "owner string, lo bigint, hi bigint")
    ids = [spark.createDataFrame([(x,) for x in [*xs, None]], "sid bigint") for xs in (made, own)]
    for r in analytics.sid_range_utilisation(*ids, df).collect():
        _, lo, hi = next(x for x in ranges if x[0] == r.owner)
        a, b = ({x for x in xs if lo <= x <= hi} for xs in (made, own))
        size = hi - lo + 1
        assert tuple(r)[1:] == (size, len(a), len(b), len(a | b), len(a | b) / size if size > 0 else None)
    empty = analytics.sid_range_utilisation(ids[0].limit(0), ids[1].limit(0), df)
    assert empty.count() == len(ranges) and empty.where("n_used > 0").isEmpty()
