"""Indicator set reports checked against brute force over the standard library."""

from __future__ import annotations

import ipaddress
import itertools
from collections import defaultdict

import pytest

from feedwarden.operators import analytics, estimates
from feedwarden.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, data_root):
    return Pipeline(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def dedup_rows(pipe):
    return [r.asDict() for r in pipe.dedup.collect()]


def _by_source(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["source"]].append(r)
    return out


def test_containment(pipe, dedup_rows):
    got = {(r["source"], r["indicator"]): (r["covering"], r["n_covering"]) for r in analytics.indicator_containment(pipe.dedup).collect()}
    expected = {}
    for source, rows in _by_source(dedup_rows).items():
        for b in rows:
            covers = [a for a in rows if a["indicator"] != b["indicator"] and a["lo"] <= b["lo"] and b["hi"] <= a["hi"]]
            if covers:
                best = min(covers, key=lambda a: (a["prefix_len"], a["indicator"].encode()))
                expected[(source, b["indicator"])] = (best["indicator"], len(covers))
    assert got == expected


def test_collapse_matches_ipaddress(pipe, dedup_rows):
    got = defaultdict(set)
    for r in analytics.cidr_collapse(pipe.dedup).collect():
        got[r["source"]].add(r["network"])
    for source, rows in _by_source(dedup_rows).items():
        nets = [ipaddress.IPv4Network((r["lo"], r["prefix_len"])) for r in rows]
        assert got[source] == {str(n) for n in ipaddress.collapse_addresses(nets)}, source


def test_coverage_counts_overlaps_once(pipe, dedup_rows, spark):
    got = {r["source"]: (r["n_indicators"], r["n_addresses"]) for r in analytics.address_coverage(pipe.dedup, pipe.t.ioc_sources).collect()}

    def size(rows):
        nets = ipaddress.collapse_addresses(ipaddress.IPv4Network((r["lo"], r["prefix_len"])) for r in rows)
        return sum(n.num_addresses for n in nets)

    by = _by_source(dedup_rows)
    for source, (n_ind, n_addr) in got.items():
        rows = dedup_rows if source is None else by.get(source, [])
        assert (n_ind, n_addr) == (len({r["indicator"] for r in rows}), size(rows)), source


def test_overlap_and_similarity(pipe, dedup_rows):
    sets = {s: {r["indicator"] for r in rows} for s, rows in _by_source(dedup_rows).items()}
    ords = {r["source"]: r["ord"] for r in pipe.t.ioc_sources.collect()}
    overlap = {r["indicator"]: (r["n_sources"], r["sources"]) for r in analytics.indicator_feed_overlap(pipe.dedup, pipe.t.ioc_sources).collect()}
    owners = defaultdict(list)
    for s, inds in sets.items():
        for i in inds:
            owners[i].append(s)
    expected = {i: (len(s), sorted(s, key=ords.get)) for i, s in owners.items() if len(s) >= 2}
    assert overlap == expected
    sim = {(r["source_a"], r["source_b"]): r["jaccard_est"] for r in estimates.feed_similarity(pipe.dedup, pipe.t.ioc_sources).collect()}
    names = sorted(sets, key=ords.get)
    assert set(sim) == set(itertools.combinations(names, 2))
    for (a, b), j in sim.items():
        assert abs(j - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-12


def test_special_indicators(pipe, dedup_rows):
    home = ipaddress.IPv4Network("172.16.0.0/12")
    private = [ipaddress.IPv4Network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
    loop = ipaddress.IPv4Network("127.0.0.0/8")
    expected = set()
    for r in dedup_rows:
        net = ipaddress.IPv4Network((r["lo"], r["prefix_len"]))
        if net.overlaps(home):
            expected.add((r["source"], r["indicator"], "home_net"))
        if any(net.overlaps(p) for p in private):
            expected.add((r["source"], r["indicator"], "private"))
        if net.overlaps(loop):
            expected.add((r["source"], r["indicator"], "loopback"))
        if r["prefix_len"] <= 8:
            expected.add((r["source"], r["indicator"], "broad"))
    got = {(r["source"], r["indicator"], r["category"]) for r in analytics.special_indicator_report(pipe.dedup, pipe.home).collect()}
    assert got == expected and expected
