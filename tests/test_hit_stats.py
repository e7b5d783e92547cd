"""Rule hit statistics from one probe equal those from separate verdict and match passes."""

from __future__ import annotations

import datetime as dt

import pytest

from feedwarden.operators import analytics, traffic

START = dt.datetime(2026, 3, 2)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_on_listed_traffic_equal_single_records(spark):
    """Made-up verdicts: two feeds list 192.0.2.1, one of them by its range as well."""
    sources, hosts = ["192.0.2.1", "192.0.2.2", "198.51.100.1"], ["172.16.0.1", "172.16.0.2", "203.0.113.9"]
    rows = []
    for i in range(90):
        src, dest = sources[i % 3], hosts[i // 3 % 3]
        sid = None if i % 4 else {"192.0.2.1": 1, "192.0.2.2": 2}.get(src, 99)
        rows.append((i, START + dt.timedelta(minutes=i), src, dest, "drop" if sid else "pass", sid))
    verdicts = spark.createDataFrame(rows, "record_id bigint, ts timestamp, src_ip string, dest_ip string, action string, sid bigint")
    rules = [("a", 1, "192.0.2.1", 32, 0xC0000201), ("a", 2, "192.0.2.0/24", 24, 0xC0000200), ("b", 3, "192.0.2.1", 32, 0xC0000201)]
    generated = spark.createDataFrame(rules, "source string, sid bigint, indicator string, prefix_len int, lo bigint")
    contacts = analytics.judged_contacts(verdicts, [(0xAC100000, 0xAC1FFFFF)])
    listed = traffic.listed_addresses(contacts.select("src_ip"), traffic.indicator_block_index(generated))

    inbound = [r for r in rows if r[3].startswith("172.")]
    expected = {("none", 0, 0, 0, 0)}
    for feed, held, sids in (("a", sources[:2], {1, 2}), ("b", sources[:1], {3})):
        found = [r for r in inbound if r[2] in held]
        expected.add((feed, len(found), sum(r[5] in sids for r in rows), len({r[2] for r in found}), len({r[3] for r in found})))
    feeds = spark.createDataFrame([("a",), ("b",), ("none",)], "source string")
    assert {tuple(r) for r in analytics.ioc_hits_by_feed(contacts, listed, generated, feeds).collect()} == expected

    exposure = set()
    for host in hosts[:2]:
        found = [r for r in inbound if r[3] == host and r[2] in sources[:2]]
        dropped = sum(r[4] == "drop" for r in found)
        exposure.add((host, len(found), 2, dropped, len(found) - dropped, found[0][1], found[-1][1]))
    assert {tuple(r) for r in analytics.protected_host_exposure(contacts, listed).collect()} == exposure
