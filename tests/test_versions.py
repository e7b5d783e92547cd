"""Version jobs against rules judged and applied one at a time."""

from __future__ import annotations

import json

import pytest

from feedwarden.plans import versions
from feedwarden.sources.tables import read_table
from tests.plain_rules import Versions, judge

TABLES = ["rule_versions", "rule_version_lines", "rule_files", "sid_ranges", "address_groups", "app_protocols"]


@pytest.fixture(scope="module")
def plain(spark, small_dir):
    return Versions({name: read_table(spark, small_dir, name).collect() for name in TABLES})


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return {r.record_id: r for r in read_table(spark, small_dir, "traffic_records").collect()}


def test_impact_lists_records_judged_differently(spark, small_dir, plain, records):
    new = plain.order[-1]
    old = plain.fallback(new)
    before, after = plain.rules(old), plain.rules(new)
    expected = set()
    for i, r in records.items():
        (a, a_sid, _), (b, b_sid, _) = judge(before, r), judge(after, r)
        if a != b:
            expected.add((i, r.src_ip, r.dest_ip, r.proto, a, a_sid, b, b_sid))
    assert {tuple(r) for r in versions.rule_version_impact(spark, small_dir).collect()} == expected and expected
    assert versions.rule_version_impact(spark, small_dir, new, new).count() == 0


def test_history_applies_the_version_of_the_time(spark, small_dir, plain, records):
    live = [(plain.created[v], v) for v in plain.order if plain.passes(v)]
    rules = {v: plain.rules(v) for _, v in live}
    expected = set()
    for i, r in records.items():
        version = max((x for x in live if x[0] <= r.ts), default=(None, None))[1]
        expected.add((i, r.ts, r.src_ip, r.dest_ip, r.proto, version, *judge(rules.get(version, []), r)))
    assert {tuple(r) for r in versions.historic_enforcement(spark, small_dir).collect()} == expected


def test_events_get_the_rule_of_their_time(spark, small_dir, plain):
    live = [(plain.created[v], v) for v in plain.order if plain.passes(v)]
    published = {v: {sid: r for sid, (_, r) in plain.published(v).items()} for _, v in live}
    now = published[live[-1][1]]
    lines = {(r.log_file, r.line_no): r.line for r in read_table(spark, small_dir, "event_lines").collect()}
    found = versions.event_rule_as_of(spark, small_dir).collect()
    signed = {k for k, line in lines.items() if '"signature_id"' in line and line.rstrip().endswith("}") and json.loads(line)["event_type"] in ("alert", "drop")}
    assert {(r.log_file, r.line_no) for r in found} == signed and len(found) == len(signed)
    for r in found:
        version = max((x for x in live if x[0] <= r.ts), default=(None, None))[1]
        then = published.get(version, {}).get(r.signature_id)
        current = now.get(r.signature_id)
        expected = (version, then and then.owner, then and then.text, current and current.text)
        assert (r.version_id, r.owner, r.rule, r.current_rule) == expected
        assert r.signature_id == json.loads(lines[r.log_file, r.line_no])["alert"]["signature_id"]
    assert any(r.rule and r.rule != r.current_rule for r in found)
