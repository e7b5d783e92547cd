"""Extractors over invented payload bodies, including error pages and truncated JSON."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from feedwarden.sources import payloads as pl

SCHEMA = "payload_id bigint, run_id bigint, source string, attempt int, body string, json_field string"


def _cands(spark, fn, body, field=None):
    df = spark.createDataFrame([(1, 1, "s", 0, body, field)], SCHEMA)
    return [r["candidate"] for r in fn(df).orderBy("pos").collect()]


def test_hosts_have_no_word_boundaries(spark):
    body = '# via 192.0.2.9\n"1","http://192.0.2.1:81/a"'
    assert _cands(spark, pl.extract_hosts, body) == ["192.0.2.9", "192.0.2.1"]
    body = "1234.5.6.7 1.2.3.1234 10.1.0.0/16 999.1.1.1"
    assert _cands(spark, pl.extract_hosts, body) == ["234.5.6.7", "1.2.3.123", "10.1.0.0", "999.1.1.1"]


def test_cidrs_need_a_length(spark):
    body = '["192.0.2.0/24","192.0.2.1","2001:db8::/32","10.0.0.0/123"]'
    assert _cands(spark, pl.extract_cidrs, body) == ["192.0.2.0/24", "10.0.0.0/12"]


def test_json_prefixes(spark):
    body = '{"prefixes":[{"ipv4Prefix":"192.0.2.0/24"},{"ipv6Prefix":"2001:db8::/32"}]}'
    assert _cands(spark, pl.extract_json_prefixes, body, "ipv4Prefix") == ["192.0.2.0/24"]
    body = '{"prefixes":[{"ip_prefix":"192.0.2.0/24"},{"ip_prefix":"192.0.2.0/24"}]}'
    assert _cands(spark, pl.extract_json_prefixes, body, "ip_prefix") == ["192.0.2.0/24"] * 2
    assert _cands(spark, pl.extract_json_prefixes, "<html>503</html>", "ip_prefix") == []
    truncated = '{"prefixes":[{"ip_prefix":"192.0.2.0/24"},{"ip_pre'
    assert _cands(spark, pl.extract_json_prefixes, truncated, "ip_prefix") == []


def test_json_records_array_and_object(spark):
    body = '[{"ip":"192.0.2.1"},{"ip":null},{"ip":"198.51.100.0/24"}]'
    assert _cands(spark, pl.extract_json_records, body, "ip") == ["192.0.2.1", "198.51.100.0/24"]
    body = '{"a":{"ip":"192.0.2.5"},"b":{"x":1},"c":{"ip":7}}'
    assert _cands(spark, pl.extract_json_records, body, "ip") == ["192.0.2.5", "7"]


def test_json_scrape(spark):
    body = '[{"ip":"192.0.2.1"},{"ip":null},{"ip":"198.51.100.0/24"}]'
    assert _cands(spark, pl.extract_json_scrape, body, "ip") == ["192.0.2.1"]
    body = '{"x":[{"ip_prefix": "192.0.2.0/24"},{"ip_prefix":""},{"ip_pre'
    assert _cands(spark, pl.extract_json_scrape, body, "ip_prefix") == ["192.0.2.0/24"]


def test_csv_first_column_positions_are_lines(spark):
    body = "192.0.2.0/24,NL\n2001:db8::/32,US\nrange,country\n1234.5.6.7,x\n198.51.100.1"
    df = spark.createDataFrame([(1, 1, "s", 1, body, None)], SCHEMA)
    got = [(r["pos"], r["candidate"]) for r in pl.extract_csv_first_column(df).orderBy("pos").collect()]
    assert got == [(1, "192.0.2.0/24"), (5, "198.51.100.1")]


def test_only_one_complete_json_document_counts(spark):
    cut = ['{"prefixes": [{"ip": "192.0.2.1"}]}{"a": 1}', '{"prefixes": [{"ip": "192.0.2.1"}]} oops }', '{"prefixes": [{"ip": "192.0.2.1"}']
    for body in cut:
        assert _cands(spark, pl.extract_json_prefixes, body, "ip") == []
    for body in ['[{"ip": "192.0.2.1"}][]', '[{"ip": "192.0.2.1"}', "", "null"]:
        assert _cands(spark, pl.extract_json_records, body, "ip") == []


def test_json_text_inside_a_string_is_no_object(spark):
    quoted = '"{\\"ip\\": \\"192.0.2.9\\"}"'
    assert _cands(spark, pl.extract_json_records, '[%s, {"ip": "192.0.2.1"}, 5, null]' % quoted, "ip") == ["192.0.2.1"]
    assert _cands(spark, pl.extract_json_records, '{"a": %s, "b": {"ip": 7}}' % quoted, "ip") == ["7"]
    assert _cands(spark, pl.extract_json_prefixes, '{"prefixes": [%s, {"ip": "192.0.2.1"}]}' % quoted, "ip") == ["192.0.2.1"]


def test_registry_dump_fields(spark):
    body = "192.0.2.1 198.51.100.0/24;203.0.113.5;http://203.0.113.6/\n;h203.0.113.7.example;x"
    assert _cands(spark, pl.extract_registry_dump, body) == ["192.0.2.1", "198.51.100.0/24", "203.0.113.5"]


def test_plain_lines_drop_only_the_final_terminator(spark):
    assert _cands(spark, pl.extract_plain, "a\n\nb\n") == ["a", "", "b"]


def _sources(spark):
    rows = [
        (0, "hosts_src", "hosts_src_ips.txt", "hosts", None, None, "https://p/h"),
        (1, "mirrored", "mirrored_ips.txt", "hosts", "hosts", None, "https://p/m"),
        (2, "paged", "paged_ips.txt", "follow_link", None, None, "https://p/page"),
    ]
    cols = "ord int, source string, file string, extractor string, backup_extractor string, json_field string, primary_url string"
    return spark.createDataFrame(rows, cols)


def _payload_rows(spark, rows):
    cols = "payload_id bigint, run_id bigint, source string, attempt int, url string, fetched_at timestamp, http_status int, body string"
    return spark.createDataFrame(rows, cols)


def test_follow_link_takes_first_link_of_same_run(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    page = '<a href="https://download.example.net/r/a.json">x</a><a href="https://download.example.net/r/b.json">'
    rows = [
        (1, 10, "paged", 0, "https://p/page", t0, 200, page),
        (2, 10, "paged", 0, "https://download.example.net/r/a.json", t0, 200, '{"v":["192.0.2.0/24"]}'),
        (3, 11, "paged", 0, "https://download.example.net/r/a.json", t0, 200, '{"v":["198.51.100.0/24"]}'),
        (4, 12, "paged", 0, "https://p/page", t0, 200, "<html>no link</html>"),
    ]
    payloads = _payload_rows(spark, rows)
    p = pl.with_extractor(payloads, _sources(spark))
    links = {r["page_payload_id"]: (r["link"], r["doc_payload_id"]) for r in pl.follow_links(p, payloads).collect()}
    assert links == {1: ("https://download.example.net/r/a.json", 2), 4: (None, None)}
    cands = pl.extractor_candidates(p, payloads).where(F.col("source") == "paged")
    assert [r["candidate"] for r in cands.collect()] == ["192.0.2.0/24"]


def test_text_mode_reads_truncated_json_only_for_json_feeds(spark):
    t0 = dt.datetime(2026, 3, 2)
    cut = '[{"ip": "192.0.2.1"}, {"ip": "192.0.2.0/24"}, {"ip": "192.0.2.2"}, {"ip": "192.0'
    rows = [(1, 10, "api", 0, "https://p/a", t0, 200, cut), (2, 10, "hosts_src", 0, "https://p/h", t0, 200, "192.0.2.3")]
    sources = spark.createDataFrame(
        [(0, "api", "json_records", None, "ip", "https://p/a"), (1, "hosts_src", "hosts", None, None, "https://p/h")],
        "ord int, source string, extractor string, backup_extractor string, json_field string, primary_url string",
    )
    payloads = _payload_rows(spark, rows)
    p = pl.with_extractor(payloads, sources)
    found = {mode: [r["candidate"] for r in pl.extractor_candidates(p, payloads, scrape_json=mode).orderBy("payload_id", "pos").collect()] for mode in (True, False)}
    assert found == {True: ["192.0.2.1", "192.0.2.2", "192.0.2.3"], False: ["192.0.2.3"]}
