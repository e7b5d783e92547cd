"""Line cleaning and IPv4 validation, by hand-worked cases and against ipaddress."""

from __future__ import annotations

import ipaddress
import os

import pytest
from pyspark.sql import functions as F

from feedwarden.operators import indicators as ind
from feedwarden.sources.feeds import feed_scan_lines
from feedwarden.sources.tables import Tables

# (raw line, expected indicator or None)
CASES = [
    ("192.0.2.1", "192.0.2.1"),
    ("\t 192.0.2.1 \r", "192.0.2.1"),
    ("", None),
    ("  # 192.0.2.2", None),
    ("192.0.2.3,443,online", "192.0.2.3"),
    ("192.0.2.4 # note", "192.0.2.4"),
    ("192.0.2.5#note", None),
    ("192.0.2.6\tnote", None),
    ("192.0.2.7\tnote two", "192.0.2.7"),
    ('"192.0.2.8",x', None),
    ("192.0.2.9:80", None),
    ("192.0.2.256", None),
    ("192.0.02.1", None),
    ("192.0.2", None),
    ("2001:db8::1", None),
    ("192.0.2.1/32", "192.0.2.1/32"),
    ("198.51.100.77/24", "198.51.100.0/24"),
    ("198.51.100.77/024", "198.51.100.0/24"),
    ("198.51.100.77/255.255.255.0", "198.51.100.0/24"),
    ("198.51.100.77/0.0.0.255", "198.51.100.0/24"),
    ("198.51.100.77/255.0.255.0", None),
    ("198.51.100.0/33", None),
    ("198.51.100.0/", None),
    ("203.0.113.9/0", "0.0.0.0/0"),
    ("203.0.113.9/0.0.0.0", "0.0.0.0/0"),
    ("127.0.0.1", "127.0.0.1"),
    ("192.0.2.1/24/8", None),
    (",192.0.2.10", None),
    (" 192.0.2.11　", "192.0.2.11"),
    ("﻿192.0.2.12", None),
    ("١٩٢.0.2.1", None),
    ("10.0.0.1/255.255.255.255", "10.0.0.1/32"),
]


def _scanned(spark, lines):
    rows = [("s", "f", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source string, file string, line_no bigint, line string")


def test_line_cases(spark):
    df = ind.classify_lines(_scanned(spark, [c[0] for c in CASES]))
    got = {r["line_no"]: r["indicator"] for r in df.collect()}
    for i, (line, expected) in enumerate(CASES):
        assert got[i + 1] == expected, (line, got[i + 1], expected)


def test_rejection_reasons(spark):
    lines = [",192.0.2.10", "198.51.100.0/33", "192.0.2.256", "", "# c"]
    df = ind.classify_lines(_scanned(spark, lines)).orderBy("line_no")
    got = [(r["status"], r["reason"]) for r in df.collect()]
    assert got == [
        ("rejected", "empty_first_field"),
        ("rejected", "bad_mask"),
        ("rejected", "bad_address"),
        ("skipped", None),
        ("skipped", None),
    ]


def _python_indicator(line: str):
    """Independent reading of the cleaning rules with the standard library."""
    s = line.strip()
    if not s or s.startswith("#"):
        return "skipped", None
    if "," in s or " " in s:
        words = s.split(",")[0].split()
        if not words:
            return "rejected", None
        tok = words[0]
    else:
        tok = s
    if tok.count("/") == 1:
        try:
            return "valid", str(ipaddress.IPv4Network(tok, strict=False))
        except ValueError:
            return "rejected", None
    if "/" in tok:
        return "rejected", None
    try:
        return "valid", str(ipaddress.IPv4Address(tok))
    except ValueError:
        return "rejected", None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_ipaddress(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    df = ind.classify_lines(feed_scan_lines(t.feed_lines, t.ioc_sources))
    rows = df.select("line", "status", "indicator").collect()
    assert rows
    for r in rows:
        status, indicator = _python_indicator(r["line"])
        assert (r["status"], r["indicator"]) == (status, indicator), r["line"]


def test_numbering_is_gap_free_and_stable(spark, medium_dir):
    t = Tables(spark, medium_dir)
    dedup = ind.indicator_dedup(feed_scan_lines(t.feed_lines, t.ioc_sources))
    by_window = ind.indicator_cap(dedup, 1000)
    by_range = ind.indicator_cap(dedup.repartition(5), None).where(F.col("rank") <= 1000)
    a = {(r["source"], r["indicator"], r["rank"]) for r in by_window.collect()}
    b = {(r["source"], r["indicator"], r["rank"]) for r in by_range.collect()}
    assert a == b
    per = by_range.groupBy("source").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert all(r["m"] == r["n"] for r in per.collect())
