"""Indicator life over fetch runs against a plain loop over the runs."""

from __future__ import annotations

import datetime as dt
import random

from feedwarden.operators import history


def test_history_equals_a_loop_over_the_runs(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 3, 2)
    runs = [(100 - i, start + dt.timedelta(hours=i // 2)) for i in range(14)]  # pairs start at the same time
    listed = []
    for source in ("a", "b"):
        for run_id, _ in runs:
            if rng.random() < 0.8:
                listed += [(source, run_id, f"192.0.2.{i}") for i in range(12) if rng.random() < 0.5]
    expected = {}
    for source in ("a", "b"):
        before = set()
        for run_id, at in sorted(runs, key=lambda r: (r[1], r[0])):
            now = {i for s, r, i in listed if (s, r) == (source, run_id)}
            if not now:
                continue
            for i in now:
                first, _, n, returns, _ = expected.get((source, i), (at, at, 0, -1, True))
                expected[source, i] = (first, at, n + 1, returns + (i not in before), True)
            before = now
        for key in [k for k in expected if k[0] == source and k[1] not in before]:
            expected[key] = (*expected[key][:4], False)
    listed = spark.createDataFrame(listed, "source string, run_id bigint, indicator string")
    counted = history.number_counted_runs(listed, spark.createDataFrame(runs, "run_id bigint, run_start timestamp"))
    found = history.indicator_history(history.listing_stretches(listed, counted), counted).collect()
    assert {(r.source, r.indicator): tuple(r)[2:] for r in found} == expected
    assert any(r.n_returns > 1 for r in found) and not all(r.listed for r in found)
