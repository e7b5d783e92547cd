"""Estimates over traffic against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from feedwarden.operators import estimates


def test_top_talkers_stay_within_their_bounds(spark):
    """Forty thousand rare addresses and some with shares around the limits; a tenth delivered twice."""
    rng = random.Random(4)
    shares = [0.2, 0.05, 0.011, 0.0101, 0.0075, 0.0049, 0.003]
    names = [f"198.51.100.{i}" for i in range(len(shares))]
    picks = rng.choices([*names, None], [*shares, 1 - sum(shares)], k=100_000)
    rows = [(i, p or f"10.0.{rng.randrange(200)}.{rng.randrange(200)}") for i, p in enumerate(picks)]
    true = Counter(ip for _, ip in rows)
    df = spark.createDataFrame(rows + rows[:10_000], "record_id bigint, src_ip string").repartition(16)
    found = {r.src_ip: r.n_est for r in estimates.approx_top_talkers(df).collect()}
    n = len(rows)
    assert {ip for ip, c in true.items() if c >= 0.01 * n} <= set(found)
    assert all(true[ip] >= 0.005 * n and abs(true[ip] - e) <= 0.005 * n for ip, e in found.items())
    assert estimates.approx_top_talkers(df.limit(0)).count() == 0
