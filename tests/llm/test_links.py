"""Grouping from shared keys: no link between components may be lost."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedwarden.llm import line_dedup, links


def jaccard(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b))


def test_links_that_no_leader_sees_are_found(spark, monkeypatch):
    # Sixty items share one key, but each is similar to one other item only.
    monkeypatch.setattr(links, "PORTION", 25)
    keyed = spark.createDataFrame([(i, [7], 0) for i in range(60)], "node bigint, keys array<bigint>, sketch bigint")
    out = links.similar_groups(
        keyed,
        lambda nodes: nodes.withColumn("content", F.array(F.col("node") % 30)),
        lambda pairs: pairs.where("of_a = of_b"),
        list,
        0.8,
    )
    assert {r.node: r.component for r in out.collect()} == {i: i % 30 for i in range(60)}


def test_similar_pairs_equal_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 40, 60)
    sets = [np.unique(np.where(rng.random(60) < rng.uniform(0, 0.2), rng.integers(0, 1 << 40, 60), base)) for _ in range(90)]
    label = np.arange(90) // 2
    i, j = links.similar_pairs(sets, 0.8, label)
    expected = {(a, b) for a in range(90) for b in range(a + 1, 90) if label[a] != label[b] and jaccard(sets[a], sets[b]) >= 0.8}
    assert set(zip(i.tolist(), j.tolist(), strict=True)) == expected and expected


def test_members_of_many_small_groups_meet_only_their_own(spark):
    # Key k holds items 3k, 3k + 1 and 3k + 2; the last two are alike, and so are the firsts of all keys.
    keyed = spark.createDataFrame([(i, [i // 3], 0) for i in range(90)], "node bigint, keys array<bigint>, sketch bigint")
    out = links.similar_groups(
        keyed,
        lambda nodes: nodes.withColumn("content", F.array(F.when(F.col("node") % 3 == 0, -1).otherwise(F.floor(F.col("node") / 3)))),
        lambda pairs: pairs.where("of_a = of_b"),
        list,
        0.8,
    )
    assert {r.node: r.component for r in out.collect()} == {i: i // 3 * 3 + 1 for i in range(90) if i % 3}


def test_hashed_runs_rule_out_no_similar_line():
    base = "a line of plain words that is long enough to hold many runs of characters"
    lines = [base, base + " here", base.replace("plain", "other"), "short", "", "🙂" * 12, base[::-1]]
    a, b = zip(*[(x, y) for x in lines for y in lines], strict=True)
    maybe = line_dedup.maybe_similar(list(a), list(b), 0.8)
    assert all(m or not line_dedup.similar(x, y, 0.8) for m, x, y in zip(maybe, a, b, strict=True))
    assert not maybe[6]
    sets = line_dedup.run_sets(lines)
    assert [len(s) for s in sets] == [len({x[i : i + 5] for i in range(max(1, len(x) - 4))}) for x in lines]
