"""Reports over feed files, indicators and traffic verdicts.

Set questions about CIDR blocks (containment, collapse, coverage) use the fact
that every indicator is an aligned block: the blocks that can contain a block
are exactly its networks at each shorter prefix length. Each question becomes
an equi-join or an aggregation on (source, prefix length, network address),
with no pairwise comparison and no per-source window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions import ipv4
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.lookup import in_ranges
from feedwarden.functions.ranges import ranges_holding
from feedwarden.functions.timeutil import utc_day, utc_hour
from feedwarden.operators.traffic import in_home

SMALL_ROWS = 100_000
BLOCK_BROADCAST_ROWS = 2_000_000
# Private and loopback space (RFC 1918 and 127/8) as inclusive numeric ranges.
PRIVATE_RANGES = [
    (0x0A000000, 0x0AFFFFFF),  # 10.0.0.0/8
    (0xAC100000, 0xAC1FFFFF),  # 172.16.0.0/12
    (0xC0A80000, 0xC0A8FFFF),  # 192.168.0.0/16
]
LOOPBACK_RANGES = [(0x7F000000, 0x7FFFFFFF)]  # 127.0.0.0/8


def _overlaps(lo: Column, hi: Column, ranges: list[tuple[int, int]]) -> Column:
    if not ranges:
        return F.lit(False)
    cond = None
    for rlo, rhi in ranges:
        c = (lo <= F.lit(rhi).cast("bigint")) & (hi >= F.lit(rlo).cast("bigint"))
        cond = c if cond is None else cond | c
    return cond


# ------------------------------------------------------------------ files


def file_line_counts(feed_lines: DataFrame, rule_lines: DataFrame, sources: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Raw line counts per (kind, file), zero for named files without lines."""

    def one(kind: str, lines: DataFrame, named: DataFrame) -> DataFrame:
        counts = lines.groupBy("file").agg(F.count("*").alias("n_lines"))
        names = named.select("file").distinct()
        return (
            counts.join(names, "file", "full")
            .select(F.lit(kind).alias("kind"), "file", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))
        )

    return one("feed", feed_lines, sources).unionByName(one("rule", rule_lines, rule_files))


def feed_quality_report(classified: DataFrame, dedup: DataFrame, sources: DataFrame) -> DataFrame:
    """Per catalogue source: lines skipped, rejected and valid, and distinct indicators."""
    lines = classified.groupBy("source").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("n_skipped"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("n_valid"),
    )
    distinct = dedup.groupBy("source").agg(
        F.count("*").alias("n_distinct"),
        F.count(F.when(~F.col("is_cidr"), 1)).alias("n_hosts"),
        F.count(F.when(F.col("is_cidr"), 1)).alias("n_networks"),
    )
    cols = ["n_lines", "n_skipped", "n_rejected", "n_valid", "n_distinct", "n_hosts", "n_networks"]
    out = sources.select("source").join(lines, "source", "left").join(distinct, "source", "left")
    return out.select("source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


# ------------------------------------------------------------------ indicators


def special_indicator_report(dedup: DataFrame, home: list[tuple[int, int]]) -> DataFrame:
    """One row per (indicator, category) for home_net, private, loopback and broad."""
    lo, hi = F.col("lo"), F.col("hi")
    cats = F.array(
        F.when(_overlaps(lo, hi, home), F.lit("home_net")),
        F.when(_overlaps(lo, hi, PRIVATE_RANGES), F.lit("private")),
        F.when(_overlaps(lo, hi, LOOPBACK_RANGES), F.lit("loopback")),
        F.when(F.col("prefix_len") <= 8, F.lit("broad")),
    )
    return dedup.select(
        "source", "indicator", "lo", "hi", F.explode(F.filter(cats, lambda c: c.isNotNull())).alias("category")
    ).select("source", "indicator", "category", "lo", "hi")


def indicator_feed_overlap(dedup: DataFrame, sources: DataFrame) -> DataFrame:
    """Canonical indicators listed by two or more sources, sources in catalogue order."""
    ords = bounded_broadcast(sources.select("source", "ord"), SMALL_ROWS)
    g = dedup.select("source", "indicator").join(ords, "source").groupBy("indicator").agg(
        F.count("*").cast("int").alias("n_sources"),
        F.array_sort(F.collect_list(F.struct("ord", "source"))).alias("_s"),
    )
    return g.where("n_sources >= 2").select(
        "indicator", "n_sources", F.transform("_s", lambda x: x["source"]).alias("sources")
    )


def _ancestor_probes(df: DataFrame, strict: bool) -> DataFrame:
    """Each block once per shorter (or equal, unless ``strict``) prefix length, with its network there."""
    top = F.col("prefix_len") - (1 if strict else 0)
    levels = F.when(top >= 0, F.sequence(F.lit(0), top)).otherwise(F.array().cast("array<int>"))
    return df.select("*", F.explode(levels).alias("_p")).withColumn(
        "_anc", ipv4.network_of(F.col("lo"), F.col("_p"))
    )


def indicator_containment(dedup: DataFrame) -> DataFrame:
    """Indicators covered by another indicator of the same source."""
    probes = _ancestor_probes(dedup.select("source", "indicator", "prefix_len", "lo"), strict=False)
    blocks = bounded_broadcast(
        dedup.select(
            "source",
            F.col("prefix_len").alias("_p"),
            F.col("lo").alias("_anc"),
            F.col("indicator").alias("_cover"),
        ),
        BLOCK_BROADCAST_ROWS,
    )
    j = probes.join(blocks, ["source", "_p", "_anc"]).where(F.col("_cover") != F.col("indicator"))
    return j.groupBy("source", "indicator").agg(
        F.min_by("_cover", F.struct("_p", "_cover")).alias("covering"),
        F.count("*").cast("int").alias("n_covering"),
    ).select("source", "indicator", "covering", "n_covering")


def maximal_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct (source, prefix_len, lo) blocks not inside another block of the same source."""
    b = blocks.select("source", "prefix_len", "lo").distinct()
    probes = _ancestor_probes(b, strict=True)
    keys = bounded_broadcast(
        b.select("source", F.col("prefix_len").alias("_p"), F.col("lo").alias("_anc")), BLOCK_BROADCAST_ROWS
    )
    contained = probes.join(keys, ["source", "_p", "_anc"], "left_semi").select("source", "prefix_len", "lo")
    return b.join(contained, ["source", "prefix_len", "lo"], "left_anti")


def cidr_collapse(blocks: DataFrame) -> DataFrame:
    """Minimal set of aligned blocks whose union equals the union of each source's blocks.

    Maximal blocks are disjoint, so a block A is fully covered exactly when the
    sizes of the maximal blocks inside it add up to its size. The answer is
    every fully covered block whose parent is not fully covered.
    """
    m = maximal_blocks(blocks).withColumn("_size", ipv4.block_size(F.col("prefix_len")))
    up = _ancestor_probes(m, strict=False)
    sums = up.groupBy("source", "_p", "_anc").agg(F.sum("_size").alias("_covered"))
    full = sums.where(F.col("_covered") == ipv4.block_size(F.col("_p"))).select(
        "source", F.col("_p").alias("prefix_len"), F.col("_anc").alias("lo")
    )
    parents = full.where(F.col("prefix_len") > 0).select(
        "source", "prefix_len", "lo",
        (F.col("prefix_len") - 1).alias("_pp"),
        ipv4.network_of(F.col("lo"), F.col("prefix_len") - 1).alias("_pl"),
    )
    parent_full = parents.join(
        full.select("source", F.col("prefix_len").alias("_pp"), F.col("lo").alias("_pl")),
        ["source", "_pp", "_pl"],
        "left_semi",
    ).select("source", "prefix_len", "lo")
    out = full.join(parent_full, ["source", "prefix_len", "lo"], "left_anti")
    return out.select(
        "source",
        F.concat(ipv4.long_to_quad(F.col("lo")), F.lit("/"), F.col("prefix_len").cast("string")).alias("network"),
        F.col("prefix_len").cast("int"),
        "lo",
        (F.col("lo") + ipv4.block_size(F.col("prefix_len")) - 1).alias("hi"),
    )


def address_coverage(dedup: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct indicators and distinct covered addresses per source and over all sources."""
    all_sources = dedup.dropDuplicates(["indicator"]).withColumn("source", F.lit(None).cast("string"))
    per_key = dedup.unionByName(all_sources).withColumn("_k", F.coalesce("source", F.lit("\u0000all")))
    m = maximal_blocks(per_key.select(F.col("_k").alias("source"), "prefix_len", "lo"))
    addrs = m.groupBy("source").agg(F.sum(ipv4.block_size(F.col("prefix_len"))).alias("n_addresses"))
    counts = per_key.groupBy(F.col("_k").alias("source")).agg(F.count("*").alias("n_indicators"))
    keys = sources.select("source").unionByName(
        sources.sparkSession.createDataFrame([("\u0000all",)], "source string")
    )
    out = keys.join(counts, "source", "left").join(addrs, "source", "left")
    return out.select(
        F.when(F.col("source") != "\u0000all", F.col("source")).alias("source"),
        F.coalesce("n_indicators", F.lit(0)).cast("bigint").alias("n_indicators"),
        F.coalesce("n_addresses", F.lit(0)).cast("bigint").alias("n_addresses"),
    )


def uncapped_sid_collisions(numbered: DataFrame, sources: DataFrame) -> DataFrame:
    """Uncapped rule ids past their source's range, or equal to another source's ids."""
    limits = bounded_broadcast(sources.select("source", "max_sid"), SMALL_ROWS)
    out_of_range = numbered.join(limits, "source").where(F.col("sid") > F.col("max_sid")).select(
        "source", "indicator", "sid", F.lit("out_of_range").alias("problem"), F.lit(None).cast("string").alias("other_source")
    )
    other = numbered.select(F.col("sid"), F.col("source").alias("other_source"))
    collision = numbered.join(other, "sid").where(F.col("source") != F.col("other_source")).select(
        "source", "indicator", "sid", F.lit("collision").alias("problem"), "other_source"
    ).dropDuplicates(["source", "indicator", "problem", "other_source"])
    return out_of_range.unionByName(collision)


# ------------------------------------------------------------------ traffic


def late_record_audit(records: DataFrame, limit_us: int = 5 * 60 * 1_000_000) -> DataFrame:
    """Per sensor and UTC arrival hour: records, late records, worst lateness, extra copies."""
    per_record = records.groupBy("record_id", "sensor", "ts", "received_at").agg(F.count("*").alias("_copies"))
    lateness = F.unix_micros("received_at") - F.unix_micros("ts")
    return per_record.groupBy("sensor", utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count("*").alias("n_records"),
        F.count(F.when(lateness > limit_us, 1)).alias("n_late"),
        F.max(lateness).alias("max_lateness_us"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_copies_extra"),
    )


def rule_hit_stats(published: DataFrame, verdicts: DataFrame, matches: DataFrame) -> DataFrame:
    """Per published rule: records decided, distinct sources, first/last time, records matched.

    ``matches`` has (record_id, sid), or already counted (sid, n_matches).
    """
    hits = verdicts.where(F.col("sid").isNotNull()).groupBy("sid").agg(
        F.count("*").alias("hits"),
        F.count_distinct("src_ip").alias("n_src"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    matched = matches
    if "n_matches" not in matches.columns:
        matched = matches.select("record_id", "sid").distinct().groupBy("sid").agg(F.count("*").alias("n_matches"))
    out = published.select("sid", "file", "action").join(hits, "sid", "left").join(matched, "sid", "left")
    return out.select(
        "sid",
        "file",
        "action",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("n_src", F.lit(0)).cast("bigint").alias("n_src"),
        "first_ts",
        "last_ts",
        F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
    )


def judged_contacts(verdicts: DataFrame, home: list[tuple[int, int]]) -> DataFrame:
    """Judged records summed up by src_ip, dest_ip, action and sid: n, first_ts, last_ts and inbound (to a protected host).

    Whether a feed lists the source depends on the addresses alone, so reports on listed traffic need no single records.
    """
    return verdicts.groupBy("src_ip", "dest_ip", "action", "sid").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).withColumn("inbound", in_home(F.col("dest_ip"), home))


def ioc_hits_by_feed(contacts: DataFrame, listed: DataFrame, generated: DataFrame, sources: DataFrame) -> DataFrame:
    """Per feed: inbound records its rules matched, records they decided as drop, sources, targets.

    ``listed`` has the address and source of each listed address of the ``judged_contacts``.
    """
    feeds = listed.select(F.col("address").alias("src_ip"), "source").distinct()
    matched = contacts.where("inbound").join(feeds, "src_ip").groupBy("source").agg(
        F.sum("n").alias("n_matched"),
        F.count_distinct("src_ip").alias("n_src"),
        F.count_distinct("dest_ip").alias("n_targets"),
    )
    decided = contacts.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.sum("n").alias("n"))
    owners = generated.select("sid", "source").distinct()
    dropped = decided.join(owners, "sid").groupBy("source").agg(F.sum("n").alias("n_dropped"))
    cols = ["n_matched", "n_dropped", "n_src", "n_targets"]
    out = sources.select("source").join(matched, "source", "left").join(dropped, "source", "left")
    return out.select("source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def protected_host_exposure(contacts: DataFrame, listed: DataFrame) -> DataFrame:
    """Per protected destination of listed addresses: volume, distinct sources, dropped vs passed."""
    addresses = listed.select(F.col("address").alias("src_ip")).distinct()
    inbound = contacts.where("inbound").join(addresses, "src_ip", "left_semi")

    def judged(action: str) -> Column:
        return F.sum(F.when(F.col("action") == action, F.col("n")).otherwise(0))

    return inbound.groupBy("dest_ip").agg(
        F.sum("n").alias("n_records"),
        F.count_distinct("src_ip").alias("n_sources"),
        judged("drop").alias("n_dropped"),
        judged("pass").alias("n_passed"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def top_blocked_sources_daily(verdicts: DataFrame, k: int = 10) -> DataFrame:
    """For each UTC day, the ``k`` sources with the most dropped records (top-k is the feature)."""
    per = verdicts.where(F.col("action") == "drop").groupBy(utc_day(F.col("ts")).alias("day"), "src_ip").agg(
        F.count("*").alias("n_dropped"), F.sum("bytes").alias("n_bytes")
    )
    w = Window.partitionBy("day").orderBy(F.col("n_dropped").desc(), F.col("src_ip").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "src_ip", "n_dropped", "n_bytes")


def version_rule_hits(published: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Records that each rule of each version decided: version_id, sid, action, n_hits (0 without any)."""
    hits = verdicts.where(F.col("sid").isNotNull()).groupBy("version_id", "sid").agg(F.count("*").alias("n_hits"))
    return published.select("version_id", "sid", "action").join(hits, ["version_id", "sid"], "left").fillna(0, ["n_hits"])


def sid_range_utilisation(generated: DataFrame, local: DataFrame, sid_ranges: DataFrame) -> DataFrame:
    """Per owner: capacity of its range and the distinct generated, local and overall ids in it.

    ``generated`` and ``local`` have a column sid. Only the id counts, not whose rule it is. Ranges without
    rules show 0; the share of a range without room is NULL.
    """
    ids = generated.select("sid", F.lit(True).alias("made")).unionByName(local.select("sid", F.lit(False).alias("made")))
    ids = ids.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.max("made").alias("made"), F.max(~F.col("made")).alias("own"))
    used = ranges_holding(ids, "sid", sid_ranges).groupBy("owner").agg(
        F.count_if("made").alias("_made"), F.count_if("own").alias("_own"), F.count("*").alias("_used")
    )
    capacity = F.col("hi") - F.col("lo") + 1

    def n(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return sid_ranges.join(used, "owner", "left").select(
        "owner",
        capacity.alias("capacity"),
        n("_made").alias("n_generated"),
        n("_own").alias("n_local"),
        n("_used").alias("n_used"),
        F.when(capacity >= 1, n("_used") / capacity).alias("used_share"),
    )
