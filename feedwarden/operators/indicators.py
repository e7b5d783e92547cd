"""Feed-line cleaning, IPv4 validation, de-duplication, capping and numbering.

All validation is expressed with native column functions in one narrow pass
over the lines; the only shuffles are the per-source de-duplication and the
per-source ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions import ipv4
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.text import first_word, strip_ws
from feedwarden.functions.numbering import number_rows

INDICATOR_COLUMNS = ["source", "indicator", "is_cidr", "prefix_len", "lo", "hi"]
# Above this cap the per-source top-k no longer runs as a map-side group limit,
# so ranking switches to the range-partitioned numbering.
WINDOW_LIMIT_MAX = 1000
CATALOGUE_ROWS = 10_000


def classify_lines(scanned: DataFrame) -> DataFrame:
    """Classify every scanned feed line in one narrow pass.

    Adds ``status`` (skipped, rejected or valid), ``token``, ``reason`` (for
    rejected lines: empty_first_field, bad_mask or bad_address) and, for valid
    lines, the indicator columns.
    """
    stripped = strip_ws(F.col("line"))
    df = scanned.withColumn("_s", stripped)
    skipped = (F.col("_s") == "") | F.col("_s").startswith("#")
    has_sep = F.col("_s").contains(",") | F.col("_s").contains(" ")
    token = F.when(has_sep, first_word(F.substring_index(F.col("_s"), ",", 1))).otherwise(
        F.col("_s")
    )
    df = df.withColumn("_skipped", skipped).withColumn(
        "token", F.when(~skipped, F.when(token != "", token))
    )

    tok = F.col("token")
    host_ok = ipv4.is_strict_host(tok)
    parts = F.split(tok, "/", -1)
    one_slash = F.size(parts) == 2
    addr_text = F.get(parts, 0)
    mask_text = F.get(parts, 1)
    addr_ok = one_slash & ipv4.is_strict_host(addr_text)
    plen = F.when(addr_ok, ipv4.mask_text_prefix(mask_text))
    df = df.withColumn("_host", host_ok).withColumn("_plen", plen)

    net_lo = ipv4.network_of(ipv4.quad_to_long(addr_text), F.col("_plen"))
    df = df.withColumn(
        "_lo",
        F.when(F.col("_host"), ipv4.quad_to_long(tok)).when(F.col("_plen").isNotNull(), net_lo),
    )
    valid = F.col("_host") | F.col("_plen").isNotNull()
    status = F.when(F.col("_skipped"), "skipped").when(valid, "valid").otherwise("rejected")
    reason = (
        F.when(F.col("_skipped") | valid, None)
        .when(tok.isNull(), "empty_first_field")
        .when(addr_ok, "bad_mask")
        .otherwise("bad_address")
    )
    prefix_len = F.when(F.col("_host"), F.lit(32)).otherwise(F.col("_plen")).cast("int")
    return (
        df.withColumn("status", status)
        .withColumn("reason", reason)
        .withColumn("is_cidr", F.when(valid, ~F.col("_host")))
        .withColumn("prefix_len", F.when(valid, prefix_len))
        .withColumn("lo", F.when(valid, F.col("_lo")))
        .withColumn(
            "hi", F.when(valid, F.col("_lo") + ipv4.block_size(prefix_len) - 1)
        )
        .withColumn(
            "indicator",
            F.when(F.col("_host"), tok).when(
                F.col("_plen").isNotNull(),
                F.concat(ipv4.long_to_quad(F.col("_lo")), F.lit("/"), F.col("_plen").cast("string")),
            ),
        )
        .drop("_s", "_skipped", "_host", "_plen", "_lo")
    )


def feed_clean_lines(scanned: DataFrame) -> DataFrame:
    """One candidate token per surviving line (blanks, comments and leading commas dropped)."""
    c = classify_lines(scanned)
    return c.where(F.col("token").isNotNull()).select("source", "file", "line_no", "token")


def _valid(scanned: DataFrame, cidr: bool) -> DataFrame:
    c = classify_lines(scanned)
    return c.where((F.col("status") == "valid") & (F.col("is_cidr") == F.lit(cidr))).select(
        "source", "file", "line_no", "indicator", "is_cidr", "prefix_len", "lo", "hi"
    )


def indicator_hosts(scanned: DataFrame) -> DataFrame:
    """Lines whose token is a strict IPv4 host, with its numeric value (repeats kept)."""
    return _valid(scanned, False)


def indicator_networks(scanned: DataFrame) -> DataFrame:
    """Lines whose token is address/mask, rewritten as network/length (repeats kept)."""
    return _valid(scanned, True)


def valid_indicators(scanned: DataFrame) -> DataFrame:
    """Hosts and networks together, one row per accepted line."""
    c = classify_lines(scanned)
    return c.where(F.col("status") == "valid").select(
        "source", "file", "line_no", "indicator", "is_cidr", "prefix_len", "lo", "hi"
    )


def indicator_dedup(scanned: DataFrame) -> DataFrame:
    """Distinct canonical indicators per source; no merging of overlapping ranges.

    Only the columns ``source`` and ``line`` of ``scanned`` are needed.
    """
    valid = classify_lines(scanned).where(F.col("status") == "valid")
    return valid.select(*INDICATOR_COLUMNS).dropDuplicates(["source", "indicator"])


def rank_indicators(dedup: DataFrame, max_rules: int | None = 1000) -> DataFrame:
    """Number each source's indicators 1, 2, ... by (lo, prefix_len, is_cidr).

    With a small cap this is a per-source top-k window, which Spark runs as a
    partial group limit before the shuffle. Without a cap (or a very large one)
    a single source could be too big for one task, so the rows are
    range-partitioned on the sort key, numbered within each partition, and
    shifted by the counts of the partitions before them.
    """
    order = ["lo", "prefix_len", "is_cidr"]
    if max_rules is not None and max_rules <= WINDOW_LIMIT_MAX:
        w = Window.partitionBy("source").orderBy(*order)
        ranked = dedup.withColumn("rank", F.row_number().over(w))
        return ranked.where(F.col("rank") <= max_rules)

    ranked = number_rows(dedup, order, ["source"], name="rank")
    if max_rules is not None:
        ranked = ranked.where(F.col("rank") <= max_rules)
    return ranked


def indicator_cap(dedup: DataFrame, max_rules: int | None = 1000) -> DataFrame:
    """Keep at most ``max_rules`` indicators per source, lowest addresses first."""
    return rank_indicators(dedup, max_rules).select(*INDICATOR_COLUMNS, F.col("rank").cast("int"))


def rule_assign_sids(capped: DataFrame, sources: DataFrame) -> DataFrame:
    """sid = base_sid + rank - 1, so each source's lowest indicator gets base_sid."""
    base = bounded_broadcast(sources.select("source", "base_sid"), CATALOGUE_ROWS)
    return capped.join(base, "source").withColumn(
        "sid", (F.col("base_sid") + F.col("rank") - 1).cast("bigint")
    ).drop("base_sid")
