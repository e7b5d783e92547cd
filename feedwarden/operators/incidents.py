"""Looking back at recorded traffic: what the engine did with it, and where listed addresses got to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions import ipv4
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.operators import traffic
from feedwarden.storage import materialize


def logged_outcomes(events: DataFrame) -> DataFrame:
    """What the engine's log says about each record: record_id, logged_action, logged_sids.

    ``events`` are decoded alert and drop events. A record counts as dropped if any of its events is a
    drop or was blocked.
    """
    dropped = (F.col("event_type") == "drop") | F.coalesce(F.col("alert_action") == "blocked", F.lit(False))
    return events.where(F.col("flow_id").isNotNull()).groupBy(F.col("flow_id").alias("record_id")).agg(
        F.when(F.max(dropped), "drop").otherwise("pass").alias("logged_action"),
        F.array_sort(F.collect_set("signature_id")).alias("logged_sids"),
    )


def contradicted_records(records: DataFrame, outcomes: DataFrame, index: DataFrame, sid_ranges: DataFrame) -> DataFrame:
    """Records whose logged outcome differs from the verdict of the rules in ``index``.

    Only records with an outcome are matched.
    """
    logged = records.select(*traffic.MATCH_COLUMNS).join(outcomes, "record_id")
    columns = ["record_id", "src_ip", "dest_ip", "logged_action", "logged_sids"]
    judged = traffic.traffic_verdict(logged, index, sid_ranges, columns)
    return judged.where(F.col("action") != F.col("logged_action")).select(
        "record_id", "src_ip", "dest_ip", F.col("action").alias("verdict_action"), F.col("sid").alias("verdict_sid"), "logged_action", "logged_sids"
    )


def indicator_block(indicator: Column) -> Column:
    """struct(prefix_len, lo) of a canonical indicator, a host or network/length."""
    parts = F.split(indicator, "/")
    length = F.coalesce(F.get(parts, 1).cast("int"), F.lit(32))
    return F.struct(length.alias("prefix_len"), ipv4.quad_to_long(F.get(parts, 0)).alias("lo"))


def blocks_holding(addresses: DataFrame, ip: str, blocks: DataFrame) -> DataFrame:
    """Each row of ``addresses`` once for every block (prefix_len, lo) that holds its ``ip``."""
    lengths = sorted({32} | {r[0] for r in blocks.select("prefix_len").distinct().collect()})
    address = ipv4.quad_to_long(F.col(ip))
    probes = [F.struct(F.lit(n).alias("prefix_len"), ipv4.network_of(F.col("_address"), F.lit(n)).alias("lo")) for n in lengths]
    probed = addresses.withColumn("_address", address).where(F.col("_address").isNotNull()).select("*", F.inline(F.array(*probes)))
    return probed.join(bounded_broadcast(blocks, traffic.INDEX_BROADCAST_ROWS), ["prefix_len", "lo"]).drop("_address", "prefix_len", "lo")


# ---------------------------------------------------------------- contacts before a listing


def contacts_before_listing(records: DataFrame, life: DataFrame, home: list[tuple[int, int]]) -> DataFrame:
    """Traffic between protected hosts and remote addresses before any feed listed the latter.

    ``life`` has source, indicator and first_seen. One row per home_ip and remote_ip. Addresses are parsed and
    looked up once, however much traffic they have. For that, the distinct ones and the pairs are written
    before they are filtered; otherwise the filters would be applied to every record.
    """
    seen = records.select(F.explode(F.array("src_ip", "dest_ip")).alias("remote_ip")).distinct()
    remote = materialize(seen, "traffic-addresses").where(~traffic.in_home(F.col("remote_ip"), home))
    listings = materialize(first_listings(remote, "remote_ip", life), "first-listings")

    def contact(home_ip: str, remote_ip: str, outbound: bool) -> Column:
        return F.struct(F.col(home_ip).alias("home_ip"), F.col(remote_ip).alias("remote_ip"), F.lit(outbound).alias("outbound"))

    sides = F.array(contact("src_ip", "dest_ip", True), contact("dest_ip", "src_ip", False))
    contacts = records.select("record_id", "ts", "bytes", F.inline(sides))
    early = contacts.join(bounded_broadcast(listings, traffic.INDEX_BROADCAST_ROWS), "remote_ip").where(F.col("ts") < F.col("listed_at"))
    # A record that is found from both sides has no protected host, so it doesn't matter which one stays.
    pairs = early.dropDuplicates(["record_id"]).groupBy("home_ip", "remote_ip").agg(
        F.first("listed_at").alias("listed_at"),
        F.first("sources").alias("sources"),
        F.count_if(~F.col("outbound")).alias("n_inbound"),
        F.count_if("outbound").alias("n_outbound"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return materialize(pairs, "early-contacts").where(traffic.in_home(F.col("home_ip"), home))


def first_listings(addresses: DataFrame, ip: str, life: DataFrame) -> DataFrame:
    """When each address was first listed, alone or in a range, and by which sources."""
    blocks = life.select(F.col("first_seen"), "source", indicator_block(F.col("indicator")).alias("b"))
    blocks = blocks.groupBy("b.prefix_len", "b.lo", "source").agg(F.min("first_seen").alias("first_seen"))
    # An address lies in one block of each length, so it has few listings.
    found = blocks_holding(addresses, ip, blocks).groupBy(ip).agg(F.collect_set(F.struct("first_seen", "source")).alias("_all"))
    first = F.array_min("_all")["first_seen"]
    names = F.transform(F.filter("_all", lambda x: x["first_seen"] == F.col("listed_at")), lambda x: x["source"])
    return found.withColumn("listed_at", first).select(ip, "listed_at", F.array_sort(F.array_distinct(names)).alias("sources"))


# ---------------------------------------------------------------- spread


def possible_steps(records: DataFrame, dropped: DataFrame, blocks: DataFrame, home: list[tuple[int, int]]) -> DataFrame:
    """Records that got through to a protected host from a listed address or another protected host.

    ``dropped`` has the record_id of records that the engine stopped, ``blocks`` the listed ranges. Columns: record_id, ts,
    from_ip, host_ip, listed (whether from_ip is).
    """
    inbound = records.where(traffic.in_home(F.col("dest_ip"), home)).select(
        "record_id", "ts", F.col("src_ip").alias("from_ip"), F.col("dest_ip").alias("host_ip")
    )
    through = inbound.join(dropped.select("record_id"), "record_id", "left_anti").dropDuplicates(["record_id"])
    listed = blocks_holding(through.select("from_ip").distinct(), "from_ip", blocks.select("prefix_len", "lo").distinct())
    listed = listed.distinct().withColumn("listed", F.lit(True))
    steps = through.join(bounded_broadcast(listed), "from_ip", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return steps.where(F.col("listed") | traffic.in_home(F.col("from_ip"), home))


def reached_hosts(steps: DataFrame) -> DataFrame:
    """The first record that reaches each host: host_ip, reached_at, record_id, from_ip, hops, entry_ip.

    A record from another host counts if that host was itself reached strictly before. Each pass follows the hosts
    whose time became earlier in the pass before, so there are about as many passes as the
    longest chain has hosts.
    """
    steps = materialize(steps, "spread-steps")
    arrival = F.struct("ts", "record_id", "from_ip", "listed")
    inner = steps.where(~F.col("listed"))
    reached = steps.where("listed").groupBy("host_ip").agg(F.min(arrival).alias("first"))
    reached = materialize(reached.withColumn("earlier", F.lit(True)), "spread-hosts")
    while not (front := reached.where("earlier")).isEmpty():
        sources = front.select(F.col("host_ip").alias("from_ip"), F.col("first.ts").alias("_since"))
        onward = inner.join(bounded_broadcast(sources), "from_ip").where(F.col("ts") > F.col("_since"))
        onward = onward.groupBy("host_ip").agg(F.min(arrival).alias("next"))
        both = reached.join(onward, "host_ip", "full")
        earlier = F.col("next").isNotNull() & (F.col("first").isNull() | (F.col("next.ts") < F.col("first.ts")))
        reached = materialize(both.select("host_ip", F.least("first", "next").alias("first"), earlier.alias("earlier")), "spread-hosts")
    return _with_chains(reached.select("host_ip", "first.*"))


def _with_chains(reached: DataFrame) -> DataFrame:
    """Add the number of hops and the listed address at the start of each host's chain.

    Each pass doubles the part of the chain that a host has seen.
    """
    via = F.when(~F.col("listed"), F.col("from_ip"))
    chains = reached.withColumn("via", via).withColumn("hops", F.lit(1)).withColumn("entry_ip", F.when(F.col("listed"), F.col("from_ip")))
    chains = materialize(chains, "spread-chains")
    while not chains.where("via is not null").isEmpty():
        up = chains.select(F.col("host_ip").alias("_host"), F.col("via").alias("_via"), F.col("hops").alias("_hops"), F.col("entry_ip").alias("_entry"))
        longer = chains.join(up, F.col("via") == F.col("_host"), "left")
        longer = longer.withColumn("hops", F.col("hops") + F.coalesce("_hops", F.lit(0))).withColumn("entry_ip", F.coalesce("entry_ip", "_entry"))
        chains = materialize(longer.withColumn("via", F.col("_via")).drop("_host", "_via", "_hops", "_entry"), "spread-chains")
    return chains.select("host_ip", F.col("ts").alias("reached_at"), "record_id", "from_ip", "hops", "entry_ip")
