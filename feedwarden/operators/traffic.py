"""Matching recorded traffic against IoC and policy rules, and deciding verdicts.

The range join is the one plan shaped by hand. A rule is indexed under the header
field that fewest records share, as one or more keys (kind, value):

- the aligned source blocks it names: (prefix length, first address)
- the destination blocks it names, alone or together with the destination port
- its destination or source ports
- its protocol, if it names neither addresses nor a few ports
- nothing at all: the wildcard, which every record meets

A record probes the index once per kind that occurs in the rule set, with its own
addresses masked to the block length of that kind. That is an equi-join, so it plans as a
broadcast hash join (or a shuffle join when the index outgrows the broadcast
bound). It returns the few rules that share the record's most telling field; the
rest of their header (protocol, other addresses, ports) is then checked on those.

Many rules share one header, such as all those for web traffic to the protected servers, and hold
the same records. So an index is first reduced to one row per key and header: for verdicts with
the strongest rule, for matches with the list of rules. A record then meets as many
rows as there are different headers, however many rules the set has.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.catalog import GENERATED_RULE_FILE
from feedwarden.functions import ipv4
from feedwarden.functions.joins import bounded_broadcast, within_rows
from feedwarden.functions.lookup import in_ranges, small_rows
from feedwarden.operators.owners import attribute_sids
from feedwarden.storage import materialize

TRAFFIC_COLUMNS = [
    "record_id",
    "ts",
    "received_at",
    "sensor",
    "queue_id",
    "src_ip",
    "src_port",
    "dest_ip",
    "dest_port",
    "proto",
    "app_proto",
    "bytes",
    "pkts",
]
VERDICT_TRAFFIC_COLUMNS = [
    "record_id",
    "ts",
    "src_ip",
    "src_port",
    "dest_ip",
    "dest_port",
    "proto",
    "app_proto",
    "bytes",
]
# Largest rule index hinted for broadcast; beyond it the join shuffles.
INDEX_BROADCAST_ROWS = 2_000_000

# Kinds of index keys. A kind of 0 to 32 is the length of a source block; those for
# destination blocks are the base less the length of the block.
ANY_BLOCK = -1
PORT_BLOCK = -2
SOURCE_PORT_BLOCK = -3
PROTOCOL_BLOCKS = {"tcp": -4, "udp": -5, "icmp": -6, "http": -7}
DEST_BLOCK = -100
DEST_PORT_BLOCK = -200
# Rules covering at most this many ports may be keyed by port.
PORT_KEY_MAX = 64
# A port tells records apart about as well as this many bits of an address.
PORT_BITS = 16
# Keys shared by many records: everything but source blocks of at least this length.
BROAD_BLOCK = 16
# Range lists up to this length are compared one range after the other.
COMPARED_RANGES = 4
# More than any value of an index key: a block's first address together with a port.
_KIND_SPAN = 1 << 49
# What decides in an index whether a record is held.
HEADER_COLUMNS = ["plen", "key", "rule_proto", "src_ranges", "dest_ranges", "src_ports", "dest_ports"]


# ---------------------------------------------------------------- records


def traffic_dedup(records: DataFrame) -> DataFrame:
    """One row per record_id with its (identical) columns and the number of copies."""
    cols = [c for c in TRAFFIC_COLUMNS if c != "record_id"]
    return records.groupBy("record_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count("*").cast("int").alias("n_copies")
    ).select(*TRAFFIC_COLUMNS, "n_copies")


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each record_id once; only ``columns`` are carried through the shuffle."""
    cols = columns or TRAFFIC_COLUMNS
    if "record_id" not in cols:
        cols = ["record_id", *cols]
    return records.select(*cols).dropDuplicates(["record_id"])


def traffic_scope(records: DataFrame, hosts: list[str] | None) -> DataFrame:
    """Records to or from one of ``hosts`` (exact text); all records when no list is given."""
    if not hosts:
        return records
    return records.where(F.col("src_ip").isin(*hosts) | F.col("dest_ip").isin(*hosts))


def home_ranges(resolved_groups: DataFrame, name: str = "HOME_NET") -> list[tuple[int, int]]:
    """Inclusive numeric ranges of the protected network (a single configuration entry)."""
    rows = small_rows(resolved_groups.where(F.col("name") == name).select("status", "ranges"), 1)
    if not rows:
        return []
    row = rows[0]
    if row["status"] == "any":
        return [(0, ipv4.ALL_ONES)]
    return [(r["lo"], r["hi"]) for r in (row["ranges"] or [])]


def in_home(addr_text: Column, ranges: list[tuple[int, int]]) -> Column:
    return in_ranges(ipv4.quad_to_long(addr_text), ranges)


def traffic_home_net(records: DataFrame, ranges: list[tuple[int, int]]) -> DataFrame:
    """Per distinct record: whether source and destination lie in the protected network."""
    d = distinct_records(records, ["record_id", "src_ip", "dest_ip"])
    return d.select(
        "record_id",
        "src_ip",
        "dest_ip",
        in_home(F.col("src_ip"), ranges).alias("src_home"),
        in_home(F.col("dest_ip"), ranges).alias("dest_home"),
    )


def with_match_keys(records: DataFrame) -> DataFrame:
    """Numeric addresses and normalised protocol names used by the matchers."""
    return (
        records.withColumn("_src", ipv4.quad_to_long(F.col("src_ip")))
        .withColumn("_dst", ipv4.quad_to_long(F.col("dest_ip")))
        .withColumn("_proto", F.lower("proto"))
        .withColumn("_app", F.lower("app_proto"))
    )


# ---------------------------------------------------------------- rule index


def ioc_rule_index(generated: DataFrame, home: list[tuple[int, int]], file_priority: int | None) -> DataFrame:
    """Index rows for generated drop rules: the indicator's block, inbound to HOME_NET."""
    blocks = generated
    home_arr = F.array(
        *[F.struct(F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi")) for lo, hi in home]
    ) if home else F.array().cast("array<struct<lo:bigint,hi:bigint>>")
    return blocks.select(
        F.col("prefix_len").alias("plen"),
        F.col("lo").alias("key"),
        "sid",
        F.lit("drop").alias("action"),
        F.lit(file_priority).cast("int").alias("file_priority"),
        F.lit(GENERATED_RULE_FILE).alias("file"),
        F.lit("ioc").alias("kind"),
        "source",
        "indicator",
        F.lit("ip").alias("rule_proto"),
        F.lit(None).cast("array<struct<lo:bigint,hi:bigint>>").alias("src_ranges"),
        home_arr.alias("dest_ranges"),
        F.lit(None).cast("array<struct<lo:bigint,hi:bigint>>").alias("src_ports"),
        F.lit(None).cast("array<struct<lo:bigint,hi:bigint>>").alias("dest_ports"),
    )


def policy_rule_index(published: DataFrame) -> DataFrame:
    """Index rows for the evaluable published rules other than generated drop rules."""
    return rule_index(published.where(~((F.col("file") == GENERATED_RULE_FILE) & (F.col("action") == "drop"))))


def rule_index(published: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Index rows for the evaluable rules, with the columns ``carried`` along."""
    # Addresses that the key already settles are not checked again, so a long list of
    # blocks is not copied to the key of each block.
    kind = F.col("_key.plen")
    return published.where("evaluable").select("*", F.explode(_rule_keys()).alias("_key")).select(
        kind.alias("plen"),
        F.col("_key.key").alias("key"),
        "sid",
        "action",
        "file_priority",
        "file",
        F.lit("policy").alias("kind"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("indicator"),
        F.col("proto").alias("rule_proto"),
        F.when(kind < 0, F.col("src_ranges")).alias("src_ranges"),
        F.when(kind > DEST_BLOCK, F.col("dest_ranges")).alias("dest_ranges"),
        "src_ports",
        "dest_ports",
        *carried,
    )


def rules_by_header(index: DataFrame, *found: Column, by: Sequence[str] = ()) -> DataFrame:
    """The index with one row per key and header, and the aggregates ``found`` of the rules that share them.

    ``by`` names further columns in which the rules of a row have to be equal.
    """
    return index.groupBy(*HEADER_COLUMNS, *by).agg(*found)


def deciding_index(index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The index for verdicts: ``code`` is the strongest pass or drop rule of each header."""
    return rules_by_header(index.where(F.col("action").isin("pass", "drop")), F.min(candidate_code()).alias("code"), by=by)


def _key(kind: Column | int, value: Column | int) -> Column:
    kind, value = (x if isinstance(x, Column) else F.lit(x) for x in (kind, value))
    return F.struct(kind.cast("int").alias("plen"), value.cast("bigint").alias("key"))


def _rule_keys() -> Column:
    """Index keys of a rule, by the field that tells most records apart. A record has at most one of them."""

    def block_length(r: Column) -> Column:
        return ipv4.range_prefix(r["lo"], r["hi"])

    def bits(ranges: str) -> Column:
        """Length of the widest block named; 0 for any address."""
        return F.coalesce(F.array_min(F.transform(ranges, block_length)), F.lit(0))

    def few_ports(ranges: str) -> Column:
        width = F.aggregate(ranges, F.lit(0).cast("bigint"), lambda acc, r: acc + r["hi"] - r["lo"] + 1)
        return F.coalesce(width <= PORT_KEY_MAX, F.lit(False))

    def ports(ranges: str) -> Column:
        return F.array_distinct(F.flatten(F.transform(ranges, lambda r: F.sequence(r["lo"], r["hi"]))))

    def outermost(ranges: str) -> Column:
        """Without the blocks that lie inside another one of the list."""
        wider = F.col(ranges)
        return F.filter(ranges, lambda r: ~F.exists(wider, lambda w: (w["lo"] <= r["lo"]) & (r["hi"] <= w["hi"]) & (w != r)))

    def with_ports(r: Column) -> Column:
        return F.transform(ports("dest_ports"), lambda p: _key(DEST_PORT_BLOCK - block_length(r), _block_and_port(r["lo"], p)))

    to_ports, from_ports = few_ports("dest_ports"), few_ports("src_ports")
    others = bits("dest_ranges") + F.when(to_ports, PORT_BITS).otherwise(0)
    by_source = F.col("src_ranges").isNotNull() & (bits("src_ranges") >= others)
    keys = F.when(by_source, F.transform(outermost("src_ranges"), lambda r: _key(block_length(r), r["lo"])))
    to_blocks = F.col("dest_ranges").isNotNull()
    keys = keys.when(to_blocks & to_ports, F.flatten(F.transform(outermost("dest_ranges"), with_ports)))
    keys = keys.when(to_blocks, F.transform(outermost("dest_ranges"), lambda r: _key(DEST_BLOCK - block_length(r), r["lo"])))
    keys = keys.when(to_ports, F.transform(ports("dest_ports"), lambda p: _key(PORT_BLOCK, p)))
    keys = keys.when(from_ports, F.transform(ports("src_ports"), lambda p: _key(SOURCE_PORT_BLOCK, p)))
    for name, kind in PROTOCOL_BLOCKS.items():
        keys = keys.when(F.col("proto") == name, F.array(_key(kind, 0)))
    return keys.otherwise(F.array(_key(ANY_BLOCK, ANY_BLOCK)))


def _block_and_port(block: Column, port: Column) -> Column:
    return block * F.lit(1 << 16) + port


def _ranges_hold(ranges: Column, value: Column, longest: int) -> Column:
    """NULL ranges mean any (matching every value); otherwise the value must lie in one.

    If no list has more than a few ranges (``longest``), plain comparisons keep the join in generated code.
    """

    def inside(r: Column) -> Column:
        return (value >= r["lo"]) & (value <= r["hi"])

    if longest > COMPARED_RANGES:
        return ranges.isNull() | (value.isNotNull() & F.exists(ranges, inside))
    found = ranges.isNull()
    for i in range(longest):
        found = found | F.coalesce(inside(F.get(ranges, i)), F.lit(False))
    return found


def _slot(table: DataFrame) -> Column:
    """Kind and value of an index key as a single number, which joins look up faster than two."""
    return table.plen.cast("bigint") * F.lit(_KIND_SPAN) + table.key


def _probed(records: DataFrame, kinds: list[int]) -> DataFrame:
    """Each record once per kind of index key, with its own value for that kind.

    A record without the field a kind asks for has no
    row for it; the wildcard row is always there.
    """
    probes = [_key(ANY_BLOCK, ANY_BLOCK), *[_key(kind, _record_value(kind)) for kind in kinds]]
    found = with_match_keys(records).select("*", F.explode(F.array(*probes)).alias("_k"))
    return found.select("*", "_k.plen", "_k.key").drop("_k").where(F.col("key").isNotNull())


def _record_value(kind: int) -> Column:
    """What a record looks up under ``kind``."""
    port = F.col("dest_port").cast("bigint")
    if kind >= 0:
        return ipv4.network_of(F.col("_src"), F.lit(kind))
    if kind <= DEST_PORT_BLOCK:
        return _block_and_port(ipv4.network_of(F.col("_dst"), F.lit(DEST_PORT_BLOCK - kind)), port)
    if kind <= DEST_BLOCK:
        return ipv4.network_of(F.col("_dst"), F.lit(DEST_BLOCK - kind))
    if kind == PORT_BLOCK:
        return port
    if kind == SOURCE_PORT_BLOCK:
        return F.col("src_port").cast("bigint")
    name = next(n for n, k in PROTOCOL_BLOCKS.items() if k == kind)
    return F.when(F.col("_app" if name == "http" else "_proto") == name, 0)


def _header_holds(longest: int) -> Column:
    proto_ok = (
        (F.col("rule_proto") == "ip")
        | (F.col("rule_proto").isin("tcp", "udp", "icmp") & (F.col("rule_proto") == F.col("_proto")))
        | ((F.col("rule_proto") == "http") & (F.col("_app") == "http"))
    )
    return (
        F.coalesce(proto_ok, F.lit(False))
        & _ranges_hold(F.col("src_ranges"), F.col("_src"), longest)
        & _ranges_hold(F.col("dest_ranges"), F.col("_dst"), longest)
        & _ranges_hold(F.col("src_ports"), F.col("src_port").cast("bigint"), longest)
        & _ranges_hold(F.col("dest_ports"), F.col("dest_port").cast("bigint"), longest)
    )


def index_block_lengths(index: DataFrame) -> list[int]:
    """Distinct key kinds in a rule index other than the wildcard: at most 33 block
    lengths for each of source, destination, and destination with port, and six others."""
    return sorted(
        r["plen"] for r in index.select("plen").distinct().collect() if r["plen"] != ANY_BLOCK
    )


def match_rules(records: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Every (record, rule) pair where the rule's header holds the record.

    With ``how="left"`` every record has one more row, that of its wildcard probe, whose other
    rule columns are NULL, so a later aggregation sees every record. The index is
    size-checked before it is broadcast.
    """
    sizes = F.greatest(F.lit(0), *[F.size(c) for c in HEADER_COLUMNS[3:]])
    kinds, longest = index.agg(F.collect_set("plen"), F.coalesce(F.max(sizes), F.lit(0))).first()
    probed = _probed(records, sorted(set(kinds) - {ANY_BLOCK}))
    small = within_rows(index, INDEX_BROADCAST_ROWS)
    # An index row that every record meets gives the extra row, so probes without a rule
    # are dropped where they are looked up, instead of leaving a row each.
    with_default = index.unionByName(_default_row(index)) if how == "left" else index
    if small:
        return _join_index(probed, F.broadcast(with_default), longest)
    # Too large to broadcast: narrow source blocks shuffle, but the wildcard, common
    # ports and short prefixes would send much of the traffic to one task, so these
    # probes meet their (separately size-checked) rules through their own join.
    is_broad = F.col("plen") < BROAD_BLOCK
    broad = bounded_broadcast(with_default.where(is_broad), INDEX_BROADCAST_ROWS)
    return _join_index(probed.where(is_broad), broad, longest).unionByName(
        _join_index(probed.where(~is_broad), index.where(~is_broad), longest)
    )


def _default_row(index: DataFrame) -> DataFrame:
    """One row in the shape of ``index`` that holds every record and names no rule."""
    known = {"plen": ANY_BLOCK, "key": ANY_BLOCK, "rule_proto": "ip"}
    return index.sparkSession.range(1).select(*[F.lit(known.get(f.name)).cast(f.dataType).alias(f.name) for f in index.schema])


def _join_index(probed: DataFrame, idx: DataFrame, longest: int) -> DataFrame:
    held = (_slot(probed) == _slot(idx)) & _header_holds(longest)
    return probed.join(idx, held).drop("plen", "key", "_src", "_dst", "_proto", "_app")


def indicator_block_index(dedup: DataFrame) -> DataFrame:
    """Plain block index of indicators: (plen, key) -> (source, indicator)."""
    return dedup.select(
        F.col("prefix_len").alias("plen"), F.col("lo").alias("key"), "source", "indicator"
    )


def listed_addresses(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """(address, source, indicator): each distinct address of a one-column table with every block that holds it.

    Traffic has far fewer addresses than records, so jobs that only ask who is listed look up addresses.
    """
    values = addresses.toDF("address").distinct().withColumn("_value", ipv4.quad_to_long(F.col("address")))
    probes = [_key(ANY_BLOCK, ANY_BLOCK), *[_key(n, ipv4.network_of(F.col("_value"), F.lit(n))) for n in index_block_lengths(index)]]
    probed = values.where(F.col("_value").isNotNull()).select("address", F.inline(F.array(*probes)))
    return probed.join(bounded_broadcast(index), ["plen", "key"]).select("address", "source", "indicator")


MATCH_COLUMNS = ["record_id", "src_ip", "dest_ip", "src_port", "dest_port", "proto", "app_proto"]


def traffic_ioc_match(records: DataFrame, ioc_index: DataFrame) -> DataFrame:
    """(record_id, sid, source, indicator) for each IoC rule holding an inbound record's source.

    Repeated deliveries are removed first, which deals the records out by id, so the
    pairs need no shuffle of their own.
    """
    return (
        match_rules(distinct_records(records, MATCH_COLUMNS), ioc_index)
        .select("record_id", "sid", "source", "indicator")
        .dropDuplicates(["record_id", "sid"])
    )


def traffic_policy_match(records: DataFrame, policy_index: DataFrame) -> DataFrame:
    """(record_id, sid, file, file_priority, action) for each matching non-IoC rule.

    A large rule set gives far more pairs than there are records. So they are only written out
    at the very end, from the list of rules behind each header, and never shuffled or kept.
    """
    rules = F.collect_set(F.struct("sid", "file", "file_priority", "action")).alias("rules")
    held = match_rules(distinct_records(records, MATCH_COLUMNS), rules_by_header(policy_index, rules))
    return held.select("record_id", F.inline("rules"))


def rule_match_counts(records: DataFrame, index: DataFrame) -> DataFrame:
    """(sid, n_matches): how many of the distinct ``records`` each rule holds, for rules that hold any.

    Records are counted per header and the counts are then given to its rules, so no list of pairs is built.
    """
    headers = rules_by_header(index, F.collect_set("sid").alias("sids"))
    headers = materialize(headers.withColumn("header", F.monotonically_increasing_id()), "rule-headers")
    held = match_rules(records.select(*MATCH_COLUMNS), headers.drop("sids")).groupBy("header").agg(F.count("*").alias("n"))
    rules = headers.select("header", F.explode("sids").alias("sid"))
    return rules.join(held, "header").groupBy("sid").agg(F.sum("n").alias("n_matches"))


# ---------------------------------------------------------------- verdicts


# A candidate rule as one decimal number, so that "pass before drop, then file priority,
# then sid" is a plain min() with a fixed-width aggregation buffer. There is room for
# every bigint sid and every int priority.
_INT_SPAN = 1 << 31
_DROP = 1 << 33
_SID_SPAN = Decimal(10**20)
_SID_SHIFT = Decimal(1 << 63)


def candidate_code() -> Column:
    """Packed (action rank, file priority, sid) of a deciding match, NULL otherwise."""
    rank = F.when(F.col("action") == "pass", F.lit(0)).otherwise(F.lit(_DROP)).cast("bigint")
    prio = F.coalesce(F.col("file_priority").cast("bigint"), F.lit(_INT_SPAN)) + F.lit(_INT_SPAN)
    code = (rank + prio).cast("decimal(11,0)") * F.lit(_SID_SPAN) + (F.col("sid").cast("decimal(20,0)") + F.lit(_SID_SHIFT))
    return F.when(F.col("sid").isNotNull() & F.col("action").isin("pass", "drop"), code)


def decode_verdict(code: Column) -> tuple[Column, Column]:
    """(action, sid) of a packed candidate; a NULL code is a default pass."""
    action = F.when(code >= F.lit(_SID_SPAN * _DROP), "drop").otherwise("pass")
    return action, (code % F.lit(_SID_SPAN) - F.lit(_SID_SHIFT)).cast("bigint")


def judged_records(records: DataFrame, deciding: DataFrame, columns: list[str]) -> DataFrame:
    """``columns``, action and sid of each distinct record, by the rules of a ``deciding_index``.

    Records are dealt out by id before they are matched. So all tasks have an equal share of that work,
    however the records are spread over files, and the copies of a record and its matches are already
    together. Grouping on the record's own columns, which are identical across copies,
    both removes the copies and picks the deciding rule without a second shuffle.
    """
    carried = list(dict.fromkeys(["record_id", *columns, *MATCH_COLUMNS]))
    matched = match_rules(records.select(*carried).repartition("record_id"), deciding, how="left")
    best = matched.groupBy(*carried).agg(F.min("code").alias("_code"))
    action, sid = decode_verdict(F.col("_code"))
    return best.select(*columns, action.alias("action"), sid.alias("sid"))


def traffic_verdict(records: DataFrame, index: DataFrame, sid_ranges: DataFrame, columns: list[str]) -> DataFrame:
    """One verdict per distinct record; no deciding match means pass with sid NULL.

    ``source`` is the owner of the rule by ``sid_ranges``.
    """
    verdicts = judged_records(records, materialize(deciding_index(index), "deciding-rules"), columns)
    return attribute_sids(verdicts, "sid", sid_ranges, "source", sids=index)
