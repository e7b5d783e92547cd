"""Named address and port groups, and resolution of rule address/port fields.

A value is ``any``, a single item, or a comma list of items (optionally in
brackets, spaces allowed). Items are an IPv4 host or CIDR (addresses), a port,
``a:b``, ``a:`` or ``:b`` (ports), or ``$NAME``. Negated items (``!``) are
reported as unsupported.

Only the group table is resolved iteratively (one join per nesting level);
every other value then needs a single lookup into the resolved groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions import ipv4
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.text import strip_ws
from feedwarden.storage import materialize

GROUP_ROWS = 100_000
MAX_PORT = 65535
RANGE_TYPE = "array<struct<lo:bigint,hi:bigint>>"


def value_items(value: Column) -> Column:
    """Items of a value: brackets removed, split on commas, trimmed, blanks dropped."""
    flat = F.regexp_replace(value, r"[\[\]]", "")
    return F.filter(F.transform(F.split(flat, ","), strip_ws), lambda s: s != "")


def item_range(kind: Column, item: Column) -> Column:
    """struct(lo, hi) of a literal item, NULL when the item is not valid for its kind."""
    parts = F.split(item, "/", -1)
    addr = F.get(parts, 0)
    plen = F.when(
        (F.size(parts) == 1) & ipv4.is_strict_host(item), F.lit(32)
    ).when(
        (F.size(parts) == 2) & ipv4.is_strict_host(addr), ipv4.mask_text_prefix(F.get(parts, 1))
    )
    lo_addr = ipv4.network_of(ipv4.quad_to_long(addr), plen)
    address = F.when(
        plen.isNotNull(),
        F.struct(lo_addr.alias("lo"), (lo_addr + ipv4.block_size(plen) - 1).alias("hi")),
    )
    m = F.regexp_extract(item, r"^([0-9]{0,5})(:?)([0-9]{0,5})$", 0)
    a = F.regexp_extract(item, r"^([0-9]{0,5})(:?)([0-9]{0,5})$", 1)
    colon = F.regexp_extract(item, r"^([0-9]{0,5})(:?)([0-9]{0,5})$", 2)
    b = F.regexp_extract(item, r"^([0-9]{0,5})(:?)([0-9]{0,5})$", 3)
    lo_p = F.when(a == "", F.lit(0)).otherwise(a.try_cast("bigint"))
    hi_p = F.when(colon == "", lo_p).when(b == "", F.lit(MAX_PORT)).otherwise(b.try_cast("bigint"))
    port_ok = (m != "") & ((a != "") | (b != "")) & ~((colon == "") & (a == ""))
    port_ok = port_ok & (lo_p <= hi_p) & (hi_p <= MAX_PORT)
    port = F.when(port_ok, F.struct(lo_p.cast("bigint").alias("lo"), hi_p.cast("bigint").alias("hi")))
    return F.when(kind == "address", address).otherwise(port)


def _classified_items(df: DataFrame, kind_col: str, value_col: str, keys: list[str]) -> DataFrame:
    """Explode a value into items and classify each: ref, any, negated, range or invalid."""
    items = df.select(*keys, F.col(kind_col).alias("_kind"), F.explode_outer(value_items(F.col(value_col))).alias("item"))
    return items.select(
        *keys,
        "_kind",
        "item",
        F.when(F.col("item").startswith("$"), F.substring(F.col("item"), 2, 1 << 20)).alias("ref"),
        (F.lower(F.col("item")) == "any").alias("is_any"),
        F.col("item").startswith("!").alias("negated"),
        item_range(F.col("_kind"), F.col("item")).alias("rng"),
    )


def _summarise(items: DataFrame, keys: list[str]) -> DataFrame:
    """Fold classified (and dereferenced) items into status and sorted ranges per key."""
    agg = items.groupBy(*keys).agg(
        F.max(F.col("unresolved").cast("int")).alias("_unres"),
        F.max(F.col("negated").cast("int")).alias("_neg"),
        F.max(F.col("invalid").cast("int")).alias("_inv"),
        F.max(F.col("is_any").cast("int")).alias("_any"),
        F.array_sort(F.array_distinct(F.collect_list("rng"))).alias("_ranges"),
    )
    status = (
        F.when(F.col("_unres") == 1, "unresolved")
        .when(F.col("_neg") == 1, "unsupported")
        .when(F.col("_inv") == 1, "invalid")
        .when(F.col("_any") == 1, "any")
        .otherwise("ok")
    )
    return agg.select(
        *keys,
        status.alias("status"),
        F.when(status == "ok", F.col("_ranges")).cast(RANGE_TYPE).alias("ranges"),
    )


def all_references(direct: DataFrame) -> DataFrame:
    """Every (root, ref) linked by one reference or a chain of them, from the ``direct`` ones.

    The length of the chains followed doubles each time, so a chain or loop of a thousand
    groups takes about ten steps.
    """
    hop = reach = materialize(direct.select("root", "ref").distinct(), "references")
    size = reach.count()
    while size:
        onward = bounded_broadcast(hop.select(F.col("root").alias("_via"), F.col("ref").alias("_to")), GROUP_ROWS)

        def extended(pairs: DataFrame, onward: DataFrame = onward) -> DataFrame:
            return pairs.join(onward, F.col("ref") == F.col("_via")).select("root", F.col("_to").alias("ref"))

        longer = materialize(reach.unionByName(extended(reach)).distinct(), "references")
        found = longer.count()
        if found == size:
            break
        hop = materialize(extended(hop).distinct(), "references")
        reach, size = longer, found
    return reach


def address_group_expand(groups: DataFrame) -> DataFrame:
    """Resolve every named group, following nested ``$NAME`` references.

    A group holds its own items and those of every group it refers to, directly or not. It is
    unresolved if one of these names is unknown or part of a loop.
    """
    own = groups.select(F.col("name").alias("root"), F.col("kind").alias("_kind"), "value")
    direct = _classified_items(own, "_kind", "value", ["root"]).where(F.col("ref").isNotNull())
    reach = all_references(direct)
    values = bounded_broadcast(groups.select(F.col("name").alias("ref"), "value"), GROUP_ROWS)
    kinds = bounded_broadcast(own.select("root", "_kind"), GROUP_ROWS)
    referred = reach.join(values, "ref").join(kinds, "root").select("root", "_kind", "value")
    items = _classified_items(own.unionByName(referred), "_kind", "value", ["root"])
    done = items.where(F.col("ref").isNull()).drop("ref").withColumn("unresolved", F.lit(False))

    loops = reach.where(F.col("root") == F.col("ref")).select("ref")
    unknown = reach.select("ref").distinct().join(values, "ref", "left_anti")
    broken = bounded_broadcast(loops.unionByName(unknown), GROUP_ROWS)
    unresolved = reach.join(broken, "ref", "left_semi").select("root").distinct().withColumn("unresolved", F.lit(True))
    done = done.unionByName(unresolved, allowMissingColumns=True)
    done = done.withColumn(
        "invalid",
        ~F.col("unresolved")
        & F.col("rng").isNull()
        & ~F.col("is_any")
        & ~F.col("negated")
        & F.col("item").isNotNull(),
    )
    summary = _summarise(done, ["root"]).withColumnRenamed("root", "name")
    resolved = groups.select("name", "kind").join(summary, "name", "left").select(
        "name", "kind", F.coalesce("status", F.lit("invalid")).alias("status"), "ranges"
    )
    # Reused by every rule and traffic lookup: pin it once.
    return materialize(resolved)


def resolve_values(
    df: DataFrame, keys: list[str], kind_col: str, value_col: str, resolved_groups: DataFrame
) -> DataFrame:
    """Resolve arbitrary values (rule fields) against already-resolved groups.

    Returns one row per key with ``status`` and ``ranges``. A reference takes
    the referenced group's status; its ranges are merged into the value's own.
    """
    items = _classified_items(df, kind_col, value_col, keys)
    g = bounded_broadcast(
        resolved_groups.select(
            F.col("name").alias("_g"), F.col("status").alias("_gs"), F.col("ranges").alias("_gr")
        ),
        GROUP_ROWS,
    )
    j = items.join(g, items.ref == g._g, "left")
    is_ref = F.col("ref").isNotNull()
    j = j.select(
        *keys,
        "item",
        (is_ref & (F.col("_g").isNull() | (F.col("_gs") == "unresolved"))).alias("unresolved"),
        (F.col("negated") | (is_ref & (F.col("_gs") == "unsupported"))).alias("negated"),
        (F.col("is_any") | (is_ref & (F.col("_gs") == "any"))).alias("is_any"),
        (
            (~is_ref & F.col("rng").isNull() & ~F.col("is_any") & ~F.col("negated") & F.col("item").isNotNull())
            | (is_ref & (F.col("_gs") == "invalid"))
        ).alias("invalid"),
        F.when(is_ref & (F.col("_gs") == "ok"), F.col("_gr"))
        .when(~is_ref & F.col("rng").isNotNull(), F.array("rng"))
        .alias("_rs"),
    )
    j = j.select(*keys, "unresolved", "negated", "is_any", "invalid", F.explode_outer("_rs").alias("rng"))
    return _summarise(j, keys)
