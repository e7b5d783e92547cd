"""Merging rule files, switching off protocols, resolving variables, auditing and publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.catalog import GENERATED_RULE_FILE, PASS_SID_HI, PASS_SID_LO
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.operators.addresses import resolve_values
from feedwarden.sources.rules import RULE_COLUMNS, parse_rule_text

SMALL_ROWS = 100_000
MERGED_COLUMNS = [
    "file",
    "file_priority",
    "line_no",
    "action",
    "proto",
    "src",
    "src_port",
    "direction",
    "dest",
    "dest_port",
    "sid",
    "malformed",
    "evaluable",
    "text",
]


def listed_priorities(rule_files: DataFrame) -> DataFrame:
    """One row per listed file with its smallest priority (listing twice changes nothing)."""
    return rule_files.groupBy("file").agg(F.min("file_priority").cast("int").alias("file_priority"))


def with_generated_file(rule_files: DataFrame) -> DataFrame:
    """``rule_files`` with the generated file registered.

    A list that names it stays as it is. Otherwise the file is put before all others, one
    below their smallest priority (1 in an empty list).
    """
    named = F.coalesce(F.max(F.col("file") == GENERATED_RULE_FILE), F.lit(False))
    first = rule_files.agg(named.alias("_named"), F.min("file_priority").alias("_least")).where(~F.col("_named"))
    added = first.select(
        F.lit(GENERATED_RULE_FILE).alias("file"), F.coalesce(F.col("_least") - 1, F.lit(1)).cast("int").alias("file_priority")
    )
    return rule_files.select("file", "file_priority").unionByName(added)


def generated_rule_lines(assembled: DataFrame) -> DataFrame:
    """The generated rule set as lines of the generated rule file (line_no = seq)."""
    return assembled.select(
        F.lit(GENERATED_RULE_FILE).alias("file"),
        F.col("seq").cast("bigint").alias("line_no"),
        F.col("text"),
        F.col("source").alias("gen_source"),
    )


def ruleset_merge(scanned_files: DataFrame, assembled: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Listed rule files in priority order, with the generated file taken from ``assembled``.

    ``scanned_files`` is ``rule_scan`` output of the landed rule files. The
    result keeps every rule_scan column plus ``file_priority`` and, for the
    generated file, ``gen_source`` (the feed that produced a drop rule).
    """
    generated = parse_rule_text(generated_rule_lines(assembled)).select(*RULE_COLUMNS, "gen_source")
    landed = scanned_files.where(F.col("file") != GENERATED_RULE_FILE).withColumn(
        "gen_source", F.lit(None).cast("string")
    )
    prio = bounded_broadcast(listed_priorities(rule_files), SMALL_ROWS)
    return landed.unionByName(generated).join(prio, "file")


def disabled_protocols(app_protocols: DataFrame) -> DataFrame:
    """Lower-cased protocols switched off (enabled false, or detection explicitly false)."""
    off = (F.col("enabled") == F.lit(False)) | (F.col("detection_enabled") == F.lit(False))
    return app_protocols.where(off).select(F.lower("proto").alias("_off")).distinct()


def rule_filter_protocols(merged: DataFrame, app_protocols: DataFrame) -> DataFrame:
    """Drop rules whose protocol is switched off; malformed rows are kept."""
    off = bounded_broadcast(disabled_protocols(app_protocols), SMALL_ROWS)
    return merged.join(off, F.lower(merged.proto) == off._off, "left_anti")


def rule_resolve_variables(merged: DataFrame, resolved_groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Numeric ranges for each rule's four address and port fields; NULL means any.

    ``by`` names columns that tell several rule sets in one table apart, such as their version.
    """
    rules = merged.where(~F.col("malformed"))
    rule = [*by, "file", "line_no", "sid"]
    fields = F.explode(
        F.array(
            F.struct(F.lit("src").alias("field"), F.lit("address").alias("kind"), F.col("src").alias("value")),
            F.struct(F.lit("src_port").alias("field"), F.lit("port").alias("kind"), F.col("src_port").alias("value")),
            F.struct(F.lit("dest").alias("field"), F.lit("address").alias("kind"), F.col("dest").alias("value")),
            F.struct(F.lit("dest_port").alias("field"), F.lit("port").alias("kind"), F.col("dest_port").alias("value")),
        )
    )
    long = rules.select(*rule, fields.alias("f")).select(*rule, "f.field", "f.kind", "f.value")
    res = resolve_values(long, [*rule, "field"], "kind", "value", resolved_groups)
    out = res.groupBy(*rule).agg(
        F.first(F.when(F.col("field") == "src", F.col("ranges")), ignorenulls=True).alias("src_ranges"),
        F.first(F.when(F.col("field") == "src_port", F.col("ranges")), ignorenulls=True).alias("src_ports"),
        F.first(F.when(F.col("field") == "dest", F.col("ranges")), ignorenulls=True).alias("dest_ranges"),
        F.first(F.when(F.col("field") == "dest_port", F.col("ranges")), ignorenulls=True).alias("dest_ports"),
        F.min(F.col("status").isin("ok", "any").cast("int")).alias("_ok"),
    )
    return out.select(
        *rule,
        "src_ranges",
        "src_ports",
        "dest_ranges",
        "dest_ports",
        (F.col("_ok") == 1).alias("resolved"),
    )


def ruleset_validate(kept: DataFrame, resolved: DataFrame, sources: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Audit rows (file, line_no, problem, sid) for the merged, protocol-filtered rule set.

    With ``by`` each rule set is audited on its own, and the rows begin with these columns.
    """
    place = [*by, "file", "line_no"]
    malformed = kept.where(F.col("malformed") | F.col("sid").isNull()).select(
        *place, F.lit("malformed").alias("problem"), "sid"
    )
    with_sid = kept.where(~F.col("malformed") & F.col("sid").isNotNull())
    dup_sids = with_sid.groupBy(*by, "sid").agg(F.count("*").alias("_n")).where("_n > 1").select(*by, "sid")
    duplicate = with_sid.join(dup_sids, [*by, "sid"], "left_semi").select(
        *place, F.lit("duplicate_sid").alias("problem"), "sid"
    )
    ranges = bounded_broadcast(
        sources.select(F.col("source").alias("gen_source"), "base_sid", "max_sid"), SMALL_ROWS
    )
    gen = with_sid.where(F.col("file") == GENERATED_RULE_FILE).join(ranges, "gen_source", "left")
    in_range = F.when(
        F.col("gen_source").isNull(), F.col("sid").between(PASS_SID_LO, PASS_SID_HI)
    ).otherwise(F.col("sid").between(F.col("base_sid"), F.col("max_sid")))
    out_of_range = gen.where(~F.coalesce(in_range, F.lit(False))).select(
        *place, F.lit("sid_out_of_range").alias("problem"), "sid"
    )
    unresolved = resolved.where(~F.col("resolved")).select(
        *place, F.lit("unresolved_variable").alias("problem"), "sid"
    )
    return malformed.unionByName(duplicate).unionByName(out_of_range).unionByName(unresolved)


def gate_failures(problems: DataFrame) -> DataFrame:
    """Problems that block publication: any concerning a rule of the generated file."""
    return problems.where(F.col("file") == GENERATED_RULE_FILE)


def published_rules(kept: DataFrame, resolved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rules of a version that passed the gate: parsed, with a sid, fully resolved.

    Of rules sharing a sid only the first by (file_priority, line_no) stays. ``by`` keeps
    several versions in one table apart.
    """
    good = kept.where(~F.col("malformed") & F.col("sid").isNotNull()).join(
        resolved.where("resolved").select(
            *by, "file", "line_no", "src_ranges", "src_ports", "dest_ranges", "dest_ports"
        ),
        [*by, "file", "line_no"],
    )
    cols = [
        "file",
        "file_priority",
        "line_no",
        "action",
        "proto",
        "gen_source",
        "evaluable",
        "text",
        "src_ranges",
        "src_ports",
        "dest_ranges",
        "dest_ports",
    ]
    first = good.groupBy(*by, "sid").agg(
        F.min_by(F.struct(*cols), F.struct("file_priority", "line_no")).alias("r")
    )
    return first.select(*by, "sid", "r.*").select(
        *by,
        "file",
        "file_priority",
        "line_no",
        "sid",
        F.lower("action").alias("action"),
        F.lower("proto").alias("proto"),
        "evaluable",
        "text",
        "gen_source",
        "src_ranges",
        "src_ports",
        "dest_ranges",
        "dest_ports",
    )


def rule_corpus_profile(scanned: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Rules per (file, action, proto) with evaluable, malformed and distinct-sid counts."""
    listed = bounded_broadcast(
        rule_files.select("file").distinct().withColumn("listed", F.lit(True)), SMALL_ROWS
    )
    prof = scanned.groupBy("file", F.lower("action").alias("action"), F.lower("proto").alias("proto")).agg(
        F.count("*").alias("n_rules"),
        F.count(F.when(F.col("evaluable"), 1)).alias("n_evaluable"),
        F.count(F.when(F.col("malformed"), 1)).alias("n_malformed"),
        F.count_distinct("sid").alias("n_distinct_sids"),
    )
    return prof.join(listed, "file", "left").select(
        "file",
        "action",
        "proto",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "n_rules",
        "n_evaluable",
        "n_malformed",
        "n_distinct_sids",
    )
