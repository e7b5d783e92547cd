"""Render numbered indicators as drop rules and assemble the generated rule set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwarden.catalog import PASS_RULE_FIELDS, PASS_RULES
from feedwarden.functions.joins import bounded_broadcast

CATALOGUE_ROWS = 10_000
ASSEMBLED_COLUMNS = ["seq", "section", "source", "sid", "action", "proto", "text"]


GENERATED_COLUMNS = [
    "source",
    "sid",
    "indicator",
    "action",
    "proto",
    "src",
    "src_port",
    "direction",
    "dest",
    "dest_port",
    "msg",
    "classtype",
    "rev",
    "text",
]


def rule_generate(numbered: DataFrame, sources: DataFrame) -> DataFrame:
    """One inbound ``drop ip`` rule per numbered indicator (``rule_assign_sids`` rows).

    Besides the rule columns the result carries the indicator's prefix_len,
    lo and hi.
    """
    cat = bounded_broadcast(sources.select("source", "msg_prefix", "classtype"), CATALOGUE_ROWS)
    msg = F.concat(F.col("msg_prefix"), F.lit(" "), F.col("indicator"), F.lit(" -> HOME_NET"))
    text = F.concat(
        F.lit("drop ip "),
        F.col("indicator"),
        F.lit(' any -> $HOME_NET any (msg:"'),
        F.col("msg"),
        F.lit('"; classtype:'),
        F.col("classtype"),
        F.lit("; sid:"),
        F.col("sid").cast("string"),
        F.lit("; rev:1;)"),
    )
    return (
        numbered.join(cat, "source")
        .withColumn("msg", msg)
        .select(
            "source",
            "sid",
            "indicator",
            F.lit("drop").alias("action"),
            F.lit("ip").alias("proto"),
            F.col("indicator").alias("src"),
            F.lit("any").alias("src_port"),
            F.lit("->").alias("direction"),
            F.lit("$HOME_NET").alias("dest"),
            F.lit("any").alias("dest_port"),
            "msg",
            "classtype",
            F.lit(1).alias("rev"),
            text.alias("text"),
            # The indicator's block, kept so that matching needs no join back.
            "prefix_len",
            "lo",
            "hi",
        )
    )


def pass_rule_rows(spark: SparkSession) -> DataFrame:
    """The five fixed pass rules as assembled rows (seq 1-5)."""
    schema = T.StructType(
        [
            T.StructField("seq", T.IntegerType()),
            T.StructField("section", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("sid", T.LongType()),
            T.StructField("action", T.StringType()),
            T.StructField("proto", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    )
    rows = [
        (i + 1, "pass", None, sid, action, proto, text)
        for i, ((action, proto, sid), text) in enumerate(zip(PASS_RULE_FIELDS, PASS_RULES))
    ]
    return spark.createDataFrame(rows, schema)


def ruleset_assemble(generated: DataFrame, sources: DataFrame) -> DataFrame:
    """Pass rules first, then every source's drop rules by catalogue order and sid.

    Within a source the sids run without gaps from ``base_sid``, so a rule's
    position is the pass-rule count, plus the drop rules of all earlier
    sources, plus its rank. Only the catalogue-sized per-source counts need a
    window; the rules themselves are never globally sorted.
    """
    spark = generated.sparkSession
    counts = generated.groupBy("source").agg(F.count("*").alias("_n"))
    cat = sources.select("source", "ord", "base_sid").join(counts, "source", "left")
    before = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cat.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = bounded_broadcast(offsets.select("source", "_before", "base_sid"), CATALOGUE_ROWS)
    n_pass = len(PASS_RULES)
    drops = generated.join(offsets, "source").select(
        (F.col("_before") + F.col("sid") - F.col("base_sid") + 1 + n_pass).cast("int").alias("seq"),
        F.lit("drop").alias("section"),
        "source",
        "sid",
        "action",
        "proto",
        "text",
    )
    return pass_rule_rows(spark).unionByName(drops)


def ruleset_stats(generated: DataFrame, sources: DataFrame) -> DataFrame:
    """Drop rules per catalogue source (zero when empty) plus a grand-total row."""
    per = generated.groupBy("source").agg(
        F.count("*").alias("n_rules"), F.min("sid").alias("first_sid"), F.max("sid").alias("last_sid")
    )
    cat = sources.select("source", "ord")
    rows = cat.join(per, "source", "left").select(
        "ord",
        "source",
        F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
        "first_sid",
        "last_sid",
    )
    total = generated.agg(
        F.count("*").cast("bigint").alias("n_rules"),
        F.min("sid").alias("first_sid"),
        F.max("sid").alias("last_sid"),
    ).select(
        F.lit(None).cast("int").alias("ord"),
        F.lit(None).cast("string").alias("source"),
        "n_rules",
        "first_sid",
        "last_sid",
    )
    return rows.unionByName(total).select("source", "n_rules", "first_sid", "last_sid")


def format_generated_at(ts: dt.datetime) -> str:
    """ISO-8601 local time as written in the rule file header."""
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond:
        text += f".{ts.microsecond:06d}"
    return text


def ruleset_file_lines(
    assembled: DataFrame, stats: DataFrame, sources: DataFrame, generated_at: dt.datetime
) -> DataFrame:
    """The exact lines of the published rule file, numbered from 1.

    The header needs one figure per catalogue source, so the per-source
    statistics (a catalogue-sized table) are brought to the driver; the rule
    lines themselves stay distributed.
    """
    spark = assembled.sparkSession
    per_source = {
        r["source"]: r["n_rules"] for r in stats.where(F.col("source").isNotNull()).collect()
    }
    total = sum(per_source.values())
    names = [r["source"] for r in sources.select("source", "ord").orderBy("ord").collect()]
    header = [
        "# Autogenerated IoC-based rules from multiple sources",
        "# Generated: " + format_generated_at(generated_at),
        f"# Total rules: {total}",
        "# Sources: " + ", ".join(names),
        "#",
        *[f"# - {name}: {per_source.get(name, 0)} rules" for name in names],
        "",
        "# Allow rules (processed first)",
    ]
    n_pass = len(PASS_RULES)
    middle = ["", "# Blocking rules (IoC-based)", ""]
    fixed = [(i + 1, text) for i, text in enumerate(header)]
    fixed += [(len(header) + i + 1, text) for i, text in enumerate(PASS_RULES)]
    start = len(header) + n_pass
    fixed += [(start + i + 1, text) for i, text in enumerate(middle)]
    offset = start + len(middle) - n_pass
    fixed_df = spark.createDataFrame(fixed, "line_no int, line string")
    drops = assembled.where(F.col("section") == "drop").select(
        (F.col("seq") + offset).cast("int").alias("line_no"), F.col("text").alias("line")
    )
    return fixed_df.unionByName(drops)
