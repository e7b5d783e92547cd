"""Rule files as a typed table.

A rule line is ``action proto src sport dir dst dport (options)``. The header
is split with one regular expression; options are split on ``;`` outside
double quotes with higher-order array functions, so parsing stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.catalog import EVALUABLE_PROTOCOLS, MAIN_OPTIONS
from feedwarden.functions.text import strip_ws

# action, proto, src, sport, direction, dst, dport, then the options in parentheses.
RULE_LINE = (
    r"(?s)^(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(->|<>)\s+(\S+)\s+(\S+)\s+\((.*)\)\s*$"
)
# One option: runs of characters other than ';' and '"', and quoted strings. Possessive, so
# that a long option takes one step a run and not one a character.
OPTION_PIECE = r'((?:[^;"]++|"[^"]*+")++)'

RULE_COLUMNS = [
    "file",
    "line_no",
    "action",
    "proto",
    "src",
    "src_port",
    "direction",
    "dest",
    "dest_port",
    "msg",
    "classtype",
    "sid",
    "rev",
    "other_options",
    "malformed",
    "evaluable",
    "text",
]


def _option_name(piece: Column) -> Column:
    return strip_ws(F.substring_index(piece, ":", 1))


def _option_value(pieces: Column, name: str) -> Column:
    match = F.filter(pieces, lambda p: _option_name(p) == name)
    first = F.get(match, 0)
    return F.when(
        first.contains(":"), strip_ws(F.regexp_extract(first, r"(?s)^[^:]*:(.*)$", 1))
    )


def parse_rule_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the parsed header, main options and flags for the rule text in ``text_col``."""
    t = F.col(text_col)
    # All fields are found in one pass. Only the last, the options, can hold a space.
    fields = F.split(F.regexp_replace(t, RULE_LINE + ".*", "$1 $2 $3 $4 $5 $6 $7 $8"), " ", 8)
    df = df.withColumn("_fields", F.when(t.rlike(RULE_LINE), fields))
    parsed = F.col("_fields").isNotNull()

    def grp(i: int) -> Column:
        return F.get("_fields", F.lit(i - 1))

    pieces = F.filter(
        F.transform(F.regexp_extract_all(grp(8), F.lit(OPTION_PIECE), 1), strip_ws),
        lambda p: p != "",
    )
    df = df.withColumn("_pieces", F.when(parsed, pieces))
    p = F.col("_pieces")
    msg_raw = _option_value(p, "msg")
    main = F.array(*[F.lit(n) for n in MAIN_OPTIONS])
    others = F.filter(F.transform(p, _option_name), lambda n: ~F.array_contains(main, n))
    df = (
        df.withColumn("action", grp(1))
        .withColumn("proto", grp(2))
        .withColumn("src", grp(3))
        .withColumn("src_port", grp(4))
        .withColumn("direction", grp(5))
        .withColumn("dest", grp(6))
        .withColumn("dest_port", grp(7))
        .withColumn("msg", F.regexp_replace(msg_raw, r'^"|"$', ""))
        .withColumn("classtype", _option_value(p, "classtype"))
        .withColumn("sid", _option_value(p, "sid").try_cast("bigint"))
        .withColumn("rev", _option_value(p, "rev").try_cast("int"))
        .withColumn("other_options", F.when(parsed, others))
        .withColumn("malformed", ~parsed)
    )
    evaluable = (
        parsed
        & F.lower(F.col("proto")).isin(*EVALUABLE_PROTOCOLS)
        & (F.col("direction") == "->")
        & F.col("sid").isNotNull()
        & (F.size("other_options") == 0)
    )
    return df.withColumn("evaluable", F.coalesce(evaluable, F.lit(False))).drop("_pieces", "_fields")


def is_rule_candidate(line: Column) -> Column:
    """False for blank lines and comments (first non-blank character '#')."""
    s = strip_ws(line)
    return (s != "") & ~s.startswith("#")


def rule_scan(rule_lines: DataFrame) -> DataFrame:
    """Typed rule table: one row per non-blank, non-comment line, malformed ones flagged."""
    rows = rule_lines.where(is_rule_candidate(F.col("line"))).withColumn(
        "text", strip_ws(F.col("line"))
    )
    return parse_rule_text(rows.select("file", "line_no", "text")).select(*RULE_COLUMNS)
