"""The engine's JSON-lines event log as a typed table, with corrupt lines flagged."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwarden.catalog import ENABLED_EVENT_TYPES
from feedwarden.functions.text import strip_ws

CORRUPT = "_corrupt_record"
# Timestamps are written as 2026-03-02T10:00:00.123456+0000.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}[+-]\d{4}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"

# Text fields are read as variants, which still tell a string from a number.
EVENT_SCHEMA = f"""
    timestamp string, flow_id bigint, event_type variant, src_ip variant, src_port int,
    dest_ip variant, dest_port int, proto variant, app_proto variant,
    alert struct<action: variant, signature_id: bigint, signature: variant, category: variant>,
    {CORRUPT} string
"""
TEXT_FIELDS = [
    "event_type", "src_ip", "dest_ip", "proto", "app_proto", "alert.action", "alert.signature", "alert.category"
]
FLOW_SCHEMA = T.StructType(
    [
        T.StructField(
            "flow",
            T.StructType(
                [
                    T.StructField("pkts_toserver", T.LongType()),
                    T.StructField("pkts_toclient", T.LongType()),
                    T.StructField("bytes_toserver", T.LongType()),
                    T.StructField("bytes_toclient", T.LongType()),
                    T.StructField("state", T.StringType()),
                ]
            ),
        )
    ]
)
SCAN_COLUMNS = [
    "log_file",
    "line_no",
    "ts",
    "event_type",
    "flow_id",
    "src_ip",
    "src_port",
    "dest_ip",
    "dest_port",
    "proto",
    "app_proto",
    "alert_action",
    "signature_id",
    "signature",
    "category",
    "corrupt",
    "raw",
]


def non_blank(line) -> F.Column:
    return strip_ws(line) != ""


def decode_events(lines: DataFrame) -> DataFrame:
    """Decode every non-blank line: typed fields plus ``corrupt`` and ``raw``.

    A line is corrupt when it is not one complete JSON object, a typed field
    has the wrong JSON type, or the timestamp is not in the written format.
    Event types are not filtered here.
    """
    text = strip_ws(F.col("line"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    parsed = F.from_json(F.col("line"), EVENT_SCHEMA, options)
    df = lines.where(non_blank(F.col("line"))).withColumn("_j", parsed)
    # Followed by a second element, one complete object makes an array of two.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    shaped = text.startswith("{") & text.endswith("}") & F.coalesce(alone, F.lit(False))
    kinds = [F.coalesce(F.schema_of_variant(F.col(f"_j.{f}")), F.lit("VOID")) for f in TEXT_FIELDS]
    typed = reduce(and_, [kind.isin("STRING", "VOID") for kind in kinds])
    written = F.col("_j.timestamp")
    ts = F.try_to_timestamp(written, F.lit(TIMESTAMP_FORMAT))
    ts_ok = F.coalesce(written.rlike(TIMESTAMP_TEXT) & ts.isNotNull(), F.lit(False))
    corrupt = F.col("_j").isNull() | F.col(f"_j.{CORRUPT}").isNotNull() | ~shaped | ~typed | ~ts_ok
    df = df.withColumn("corrupt", corrupt)

    def field(expr):
        return F.when(~F.col("corrupt"), expr)

    def text_field(name):
        return field(F.try_variant_get(F.col(f"_j.{name}"), "$", "string"))

    return df.select(
        "log_file",
        "line_no",
        field(ts).alias("ts"),
        text_field("event_type").alias("event_type"),
        field(F.col("_j.flow_id")).alias("flow_id"),
        text_field("src_ip").alias("src_ip"),
        field(F.col("_j.src_port")).alias("src_port"),
        text_field("dest_ip").alias("dest_ip"),
        field(F.col("_j.dest_port")).alias("dest_port"),
        text_field("proto").alias("proto"),
        text_field("app_proto").alias("app_proto"),
        text_field("alert.action").alias("alert_action"),
        field(F.col("_j.alert.signature_id")).alias("signature_id"),
        text_field("alert.signature").alias("signature"),
        text_field("alert.category").alias("category"),
        "corrupt",
        F.when(F.col("corrupt"), F.col("line")).alias("raw"),
        "line",
    )


def event_log_scan(lines: DataFrame, types: tuple[str, ...] = ENABLED_EVENT_TYPES) -> DataFrame:
    """Corrupt lines and valid lines of the enabled event types."""
    d = decode_events(lines)
    return d.where(F.col("corrupt") | F.col("event_type").isin(*types)).select(*SCAN_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (log_file, line text) once, at its first line number; blanks ignored."""
    return (
        lines.where(non_blank(F.col("line")))
        .groupBy("log_file", "line")
        .agg(F.min("line_no").alias("line_no"), F.count("*").cast("int").alias("n_copies"))
    )
