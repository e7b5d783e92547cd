"""Fixed policy shipped with every generated rule set.

The five pass rules are written ahead of all IoC drop rules so that ordinary
HTTP, TCP and UDP traffic to the protected network is allowed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Name of the generated rule file inside the rule-file list.
GENERATED_RULE_FILE = "ioc_generated.rules"
LOCAL_RULE_FILE = "local.rules"

# The five fixed pass rules, in the order they are written (sid 8000004 does not exist).
PASS_RULES = [
    'pass http any any -> $HOME_NET any (msg:"Allow HTTP traffic to HOME_NET"; sid:8000001; rev:1;)',
    'pass tcp any any -> $HOME_NET 80 (msg:"Allow HTTP on port 80"; sid:8000002; rev:1;)',
    'pass tcp any any -> $HOME_NET 443 (msg:"Allow HTTPS on port 443"; sid:8000003; rev:1;)',
    'pass tcp any any -> $HOME_NET any (msg:"Allow TCP traffic to HOME_NET"; sid:8000005; rev:1;)',
    'pass udp any any -> $HOME_NET any (msg:"Allow UDP traffic to HOME_NET"; sid:8000006; rev:1;)',
]
# (action, proto, sid) of each pass rule above, in the same order.
PASS_RULE_FIELDS = [
    ("pass", "http", 8000001),
    ("pass", "tcp", 8000002),
    ("pass", "tcp", 8000003),
    ("pass", "tcp", 8000005),
    ("pass", "udp", 8000006),
]
# Rule ids reserved for the pass policy.
PASS_SID_LO, PASS_SID_HI = 8000001, 8000006

# Event types the engine logs by default.
ENABLED_EVENT_TYPES = ("alert", "drop", "http", "dns", "tls", "flow")

# Protocols a rule header may name and still be evaluated on recorded traffic.
EVALUABLE_PROTOCOLS = ("ip", "tcp", "udp", "icmp", "http")

# Options every rule may carry; anything else makes a rule non-evaluable.
MAIN_OPTIONS = ("msg", "classtype", "sid", "rev")


def pass_rules(spark: SparkSession) -> DataFrame:
    """The fixed pass rules as a DataFrame with their order."""
    schema = T.StructType(
        [
            T.StructField("pass_ord", T.IntegerType()),
            T.StructField("action", T.StringType()),
            T.StructField("proto", T.StringType()),
            T.StructField("sid", T.LongType()),
            T.StructField("text", T.StringType()),
        ]
    )
    rows = [
        (i + 1, a, p, s, text)
        for i, ((a, p, s), text) in enumerate(zip(PASS_RULE_FIELDS, PASS_RULES))
    ]
    return spark.createDataFrame(rows, schema)
