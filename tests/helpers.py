"""Small invented inputs shared by the tests."""

from __future__ import annotations

SOURCE_COLUMNS = (
    "ord int, source string, file string, base_sid bigint, max_sid bigint, msg_prefix string, "
    "classtype string, extractor string, json_field string, primary_url string, backup_url string, "
    "backup_extractor string"
)


def two_feed_catalogue(spark):
    """A two-feed catalogue: a host list and a cloud range list."""
    rows = [
        (0, "tracker", "tracker_ips.txt", 9000000, 9099999, "[IPS] Tracker C&C", "trojan-activity", "plain", None, "u0", None, None),
        (1, "cloud", "cloud_ips.txt", 9400000, 9499999, "[IPS] Cloud IP", "policy-violation", "plain", None, "u1", None, None),
    ]
    return spark.createDataFrame(rows, SOURCE_COLUMNS)


def feed_lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def groups(spark, rows):
    return spark.createDataFrame(rows, "name string, kind string, value string")


HOME_GROUPS = [("HOME_NET", "address", "[172.16.0.0/12]"), ("EXTERNAL_NET", "address", "any")]
