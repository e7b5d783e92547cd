"""Shared intermediate results of one input folder, built lazily and at most once.

Several jobs need the same upstream steps: the generated rule set, the
resolved address groups, the published rules, the rule index. ``Pipeline``
builds each on first use; the small ones that are reused many times (rule
sets and indexes) are checkpointed to the shared folder so they are computed
once and survive the loss of an executor.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.catalog import GENERATED_RULE_FILE
from feedwarden.operators import addresses, indicators, rulegen, ruleset, traffic
from feedwarden.sources.feeds import feed_scan_lines
from feedwarden.sources.rules import rule_scan
from feedwarden.sources.tables import Tables
from feedwarden.storage import materialize


class Pipeline:
    """Lazily built intermediates for the tables in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        max_rules: int | None = 1000,
        feed_lines: DataFrame | None = None,
        rule_files: DataFrame | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.max_rules = max_rules
        self.t = Tables(spark, data_dir)
        self._feed_lines = feed_lines
        self._rule_files = rule_files

    @property
    def feed_lines(self) -> DataFrame:
        """Landed feed files, or the snapshot lines a caller supplied instead."""
        return self._feed_lines if self._feed_lines is not None else self.t.feed_lines

    @property
    def rule_files(self) -> DataFrame:
        """The landed list of rule files, or the list a caller supplied instead."""
        return self._rule_files if self._rule_files is not None else self.t.rule_files

    # ------------------------------------------------------------ feeds
    @cached_property
    def scanned(self) -> DataFrame:
        return feed_scan_lines(self.feed_lines, self.t.ioc_sources)

    @cached_property
    def classified(self) -> DataFrame:
        return indicators.classify_lines(self.scanned)

    @cached_property
    def dedup(self) -> DataFrame:
        # Written first, so that all tasks share the costly cleaning, even if the lines landed in one file.
        lines = self.scanned.select("source", "line").distinct()
        return indicators.indicator_dedup(materialize(lines, "feed-lines"))

    @cached_property
    def capped(self) -> DataFrame:
        return indicators.indicator_cap(self.dedup, self.max_rules)

    @cached_property
    def numbered(self) -> DataFrame:
        return indicators.rule_assign_sids(self.capped, self.t.ioc_sources)

    @cached_property
    def generated(self) -> DataFrame:
        return materialize(rulegen.rule_generate(self.numbered, self.t.ioc_sources), "generated")

    @cached_property
    def assembled(self) -> DataFrame:
        return rulegen.ruleset_assemble(self.generated, self.t.ioc_sources)

    @cached_property
    def stats(self) -> DataFrame:
        return rulegen.ruleset_stats(self.generated, self.t.ioc_sources)

    # ------------------------------------------------------------ rules
    @cached_property
    def groups(self) -> DataFrame:
        return addresses.address_group_expand(self.t.address_groups)

    @cached_property
    def home(self) -> list[tuple[int, int]]:
        return traffic.home_ranges(self.groups)

    @cached_property
    def rule_scan(self) -> DataFrame:
        # Written first, so that all tasks share the costly parsing, even if the lines landed in one file.
        return rule_scan(materialize(self.t.rule_lines.repartition("file", "line_no"), "rule-lines"))

    @cached_property
    def merged(self) -> DataFrame:
        return ruleset.ruleset_merge(self.rule_scan, self.assembled, self.rule_files)

    @cached_property
    def kept(self) -> DataFrame:
        merged = self.merged.select(*ruleset.MERGED_COLUMNS, "gen_source")
        return materialize(ruleset.rule_filter_protocols(merged, self.t.app_protocols), "kept")

    @cached_property
    def resolved(self) -> DataFrame:
        return materialize(ruleset.rule_resolve_variables(self.kept, self.groups), "resolved")

    @cached_property
    def problems(self) -> DataFrame:
        return ruleset.ruleset_validate(self.kept, self.resolved, self.t.ioc_sources)

    @cached_property
    def gate_passed(self) -> bool:
        return ruleset.gate_failures(self.problems).isEmpty()

    @cached_property
    def published(self) -> DataFrame:
        """The published rule version, or an empty table when the gate fails."""
        pub = ruleset.published_rules(self.kept, self.resolved)
        if not self.gate_passed:
            pub = pub.limit(0)
        return materialize(pub, "published")

    # ------------------------------------------------------------ traffic
    @cached_property
    def generated_priority(self) -> int | None:
        rows = (
            self.rule_files.where(F.col("file") == GENERATED_RULE_FILE)
            .agg(F.min("file_priority").alias("p"))
            .collect()
        )
        return rows[0]["p"] if rows else None

    @cached_property
    def ioc_index(self) -> DataFrame:
        return traffic.ioc_rule_index(self.generated, self.home, self.generated_priority)

    @cached_property
    def policy_index(self) -> DataFrame:
        return traffic.policy_rule_index(self.published)

    @cached_property
    def verdict_index(self) -> DataFrame:
        return self.ioc_index.unionByName(self.policy_index)

    @cached_property
    def distinct_traffic(self) -> DataFrame:
        return traffic.distinct_records(self.t.traffic_records)

    @cached_property
    def ioc_matches(self) -> DataFrame:
        return traffic.traffic_ioc_match(self.t.traffic_records, self.ioc_index)

    @cached_property
    def policy_matches(self) -> DataFrame:
        return traffic.traffic_policy_match(self.t.traffic_records, self.policy_index)

    @cached_property
    def verdicts(self) -> DataFrame:
        return traffic.traffic_verdict(
            self.t.traffic_records, self.verdict_index, self.t.sid_ranges, traffic.VERDICT_TRAFFIC_COLUMNS
        )
