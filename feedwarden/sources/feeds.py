"""Landed feed files: tag each line with the catalogue source that owns the file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.joins import bounded_broadcast

log = logging.getLogger(__name__)

# The catalogue is a short list of feeds; a bound far above it guards the broadcast.
CATALOGUE_ROWS = 10_000


def feed_scan_lines(feed_lines: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per line of a catalogued feed file, tagged with its source.

    Lines of files that no catalogue entry names are ignored. Lines are kept
    exactly as landed: blanks, comments and repeats included.
    """
    catalogue = bounded_broadcast(sources.select("source", "file"), CATALOGUE_ROWS)
    return feed_lines.join(catalogue, "file").select("source", "file", "line_no", "line")


def sources_without_lines(feed_lines: DataFrame, sources: DataFrame) -> list[str]:
    """Names of catalogue sources whose feed file has no lines (logged as warnings)."""
    present = feed_lines.select("file").distinct()
    missing = sources.join(present, "file", "left_anti").select("source", "ord")
    names = [r["source"] for r in missing.orderBy("ord").collect()]
    for name in names:
        log.warning("feed source %s has no landed lines; it contributes no indicators", name)
    return names
