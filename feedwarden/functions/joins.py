"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever hinted for broadcast.
DEFAULT_BROADCAST_ROWS = 500_000


# Checks already made in this process, by plan (semantic hash), files read and bound. A table
# that has grown has new files, so it is counted again.
_checked: dict[tuple[int, frozenset[str], int], bool] = {}


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counted once per plan)."""
    key = (df.semanticHash(), frozenset(df.inputFiles()), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return _checked[key]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Beyond the bound the side is returned unhinted and the planner falls back
    to a shuffle join (with adaptive execution free to switch at run time).
    """
    return F.broadcast(df) if within_rows(df, max_rows) else df
