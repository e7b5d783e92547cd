"""Turn small, size-checked configuration tables into column expressions.

SID ownership ranges and the protected network are configuration, not data:
a handful of rows. Folding them into a CASE expression or a literal range
list evaluates them inside generated code with no join and no shuffle. The
size is checked first; callers fall back to a join beyond the bound.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest configuration table folded into an expression.
MAX_LITERAL_ROWS = 2_000


def small_rows(df: DataFrame, max_rows: int = MAX_LITERAL_ROWS) -> list | None:
    """The rows of ``df`` when it has at most ``max_rows`` of them, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def in_ranges(value: Column, ranges: list[tuple[int, int]]) -> Column:
    """True when ``value`` lies in one of the literal inclusive ranges."""
    if not ranges:
        return F.lit(False)
    cond = None
    for lo, hi in ranges:
        c = value.between(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def range_owner_expr(value: Column, ranges: list[tuple[str, int, int]]) -> Column:
    """Owner of the narrowest range holding ``value`` (ties by owner), else NULL.

    The ranges are cut at each other's bounds into disjoint pieces, which a tree of
    comparisons searches by halves, so many ranges cost little more than a few.
    """
    bounds = sorted({b for _, lo, hi in ranges for b in (lo, hi + 1)})
    starts: dict[int, list] = {}
    for r in ranges:
        starts.setdefault(r[1], []).append((r[2] - r[1], r[0], r[2]))
    pieces: list[tuple[int, str | None]] = []  # first value of a piece, and its owner
    active: list[tuple[int, str, int]] = []
    for b in bounds:
        for r in starts.get(b, []):
            heapq.heappush(active, r)
        while active and active[0][2] < b:
            heapq.heappop(active)
        pieces.append((b, active[0][1] if active else None))

    def search(part: list[tuple[int, str | None]]) -> Column:
        if len(part) == 1:
            return F.lit(part[0][1]).cast("string")
        middle = len(part) // 2
        below = value < F.lit(part[middle][0]).cast("bigint")
        return F.when(below, search(part[:middle])).otherwise(search(part[middle:]))

    nothing = F.lit(None).cast("string")
    return F.when(value >= F.lit(bounds[0]).cast("bigint"), search(pieces)).otherwise(nothing) if bounds else nothing
