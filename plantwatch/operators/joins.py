"""Join helpers: broadcast a side only when its measured size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are broadcast (about 100-200 bytes a row, so
# tens of MB per executor). Larger sides take a shuffle join, where adaptive
# execution splits skewed partitions such as a hot sensor's.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS,
                       rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows`` is a known upper bound on the side's size (e.g. the registry count
    bounding a per-component table); without it the side is counted, which runs
    a job over that (small, dimension-like) side only. Streaming frames and
    ``max_rows=None`` are left to the planner.
    """
    if max_rows is None or df.isStreaming:
        return df
    n = rows if rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
