"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may ship whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Largest side, in bytes as Spark estimates its rows' width.
MAX_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows and stays within
    ``MAX_BROADCAST_BYTES``.

    The count runs over ``df`` only (callers pass fixed lookup tables or small summaries), stops past
    the bound and is made anew each time, as tables grow. Above the bound the frame is returned
    unchanged, so the planner falls back to a shuffle join, with adaptive execution splitting skewed
    partitions.
    """
    most = min(max_rows, MAX_BROADCAST_BYTES // max(df._jdf.schema().defaultSize(), 1))
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
