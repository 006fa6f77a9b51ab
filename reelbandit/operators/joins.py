"""Dimension joins with a checked broadcast.

A dimension (the movie catalogue, a vocabulary, a model table) is broadcast
only after a bounded count proves it small; otherwise the join stays a
shuffle join and adaptive execution splits skewed partitions of the fact
side (``spark.sql.adaptive.skewJoin.enabled``).  The count reads at most
``max_rows + 1`` rows of the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is small."""
    return fact.join(checked_broadcast(dim, max_rows), on=on, how=how)
