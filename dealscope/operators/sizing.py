"""Size-checked broadcasts.

A side is broadcast only after a bounded probe proves it has at most
``max_rows`` rows; otherwise the plan is left to Spark, which shuffles (and,
with adaptive execution, may still broadcast from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups above this many rows are not broadcast explicitly.
DEFAULT_MAX_BROADCAST_ROWS = 100_000
ROWS_PER_TASK = 500_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def in_small_tasks(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` into tasks of about ``ROWS_PER_TASK`` of its ``n_rows`` rows.

    Spark sizes the tasks of a shuffle by compressed bytes. Rows of a few numbers compress so well
    that a sort or an aggregate of such a task needs gigabytes of memory.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)), *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when the probe proves it small, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
