"""Calendar operators: a gap-free month spine over any number of time columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import month_start


def time_bounds(sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """One row ``(lo, hi)``: earliest and latest non-NULL time over all given columns.

    Each source is pruned to its one time column and partially aggregated
    before the single final step, so the cost is one scan per source.
    """
    parts = [df.select(F.col(c).alias("_t")) for df, c in sources]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi"))


def month_sequence(lo: Column, hi: Column) -> Column:
    """Array of month starts from ``lo``'s month to ``hi``'s month inclusive (NULL bounds give NULL)."""
    return F.sequence(month_start(lo), month_start(hi), F.expr("INTERVAL 1 MONTH"))


def month_spine(sources: Sequence[tuple[DataFrame, str]], out: str = "dt_month") -> DataFrame:
    """One row per calendar month between the earliest and latest time, no gaps; empty if no times."""
    bounds = time_bounds(sources)
    return bounds.select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias(out))


def with_months(df: DataFrame, sources: Sequence[tuple[DataFrame, str]], out: str = "dt_month") -> DataFrame:
    """Every row of a small table repeated once per spine month (a zero-fill grid).

    The spine bounds are a scalar subquery evaluated once; no join is planned.
    """
    bounds = time_bounds(sources).select(F.struct("lo", "hi").alias("b")).scalar()
    return df.withColumn(out, F.explode(month_sequence(bounds.getField("lo"), bounds.getField("hi"))))
