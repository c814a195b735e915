"""Skew-safe ordered operators per key: neighbour rows and running aggregates.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task.
In the change log a single legacy deal may hold a large share of all rows, so
order-dependent work is split in two levels:

1. rows are windowed per ``(key, bucket)``, where the bucket is a coarse,
   order-compatible slice of the sort key (by default the calendar day of the
   event time); each slice is small and the slices of one hot key spread
   over many tasks;
2. whatever crosses a bucket boundary (the last row of the previous bucket,
   or the aggregate of all earlier buckets) is carried through a summary
   with one row per ``(key, bucket)``, built by partial aggregation and
   bounded by the time span rather than by the number of rows, and joined
   back on the window's partitioning columns.

Both results are exact: they equal the single-window computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[tuple[str | Column, bool]]  # (ascending column, nulls_last)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(order: OrderSpec) -> Column:
    """A struct that sorts ascending like ``ORDER BY c1 [NULLS FIRST|LAST], ...``."""
    fields = []
    for i, (c, nulls_last) in enumerate(order):
        col = _c(c)
        flag = col.isNull() if nulls_last else col.isNotNull()
        fields += [flag.alias(f"f{i}"), col.alias(f"v{i}")]
    return F.struct(*fields)


def day_bucket(ts: str | Column) -> Column:
    """Default bucket: the calendar day of an event time (NULL times share one bucket)."""
    return F.to_date(_c(ts))


def by_key_and_day(df: DataFrame, key: str, time: str) -> DataFrame:
    """The rows with a key and a time, with ``_day`` added and dealt out by both.

    Grouping by key, ``_day`` and more, or windows over them, then need no further shuffle. As
    several such steps share a task and its memory, there are more and smaller tasks than usual.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumn("_day", day_bucket(time)).repartition(n_parts, key, "_day"))


def with_neighbor(df: DataFrame, keys: Sequence[str], order: OrderSpec, carry: Sequence[str],
                  bucket: Column, out: str, direction: str = "previous") -> DataFrame:
    """Add ``out``: a struct of ``carry`` columns from the previous (or next) row of the same key.

    ``bucket`` must be non-decreasing along ``order`` (NULL buckets sort
    last). ``out`` is NULL for the first (or last) row of a key. Keys may be
    NULL; NULL keys form one group, as in ``GROUP BY``.

    The source is read once. Neighbours are found within each (key, bucket)
    first. Only the rows at the edges of buckets then meet by key, two for each
    bucket, and the first of them finds its neighbour there.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    shift, other = (F.lag, F.lead) if direction == "previous" else (F.lead, F.lag)
    carried = F.struct(*[F.col(c) for c in carry])
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_ok")
    # A struct is never NULL, so NULL means that there is no such row.
    near = (df.withColumns({"_bucket": bucket, "_ok": order_key(order)})
            .withColumns({"_near": shift(carried).over(inside), "_entry": shift(carried).over(inside).isNull(),
                          "_exit": other(F.lit(1)).over(inside).isNull()}))
    # Rows inside a bucket stay with it; those at its edges share one group for each key.
    edge = F.col("_entry") | F.col("_exit")
    across = Window.partitionBy(*keys, edge, F.when(~edge, F.col("_bucket"))).orderBy(
        "_ok", F.col("_exit") if direction == "previous" else F.col("_entry"))
    found = F.when(F.col("_entry"), shift(carried).over(across)).otherwise(F.col("_near"))
    return near.withColumn(out, found).drop("_bucket", "_ok", "_near", "_entry", "_exit")


def latest_by_time(df: DataFrame, key: str, time: str, order: OrderSpec, values: dict[str, Column], bucket: Column,
                   next_time: str) -> DataFrame:
    """One row for each key and time: the latest of each of ``values`` so far, and the key's next time.

    Rows count in ``order``, which starts with ``time``; of a value, the last one that is not NULL holds.
    Key and time must be non-NULL. What earlier buckets end with comes from one row for each bucket.
    """
    inside = Window.partitionBy(key, "_bucket").orderBy("_ok")
    rows = df.withColumns({"_bucket": bucket, "_ok": order_key(order)})
    so_far = {name: F.last(value, ignorenulls=True).over(inside) for name, value in values.items()}
    rows = rows.select(key, time, "_bucket", *[c.alias(name) for name, c in so_far.items()], F.lead(time).over(inside).alias("_next"),
                       F.first(time).over(inside).alias("_first"))
    rows = rows.where(F.col("_next").isNull() | (F.col("_next") != F.col(time)))
    buckets = Window.partitionBy(key).orderBy("_bucket")
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.where(F.col("_next").isNull()).select(
        key, "_bucket", F.lead("_first").over(buckets).alias("_later"),
        *[F.last(name, ignorenulls=True).over(earlier).alias(f"_old_{name}") for name in values])
    return rows.join(ends, [key, "_bucket"]).select(
        key, time, F.coalesce("_next", "_later").alias(next_time), *[F.coalesce(name, f"_old_{name}").alias(name) for name in values])


def with_running(df: DataFrame, keys: Sequence[str], order: str | Column, value: Column,
                 agg: str, bucket: Column, out: str, earlier_only: bool = False) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over all rows of the same key whose ``order`` is at or
    before the row's (peers at the same instant included).

    ``agg`` is ``max``, ``min`` or ``sum``. Keys and ``order`` must be
    non-NULL; ``bucket`` must be non-decreasing in ``order``. NULL values are
    ignored like in the plain aggregate. ``earlier_only`` leaves out the row
    itself; ``order`` must then be unique for each key.
    """
    keys = list(keys)
    ordc = _c(order)
    d = df.withColumn("_ord", ordc).withColumn("_bk", bucket).withColumn("_val", value)
    w = Window.partitionBy(*keys, "_bk").orderBy("_ord")
    w = (w.rowsBetween(Window.unboundedPreceding, -1) if earlier_only
         else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    wb = (Window.partitionBy(*keys).orderBy("_bk")
          .rowsBetween(Window.unboundedPreceding, -1))
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    within = d.withColumn("_within", fn("_val").over(w))
    totals = d.groupBy(*keys, "_bk").agg(fn("_val").alias("_tot"))
    carried = totals.select(*keys, "_bk", fn("_tot").over(wb).alias("_carry"))

    joined = within.join(carried, keys + ["_bk"], "left")
    if agg == "sum":
        combined = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
        combined = F.when(F.col("_within").isNull() & F.col("_carry").isNull(), None).otherwise(combined)
    elif agg == "max":
        combined = F.greatest("_within", "_carry")
    else:
        combined = F.least("_within", "_carry")
    return joined.withColumn(out, combined).drop("_ord", "_bk", "_val", "_within", "_carry")
