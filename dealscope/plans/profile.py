"""Column profiles of tables: what they hold before anything is modelled on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators.sizing import in_small_tasks


def _first_of(kind: type, fields: list[T.StructField], result: str, value: Callable[[str], Column] = F.col) -> Column:
    """The value of whichever column of type ``kind`` is filled; a row of the value counts fills one column at most."""
    return F.coalesce(F.lit(None), *[value(f.name) for f in fields if isinstance(f.dataType, kind)]).cast(result)


def _value_counts(df: DataFrame) -> DataFrame:
    """How many rows hold each value of each column: ``_column`` (its position), the value in its own column, ``_n``.

    Counting starts in small tasks. A task that reads a large file would else hold millions of values of every column.
    """
    fields = df.schema.fields
    rows = in_small_tasks(df, df.count(), *df.columns)
    values = F.array(*[F.struct(F.lit(i).alias("_column"), *[
        (F.col(f.name) if f is field else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]) for i, field in enumerate(fields)])
    return rows.select(F.inline(values)).groupBy("_column", *df.columns).agg(F.count(F.lit(1)).alias("_n"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs, distinct values, text lengths and value ranges of every column, all taken from the counts of its values."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        filled = reduce(Column.__or__, [F.col(f.name).isNotNull() for f in fields])
        values = _value_counts(df).select(
            "_column", "_n", filled.alias("_filled"), _first_of(T.StringType, fields, "int", F.length).alias("_length"),
            _first_of(T.IntegralType, fields, "bigint").alias("_number"), _first_of(T.TimestampNTZType, fields, "timestamp_ntz").alias("_time"))
        # A column of an empty table has no values, yet it has a profile.
        none = df.sparkSession.range(len(fields)).select(
            F.col("id").cast("int").alias("_column"), F.lit(0).cast("bigint").alias("_n"), F.lit(False).alias("_filled"),
            *[F.lit(None).cast(values.schema[c].dataType).alias(c) for c in ("_length", "_number", "_time")])
        names = F.array(*[F.lit(f.name) for f in fields])
        parts.append(values.unionByName(none).groupBy("_column").agg(
            F.sum("_n").alias("row_count"), F.sum(F.when(F.col("_filled"), 0).otherwise(F.col("_n"))).alias("null_count"),
            F.count_if("_filled").alias("distinct_count"), F.min("_length").alias("min_length"), F.max("_length").alias("max_length"),
            F.min("_number").alias("min_number"), F.max("_number").alias("max_number"), F.min("_time").alias("min_time"), F.max("_time").alias("max_time"))
            .select(F.lit(name).alias("table_name"), names[F.col("_column")].alias("column_name"), "*").drop("_column"))
    return reduce(DataFrame.unionByName, parts)
