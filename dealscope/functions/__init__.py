"""Column helpers built only from ``pyspark.sql.functions`` (JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First instant of the calendar month, kept as a timestamp without zone."""
    return F.trunc(col(ts), "month").cast("timestamp_ntz")


def month_text(ts: str | Column) -> Column:
    """``yyyy-MM`` label of a timestamp (NULL stays NULL)."""
    return F.date_format(col(ts), "yyyy-MM")


def strict_int(text: str | Column, what: str = "value", kind: str = "int") -> Column:
    """Read text as a base-10 integer of type ``kind``, surrounding blanks allowed.

    NULL stays NULL; any other non-integer text raises, whatever the
    session's ANSI setting, so bad data stops the job instead of vanishing.
    """
    c = col(text)
    parsed = c.try_cast(kind)
    return (F.when(c.isNull(), F.lit(None).cast(kind))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"not an integer {what}: "), c)).cast(kind))
            .otherwise(parsed))


def yes_flag(text: str | Column) -> Column:
    """A typed yes/no flag as boolean: true when the lower-cased text is exactly ``yes``."""
    return F.lower(col(text)) == F.lit("yes")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Difference ``end - start`` in hours as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / F.lit(3_600_000_000.0)


def latest_key(time: str | Column, value: str | Column) -> Column:
    """Sort key for "latest row wins, ties to the largest text, NULL text lowest".

    ``max`` of this struct picks the row with the greatest time; at one
    instant a non-NULL value beats NULL and larger text beats smaller.
    """
    v = col(value)
    return F.struct(col(time).alias("t"), v.isNotNull().alias("nn"), v.alias("v"))


__all__ = ["col", "month_start", "month_text", "strict_int", "yes_flag", "hours_between", "latest_key"]
