"""Declarative column checks over any table; no rows (or zero failures) means pass.

``quality_report`` evaluates many rules at once: all not-null and
accepted-values rules of one table share a single aggregate pass, so a
hundred rules do not become a hundred scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.sizing import broadcast_if_small, fits

PARENT_BROADCAST_MAX_ROWS = 100_000


def _value(df: DataFrame, column: str, lower: bool = False) -> F.Column:
    c = df[column].cast("string")
    return F.lower(c) if lower else c


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL (empty strings and blanks are not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring on more than one row: ``value``, ``n``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str], lower: bool = False) -> DataFrame:
    """Distinct values outside the list (after optional lower-casing): ``value``, ``n``. NULL passes."""
    v = _value(df, column, lower)
    return (df.where(v.isNotNull() & ~v.isin(list(values)))
            .groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("n")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = broadcast_if_small(parent.select(F.col(key).alias("_pk")), PARENT_BROADCAST_MAX_ROWS)
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["_pk"], "left_anti")


def check_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values that are NULL in a key column or occur more than once: key columns, ``n``."""
    any_null = None
    for c in columns:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .where(any_null | (F.col("n") > 1)))


def is_json(text: str | F.Column) -> F.Column:
    """Whether a text is exactly one valid JSON value; NULL for NULL.

    The text is read once as a member's value and once as an array's only
    content. Text that would close the wrapping or add to it fails one of the two.
    """
    c = F.col(text) if isinstance(text, str) else text
    options = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def reads(before: str, after: str) -> F.Column:
        parsed = F.from_json(F.concat(F.lit(before), c, F.lit(after)), "v string, _bad string", options)
        return parsed["_bad"].isNull() & parsed["v"].isNotNull()

    # A lone null has no value to hold, but is JSON.
    null = F.btrim(c, F.lit(" \t\r\n")) == "null"
    return F.when(c.isNotNull(), null | (reads('{"v":', "}") & reads('{"v":[', "]}")))


def check_column_types(tables: Mapping[str, DataFrame], limits: Mapping[str, Mapping[str, int]],
                       json_columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Cells longer than their declared length (in characters) and option lists that are not valid JSON.

    One row per offending cell: ``table_name``, ``column_name``, ``value``,
    ``value_length``. NULL never offends.
    """
    parts: list[DataFrame] = []
    for table, cols in limits.items():
        if table not in tables:
            continue
        df = tables[table]
        for column, limit in cols.items():
            c = F.col(column)
            parts.append(df.where(F.length(c) > F.lit(limit)).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                c.alias("value"), F.length(c).cast("int").alias("value_length")))
    for table, cols in (json_columns or {}).items():
        if table not in tables:
            continue
        df = tables[table]
        for column in cols:
            c = F.col(column)
            parts.append(df.where(c.isNotNull() & ~is_json(c)).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                c.alias("value"), F.length(c).cast("int").alias("value_length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ rule reports

@dataclass(frozen=True)
class Rule:
    """One declared check: ``check`` is not_null, unique, accepted_values or relationships."""

    table: str
    column: str
    check: str
    values: tuple[str, ...] = ()
    lower: bool = False
    parent: str | None = None
    parent_key: str | None = None


def not_null(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in columns]


def unique(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "unique") for c in columns]


def accepted(table: str, column: str, values: Iterable[str], lower: bool = False) -> Rule:
    return Rule(table, column, "accepted_values", tuple(values), lower)


def relationship(table: str, column: str, parent: str, parent_key: str) -> Rule:
    return Rule(table, column, "relationships", parent=parent, parent_key=parent_key)


def _failing_values(df: DataFrame, rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    """``rule, value`` for all rules of one table in one pass: what fails a rule, or for unique ones every value."""
    found = []
    for i, r in rules:
        value = F.col(r.column)
        text, shown = _value(df, r.column, r.lower), value.cast("string")
        if r.check == "not_null":
            fails, shown = value.isNull(), F.lit(None).cast("string")
        elif r.check == "accepted_values":
            fails, shown = text.isNotNull() & ~text.isin(list(r.values)), text
        elif r.check == "relationships":  # flagged by the join before
            fails, shown = value.isNotNull() & F.col(f"_hit{i}").isNull(), F.lit(None).cast("string")
        else:
            fails = value.isNotNull()
        found.append(F.when(fails, F.struct(F.lit(i).alias("rule"), shown.alias("value"))))
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("f")).select("f.rule", "f.value")


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule],
                   max_parent_rows: int = PARENT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Failures per rule: ``table_name``, ``column_name``, ``check_name``, ``failures``.

    not_null counts NULL rows; unique counts distinct non-NULL values on
    more than one row; accepted_values counts distinct non-NULL values
    outside the list; relationships counts child rows with a non-NULL value
    missing from the parent. An empty table has no failures.

    Every table is read once for all its rules. A parent of up to ``max_parent_rows`` rows is broadcast for that;
    the rules on a larger one read the table again.
    """
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    parts: list[DataFrame] = []
    for i, r in enumerate(rules):
        by_table.setdefault(r.table, []).append((i, r))
    for table, indexed in by_table.items():
        df = tables[table]
        for i, r in [x for x in indexed if x[1].check == "relationships"]:
            keys = tables[r.parent].select(F.col(r.parent_key).alias(f"_pk{i}"))
            if fits(keys, max_parent_rows):
                flagged = F.broadcast(keys.distinct().withColumn(f"_hit{i}", F.lit(True)))
                df = df.join(flagged, df[r.column] == flagged[f"_pk{i}"], "left").drop(f"_pk{i}")
            else:
                missing = check_relationship(tables[table], r.column, tables[r.parent], r.parent_key)
                parts.append(missing.select(F.lit(i).alias("rule"), F.lit(None).cast("string").alias("value")))
                indexed = [x for x in indexed if x[0] != i]
        if indexed:
            parts.append(_failing_values(df, indexed))
    failing = parts[0]
    for p in parts[1:]:
        failing = failing.unionByName(p)
    spark = next(iter(tables.values())).sparkSession
    # The rule labels are one row per declared rule, a size known here.
    names = F.broadcast(spark.createDataFrame([(i, r.table, r.column, r.check) for i, r in enumerate(rules)],
                                              "rule int, table_name string, column_name string, check_name string"))
    kinds = {check: [i for i, r in enumerate(rules) if r.check == check] for check in ("unique", "accepted_values")}
    n = F.col("n")
    failures = F.when(F.col("rule").isin(kinds["unique"]), (n > 1).cast("bigint")).when(F.col("rule").isin(kinds["accepted_values"]), 1).otherwise(n)
    counted = (failing.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("rule").agg(F.sum(failures).alias("failures")))
    return names.join(counted, "rule", "left").select("table_name", "column_name", "check_name",
                                                      F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
