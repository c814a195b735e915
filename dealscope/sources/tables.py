"""Readers for the CRM tables stored as Parquet or CSV."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dealscope.session import path_exists
from dealscope.sources.schemas import SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a stored table: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one CRM table with its fixed schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Typed, positional, comma-delimited CSV load of one source table.

    The header row is skipped, doubled quotes escape quotes (so a JSON option
    list stays whole), a quoted empty string stays an empty string while an
    unquoted empty field is NULL, and a malformed row fails the load. With
    ``multi_line``, quoted text may hold line breaks; each file is then read by one task.
    """
    return (spark.read.schema(SCHEMAS[name])
            .option("header", True)
            .option("escape", '"')
            .option("charToEscapeQuoteEscaping", '"')  # else NUL characters in quoted text are lost
            .option("nullValue", f"null-{uuid.uuid4().hex}")  # a mark that no text holds
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
            .option("multiLine", multi_line)
            .option("enforceSchema", True)
            .csv(path))


def read_csv_dir(spark: SparkSession, directory: str, multi_line: bool = False) -> dict[str, DataFrame]:
    """Load every known table from ``<directory>/<name>.csv``; a missing file gives an empty table."""
    out: dict[str, DataFrame] = {}
    for name, schema in SCHEMAS.items():
        path = f"{directory.rstrip('/')}/{name}.csv"
        if path_exists(spark, path):
            out[name] = read_csv_table(spark, path, name, multi_line)
        else:
            out[name] = spark.createDataFrame([], schema)
    return out


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store a table at ``path`` as Parquet, replacing any earlier version in full; returns it read back.

    Spark commits the new files only when the whole job succeeds, so a
    stopped run leaves no mix of two versions; a rerun writes the table again.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class CrmTables:
    """Lazily read CRM tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
