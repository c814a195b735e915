"""Stored-table jobs: load the sources, rebuild the models, run the audits,
refresh the funnel incrementally and merge change-log batches.

Tables are Parquet folders under a target folder the caller names (on a
cluster, shared storage such as the session's checkpoint folder). Full
rebuilds replace each table in full with ``mode("overwrite")``, so a run
that stops part way and is started again ends with the tables of one clean
run. Incremental jobs write one marker per applied batch and are idempotent,
so a restart simply re-applies whatever has no marker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions import month_text
from dealscope.operators.calendar import month_sequence
from dealscope.operators.checks import check_primary_key
from dealscope.plans import audits, models, staging
from dealscope.session import path_exists, stored
from dealscope.sources.schemas import LENGTH_LIMITS, PRIMARY_KEYS, SCHEMAS
from dealscope.sources.tables import read_csv_dir, read_table, write_table

QUARANTINE = "_quarantine"


class LoadError(RuntimeError):
    """A source breaks a constraint that must stop the whole load."""


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_marker(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(path,)], "marker string").coalesce(1).write.mode("overwrite").json(path)


# --------------------------------------------------------------- source load

def over_length_reason(df: DataFrame, limits: Mapping[str, int]) -> F.Column:
    """Text naming every column longer than its limit, or NULL when the row is within limits."""
    parts = [F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"{c} longer than {n} characters"))
             for c, n in limits.items() if c in df.columns]
    if not parts:
        return F.lit(None).cast("string")
    reason = F.concat_ws("; ", *parts)
    return F.when(reason == F.lit(""), F.lit(None).cast("string")).otherwise(reason)


def load_crm_sources(spark: SparkSession, sources: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Store the six sources as tables under ``target_root``, replacing earlier loads.

    Rows with over-length text go to ``<target>/_quarantine/<table>`` with
    their reason instead of the table. A NULL or repeated key in the user
    directory or a lookup stops the load before anything is written.
    Returns ``table_name``, ``rows_loaded``, ``rows_quarantined``.
    """
    for name, keys in PRIMARY_KEYS.items():
        bad = check_primary_key(sources[name], keys).limit(1).collect()
        if bad:
            raise LoadError(f"{name}: NULL or repeated key {bad[0].asDict()}")
    for name in SCHEMAS:
        df = sources[name]
        flagged = df.withColumn("_reason", over_length_reason(df, LENGTH_LIMITS.get(name, {})))
        flagged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(_path(target_root, name))
        (flagged.where(F.col("_reason").isNotNull())
         .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), *df.columns)
         .write.mode("overwrite").parquet(_path(target_root, f"{QUARANTINE}/{name}")))
    return load_summary(spark, target_root)


def load_summary(spark: SparkSession, target_root: str) -> DataFrame:
    """Rows stored and quarantined per source table, read from the stored tables."""
    parts = []
    for name in SCHEMAS:
        loaded = spark.read.schema(SCHEMAS[name]).parquet(_path(target_root, name)).agg(
            F.count(F.lit(1)).alias("rows_loaded"))
        held = spark.read.parquet(_path(target_root, f"{QUARANTINE}/{name}")).agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        parts.append(loaded.select(F.lit(name).alias("table_name"), "rows_loaded",
                                   held.select("rows_quarantined").scalar().alias("rows_quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_csv_exports(spark: SparkSession, csv_root: str, target_root: str) -> dict[str, DataFrame]:
    """Store the CSV exports under ``csv_root`` as six typed tables, replacing earlier loads; returns them read back.

    Values are stored as exported, line breaks inside quoted text included. A
    row that doesn't fit its table's types fails the load.
    """
    return {name: write_table(df, _path(target_root, name)) for name, df in read_csv_dir(spark, csv_root, multi_line=True).items()}


def read_stored_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(SCHEMAS[name]).parquet(_path(root, name)) for name in SCHEMAS}


# --------------------------------------------------------------- model build

STAGING_MODELS = ("stg_activities", "stg_activity_types", "stg_deal_changes", "stg_deal_fields",
                  "stg_deal_stages", "stg_users")
INTERMEDIATE_MODELS = ("activities_enriched", "funnel_steps", "completed_calls", "deal_created",
                       "deal_lost_reasons", "deal_stage_history", "deal_owner_history", "month_spine")
REPORT = "sales_funnel_monthly"


def _store(df: DataFrame, root: str, name: str) -> DataFrame:
    return write_table(df, _path(root, name))


def build_crm_models(spark: SparkSession, sources: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Rebuild and store all fifteen models in dependency order; return the stored report.

    Each layer reads the stored tables of the layer before it, so every
    model is computed once and lineage is cut at each table.
    """
    stg = {
        "stg_activities": staging.stg_activities(sources["activity"]),
        "stg_activity_types": staging.stg_activity_types(sources["activity_types"]),
        "stg_deal_changes": staging.stg_deal_changes(sources["deal_changes"]),
        "stg_deal_fields": staging.stg_deal_fields(sources["deal_fields"]),
        "stg_deal_stages": staging.stg_deal_stages(sources["stages"]),
        "stg_users": staging.stg_users(sources["users"]),
    }
    s = {name: _store(df, target_root, name) for name, df in stg.items()}
    m: dict[str, DataFrame] = {}
    m["activities_enriched"] = _store(models.activities_enriched(s["stg_activities"], s["stg_activity_types"]),
                                      target_root, "activities_enriched")
    m["funnel_steps"] = _store(models.funnel_steps(s["stg_deal_stages"]), target_root, "funnel_steps")
    m["completed_calls"] = _store(models.completed_calls(m["activities_enriched"], m["funnel_steps"]),
                                  target_root, "completed_calls")
    m["deal_created"] = _store(models.deal_created(s["stg_deal_changes"]), target_root, "deal_created")
    m["deal_lost_reasons"] = _store(models.deal_lost_reasons(s["stg_deal_changes"]), target_root, "deal_lost_reasons")
    m["deal_stage_history"] = _store(models.deal_stage_history(s["stg_deal_changes"], m["funnel_steps"]),
                                     target_root, "deal_stage_history")
    m["deal_owner_history"] = _store(models.deal_owner_history(s["stg_deal_changes"], s["stg_users"]),
                                     target_root, "deal_owner_history")
    m["month_spine"] = _store(models.month_spine(s["stg_activities"], s["stg_deal_changes"]),
                              target_root, "month_spine")
    report = models.funnel_report(m["funnel_steps"], m["deal_stage_history"], m["completed_calls"],
                                  [(m["month_spine"], "dt_month")])
    return _store(report, target_root, REPORT)


def stored_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The fifteen stored models, read back by name."""
    return {name: spark.read.parquet(_path(root, name))
            for name in (*STAGING_MODELS, *INTERMEDIATE_MODELS, REPORT)}


# -------------------------------------------------------------------- audits

AUDITS = ("orphan_activities", "orphan_owner_changes", "duplicate_user_names", "duplicate_user_emails",
          "distinct_deals_in_changes", "distinct_deals_in_activities", "deal_overlap", "user_overlap",
          "stage_coverage", "initial_stage_distribution", "lost_coverage", "last_change_distribution",
          "recreated_deals", "stage_regressions", "late_owner_assignments")


def audit_frames(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All fifteen audits over the sources and their staging views (lazy)."""
    act, chg, users = sources["activity"], sources["deal_changes"], sources["users"]
    s_act, s_chg = staging.stg_activities(act), staging.stg_deal_changes(chg)
    return {
        "orphan_activities": audits.orphan_activities(act, users),
        "orphan_owner_changes": audits.orphan_owner_changes(chg, users),
        "duplicate_user_names": audits.duplicate_user_names(users),
        "duplicate_user_emails": audits.duplicate_user_emails(users),
        "distinct_deals_in_changes": audits.distinct_deals(s_chg),
        "distinct_deals_in_activities": audits.distinct_deals(s_act),
        "deal_overlap": audits.deal_overlap(s_act, s_chg),
        "user_overlap": audits.user_overlap(s_act, s_chg),
        "stage_coverage": audits.stage_coverage(s_chg),
        "initial_stage_distribution": audits.initial_stage_distribution(s_chg),
        "lost_coverage": audits.lost_coverage(s_chg),
        "last_change_distribution": audits.last_change_distribution(s_chg),
        "recreated_deals": audits.recreated_deals(s_chg),
        "stage_regressions": audits.stage_regressions(s_chg),
        "late_owner_assignments": audits.late_owner_assignments(s_chg),
    }


def run_data_audits(spark: SparkSession, sources: Mapping[str, DataFrame], target_root: str) -> DataFrame:
    """Store every audit result as its own table (replacing earlier results) and count their rows."""
    frames = audit_frames(sources)
    parts = []
    for name in AUDITS:
        result = _store(frames[name], target_root, name)
        parts.append(result.agg(F.count(F.lit(1)).alias("result_rows")).select(
            F.lit(name).alias("audit_name"), "result_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------- incremental funnel refresh

ENTRY_SCHEMA = T.StructType([
    T.StructField("stage_id", T.LongType()),
    T.StructField("deal_id", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("month", T.StringType()),
])
BOUNDS_SCHEMA = T.StructType([
    T.StructField("lo", T.TimestampNTZType()),
    T.StructField("hi", T.TimestampNTZType()),
    T.StructField("batch", T.StringType()),
])
FUNNEL_SCHEMA = T.StructType([
    T.StructField("kpi_name", T.StringType()),
    T.StructField("funnel_step", T.StringType()),
    T.StructField("deals_count", T.LongType()),
    T.StructField("month", T.StringType()),
])


def funnel_entries(deal_changes: DataFrame, activity: DataFrame, activity_types: DataFrame,
                   stages: DataFrame) -> DataFrame:
    """The distinct (month, step, deal, part) facts the funnel counts.

    ``part`` keeps stage entries and completed calls apart, because the
    report adds the two distinct counts rather than counting their union.
    """
    s_chg, s_act = staging.stg_deal_changes(deal_changes), staging.stg_activities(activity)
    steps = models.funnel_steps(staging.stg_deal_stages(stages))
    hist = models.deal_stage_history(s_chg, steps)
    calls = models.completed_calls(models.activities_enriched(s_act, staging.stg_activity_types(activity_types)),
                                   steps)
    stage_part = hist.select("stage_id", "deal_id", F.lit("stage").alias("part"),
                             month_text("stage_month").alias("month"))
    call_part = calls.select("stage_id", "deal_id", F.lit("call").alias("part"),
                             month_text("activity_due_month").alias("month"))
    return (stage_part.unionByName(call_part)
            .where(F.col("stage_id").isNotNull() & F.col("deal_id").isNotNull() & F.col("month").isNotNull())
            .distinct())


class FunnelStore:
    """A stored monthly funnel kept current batch by batch.

    Layout under ``root``: ``entries`` (the counted facts, partitioned by
    month), ``bounds`` (time range of every applied batch), ``funnel`` (the
    report, partitioned by month), ``pending`` (months each batch changes) and
    ``applied`` (one marker per batch).
    Applying a batch appends only unseen facts, then rewrites just the
    months whose counts change or that join the spine, via dynamic
    partition overwrite. Re-applying a batch is a no-op.
    """

    def __init__(self, spark: SparkSession, root: str, activity_types: DataFrame, stages: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.activity_types, self.stages = activity_types, stages

    def _p(self, name: str) -> str:
        return f"{self.root}/{name}"

    def applied(self, batch_id: str) -> bool:
        return path_exists(self.spark, self._p(f"applied/{batch_id}"))

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, self._p(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._p(name))

    def _spine_months(self, bounds: DataFrame) -> DataFrame:
        b = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        return b.select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("_m")).select(
            month_text("_m").alias("month"))

    def apply(self, batch_id: str, deal_changes: DataFrame, activity: DataFrame) -> bool:
        """Merge one batch; returns False when the batch was applied before."""
        if self.applied(batch_id):
            return False
        spark = self.spark
        entries = funnel_entries(deal_changes, activity, self.activity_types, self.stages)
        months = [r.month for r in entries.select("month").distinct().collect()]
        known = self._read("entries", ENTRY_SCHEMA).where(F.col("month").isin(months))
        new = stored(entries.join(known, ["stage_id", "deal_id", "part", "month"], "left_anti"), "new-entries")
        # Noted before the facts are added: a run stopped in between still knows which months to rewrite.
        pending = self._p(f"pending/{batch_id}")
        if not path_exists(spark, f"{pending}/_SUCCESS"):
            new.select("month").distinct().write.mode("overwrite").parquet(pending)
        batch_months = {r.month for r in spark.read.schema("month string").parquet(pending).collect()}
        (new.select(*ENTRY_SCHEMA.fieldNames()).hint("rebalance", "month").write.mode("append")
         .partitionBy("month").parquet(self._p("entries")))

        old_bounds = self._read("bounds", BOUNDS_SCHEMA).where(F.col("batch") != F.lit(batch_id))
        old_months = {r.month for r in self._spine_months(old_bounds).collect()}
        batch_bounds = (deal_changes.select(F.col("change_time").alias("t"))
                        .unionByName(activity.select(F.col("due_to").alias("t")))
                        .agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
                        .where(F.col("lo").isNotNull()))
        batch_bounds.write.mode("overwrite").parquet(self._p(f"bounds/batch={batch_id}"))
        all_bounds = self._read("bounds", BOUNDS_SCHEMA)
        spine = {r.month for r in self._spine_months(all_bounds).collect()}
        affected = sorted((spine - old_months) | (batch_months & spine))

        if affected:
            steps = models.funnel_steps(staging.stg_deal_stages(self.stages))
            counts = (self._read("entries", ENTRY_SCHEMA).where(F.col("month").isin(affected))
                      .groupBy("month", "stage_id").agg(F.count(F.lit(1)).alias("_n")))
            grid = steps.select("stage_id", "stage_step", "stage_kpi_name").withColumn(
                "month", F.explode(F.array(*[F.lit(m) for m in affected])))
            rows = (grid.join(counts, ["month", "stage_id"], "left")
                    .select(F.col("stage_kpi_name").alias("kpi_name"), F.col("stage_step").alias("funnel_step"),
                            F.coalesce("_n", F.lit(0)).cast("bigint").alias("deals_count"), "month"))
            (rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month").parquet(self._p("funnel")))
        _write_marker(spark, self._p(f"applied/{batch_id}"))
        return True

    def funnel(self) -> DataFrame:
        """The stored report with the columns of the monthly funnel."""
        return self._read("funnel", FUNNEL_SCHEMA).select("month", "kpi_name", "funnel_step", "deals_count")


# ------------------------------------------------------- change-log merging

LOG_SCHEMA = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("change_time", T.TimestampNTZType()),
    T.StructField("changed_field_key", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("change_month", T.StringType()),
])
LOG_COLUMNS = ("deal_id", "change_time", "changed_field_key", "new_value")


class ChangeLogStore:
    """A stored change log merged from batches without ever duplicating a row.

    Rows are keyed by all four columns with NULL equal to NULL. The log is
    partitioned by month of the change time, so a merge reads only the months
    its batch touches. One marker per delivery makes a restart resume at
    the first unmerged delivery; re-merging is a no-op anyway.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _p(self, name: str) -> str:
        return f"{self.root}/{name}"

    def merged(self, delivery_id: str) -> bool:
        return path_exists(self.spark, self._p(f"merged/{delivery_id}"))

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self._p("log")):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self._p("log"))

    def merge(self, delivery_id: str, batch: DataFrame) -> bool:
        """Add the batch's unseen distinct rows; returns False for an already merged delivery."""
        if self.merged(delivery_id):
            return False
        rows = batch.select(*LOG_COLUMNS).distinct().withColumn("change_month", month_text("change_time"))
        months = [r.change_month for r in rows.select("change_month").distinct().collect()]
        merged = self._stored()
        known_months = [y for y in months if y is not None]
        scope = F.col("change_month").isin(known_months) if known_months else F.lit(False)
        if None in months:
            scope = scope | F.col("change_month").isNull()
        merged = merged.where(scope)
        cond = None
        for c in (*LOG_COLUMNS, "change_month"):
            part = rows[c].eqNullSafe(merged[c])
            cond = part if cond is None else cond & part
        new = rows.join(merged, cond, "left_anti")
        new.hint("rebalance", "change_month").write.mode("append").partitionBy("change_month").parquet(self._p("log"))
        _write_marker(self.spark, self._p(f"merged/{delivery_id}"))
        return True

    def log(self) -> DataFrame:
        """The merged log with its four original columns."""
        return self._stored().select(*LOG_COLUMNS)


def sources_from(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six source tables under ``root`` read with their fixed schemas."""
    return {name: read_table(spark, root, name) for name in SCHEMAS}
