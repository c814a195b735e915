"""Structured Streaming versions of the funnel, ingest, state and quality jobs.

Sources are file streams (new Parquet files in a folder, taken in arrival
order); lookups and the user directory are static DataFrames joined to
each micro-batch. Every query keeps its progress and state in its own
checkpoint folder, so a stopped query restarted on the same folders
neither loses nor repeats input.

Exactness comes from the state design rather than from arrival order:

- distinct counts keep the distinct (month, step, deal) facts as
  ``dropDuplicates`` state and append each new fact once to a file sink
  (exactly-once with the checkpoint); counts are taken when reading;
- latest-value and first/last-time state is a grouped ``max``/``min``,
  which late rows cannot undo; update-mode changes are written per
  micro-batch id, so a re-run batch overwrites its own output;
- running check counts are a global aggregate in complete mode.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dealscope.functions import latest_key, month_start, month_text
from dealscope.operators.sizing import broadcast_if_small
from dealscope.plans import lifecycles, models, staging
from dealscope.plans.models import ADD_TIME, STAGE_ID, USER_ID
from dealscope.sources.schemas import ACTIVITY, DEAL_CHANGES

LOOKUP_MAX_ROWS = 100_000
MAX_VALUE_LENGTH = 255


def file_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path`` for one fact table."""
    schema = {"deal_changes": DEAL_CHANGES, "activity": ACTIVITY}[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# State grows with the log, beyond what executors can hold in memory, so it is kept on their disks.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query with its state on disk, unless the session names a state store; the query keeps these settings."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    given = spark.conf.getAll
    ours = {} if "spark.sql.streaming.stateStore.providerClass" in given else {k: v for k, v in STATE_ON_DISK.items() if k not in given}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in ours:
            spark.conf.unset(key)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------- the funnel

def _new_months(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each month once for each task, out of one column of months."""
    seen: set = set()
    for batch in batches:
        new = [m for m in batch.column(0).unique().to_pylist() if m is not None and m not in seen]
        seen.update(new)
        if new:
            yield pa.record_batch([pa.array(new, pa.date32())], ["month"])


def funnel_fact_stream(changes: DataFrame, activity: DataFrame, activity_types: DataFrame,
                       stages: DataFrame) -> DataFrame:
    """Distinct funnel facts from both streams, plus one spine row per month seen.

    Fact rows: (month, stage_id, deal_id, part) for stage entries
    (``part`` = stage) and completed calls (``part`` = call). Spine rows:
    (month, NULL, NULL, spine) for the month of every timed row of either
    stream; a task sends each month on once only. Deduplication keeps each
    fact once per stream lifetime.
    """
    steps = models.funnel_steps(staging.stg_deal_stages(stages))
    s_chg = staging.stg_deal_changes(changes)
    stage_rows = models.field_rows(s_chg, STAGE_ID)
    stage_facts = (stage_rows.join(steps.select("stage_fk", "stage_id"),
                                   stage_rows["deal_field_new_value"] == steps["stage_fk"], "inner")
                   .select(month_text("deal_change_ts").alias("month"), "stage_id", "deal_id",
                           F.lit("stage").alias("part")))
    enriched = models.activities_enriched(staging.stg_activities(activity),
                                          staging.stg_activity_types(activity_types))
    call_facts = (models.completed_calls(enriched, steps)
                  .select(month_text("activity_due_month").alias("month"), "stage_id", "deal_id",
                          F.lit("call").alias("part")))
    spine = (changes.select(F.trunc("change_time", "month").alias("month"))
             .unionByName(activity.select(F.trunc("due_to", "month").alias("month")))
             .mapInArrow(_new_months, "month date")
             .select(month_text("month").alias("month"), F.lit(None).cast("bigint").alias("stage_id"),
                     F.lit(None).cast("bigint").alias("deal_id"), F.lit("spine").alias("part")))
    facts = stage_facts.unionByName(call_facts).where(
        F.col("month").isNotNull() & F.col("deal_id").isNotNull())
    return facts.unionByName(spine).dropDuplicates(
        ["month", "stage_id", "deal_id", "part"])


def start_streaming_funnel(changes: DataFrame, activity: DataFrame, activity_types: DataFrame, stages: DataFrame,
                           sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append each new distinct funnel fact once to a Parquet sink."""
    facts = funnel_fact_stream(changes, activity, activity_types, stages)
    writer = (facts.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return _run(changes.sparkSession, writer, available_now)


def read_streaming_funnel(spark: SparkSession, sink_path: str, stages: DataFrame) -> DataFrame:
    """The monthly funnel from the sink, zero-filled over the months seen (first to last)."""
    facts = spark.read.schema("month string, stage_id bigint, deal_id bigint, part string").parquet(sink_path)
    steps = models.funnel_steps(staging.stg_deal_stages(stages))
    counts = (facts.where(F.col("part") != F.lit("spine"))
              .groupBy("month", "stage_id").agg(F.count(F.lit(1)).alias("_n")))
    bounds = facts.where(F.col("part") == F.lit("spine")).agg(
        F.min("month").alias("lo"), F.max("month").alias("hi"))
    b = bounds.select(F.struct("lo", "hi").alias("b")).scalar()
    lo = F.to_timestamp(F.concat(b.getField("lo"), F.lit("-01")), "yyyy-MM-dd").cast("timestamp_ntz")
    hi = F.to_timestamp(F.concat(b.getField("hi"), F.lit("-01")), "yyyy-MM-dd").cast("timestamp_ntz")
    grid = (steps.select("stage_id", "stage_step", "stage_kpi_name")
            .withColumn("_m", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))
            .withColumn("month", month_text("_m")))
    out = grid.join(counts, ["month", "stage_id"], "left")
    return out.select("month", F.col("stage_kpi_name").alias("kpi_name"), F.col("stage_step").alias("funnel_step"),
                      F.coalesce("_n", F.lit(0)).cast("bigint").alias("deals_count"))


# --------------------------------------------------- completed-call counts

def start_activity_completion(activity: DataFrame, activity_types: DataFrame, stages: DataFrame,
                              sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append each new distinct (due month, call step, deal) once to a Parquet sink."""
    steps = models.funnel_steps(staging.stg_deal_stages(stages))
    enriched = models.activities_enriched(staging.stg_activities(activity),
                                          staging.stg_activity_types(activity_types))
    facts = (models.completed_calls(enriched, steps)
             .select(month_text("activity_due_month").alias("dt_month_string"), "stage_kpi_name", "stage_id",
                     "deal_id")
             .dropDuplicates(["dt_month_string", "stage_kpi_name", "stage_id", "deal_id"]))
    writer = (facts.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return _run(activity.sparkSession, writer, available_now)


def read_activity_completion(spark: SparkSession, sink_path: str) -> DataFrame:
    facts = spark.read.schema(
        "dt_month_string string, stage_kpi_name string, stage_id bigint, deal_id bigint").parquet(sink_path)
    return (facts.groupBy("dt_month_string", "stage_kpi_name", "stage_id")
            .agg(F.countDistinct("deal_id").alias("cnt_deals")))


# ------------------------------------------------------- change-log ingest

def invalid_reason(changes: DataFrame, field_keys: DataFrame) -> DataFrame:
    """Attach ``reason``: why a change row is invalid, or NULL for a valid row."""
    keys = broadcast_if_small(field_keys.select(F.col("field_key").alias("_fk")).distinct(), LOOKUP_MAX_ROWS)
    joined = changes.join(keys, changes["changed_field_key"] == keys["_fk"], "left")
    reasons = F.concat_ws("; ",
                          F.when(F.col("deal_id").isNull(), F.lit("deal_id is NULL")),
                          F.when(F.col("change_time").isNull(), F.lit("change_time is NULL")),
                          F.when(F.col("changed_field_key").isNull(), F.lit("changed_field_key is NULL")),
                          F.when(F.col("changed_field_key").isNotNull() & F.col("_fk").isNull(),
                                 F.lit("changed_field_key not in the field catalogue")),
                          F.when(F.length("new_value") > F.lit(MAX_VALUE_LENGTH),
                                 F.lit(f"new_value longer than {MAX_VALUE_LENGTH} characters")))
    return joined.withColumn("reason", F.when(reasons == F.lit(""), None).otherwise(reasons)).drop("_fk")


def start_change_log_ingest(changes: DataFrame, deal_fields: DataFrame, log_path: str, quarantine_path: str,
                            checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two queries over one change-log stream: valid rows, stored once each; invalid rows with a reason."""
    checked = invalid_reason(changes, deal_fields)
    valid = (checked.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(["deal_id", "change_time", "changed_field_key", "new_value"]))
    invalid = checked.where(F.col("reason").isNotNull())
    q1 = _run(changes.sparkSession, valid.writeStream.format("parquet").option("path", log_path)
              .option("checkpointLocation", f"{checkpoint_root}/log").outputMode("append"), available_now)
    q2 = _run(changes.sparkSession, invalid.writeStream.format("parquet").option("path", quarantine_path)
              .option("checkpointLocation", f"{checkpoint_root}/quarantine").outputMode("append"), available_now)
    return [q1, q2]


# ------------------------------------------------------- per-deal state

def _per_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_deal_current_stage(changes: DataFrame, sink_path: str, checkpoint_path: str,
                             available_now: bool = True) -> StreamingQuery:
    """Per deal, the stage row with the latest time (ties to the largest text) as update-mode state."""
    rows = changes.where((F.col("changed_field_key") == F.lit(STAGE_ID)) & F.col("deal_id").isNotNull()
                         & F.col("change_time").isNotNull())
    state = rows.groupBy("deal_id").agg(F.max(latest_key("change_time", "new_value")).alias("latest"))
    writer = (state.writeStream.outputMode("update").foreachBatch(_per_batch_writer(sink_path))
              .option("checkpointLocation", checkpoint_path))
    return _run(changes.sparkSession, writer, available_now)


def read_deal_current_stage(spark: SparkSession, sink_path: str) -> DataFrame:
    updates = spark.read.parquet(sink_path)
    latest = updates.groupBy("deal_id").agg(F.max("latest").alias("latest"))
    return latest.select("deal_id", F.col("latest.v").alias("current_stage"), F.col("latest.t").alias("stage_since"))


def start_late_owner_alerts(changes: DataFrame, sink_path: str, checkpoint_path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Per deal, last owner-change time and first other-field time; deals qualifying are written."""
    key, t = F.col("changed_field_key"), F.col("change_time")
    other = key.isNotNull() & ~key.isin(USER_ID, ADD_TIME)
    state = (changes.where(F.col("deal_id").isNotNull()).groupBy("deal_id")
             .agg(F.max(F.when(key == F.lit(USER_ID), t)).alias("max_add_time"),
                  F.min(F.when(other, t)).alias("min_non_add_time")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("max_add_time") > F.col("min_non_add_time"))
         .write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}"))

    writer = (state.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_path))
    return _run(changes.sparkSession, writer, available_now)


def read_late_owner_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    alerts = spark.read.schema(
        "deal_id bigint, max_add_time timestamp_ntz, min_non_add_time timestamp_ntz").parquet(sink_path)
    per_deal = alerts.groupBy("deal_id").agg(F.max("max_add_time").alias("max_add_time"),
                                             F.min("min_non_add_time").alias("min_non_add_time"))
    return per_deal.select("deal_id", "max_add_time", "min_non_add_time",
                           (F.col("max_add_time") > F.col("min_non_add_time")).alias("add_time_comes_later"))


def start_stalled_deals(changes: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep each deal's first and last change of every period, with owner and loss, as state, and write what a batch touches.

    A period is as long as the shortest stall. Late rows find their place, and a busy deal is spread over many tasks.
    """
    periods = lifecycles.change_periods(staging.stg_deal_changes(changes))
    writer = (periods.writeStream.outputMode("update").foreachBatch(_per_batch_writer(sink_path))
              .option("checkpointLocation", checkpoint_path))
    return _run(changes.sparkSession, writer, available_now)


def read_stalled_deals(spark: SparkSession, sink_path: str) -> DataFrame:
    """All stalls as of the latest change seen so far; those that go on have no ``resumed_at``."""
    return lifecycles.stalls(lifecycles.period_instants(spark.read.parquet(sink_path)))


# ------------------------------------------------------- quality counts

CHANGE_COLUMNS = ("deal_id", "change_time", "changed_field_key", "new_value")
ACTIVITY_COLUMNS = ("activity_id", "type", "assigned_to_user", "deal_id", "done", "due_to")


def _missing_parent(stream: DataFrame, column: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    keys = broadcast_if_small(parent.select(F.col(key).alias(f"_{flag}")).distinct(), LOOKUP_MAX_ROWS)
    joined = stream.join(keys, stream[column] == keys[f"_{flag}"], "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def _complete_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_quality_counts(changes: DataFrame, activity: DataFrame, deal_fields: DataFrame, activity_types: DataFrame,
                         users: DataFrame, sink_root: str, checkpoint_root: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Running not-null and relationship failure counts of both fact streams (complete mode)."""
    c = _missing_parent(changes, "changed_field_key", deal_fields, "field_key", "_rel_key")
    c_aggs = [F.sum(F.col(x).isNull().cast("long")).alias(f"{x}|not_null") for x in CHANGE_COLUMNS]
    c_aggs.append(F.sum(F.col("_rel_key").cast("long")).alias("changed_field_key|relationships"))
    a = _missing_parent(activity, "type", activity_types, "type", "_rel_type")
    a = _missing_parent(a, "assigned_to_user", users, "id", "_rel_user")
    a_aggs = [F.sum(F.col(x).isNull().cast("long")).alias(f"{x}|not_null") for x in ACTIVITY_COLUMNS]
    a_aggs += [F.sum(F.col("_rel_type").cast("long")).alias("type|relationships"),
               F.sum(F.col("_rel_user").cast("long")).alias("assigned_to_user|relationships")]
    queries = []
    for name, stream, aggs in (("deal_changes", c, c_aggs), ("activity", a, a_aggs)):
        writer = (stream.agg(*aggs).writeStream.outputMode("complete")
                  .foreachBatch(_complete_writer(f"{sink_root}/{name}"))
                  .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        queries.append(_run(changes.sparkSession, writer, available_now))
    return queries


def read_quality_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    parts = []
    for name in ("deal_changes", "activity"):
        row = spark.read.parquet(f"{sink_root}/{name}")
        long_form = row.unpivot([], row.columns, "_rule", "failures")
        parts.append(long_form.select(
            F.lit(name).alias("table_name"),
            F.split("_rule", r"\|")[0].alias("column_name"),
            F.split("_rule", r"\|")[1].alias("check_name"),
            F.coalesce(F.col("failures").cast("bigint"), F.lit(0)).alias("failures")))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------ windowed stage entries

DEAL_SETS = 256  # sets that the deals of a month and stage are dealt into


def start_stage_entries_windowed(changes: DataFrame, stages: DataFrame, sink_path: str, checkpoint_path: str,
                                 lateness_days: int = 0, available_now: bool = True) -> StreamingQuery:
    """Distinct deals entering each stage per month, emitted once per month when it closes.

    The watermark runs on the month start, delayed by 31 days plus the
    allowed lateness, so a month closes after the data has moved past its
    end; rows for a closed month arrive too late and are dropped, which
    bounds the state to the open months. A state row holds a set of deals,
    as a row for each deal costs far more time in a large log. All sets of a
    month close in one batch, which adds up their sizes.
    """
    steps = models.funnel_steps(staging.stg_deal_stages(stages))
    rows = changes.where((F.col("changed_field_key") == F.lit(STAGE_ID)) & F.col("deal_id").isNotNull()
                         & F.col("change_time").isNotNull())
    rows = rows.join(steps.select("stage_fk", "stage_id", "stage_kpi_name"),
                     rows["new_value"] == steps["stage_fk"], "inner")
    delay = f"{31 + lateness_days} days"
    entry = ["month_start", "stage_id", "stage_kpi_name"]
    sets = (rows.withColumn("month_start", month_start("change_time").cast("timestamp"))
            .withWatermark("month_start", delay)
            .groupBy(*entry, F.pmod(F.xxhash64("deal_id"), F.lit(DEAL_SETS)).alias("deal_set"))
            .agg(F.size(F.collect_set("deal_id")).alias("deals")))
    write = _per_batch_writer(sink_path)

    def write_closed(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(*entry).agg(F.sum("deals").alias("cnt_deals")), batch_id)

    writer = (sets.writeStream.outputMode("append").foreachBatch(write_closed)
              .option("checkpointLocation", checkpoint_path))
    return _run(changes.sparkSession, writer, available_now)


def read_stage_entries_windowed(spark: SparkSession, sink_path: str) -> DataFrame:
    rows = spark.read.parquet(sink_path)
    return rows.select(F.date_format("month_start", "yyyy-MM").alias("dt_month_string"), "stage_kpi_name",
                       "stage_id", F.col("cnt_deals").cast("bigint"))
