"""Intermediate models and the monthly sales funnel report.

The change log is split by field into typed timelines (creations, losses,
stage entries, owner assignments); activities get their type's active flag;
the funnel counts distinct deals entering each step per calendar month and
zero-fills every month of the spine.

All functions take and return DataFrames, so they compose into one lazy
plan that Catalyst optimises as a whole (predicate pushdown to the Parquet
scan, column pruning, partial aggregation before each shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions import month_start, month_text, strict_int, yes_flag
from dealscope.operators.calendar import month_spine as spine_of, with_months
from dealscope.operators.sizing import broadcast_if_small, fits

# The two activity-fed steps of the funnel: (step label, KPI name, activity
# type, sort key). Sales Call 1 sits between stages 2 and 3, Sales Call 2
# between stages 3 and 4.
CALL_STEPS: tuple[tuple[str, str, str, float], ...] = (
    ("2.1", "Sales Call 1", "meeting", 2.5),
    ("3.1", "Sales Call 2", "sc_2", 3.5),
)

# Fixed labels of the lost-reason codes, matched on the logged text.
LOST_REASON_LABELS: tuple[tuple[str, str], ...] = (
    ("1", "Customer Not Ready"),
    ("2", "Pricing Issues"),
    ("3", "Unreachable Customer"),
    ("4", "Product Mismatch"),
    ("5", "Duplicate Entry"),
)

# Field keys of the change log used by the timelines.
ADD_TIME, USER_ID, STAGE_ID, LOST_REASON = "add_time", "user_id", "stage_id", "lost_reason"

# Lookups larger than this are joined without an explicit broadcast.
LOOKUP_MAX_ROWS = 100_000


def field_rows(stg_changes: DataFrame, field_key: str) -> DataFrame:
    """Rows of one logged field (exact key match); pushed down to the scan as a filter."""
    return stg_changes.where(F.col("deal_changed_field") == F.lit(field_key))


# ---------------------------------------------------------------- activities

def activities_enriched(stg_activities: DataFrame, stg_activity_types: DataFrame) -> DataFrame:
    """Activities with their type's current active flag as a boolean.

    Exact type match (case and blanks count); an unknown type keeps the row
    with a NULL flag; a type listed twice in the lookup doubles its rows.
    """
    types = broadcast_if_small(
        stg_activity_types.select(F.col("activity_type").alias("_type"),
                                  yes_flag("is_activity_active").alias("is_activity_active")),
        LOOKUP_MAX_ROWS)
    joined = stg_activities.join(types, stg_activities["activity_type"] == types["_type"], "left")
    return joined.select("activity_id", "is_activity_active", "activity_user", "deal_id",
                         "is_activity_done", "activity_due_date", "activity_type")


def funnel_steps(stg_stages: DataFrame,
                 call_steps: Sequence[tuple[str, str, str, float]] = CALL_STEPS) -> DataFrame:
    """The ordered funnel: every stage plus the activity-fed call steps, numbered from 1.

    A stage row's key into the log is its id as text; a call row's key into
    the activities is its type. The unused key is the empty string. The
    numbering window has no partition; it runs over the stage lookup plus
    two rows. When the lookup is proven small, the result carries a
    broadcast hint, so every join against the steps is a map-side lookup.
    """
    spark = stg_stages.sparkSession
    sort_type = T.DecimalType(11, 1)
    stage_rows = stg_stages.select(
        F.col("stage_id").cast("string").alias("stage_step"),
        F.col("stage_name").alias("stage_kpi_name"),
        F.col("stage_id").cast("string").alias("stage_fk"),
        F.lit("").alias("activity_fk"),
        F.col("stage_id").cast(sort_type).alias("_sort"),
    )
    schema = T.StructType([
        T.StructField("stage_step", T.StringType()),
        T.StructField("stage_kpi_name", T.StringType()),
        T.StructField("stage_fk", T.StringType()),
        T.StructField("activity_fk", T.StringType()),
        T.StructField("_sort", T.StringType()),
    ])
    calls = spark.createDataFrame(
        [(step, name, "", act, str(key)) for step, name, act, key in call_steps], schema
    ).withColumn("_sort", F.col("_sort").cast(sort_type))
    steps = stage_rows.unionByName(calls)
    position = F.row_number().over(Window.orderBy(F.col("_sort").asc_nulls_last(), "stage_step"))
    out = steps.select(position.cast("bigint").alias("stage_id"), "stage_step", "stage_kpi_name",
                       "stage_fk", "activity_fk")
    return F.broadcast(out) if fits(stg_stages, LOOKUP_MAX_ROWS - len(call_steps)) else out


def completed_calls(enriched: DataFrame, steps: DataFrame) -> DataFrame:
    """Done activities of an active call type, with due month and funnel step."""
    call_steps = (steps.where(F.col("activity_fk") != F.lit(""))
                  .select("activity_fk", "stage_step", "stage_id", "stage_kpi_name"))
    done = enriched.where(F.col("is_activity_done") & F.col("is_activity_active"))
    joined = done.join(call_steps, done["activity_type"] == call_steps["activity_fk"], "inner")
    return joined.select(
        "activity_id", "deal_id", "activity_due_date", "activity_user",
        month_start("activity_due_date").alias("activity_due_month"),
        "stage_step", "stage_id", "stage_kpi_name",
    )


# ----------------------------------------------------------------- change log

def deal_created(stg_changes: DataFrame) -> DataFrame:
    """Creation events; the creation time is the row's change time (its value is ignored)."""
    return field_rows(stg_changes, ADD_TIME).select(
        "deal_id", "deal_change_ts", F.col("deal_change_ts").alias("deal_add_time"))


def lost_reason_label(text) -> F.Column:
    """Fixed label of a lost-reason code, compared as text ('01' has no label)."""
    expr = None
    for code, label in LOST_REASON_LABELS:
        expr = (F.when(text == F.lit(code), F.lit(label)) if expr is None
                else expr.when(text == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def deal_lost_reasons(stg_changes: DataFrame) -> DataFrame:
    """Loss events with the integer reason code (strict cast) and its fixed label."""
    rows = field_rows(stg_changes, LOST_REASON)
    value = F.col("deal_field_new_value")
    return rows.select(
        "deal_id", "deal_change_ts",
        strict_int(value, "lost reason").alias("deal_lost_reason"),
        lost_reason_label(value).alias("deal_lost_reason_name"),
    )


def deal_stage_history(stg_changes: DataFrame, steps: DataFrame) -> DataFrame:
    """Stage entries with funnel position, label and entry month.

    The logged value matches a step's key as text exactly, so '01' matches
    nothing and the empty string matches both call steps.
    """
    rows = field_rows(stg_changes, STAGE_ID)
    keyed = steps.select(F.col("stage_fk"), F.col("stage_id"), F.col("stage_kpi_name"))
    joined = rows.join(keyed, rows["deal_field_new_value"] == keyed["stage_fk"], "left")
    return joined.select(
        "deal_id", "stage_id",
        F.col("deal_field_new_value").alias("stage_step"),
        "stage_kpi_name",
        F.col("deal_change_ts").alias("stage_start_ts"),
        month_start("deal_change_ts").alias("stage_month"),
    )


def deal_owner_history(stg_changes: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Owner assignments with the owner's details; an unknown owner gives NULL details.

    The user directory grows with the data, so the join strategy is left to
    Spark (broadcast from runtime statistics when small, else sort-merge
    with skew splitting).
    """
    rows = field_rows(stg_changes, USER_ID)
    users = stg_users.select(F.col("user_id").cast("string").alias("_uid"),
                             F.col("user_id").alias("deal_user_id"),
                             F.col("user_name").alias("deal_user_name"),
                             F.col("user_email").alias("deal_user_email"))
    joined = rows.join(users, rows["deal_field_new_value"] == users["_uid"], "left")
    return joined.select("deal_id", "deal_change_ts", "deal_user_id", "deal_user_name", "deal_user_email")


# ----------------------------------------------------------------- the funnel

def _spine_sources(stg_activities: DataFrame, stg_changes: DataFrame):
    return [(stg_activities, "activity_due_date"), (stg_changes, "deal_change_ts")]


def month_spine(stg_activities: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """Every month from the earliest to the latest activity due time or change time."""
    months = spine_of(_spine_sources(stg_activities, stg_changes), "dt_month")
    return months.select(
        "dt_month",
        F.year("dt_month").alias("dt_year"),
        F.month("dt_month").alias("dt_month_num"),
        month_text("dt_month").alias("dt_month_string"),
    )


def monthly_stage_counts(stage_history: DataFrame) -> DataFrame:
    """Distinct deals entering each funnel position per entry month (NULL groups kept)."""
    return (stage_history
            .groupBy(month_text("stage_month").alias("dt_month_string"), "stage_kpi_name", "stage_id")
            .agg(F.countDistinct("deal_id").alias("cnt_deals"))
            .select("dt_month_string", "stage_kpi_name", "stage_id", "cnt_deals"))


def monthly_call_counts(calls: DataFrame) -> DataFrame:
    """Distinct deals with a completed call of each kind per due month (NULL month kept)."""
    return (calls
            .groupBy(month_text("activity_due_month").alias("dt_month_string"), "stage_kpi_name", "stage_id")
            .agg(F.countDistinct("deal_id").alias("cnt_deals"))
            .select("dt_month_string", "stage_kpi_name", "stage_id", "cnt_deals"))


def month_step_grid(stg_activities: DataFrame, stg_changes: DataFrame, steps: DataFrame) -> DataFrame:
    """Every spine month paired with every funnel position."""
    positions = steps.select("stage_id").distinct()
    grid = with_months(positions, _spine_sources(stg_activities, stg_changes), "_m")
    return grid.select(month_text("_m").alias("dt_month_string"), "stage_id")


def funnel_report(steps: DataFrame, stage_history: DataFrame, calls: DataFrame,
                  spine_sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """The report from its intermediate models: spine months x steps, zero-filled.

    ``spine_sources`` are the (table, time column) pairs whose earliest and
    latest times bound the spine; the bounds are one scalar subquery, so
    the grid is generated without a join.
    """
    stage_counts = monthly_stage_counts(stage_history)
    call_counts = monthly_call_counts(calls)
    grid = with_months(steps.select("stage_id", "stage_step", "stage_kpi_name"), spine_sources, "_m")
    grid = grid.withColumn("dt_month_string", month_text("_m"))
    s = stage_counts.select("dt_month_string", "stage_id", F.col("cnt_deals").alias("_stage_cnt"))
    c = call_counts.select("dt_month_string", "stage_id", F.col("cnt_deals").alias("_call_cnt"))
    out = (grid.join(s, ["dt_month_string", "stage_id"], "left")
               .join(c, ["dt_month_string", "stage_id"], "left"))
    return out.select(
        F.col("dt_month_string").alias("month"),
        F.col("stage_kpi_name").alias("kpi_name"),
        F.col("stage_step").alias("funnel_step"),
        (F.coalesce("_stage_cnt", F.lit(0)) + F.coalesce("_call_cnt", F.lit(0))).cast("bigint").alias("deals_count"),
    )


def sales_funnel_monthly(stg_activities: DataFrame, stg_activity_types: DataFrame,
                         stg_changes: DataFrame, stg_stages: DataFrame) -> DataFrame:
    """The monthly funnel: one row per spine month and step, zero-filled.

    ``deals_count`` is the distinct deals entering the step's stage in the
    month plus the distinct deals with a completed call of the step's type
    due in the month; each part counts separately, so a stage value of ''
    adds to both call steps.
    """
    steps = funnel_steps(stg_stages)
    history = deal_stage_history(stg_changes, steps)
    calls = completed_calls(activities_enriched(stg_activities, stg_activity_types), steps)
    return funnel_report(steps, history, calls, _spine_sources(stg_activities, stg_changes))
