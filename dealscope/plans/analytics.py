"""Deal analytics over the change log and activities.

Per-deal timelines (current state, stage durations, transitions, owner at
stage entry, generations of reused ids), owner and cohort funnels, month-end
snapshots, lifecycle summaries, a Markov estimate of reaching the signing
stage, user identity clusters and approximate variants of the main counts.

Order-dependent per-deal work goes through the bucketed operators in
``dealscope.operators.ordered`` so that one deal with a huge history is
spread over many tasks; per-deal summaries are grouped aggregates of
ordered structs, which combine map-side before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import hours_between, latest_key, month_start, month_text
from dealscope.operators.calendar import month_sequence, time_bounds, with_months
from dealscope.operators.checks import is_json
from dealscope.operators.graph import connected_components
from dealscope.operators.ordered import by_key_and_day, day_bucket, latest_by_time, with_neighbor, with_running
from dealscope.operators.sizing import broadcast_if_small
from dealscope.plans import audits, models
from dealscope.plans.models import ADD_TIME, LOST_REASON, STAGE_ID, USER_ID

# The stage whose reach is estimated: the signing stage of the pipeline.
SIGNING_STAGE = 6
# Size of distinct-count sketches (2 to this power); small counts are then all but exact.
SKETCH_LOG2 = 14
# A deal converts if it enters the next stage within so many days.
CONVERSION_DAYS = 30
# Rank accuracy of the quantile sketch (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 100_000
TOP_OWNERS = 20
LOOKUP_MAX_ROWS = 100_000


def _field(stg_changes: DataFrame, key: str) -> DataFrame:
    return stg_changes.where(F.col("deal_changed_field") == F.lit(key))


def _stage_text(stages: DataFrame) -> DataFrame:
    """The stage lookup keyed by its id written as text."""
    return broadcast_if_small(
        stages.select(F.col("stage_id").cast("string").alias("_stage_text"), "stage_id", "stage_name"),
        LOOKUP_MAX_ROWS)


# -------------------------------------------------------------- deal state

def deal_current_state(stg_changes: DataFrame) -> DataFrame:
    """Each deal's latest stage, owner and lost reason (latest time wins, ties to the largest text)."""
    key, t, v = F.col("deal_changed_field"), F.col("deal_change_ts"), F.col("deal_field_new_value")

    def latest(field_key: str) -> F.Column:
        return F.max(F.when((key == F.lit(field_key)) & t.isNotNull(), latest_key(t, v)))

    per_deal = (stg_changes.where(F.col("deal_id").isNotNull()).groupBy("deal_id")
                .agg(latest(STAGE_ID).alias("_st"), latest(USER_ID).alias("_ow"),
                     latest(LOST_REASON).alias("_lr"), F.max(t).alias("last_change_time")))
    return per_deal.select(
        "deal_id", F.col("_st.v").alias("current_stage"), F.col("_st.t").alias("stage_since"),
        F.col("_ow.v").alias("current_owner"), F.col("_lr.v").alias("lost_reason"), "last_change_time")


def stage_entries(stg_changes: DataFrame) -> DataFrame:
    """Distinct stage rows with a deal and a time: ``deal_id``, ``stage_value``, ``entered_at``."""
    return (_field(stg_changes, STAGE_ID)
            .where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
            .select("deal_id", F.col("deal_field_new_value").alias("stage_value"),
                    F.col("deal_change_ts").alias("entered_at"))
            .distinct())


def _with_next_entry(entries: DataFrame) -> DataFrame:
    # Order per deal: time, then value text with NULL first.
    return with_neighbor(entries, ["deal_id"], [("entered_at", True), ("stage_value", False)],
                         ["stage_value", "entered_at"], day_bucket("entered_at"), "_next", "next")


def stage_durations(stg_changes: DataFrame) -> DataFrame:
    """How long each deal stayed at each logged stage until its next stage change."""
    nxt = _with_next_entry(stage_entries(stg_changes))
    return nxt.select("deal_id", "stage_value", "entered_at",
                      F.col("_next.entered_at").alias("left_at"),
                      hours_between("entered_at", F.col("_next.entered_at")).alias("duration_hours"))


def stage_transition_counts(stg_changes: DataFrame) -> DataFrame:
    """Consecutive stage pairs per deal: transitions and distinct deals per (from, to) text pair."""
    nxt = _with_next_entry(stage_entries(stg_changes)).where(F.col("_next").isNotNull())
    return (nxt.groupBy(F.col("stage_value").alias("from_stage"), F.col("_next.stage_value").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("deal_id").alias("deals")))


def _reach_solver(target: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        states = sorted(set(int(s) for s in pdf["from_stage"]))
        transient = [s for s in states if s != target]
        index = {s: i for i, s in enumerate(transient)}
        out = {s: 0.0 for s in states}
        if target in out:
            out[target] = 1.0
        if transient:
            totals = pdf.groupby("from_stage")["moves"].sum()
            q = np.zeros((len(transient), len(transient)))
            b = np.zeros(len(transient))
            for row in pdf.itertuples(index=False):
                s = int(row.from_stage)
                if s == target:
                    continue
                p = row.moves / totals[row.from_stage]
                if row.to_stage == "end":
                    continue
                t = int(row.to_stage)
                if t == target:
                    b[index[s]] += p
                elif t in index:
                    q[index[s], index[t]] += p
            solution = np.linalg.solve(np.eye(len(transient)) - q, b)
            for s, i in index.items():
                out[s] = float(solution[i])
        return pd.DataFrame({"stage_id": list(out.keys()), "p_reach": list(out.values())})
    return solve


def stage_reach_probabilities(stg_changes: DataFrame, stages: DataFrame, target: int = SIGNING_STAGE) -> DataFrame:
    """Probability of ever entering ``target`` from each stage, under the observed move chain.

    Moves are counted in Spark; the chain has one state per stage of the
    lookup, so the linear system is solved in one small pandas task.
    """
    entries = stage_entries(stg_changes)
    lookup = _stage_text(stages)
    valid = entries.join(lookup.select("_stage_text"), entries["stage_value"] == lookup["_stage_text"], "left_semi")
    nxt = _with_next_entry(valid)
    moves = (nxt.groupBy(F.col("stage_value").cast("int").alias("from_stage"),
                         F.coalesce(F.col("_next.stage_value"), F.lit("end")).alias("to_stage"))
             .agg(F.count(F.lit(1)).alias("moves")))
    return (moves.groupBy(F.lit(1).alias("_chain"))
            .applyInPandas(lambda key, pdf: _reach_solver(target)(pdf), "stage_id int, p_reach double"))


def owner_at_stage_entry(stg_changes: DataFrame) -> DataFrame:
    """Each stage entry with the deal's owner at that moment (latest owner row at or before it)."""
    entries = stage_entries(stg_changes)
    owners = (_field(stg_changes, USER_ID)
              .where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
              .select("deal_id", F.col("deal_change_ts").alias("_t"),
                      F.lit(None).cast("string").alias("stage_value"),
                      latest_key("deal_change_ts", "deal_field_new_value").alias("_owner")))
    stacked = (entries.select("deal_id", F.col("entered_at").alias("_t"), "stage_value",
                              F.lit(None).cast(owners.schema["_owner"].dataType).alias("_owner"))
               .withColumn("_is_entry", F.lit(True))
               .unionByName(owners.withColumn("_is_entry", F.lit(False))))
    running = with_running(stacked, ["deal_id"], "_t", F.col("_owner"), "max", day_bucket("_t"), "_asof")
    return running.where("_is_entry").select(
        "deal_id", "stage_value", F.col("_t").alias("entered_at"),
        F.col("_asof.v").alias("owner_value"), F.col("_asof.t").alias("owner_set_at"))


def owner_handoffs(stg_changes: DataFrame) -> DataFrame:
    """How often deals pass from one logged owner to another.

    Per deal, each distinct owner-change instant keeps one owner (the largest
    text at that instant, NULL lowest); consecutive instants with different
    owners are one handoff. Re-logging the same owner is not a handoff.
    """
    instants = (_field(stg_changes, USER_ID)
                .where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
                .groupBy("deal_id", "deal_change_ts")
                .agg(F.max(F.struct(F.col("deal_field_new_value").isNotNull().alias("nn"),
                                    F.col("deal_field_new_value").alias("v"))).alias("_o"))
                .select("deal_id", "deal_change_ts", F.col("_o.v").alias("owner_value")))
    nxt = with_neighbor(instants, ["deal_id"], [("deal_change_ts", True)], ["owner_value"],
                        day_bucket("deal_change_ts"), "_next", "next")
    moves = nxt.where(F.col("_next").isNotNull()
                      & ~F.col("owner_value").eqNullSafe(F.col("_next.owner_value")))
    return (moves.groupBy(F.col("owner_value").alias("from_owner"), F.col("_next.owner_value").alias("to_owner"))
            .agg(F.count(F.lit(1)).alias("handoffs"), F.countDistinct("deal_id").alias("deals")))


def funnel_by_owner_monthly(stg_changes: DataFrame, stages: DataFrame) -> DataFrame:
    """Distinct deals entering each pipeline stage per month, split by the owner at entry."""
    entries = owner_at_stage_entry(stg_changes)
    lookup = _stage_text(stages)
    joined = entries.join(lookup, entries["stage_value"] == lookup["_stage_text"], "inner")
    return (joined.groupBy(month_text("entered_at").alias("month"), "owner_value",
                           F.col("stage_value").alias("funnel_step"), F.col("stage_name").alias("kpi_name"))
            .agg(F.countDistinct("deal_id").alias("deals_count")))


def _first_creation(stg_changes: DataFrame) -> DataFrame:
    return (_field(stg_changes, ADD_TIME)
            .where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
            .groupBy("deal_id").agg(F.min("deal_change_ts").alias("created_at")))


def cohort_funnel_by_created_month(stg_changes: DataFrame, stages: DataFrame) -> DataFrame:
    """For deals created in each month, how many ever reached each stage (zero rows included)."""
    cohorts = _first_creation(stg_changes).withColumn("cohort_month", month_text("created_at"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("deals_created"))
    lookup = _stage_text(stages)
    reached_rows = (_field(stg_changes, STAGE_ID).where(F.col("deal_id").isNotNull())
                    .select("deal_id", "deal_field_new_value").distinct())
    reached_rows = reached_rows.join(lookup, reached_rows["deal_field_new_value"] == lookup["_stage_text"], "inner")
    reached = (reached_rows.join(cohorts.select("deal_id", "cohort_month"), "deal_id")
               .groupBy("cohort_month", "stage_id").agg(F.count(F.lit(1)).alias("deals_reached")))
    grid = with_months(stages.select("stage_id", "stage_name"), [(cohorts, "created_at")], "_m")
    grid = grid.withColumn("cohort_month", month_text("_m")).join(sizes, "cohort_month", "inner")
    out = grid.join(reached, ["cohort_month", "stage_id"], "left")
    return out.select("cohort_month", F.col("stage_id").cast("string").alias("funnel_step"),
                      F.col("stage_name").alias("kpi_name"), "deals_created",
                      F.coalesce("deals_reached", F.lit(0)).cast("bigint").alias("deals_reached"))


def monthly_lost_reasons(stg_changes: DataFrame) -> DataFrame:
    """Distinct deals lost per month and (code, label) pair."""
    lost = models.deal_lost_reasons(stg_changes).where(
        F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
    return (lost.groupBy(month_text("deal_change_ts").alias("month"), "deal_lost_reason", "deal_lost_reason_name")
            .agg(F.countDistinct("deal_id").alias("deals_count")))


def deal_lifecycle_summary(stg_changes: DataFrame, stg_activities: DataFrame, stages: DataFrame) -> DataFrame:
    """One row per deal found in either fact: creation, stage reach, loss and activity counts."""
    key, t = F.col("deal_changed_field"), F.col("deal_change_ts")
    lookup = _stage_text(stages).select("_stage_text", F.col("stage_id").alias("_stage_int"))
    changes = stg_changes.where(F.col("deal_id").isNotNull())
    keyed = changes.join(lookup, (key == F.lit(STAGE_ID)) & (changes["deal_field_new_value"] == lookup["_stage_text"]),
                         "left")
    from_log = keyed.groupBy("deal_id").agg(
        F.min(F.when(key == F.lit(ADD_TIME), t)).alias("created_at"),
        F.countDistinct(F.when(key == F.lit(ADD_TIME), t)).alias("creations"),
        F.max("_stage_int").alias("highest_stage"),
        F.max(key == F.lit(LOST_REASON)).alias("_lost"),
        F.max(F.when(key == F.lit(LOST_REASON), t)).alias("lost_at"))
    from_tasks = (stg_activities.where(F.col("deal_id").isNotNull()).groupBy("deal_id")
                  .agg(F.count(F.lit(1)).alias("_acts"),
                       F.sum(F.when(F.col("is_activity_done") == F.lit(True), 1).otherwise(0)).alias("_done")))
    both = from_log.join(from_tasks, "deal_id", "full")
    return both.select(
        "deal_id", "created_at",
        F.coalesce("creations", F.lit(0)).cast("bigint").alias("creations"),
        F.col("highest_stage").cast("int").alias("highest_stage"),
        F.coalesce("_lost", F.lit(False)).alias("is_lost"), "lost_at",
        F.coalesce("_acts", F.lit(0)).cast("bigint").alias("activities"),
        F.coalesce("_done", F.lit(0)).cast("bigint").alias("done_activities"))


def activity_completion_by_user_monthly(activity: DataFrame) -> DataFrame:
    """Activities per assignee and due month with done / not done / unknown counts."""
    done = F.col("done")
    return (activity.where(F.col("due_to").isNotNull())
            .groupBy("assigned_to_user", month_text("due_to").alias("month"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.sum(F.when(done == F.lit(True), 1).otherwise(0)).cast("bigint").alias("done"),
                 F.sum(F.when(done == F.lit(False), 1).otherwise(0)).cast("bigint").alias("not_done"),
                 F.sum(F.when(done.isNull(), 1).otherwise(0)).cast("bigint").alias("unknown"),
                 F.countDistinct("deal_id").alias("deals")))


def field_change_volume_monthly(deal_changes: DataFrame) -> DataFrame:
    """Change-log rows and distinct deals per month and field."""
    return (deal_changes.where(F.col("change_time").isNotNull())
            .groupBy(month_text("change_time").alias("month"), "changed_field_key")
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("deal_id").alias("deals")))


def open_deals_per_owner_month_end(stg_changes: DataFrame, stg_activities: DataFrame) -> DataFrame:
    """Open deals per current owner at each spine month's end.

    Each deal contributes disjoint owner segments; a segment covers the
    month ends inside both its owner interval and the deal's open interval
    (created before, not lost before). Segment starts and ends become +1 /
    -1 events per (owner, month), a running sum per owner turns them into
    counts, and only months with open deals are expanded, so the work is
    proportional to segments plus output rather than deals times months.
    """
    timed = stg_changes.where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
    key, t = F.col("deal_changed_field"), F.col("deal_change_ts")
    life = (timed.groupBy("deal_id")
            .agg(F.min(F.when(key == F.lit(ADD_TIME), t)).alias("_created"),
                 F.min(F.when(key == F.lit(LOST_REASON), t)).alias("_lost"),
                 F.min(F.when(key == F.lit(USER_ID), t)).alias("_first_owner"))
            .where(F.col("_created").isNotNull()))
    instants = (_field(timed, USER_ID).groupBy("deal_id", "deal_change_ts")
                .agg(F.max(F.struct(F.col("deal_field_new_value").isNotNull().alias("nn"),
                                    F.col("deal_field_new_value").alias("v"))).alias("_o")))
    instants = with_neighbor(instants.select("deal_id", F.col("deal_change_ts").alias("_lo"), F.col("_o.v").alias("_owner")),
                             ["deal_id"], [("_lo", True)], ["_lo"], day_bucket("_lo"), "_next", "next")
    owned = (instants.select("deal_id", "_owner", "_lo", F.col("_next._lo").alias("_hi"))
             .join(life.drop("_first_owner"), "deal_id", "inner"))
    # Before a deal's first owner row its owner is NULL.
    before_owner = life.select("deal_id", F.lit(None).cast("string").alias("_owner"),
                               F.lit(None).cast("timestamp_ntz").alias("_lo"),
                               F.col("_first_owner").alias("_hi"), "_created", "_lost")
    segments = owned.unionByName(before_owner)

    bounds = time_bounds([(stg_activities, "activity_due_date"), (stg_changes, "deal_change_ts")])
    b = bounds.select(F.struct("lo", "hi").alias("b")).scalar()
    spine_lo, spine_hi = month_start(b.getField("lo")), month_start(b.getField("hi"))
    a = F.greatest(F.col("_lo"), F.col("_created"))
    b = F.least(F.col("_hi"), F.col("_lost"))
    first_m = F.greatest(month_start(a), spine_lo)
    last_m = F.when(b.isNull(), spine_hi).otherwise(F.least(F.add_months(month_start(b), -1).cast("timestamp_ntz"),
                                                            spine_hi))
    spans = (segments.select("_owner", first_m.alias("_m0"), last_m.alias("_m1"))
             .where(F.col("_m0") <= F.col("_m1")))
    # One +1 event where a span starts and one -1 event the month after it ends.
    edge = F.explode(F.array(
        F.struct(F.col("_m0").alias("m"), F.lit(1).alias("d")),
        F.struct(F.add_months("_m1", 1).cast("timestamp_ntz").alias("m"), F.lit(-1).alias("d"))))
    events = (spans.select("_owner", edge.alias("_e"))
              .groupBy("_owner", F.col("_e.m").alias("_m")).agg(F.sum("_e.d").alias("_d")))
    w = Window.partitionBy("_owner").orderBy("_m")
    levels = events.select("_owner", "_m", F.sum("_d").over(w).alias("_open"),
                           F.lead("_m").over(w).alias("_next_m")).where(F.col("_open") > 0)
    months = levels.select("_owner", "_open", F.explode(
        month_sequence(F.col("_m"), F.add_months("_next_m", -1).cast("timestamp_ntz"))).alias("_month"))
    return months.select(month_text("_month").alias("month"), F.col("_owner").alias("owner_value"),
                         F.col("_open").cast("bigint").alias("open_deals"))


def deal_generations(stg_changes: DataFrame) -> DataFrame:
    """Split reused deal ids into lifecycles, one per distinct creation instant.

    The log is dealt out by deal and day, so that counts for an instant or a day need no shuffle of their own.
    """
    rows = (by_key_and_day(stg_changes, "deal_id", "deal_change_ts")
            .select("deal_id", "_day", "deal_change_ts", "deal_changed_field", "deal_field_new_value").distinct())
    instants = rows.groupBy("deal_id", "_day", "deal_change_ts").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(F.col("deal_changed_field") == F.lit(ADD_TIME), 1).otherwise(0)).alias("_created"))
    # An instant's generation is the number of creation instants up to it.
    data = with_running(instants, ["deal_id"], "deal_change_ts", F.col("_created"), "sum", F.col("_day"), "_gen")
    return (data.groupBy("deal_id", F.col("_gen").cast("int").alias("generation"))
            .agg(F.max(F.when(F.col("_created") == 1, F.col("deal_change_ts"))).alias("started_at"),
                 F.sum("_rows").alias("rows"),
                 F.max("deal_change_ts").alias("last_change_at")))


def deal_timeline(stg_changes: DataFrame) -> DataFrame:
    """Stage, owner and lost reason of every deal over time: one row per instant at which one of them is logged."""
    fields = {"stage_value": STAGE_ID, "owner_value": USER_ID, "lost_reason": LOST_REASON}
    logged = stg_changes.where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull()
                               & F.col("deal_changed_field").isin(list(fields.values())))
    value = F.col("deal_field_new_value")
    # Wrapped in a struct, a logged NULL differs from a field without a row.
    latest = latest_by_time(
        logged.withColumnRenamed("deal_change_ts", "valid_from"), "deal_id", "valid_from", [("valid_from", True), (value, False)],
        {name: F.when(F.col("deal_changed_field") == F.lit(f), F.struct(value.alias("v"))) for name, f in fields.items()},
        day_bucket("valid_from"), "valid_to")
    return latest.select("deal_id", "valid_from", "valid_to", *[F.col(f"{name}.v").alias(name) for name in fields])


def stage_conversion_monthly(stg_changes: DataFrame, stages: DataFrame, days: int = CONVERSION_DAYS) -> DataFrame:
    """Share of the deals entering a stage in a month that enter the next one within ``days`` days."""
    pairs = stages.select(F.col("stage_id").cast("int").alias("from_stage"),
                          F.lead("stage_id").over(Window.orderBy("stage_id")).cast("int").alias("to_stage"))
    pairs = broadcast_if_small(pairs.where(F.col("to_stage").isNotNull()), LOOKUP_MAX_ROWS)
    entries = (_field(stg_changes, STAGE_ID).where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
               .select("deal_id", F.col("deal_change_ts").alias("_t"), F.col("deal_field_new_value").alias("_stage")).distinct())
    start = entries.join(pairs, F.col("_stage") == F.col("from_stage").cast("string")).withColumn("_to", F.lit(None).cast("timestamp_ntz"))
    goal = entries.join(pairs, F.col("_stage") == F.col("to_stage").cast("string")).withColumn("_to", F.col("_t"))
    # Walking back in time, the smallest later entry into the next stage is at hand for every entry.
    back = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("_t"))
    data = with_running(start.unionByName(goal), ["deal_id", "from_stage"], back, F.col("_to"), "min",
                        -F.unix_date(F.to_date("_t")), "_reached")
    in_time = F.timestamp_diff("MICROSECOND", F.col("_t"), F.col("_reached")) <= F.lit(days * 86_400_000_000)
    return (data.where(F.col("_to").isNull()).groupBy(month_text("_t").alias("month"), "from_stage", "to_stage")
            .agg(F.countDistinct("deal_id").alias("deals_entered"),
                 F.countDistinct(F.when(in_time, F.col("deal_id"))).alias("deals_converted"))
            .withColumn("conversion_rate", F.col("deals_converted") / F.col("deals_entered")))


# ------------------------------------------------------------ deals & owners

def time_to_first_call(stg_changes: DataFrame, calls: DataFrame) -> DataFrame:
    """Hours from a deal's first creation to its first completed Sales Call 1 at or after it.

    Only the creation day needs single calls; of every later day, the first
    call is enough. So a busy deal is cut down by day before it is joined.
    """
    created = _first_creation(stg_changes).withColumn("_day", F.to_date("created_at"))
    calls = (calls.where((F.col("stage_step") == F.lit("2.1")) & F.col("deal_id").isNotNull()
                         & F.col("activity_due_date").isNotNull())
             .select("deal_id", F.to_date("activity_due_date").alias("_day"), F.col("activity_due_date").alias("_call")))
    same_day = calls.join(created, ["deal_id", "_day"]).where(F.col("_call") >= F.col("created_at"))
    daily = calls.groupBy("deal_id", "_day").agg(F.min("_call").alias("_call"))
    later = daily.join(created.withColumnRenamed("_day", "_from"), "deal_id").where(F.col("_day") > F.col("_from"))
    columns = ["deal_id", "created_at", "_call"]
    first = (same_day.select(*columns).unionByName(later.select(*columns))
             .groupBy("deal_id", "created_at").agg(F.min("_call").alias("first_call_at")))
    return first.select("deal_id", "created_at", "first_call_at",
                        hours_between("created_at", "first_call_at").alias("hours_to_first_call"))


def top_owners_by_deals(stg_changes: DataFrame, top: int = TOP_OWNERS) -> DataFrame:
    """The owners logged on the most distinct deals; ties by owner text."""
    rows = _field(stg_changes, USER_ID).where(
        F.col("deal_id").isNotNull() & F.col("deal_field_new_value").isNotNull())
    counts = (rows.groupBy(F.col("deal_field_new_value").alias("owner_value"))
              .agg(F.countDistinct("deal_id").alias("deals")))
    best = counts.orderBy(F.desc("deals"), F.asc("owner_value")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("deals"), F.asc("owner_value")))
    return best.select(rank.cast("int").alias("rank"), "owner_value", "deals")


def recreated_deal_conflicts(stg_changes: DataFrame) -> DataFrame:
    """Reused deal ids that also move backwards through the stages."""
    recreated = audits.recreated_deals(stg_changes).where(F.col("deal_id").isNotNull())
    regressions = audits.stage_regressions(stg_changes)
    return (recreated.join(regressions, "deal_id", "inner")
            .select("deal_id", F.col("cnt").alias("creations"), "count_violations"))


def flag_duplicate_users(users: DataFrame) -> DataFrame:
    """Every user row with the counts of its exact name and e-mail, flagged when either repeats."""
    names = users.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("name_count"))
    emails = users.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("email_count"))
    out = users.join(names, "name", "left").join(emails, "email", "left")
    dup = (F.coalesce(F.col("name_count") > 1, F.lit(False)) | F.coalesce(F.col("email_count") > 1, F.lit(False)))
    return out.select(F.col("id").alias("user_id"), "name_count", "email_count", dup.alias("is_duplicate"))


OPTION_LIST = "array<struct<id:string,label:string>>"


def decode_option_labels(deal_changes: DataFrame, deal_fields: DataFrame) -> DataFrame:
    """Logged values of fields with an option list, with the label of the first matching option."""
    with_opts = deal_fields.where(F.col("field_value_options").isNotNull())
    keys = broadcast_if_small(with_opts.select(F.col("field_key").alias("_fk")).distinct(), LOOKUP_MAX_ROWS)
    options = (with_opts.where(is_json("field_value_options")).select("field_key", "id", F.posexplode(F.from_json("field_value_options", OPTION_LIST)))
               .select(F.col("field_key").alias("_fk"), F.col("col.id").alias("_oid"),
                       F.struct(F.col("id").alias("f"), F.col("pos").alias("p"),
                                F.col("col.label").alias("label")).alias("_o"))
               .where(F.col("_oid").isNotNull())
               .groupBy("_fk", "_oid").agg(F.min("_o").alias("_o")))
    options = broadcast_if_small(options, LOOKUP_MAX_ROWS)
    rows = deal_changes.join(keys, deal_changes["changed_field_key"] == keys["_fk"], "left_semi")
    joined = rows.join(options, (rows["changed_field_key"] == options["_fk"]) & (rows["new_value"] == options["_oid"]),
                       "left")
    return joined.select("deal_id", "change_time", "changed_field_key", "new_value",
                         F.col("_o.label").alias("value_label"))


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Cluster user records linked by equal normalised e-mail or name (transitively)."""
    def norm(c: str) -> F.Column:
        return F.lower(F.trim(F.col(c)))

    email_edges = users.where(norm("email") != F.lit("")).select("id", F.concat(F.lit("e:"), norm("email")).alias("key"))
    name_edges = users.where(norm("name") != F.lit("")).select("id", F.concat(F.lit("n:"), norm("name")).alias("key"))
    comps = connected_components(users.select("id").distinct(), email_edges.unionByName(name_edges),
                                 record_col="id", key_col="key", label_col="cluster_id")
    return users.select("id").join(comps, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("cluster_id", "id").alias("cluster_id"))


# ----------------------------------------------------------------- estimates

def _distinct_estimate(column: str) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_LOG2))), F.lit(0))


def approx_distinct_deals(stg_changes: DataFrame, stg_activities: DataFrame) -> DataFrame:
    """Sketch estimates of the distinct deals in the change log and in activities."""
    c = stg_changes.agg(_distinct_estimate("deal_id").cast("double").alias("deals_in_changes_est"))
    a = stg_activities.agg(_distinct_estimate("deal_id").cast("double").alias("deals_in_activities_est"))
    return _one_row(c, a)


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    # Both sides are single-row global aggregates; attach one to the other as a scalar.
    col = right.columns[0]
    return left.withColumn(col, right.select(col).scalar())


def approx_sales_funnel_monthly(stg_activities: DataFrame, stg_activity_types: DataFrame,
                                stg_changes: DataFrame, stg_stages: DataFrame) -> DataFrame:
    """The monthly funnel with each part's distinct deals estimated by a sketch."""
    steps = models.funnel_steps(stg_stages)
    hist = models.deal_stage_history(stg_changes, steps)
    stage_est = (hist.groupBy(month_text("stage_month").alias("dt_month_string"), "stage_id")
                 .agg(_distinct_estimate("deal_id").alias("_s")))
    calls = models.completed_calls(models.activities_enriched(stg_activities, stg_activity_types), steps)
    call_est = (calls.groupBy(month_text("activity_due_month").alias("dt_month_string"), "stage_id")
                .agg(_distinct_estimate("deal_id").alias("_c")))
    grid = with_months(steps.select("stage_id", "stage_step", "stage_kpi_name"),
                       [(stg_activities, "activity_due_date"), (stg_changes, "deal_change_ts")], "_m")
    grid = grid.withColumn("dt_month_string", month_text("_m"))
    out = (grid.join(stage_est, ["dt_month_string", "stage_id"], "left")
           .join(call_est, ["dt_month_string", "stage_id"], "left"))
    return out.select(F.col("dt_month_string").alias("month"), F.col("stage_kpi_name").alias("kpi_name"),
                      F.col("stage_step").alias("funnel_step"),
                      (F.coalesce("_s", F.lit(0)) + F.coalesce("_c", F.lit(0))).cast("double").alias("deals_count_est"))


def approx_stage_duration_quantiles(stg_changes: DataFrame, stages: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of hours spent at each stage, from a quantile sketch."""
    d = stage_durations(stg_changes).where(F.col("duration_hours").isNotNull())
    lookup = _stage_text(stages)
    d = d.join(lookup, d["stage_value"] == lookup["_stage_text"], "inner")
    q = F.percentile_approx("duration_hours", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy(F.col("stage_id").cast("int").alias("stage_id")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("stage_id", "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                      F.col("_q")[2].alias("p99_hours"))
