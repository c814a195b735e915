"""Reports on how deals live: the active pipeline per day, how long stages last,
whether reused ids explain odd histories, and where deal ids fail to match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import month_text
from dealscope.operators.ordered import by_key_and_day, day_bucket, latest_by_time, with_neighbor, with_running
from dealscope.operators.sizing import in_small_tasks
from dealscope.plans.models import ADD_TIME, LOST_REASON, STAGE_ID, USER_ID

# A deal is active for so many days, counting the day of its change.
ACTIVE_DAYS = 90
FIRST_STAGE = "1"
# A deal without a change for so many hours has stalled.
STALLED_HOURS = 30 * 24
# Changes of a deal further apart than this belong to different bursts of work.
SESSION_GAP_HOURS = 24


def _dated(stg_changes: DataFrame) -> DataFrame:
    return stg_changes.where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())


def rolling_active_deals(stg_changes: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For every day, the distinct deals with a change on it or on the ``days - 1`` days before.

    A deal's days are joined into stretches, each ending ``days`` after a change or at the next
    one. A stretch counts once where it begins and once where it ends, so no day's set of deals is ever held.
    """
    changed = _dated(stg_changes).select("deal_id", F.to_date("deal_change_ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("deal_id").orderBy("day"))
    end = F.least(F.date_add("day", days), following)
    steps = (changed.select("day", end.alias("end"))
             .select(F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("n")))).alias("s"))
             .groupBy("s.day").agg(F.sum("s.n").alias("n")))
    # From here on there is one row for each day of the log.
    bounds = changed.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.where("lo IS NOT NULL").select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return spine.join(steps, "day", "left").select(
        "day", F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("day")).cast("bigint").alias("active_deals"))


def stage_instants(stg_changes: DataFrame, stages: DataFrame) -> DataFrame:
    """One row for each deal and time at which it enters a stage or is lost, with the set of known stages entered, ``_ids``."""
    dated, value = _dated(stg_changes), F.col("deal_field_new_value")
    known = stages.select(F.col("stage_id").cast("string").alias("_id")).distinct()
    events = (dated.where(F.col("deal_changed_field").isin(STAGE_ID, LOST_REASON))
              .withColumn("_id", F.when(F.col("deal_changed_field") == F.lit(STAGE_ID), value))
              .join(known.withColumn("_known", F.lit(True)), "_id", "left"))
    # An instant holds at most one entry for each stage of the lookup.
    return events.groupBy("deal_id", "deal_change_ts").agg(F.collect_set(F.when(F.col("_known"), F.col("_id"))).alias("_ids"))


def stage_survival_curves(stg_changes: DataFrame, stages: DataFrame) -> DataFrame:
    """For each stage, the share of deals still in it after n full days, estimated by Kaplan and Meier.

    A stay ends with the deal's next stage or lost-reason row. Stays without one are still open; they
    count among those at risk for as long as the log shows them.
    """
    instants = stage_instants(stg_changes, stages)
    instants = with_neighbor(instants, ["deal_id"], [("deal_change_ts", True)], ["deal_change_ts"],
                             day_bucket("deal_change_ts"), "_next", "next")
    left = F.col("_next.deal_change_ts")
    latest = _dated(stg_changes).agg(F.max("deal_change_ts").alias("t")).scalar()
    lengths = (instants.select(F.explode(F.col("_ids").cast("array<int>")).alias("stage_id"), left.isNotNull().alias("_ended"),
                               F.timestamp_diff("DAY", "deal_change_ts", F.coalesce(left, latest)).cast("int").alias("day"))
               .groupBy("stage_id", "day").agg(F.count(F.lit(1)).alias("_stays"), F.count_if("_ended").alias("exits")))
    longest_first = Window.partitionBy("stage_id").orderBy(F.desc("day"))
    at_risk = lengths.withColumn("at_risk", F.sum("_stays").over(longest_first)).where(F.col("exits") > 0)
    survival = F.product(1 - F.col("exits") / F.col("at_risk")).over(Window.partitionBy("stage_id").orderBy("day"))
    return at_risk.select("stage_id", "day", "at_risk", "exits", survival.alias("survival"))


def deal_work_sessions(stg_changes: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Bursts of work on a deal: runs of change times, each at most ``gap_hours`` after the one before.

    Several changes at one instant, and rows that were loaded twice, count once. Runs within a day are
    found first, so that a deal with a huge history spreads over many tasks and the days of a deal meet as a few rows.
    """
    n_rows = stg_changes.count()
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    times = _dated(stg_changes).select("deal_id", day_bucket("deal_change_ts").alias("_day"), "deal_change_ts")
    times = in_small_tasks(times, n_rows, "deal_id", "_day").distinct()
    in_day = Window.partitionBy("deal_id", "_day").orderBy("deal_change_ts")
    apart = F.col("deal_change_ts") > F.lag("deal_change_ts").over(in_day) + gap
    runs = (times.withColumn("_apart", apart).withColumn("_run", F.count_if("_apart").over(in_day))
            .groupBy("deal_id", "_day", "_run").agg(F.min("deal_change_ts").alias("_from"), F.max("deal_change_ts").alias("ended_at"),
                                                    F.count(F.lit(1)).alias("change_times")))
    runs = in_small_tasks(runs.drop("_day", "_run"), n_rows, "deal_id")
    of_deal = Window.partitionBy("deal_id").orderBy("_from")
    goes_on = F.col("_from") <= F.lag("ended_at").over(of_deal) + gap
    return (runs.withColumn("_begins", F.when(goes_on, None).otherwise(F.col("_from")))
            .withColumn("started_at", F.max("_begins").over(of_deal))
            .groupBy("deal_id", "started_at").agg(F.max("ended_at").alias("ended_at"), F.sum("change_times").alias("change_times")))


def audit_deal_lifecycles(stg_changes: DataFrame) -> DataFrame:
    """Each lifecycle of a deal id tested against the expected patterns: starts at the first stage, moves
    forward only, has its owner before its stages, and ends when it is lost.

    A lifecycle begins with each distinct creation time. Its rows are cut down to one for each instant first.
    """
    field, value = F.col("deal_changed_field"), F.col("deal_field_new_value")
    stage = F.when(field == F.lit(STAGE_ID), value.cast("bigint"))
    instants = by_key_and_day(stg_changes, "deal_id", "deal_change_ts").groupBy("deal_id", "_day", F.col("deal_change_ts").alias("_t")).agg(
        F.max(F.when(field == F.lit(ADD_TIME), 1).otherwise(0)).alias("_created"),
        F.max(field.eqNullSafe(F.lit(STAGE_ID))).alias("_staged"),
        F.max((field == F.lit(STAGE_ID)) & (value == F.lit(FIRST_STAGE))).alias("_first_stage"),
        F.min(stage).alias("_lowest"), F.max(stage).alias("_highest"),
        F.max(field.eqNullSafe(F.lit(USER_ID))).alias("_owned"), F.max(field.eqNullSafe(F.lit(LOST_REASON))).alias("_lost"))
    # Within a day, ``_part`` 0 goes on from earlier days and every creation begins another part.
    in_day = Window.partitionBy("deal_id", "_day").orderBy("_t")
    in_part = Window.partitionBy("deal_id", "_day", "_part").orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    entered = F.when(F.col("_staged"), F.col("_t"))
    parts = (instants.withColumn("_part", F.sum("_created").over(in_day)).withColumn("_before", F.max("_highest").over(in_part))
             .groupBy("deal_id", "_day", "_part").agg(
                 F.min("_t").alias("_from"), F.max("_created").alias("_created"), F.min(entered).alias("_entered"),
                 F.min_by("_first_stage", entered).alias("_first_stage"), F.count_if(F.col("_lowest") < F.col("_before")).alias("_drops"),
                 F.min("_lowest").alias("_lowest"), F.max("_highest").alias("_highest"),
                 F.max(F.when(F.col("_owned"), F.col("_t"))).alias("_owned"), F.max_by("_lost", "_t").alias("_lost")))
    numbered = with_running(parts, ["deal_id"], "_from", F.col("_created"), "sum", F.col("_day"), "generation")
    # A lifecycle has one part for each of its days.
    earlier = Window.partitionBy("deal_id", "generation").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    lives = (numbered.withColumn("generation", F.col("generation").cast("int")).withColumn("_before", F.max("_highest").over(earlier))
             .groupBy("deal_id", "generation").agg(
                 F.coalesce(F.min_by("_first_stage", "_entered"), F.lit(False)).alias("starts_at_stage_1"),
                 (F.count_if((F.col("_drops") > 0) | (F.col("_lowest") < F.col("_before"))) == 0).alias("moves_forward"),
                 F.coalesce(F.max("_owned") <= F.min("_entered"), F.lit(True)).alias("owner_before_stages"),
                 F.max_by("_lost", "_day").alias("ends_lost")))
    # The second lifecycle proves reuse; only the first ones have to look for it.
    around = Window.partitionBy("deal_id", F.greatest("generation", F.lit(2)))
    return lives.select("deal_id", "generation", (F.max("generation").over(around) >= 2).alias("is_reused"),
                        "starts_at_stage_1", "moves_forward", "owner_before_stages", "ends_lost")


def deal_mismatch_drivers(activity: DataFrame, deal_changes: DataFrame) -> DataFrame:
    """Deals of each month, activity type, assignee and owner, and how many of them only one of the two tables knows."""
    def slices(df: DataFrame, source: str, dimensions: dict[str, F.Column]) -> DataFrame:
        named = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("slice_value")) for name, value in dimensions.items()])
        return (df.where(F.col("deal_id").isNotNull()).select("deal_id", F.explode(named).alias("_s"))
                .select("deal_id", F.lit(source).alias("source_table"), "_s.dimension", "_s.slice_value"))

    of_activities = slices(activity, "activity", {"type": F.col("type"), "assigned_to_user": F.col("assigned_to_user").cast("string"),
                                                  "month": month_text("due_to")})
    of_changes = slices(deal_changes, "deal_changes", {"month": month_text("change_time")})
    of_owners = slices(deal_changes.where(F.col("changed_field_key") == F.lit(USER_ID)), "deal_changes", {"owner": F.col("new_value")})
    found = of_activities.unionByName(of_changes).unionByName(of_owners).distinct()
    sides = activity.select("deal_id", F.lit(1).alias("_side")).unionByName(deal_changes.select("deal_id", F.lit(2).alias("_side")))
    matched = sides.groupBy("deal_id").agg((F.min("_side") == F.max("_side")).alias("_unmatched"))
    deals, unmatched = F.count(F.lit(1)), F.count_if("_unmatched")
    return (found.join(matched, "deal_id").groupBy("source_table", "dimension", "slice_value")
            .agg(deals.alias("deals"), unmatched.alias("unmatched_deals"), (unmatched / deals).alias("unmatched_share")))


def change_instants(stg_changes: DataFrame) -> DataFrame:
    """One row for each deal and change time: its largest owner text, wrapped to keep a logged NULL, and whether it was lost."""
    field, value = F.col("deal_changed_field"), F.col("deal_field_new_value")
    owner = F.when(field == F.lit(USER_ID), F.struct(value.isNotNull().alias("nn"), value.alias("v")))
    return (stg_changes.where(F.col("deal_change_ts").isNotNull()).groupBy("deal_id", "deal_change_ts")
            .agg(F.max(owner).alias("owner"), F.max(field == F.lit(LOST_REASON)).alias("lost")))


def change_periods(stg_changes: DataFrame, hours: int = STALLED_HOURS) -> DataFrame:
    """One row for each deal and calendar period of ``hours``: first and last change, latest owner, and whether it was lost.

    No stall begins and ends within a period, so its other changes need not be kept.
    """
    field, value, t = F.col("deal_changed_field"), F.col("deal_field_new_value"), F.col("deal_change_ts")
    period = F.floor((F.unix_date(F.to_date(t)) * 24 + F.hour(t)) / hours)
    owner = F.when(field == F.lit(USER_ID), F.struct(t.alias("t"), value.isNotNull().alias("nn"), value.alias("v")))
    return (stg_changes.where(t.isNotNull()).groupBy("deal_id", period.alias("period"))
            .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.max(owner).alias("owner"), F.max(field == F.lit(LOST_REASON)).alias("lost")))


def period_instants(periods: DataFrame) -> DataFrame:
    """The first and the last change of each of ``change_periods``, which may be given in parts, as ``stalls`` takes them."""
    whole = periods.groupBy("deal_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                     F.max("owner").alias("owner"), F.max("lost").alias("lost"))
    ends = F.when(F.col("first") < F.col("last"), F.array("first", "last")).otherwise(F.array("last"))
    at_end = F.col("deal_change_ts") == F.col("last")
    return (whole.withColumn("deal_change_ts", F.explode(ends))
            .select("deal_id", "deal_change_ts", F.when(at_end, F.col("owner")).alias("owner"), F.when(at_end, F.col("lost")).alias("lost")))


def stalls(instants: DataFrame, hours: int = STALLED_HOURS) -> DataFrame:
    """Stretches of ``hours`` or more without a change of an open deal, from ``change_instants``.

    The last stretch of a deal reaches to the latest change of the whole log and has no ``resumed_at``.
    """
    latest = instants.agg(F.max("deal_change_ts").alias("t")).scalar()
    states = latest_by_time(
        instants.where(F.col("deal_id").isNotNull()), "deal_id", "deal_change_ts", [("deal_change_ts", True)],
        {"owner": F.col("owner"), "lost": F.when(F.col("lost"), True)}, day_bucket("deal_change_ts"), "resumed_at")
    end = F.coalesce("resumed_at", latest)
    return (states.where(F.col("lost").isNull() & (end >= F.col("deal_change_ts") + F.make_dt_interval(hours=F.lit(hours))))
            .select("deal_id", F.col("deal_change_ts").alias("last_change_time"), "resumed_at", F.col("owner.v").alias("owner_value")))


def stalled_deals(stg_changes: DataFrame) -> DataFrame:
    """Every time an open deal went 30 days or more without a change, and its owner then."""
    return stalls(change_instants(stg_changes))
