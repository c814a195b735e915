"""The fifteen data audits: orphans, duplicates, cardinality, overlap, coverage,
first and last events, order violations.

Each audit returns its findings as a DataFrame. Per-deal questions are
answered with aggregates (``min``/``max`` of ordered structs, conditional
sums) rather than self-joins, so map-side partial aggregation collapses a hot
deal before any shuffle; the one order-dependent audit (stage regressions)
counts within each day first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import strict_int
from dealscope.operators.ordered import day_bucket
from dealscope.operators.sizing import in_small_tasks
from dealscope.plans.models import ADD_TIME, LOST_REASON, STAGE_ID, USER_ID

# Class labels of the overlap audits.
DEAL_ACTIVITY_ONLY = "Activity deal_id only"
DEAL_CHANGE_ONLY = "Stage change deal_id only"
USER_ACTIVITY_ONLY = "Activity user_id only"
USER_CHANGE_ONLY = "Stage change user_id only"
BOTH = "Both"


def _no_usable_name(name_col: str = "name") -> F.Column:
    # NULL or exactly empty; a name of blanks still counts as usable.
    return F.coalesce(F.col(name_col), F.lit("")) == F.lit("")


def orphan_activities(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Activities whose assignee is unknown, NULL, or has a NULL or empty name."""
    u = users.select("id", "name", "email", "modified")
    joined = activity.join(u, activity["assigned_to_user"] == u["id"], "left")
    return joined.where(_no_usable_name()).select(
        "activity_id", "type", "assigned_to_user", "deal_id", "done", "due_to",
        "id", "name", "email", "modified")


def orphan_owner_changes(deal_changes: DataFrame, users: DataFrame) -> DataFrame:
    """Owner changes naming an unknown user (matched as decimal text) or one without a usable name."""
    rows = deal_changes.where(F.col("changed_field_key") == F.lit(USER_ID))
    u = users.select(F.col("id").cast("string").alias("_uid"), "id", "name", "email", "modified")
    joined = rows.join(u, rows["new_value"] == u["_uid"], "left")
    return joined.where(_no_usable_name()).select(
        "deal_id", "change_time", "changed_field_key", "new_value", "id", "name", "email", "modified")


def _repeated(users: DataFrame, column: str) -> DataFrame:
    return (users.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1).select(column, "cnt"))


def duplicate_user_names(users: DataFrame) -> DataFrame:
    """Names used by more than one user record, exactly as stored (NULLs form one group)."""
    return _repeated(users, "name")


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """E-mail addresses used by more than one user record, exactly as stored."""
    return _repeated(users, "email")


def distinct_deals(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL deal ids."""
    return df.agg(F.countDistinct("deal_id").cast("bigint").alias("count_distinct_deals"))


def _overlap(left: DataFrame, right: DataFrame, left_only: str, right_only: str) -> DataFrame:
    """Classify the distinct ids of two sides as left-only, right-only or both.

    One union and one aggregate instead of two distincts and a full join. A
    NULL id is one left-only member per side where it occurs.
    """
    tagged = (left.select(F.col("_id"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.col("_id"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    per_id = (tagged.groupBy("_id", F.when(F.col("_id").isNull(), F.col("_l")).alias("_side"))
              .agg(F.max("_l").alias("_in_l"), F.max("_r").alias("_in_r")))
    cls = (F.when(F.col("_id").isNull(), F.lit(left_only))
           .when((F.col("_in_l") == 1) & (F.col("_in_r") == 1), F.lit(BOTH))
           .when(F.col("_in_r") == 1, F.lit(right_only))
           .otherwise(F.lit(left_only)))
    return per_id.groupBy(cls.alias("overlap_type")).agg(F.count(F.lit(1)).alias("cnt"))


def deal_overlap(stg_activities: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """Deal ids in activities only, in the change log only, or in both."""
    return _overlap(stg_activities.select(F.col("deal_id").alias("_id")),
                    stg_changes.select(F.col("deal_id").alias("_id")),
                    DEAL_ACTIVITY_ONLY, DEAL_CHANGE_ONLY)


def user_overlap(stg_activities: DataFrame, stg_changes: DataFrame) -> DataFrame:
    """Assignee ids against logged owner ids (read as integers): one side only, or both."""
    owners = (stg_changes.where(F.col("deal_changed_field") == F.lit(USER_ID))
              .select(strict_int("deal_field_new_value", "owner id", "bigint").alias("_id")))
    return _overlap(stg_activities.select(F.col("activity_user").cast("bigint").alias("_id")), owners,
                    USER_ACTIVITY_ONLY, USER_CHANGE_ONLY)


def _coverage(stg_changes: DataFrame, field_key: str, yes_name: str, no_name: str) -> DataFrame:
    """Distinct deals (NULL counts as one) with and without a row of ``field_key``.

    An empty log gives one row of NULLs.
    """
    per_deal = stg_changes.groupBy("deal_id").agg(
        F.max(F.col("deal_changed_field") == F.lit(field_key)).alias("_has"))
    covered = F.col("deal_id").isNotNull() & F.coalesce(F.col("_has"), F.lit(False))
    return per_deal.agg(
        F.sum(F.when(covered, 1).otherwise(0)).cast("bigint").alias(yes_name),
        F.sum(F.when(covered, 0).otherwise(1)).cast("bigint").alias(no_name))


def stage_coverage(stg_changes: DataFrame) -> DataFrame:
    """Deals with at least one stage change, and all other deals."""
    return _coverage(stg_changes, STAGE_ID, "cnt_deals_with_stages", "cnt_orphan_deals")


def lost_coverage(stg_changes: DataFrame) -> DataFrame:
    """Deals with a lost reason logged, and all other deals."""
    return _coverage(stg_changes, LOST_REASON, "cnt_lost_deals", "cnt_non_lost_deals")


def initial_stage_distribution(stg_changes: DataFrame) -> DataFrame:
    """Deals counted by their first logged stage value (as text).

    First means earliest time (NULL last), ties to the smallest text (NULL
    last). The first value of each (deal, day) is found before a deal's days meet.
    """
    n_rows = stg_changes.count()
    order = [F.asc_nulls_last("deal_change_ts"), F.asc_nulls_last("deal_field_new_value")]

    def first(rows: DataFrame, *keys: str) -> DataFrame:
        rows = in_small_tasks(rows, n_rows, *keys)
        return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_n") == 1).drop("_n")

    rows = (stg_changes.where(F.col("deal_changed_field") == F.lit(STAGE_ID))
            .select("deal_id", "deal_change_ts", "deal_field_new_value", day_bucket("deal_change_ts").alias("_bucket")))
    return (first(first(rows, "deal_id", "_bucket"), "deal_id")
            .groupBy(F.col("deal_field_new_value").alias("initial_deal_stage")).agg(F.count(F.lit(1)).alias("cnt")))


def last_change_distribution(stg_changes: DataFrame) -> DataFrame:
    """Rows at each deal's latest change time, counted per field (ties and repeats all count)."""
    rows = stg_changes.where(F.col("deal_id").isNotNull() & F.col("deal_change_ts").isNotNull())
    latest = rows.groupBy("deal_id").agg(F.max("deal_change_ts").alias("deal_change_ts"))
    keys, n_rows = ["deal_id", "deal_change_ts"], stg_changes.count()
    at_latest = in_small_tasks(rows, n_rows, *keys).join(in_small_tasks(latest, n_rows, *keys), keys, "left_semi")
    return (at_latest.groupBy(F.col("deal_changed_field").alias("last_deal_change_key_field"))
            .agg(F.count(F.lit(1)).alias("cnt_deals")))


def recreated_deals(stg_changes: DataFrame, field_key: str = ADD_TIME) -> DataFrame:
    """Deals with more than one row of ``field_key`` (creation by default)."""
    return (stg_changes.where(F.col("deal_changed_field") == F.lit(field_key))
            .groupBy("deal_id").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def stage_regressions(stg_changes: DataFrame) -> DataFrame:
    """Per deal, how often the integer stage drops below the one logged just before it.

    Rows are ordered by time (NULL last), ties by the integer value (NULL
    last). Drops are counted within each (deal, day), so a deal with a huge
    history spreads over many tasks. A day's first and last stage are all
    that the count across days needs.
    """
    rows = (stg_changes.where(F.col("deal_changed_field") == F.lit(STAGE_ID))
            .select("deal_id", "deal_change_ts", day_bucket("deal_change_ts").alias("_bucket"),
                    strict_int("deal_field_new_value", "stage").alias("_v")))
    n_rows = stg_changes.count()
    rows = in_small_tasks(rows, n_rows, "deal_id", "_bucket")
    order = Window.partitionBy("deal_id", "_bucket").orderBy(F.asc_nulls_last("deal_change_ts"), F.asc_nulls_last("_v"))
    rows = rows.select("deal_id", "_bucket", "_v", F.lag("_v").over(order).alias("_prev"),
                       F.lag(F.lit(1)).over(order).alias("_before"), F.lead(F.lit(1)).over(order).alias("_after"))
    days = rows.groupBy("deal_id", "_bucket").agg(
        F.count_if(F.col("_v") < F.col("_prev")).alias("_drops"),
        F.max(F.when(F.col("_before").isNull(), F.col("_v"))).alias("_first"),
        F.max(F.when(F.col("_after").isNull(), F.col("_v"))).alias("_last"))
    days = in_small_tasks(days, n_rows, "deal_id")
    last = F.lag("_last").over(Window.partitionBy("deal_id").orderBy(F.asc_nulls_last("_bucket")))
    drops = F.col("_drops") + F.when(F.col("_first") < last, 1).otherwise(0)
    return (days.withColumn("_drops", drops).groupBy("deal_id").agg(F.sum("_drops").alias("count_violations"))
            .where(F.col("count_violations") > 0))


def late_owner_assignments(stg_changes: DataFrame) -> DataFrame:
    """Deals whose last owner change is later than their first change of another business field."""
    key, t = F.col("deal_changed_field"), F.col("deal_change_ts")
    other = key.isNotNull() & ~key.isin(USER_ID, ADD_TIME)
    per_deal = (stg_changes.where(F.col("deal_id").isNotNull())
                .groupBy("deal_id")
                .agg(F.max(F.when(key == F.lit(USER_ID), t)).alias("max_add_time"),
                     F.min(F.when(other, t)).alias("min_non_add_time")))
    return (per_deal.where(F.col("max_add_time") > F.col("min_non_add_time"))
            .select("deal_id", "max_add_time", "min_non_add_time",
                    (F.col("max_add_time") > F.col("min_non_add_time")).alias("add_time_comes_later")))
