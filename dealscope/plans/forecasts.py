"""What will probably happen to open deals, learned from the change log itself."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.plans.lifecycles import stage_instants, stage_survival_curves
from dealscope.plans.models import LOST_REASON, STAGE_ID, USER_ID
from dealscope.session import stored

# Shares of comparable deals that have left the stage by the three forecast times.
EARLY, MEDIAN, LATE = 0.25, 0.5, 0.75
LEAVE_DAYS = 30
# A loss is predicted for so many days ahead, and learned from so many earlier looks at each deal.
LOSS_DAYS = 90
PAST_LOOKS = 4
_COUNTS = ("age_days", "idle_days", "changes", "owner_changes")


def stage_time_forecast(stg_changes: DataFrame, stages: DataFrame, days: int = LEAVE_DAYS) -> DataFrame:
    """For each deal now in a known stage, when it will probably leave it, for the next stage or by being lost.

    The forecast compares the deal with all past stays at that stage that lasted as long as its own has by the end of the
    log; the survival curve of the stage counts those that still go on. ``leaves_soon`` is the share that ended within
    ``days`` more days. A quarter ended by ``early_at``, half by ``expected_at`` and three quarters by ``late_at``; such
    a time is NULL where fewer have ended so far. If a deal enters several stages at one instant, the highest counts.
    """
    instants = stage_instants(stg_changes, stages)
    latest = stg_changes.where("deal_id IS NOT NULL").agg(F.max("deal_change_ts").alias("t")).scalar()
    current = (instants.withColumn("_stage", F.array_max(F.col("_ids").cast("array<int>")))
               .groupBy("deal_id").agg(F.max_by("_stage", "deal_change_ts").alias("stage_id"), F.max("deal_change_ts").alias("entered_at"))
               .where("stage_id IS NOT NULL").withColumn("days_in_stage", F.timestamp_diff("DAY", "entered_at", latest).cast("int")))

    # From here to the last join, rows are bounded by stages and days. Each age finds the share of stays that
    # outlast it, and then the first days on which only a part of that share is left.
    stay, none = ["stage_id", "days_in_stage"], F.lit(None)
    curve = stage_survival_curves(stg_changes, stages).select("stage_id", "day", "survival")
    asked = current.select(*stay).distinct().withColumn("_more", F.explode(F.array(F.lit(0), F.lit(days))))
    asked = asked.select(*stay, "_more", (F.col("days_in_stage") + F.col("_more")).alias("day"), none.cast("double").alias("survival"))
    by_day = Window.partitionBy("stage_id").orderBy("day", F.col("survival").isNull())
    shares = (asked.unionByName(curve, allowMissingColumns=True)
              .withColumn("_left", F.coalesce(F.last("survival", ignorenulls=True).over(by_day), F.lit(1.0))).where("_more IS NOT NULL")
              .groupBy(*stay).agg(F.max(F.when(F.col("_more") == 0, F.col("_left"))).alias("_now"), F.min("_left").alias("_then")))
    levels = shares.select("*", F.explode(F.array(*map(F.lit, (EARLY, MEDIAN, LATE)))).alias("_share")).withColumn("_level", F.col("_now") * (1 - F.col("_share")))
    falling = (Window.partitionBy("stage_id").orderBy(F.desc("_level"), F.asc_nulls_first("day"))
               .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ends = (levels.withColumn("day", none.cast("int")).unionByName(curve.withColumnRenamed("survival", "_level"), allowMissingColumns=True)
            .withColumn("_until", F.first("day", ignorenulls=True).over(falling)).where("_share IS NOT NULL"))
    until = lambda share: F.max(F.when(F.col("_share") == share, F.col("_until")))
    ends = ends.groupBy(*stay).agg(F.max(1 - F.col("_then") / F.col("_now")).alias("leaves_soon"), until(EARLY).alias("_early"),
                                   until(MEDIAN).alias("_expected"), until(LATE).alias("_late"))
    after = lambda day: F.col("entered_at") + F.make_dt_interval(days=F.col(day))
    return current.join(ends, stay).select("deal_id", "stage_id", "entered_at", "days_in_stage", "leaves_soon", after("_early").alias("early_at"),
                                           after("_expected").alias("expected_at"), after("_late").alias("late_at"))


def _looks(stg_changes: DataFrame, stages: DataFrame, days: int) -> DataFrame:
    """Each open deal as it stands at the end of the log (``look`` 0) and as it stood at some earlier times.

    The earlier times are drawn from the deal's id, evenly over the log up to ``days`` before its end, so that all
    periods are seen and reruns agree. ``lost`` says whether a lost reason was logged within ``days`` after the look.
    """
    field, seen = F.col("deal_changed_field"), F.col("deal_change_ts")
    dated = stg_changes.where(F.col("deal_id").isNotNull() & seen.isNotNull())
    span = dated.agg(F.struct(F.min(seen).alias("first"), F.max(seen).alias("last")).alias("s")).scalar()
    seconds = F.greatest(F.timestamp_diff("SECOND", span["first"], span["last"]) - days * 86400, F.lit(1))
    drawn = F.timestamp_add("SECOND", F.pmod(F.xxhash64("deal_id", "look"), seconds).cast("int"), span["first"])
    known = stages.select(F.col("stage_id").cast("string").alias("_value"), F.col("stage_id").cast("int").alias("_stage")).distinct()
    rows = (dated.withColumn("_value", F.when(field == F.lit(STAGE_ID), F.col("deal_field_new_value"))).join(known, "_value", "left")
            .withColumn("look", F.explode(F.sequence(F.lit(0), F.lit(PAST_LOOKS))))
            .withColumn("_at", F.when(F.col("look") == 0, span["last"]).otherwise(drawn)))
    past, lost = seen <= F.col("_at"), field.eqNullSafe(F.lit(LOST_REASON))
    soon = ~past & (seen <= F.col("_at") + F.make_dt_interval(days=F.lit(days)))
    deals = rows.groupBy("deal_id", "look").agg(
        F.timestamp_diff("DAY", F.min(seen), F.max("_at")).alias("age_days"),
        F.timestamp_diff("DAY", F.max(F.when(past, seen)), F.max("_at")).alias("idle_days"),
        F.count_if(past).alias("changes"), F.count_if(past & (field == F.lit(USER_ID))).alias("owner_changes"),
        F.coalesce(F.max(F.when(past, F.col("_stage"))), F.lit(0)).alias("furthest_stage"),
        F.count_if(past & lost).alias("_lost_before"), F.max((soon & lost).cast("double")).alias("lost"))
    return deals.where("changes > 0 AND _lost_before = 0").drop("_lost_before")


def deal_loss_prediction(stg_changes: DataFrame, stages: DataFrame, days: int = LOSS_DAYS) -> DataFrame:
    """The probability that each open deal is lost within the next ``days`` days.

    A logistic regression learns from how deals stood at earlier times, while they were open, and whether a lost reason
    was logged within ``days`` after. It then judges the deals that are open at the end of the log. The features are age, time since the last change, numbers of changes and of owner changes, and the furthest stage
    (0: none). Without any deal to learn from, the probability is NULL.
    """
    # Training reads the deals many times, so they are worked out once.
    deals = stored(_looks(stg_changes, stages, days), "deal-looks")
    scaled = deals.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"_{c}") for c in _COUNTS])
    past, now = scaled.where(F.col("look") > 0), scaled.where(F.col("look") == 0)
    columns = ["deal_id", "furthest_stage", *_COUNTS]
    if past.isEmpty():
        return now.select(*columns, F.lit(None).cast("double").alias("loss_probability"))
    model = Pipeline(stages=[
        OneHotEncoder(inputCol="furthest_stage", outputCol="_stage", handleInvalid="keep"),
        VectorAssembler(inputCols=["_stage", *[f"_{c}" for c in _COUNTS]], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="lost", probabilityCol="_probability", regParam=1e-4),
    ]).fit(past)
    return model.transform(now).select(*columns, vector_to_array("_probability")[1].alias("loss_probability"))
