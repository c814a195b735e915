"""Forecasts, judged by what the rest of the log shows, and on made-up deals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealscope.plans import forecasts, staging
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import read_table
from tests.helpers import rows, ts

CUT = "2024-01-01"


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return staging.stg_deal_changes(read_table(spark, f"{data_dir}/sf0.01", "deal_changes")), read_table(spark, f"{data_dir}/sf0.01", "stages")


def test_losses_after_the_cut_score_higher(log):
    changes, stages = log
    scored = forecasts.deal_loss_prediction(changes.where(F.col("deal_change_ts") < CUT), stages)
    later = changes.where((F.col("deal_change_ts") >= CUT) & (F.col("deal_change_ts") < "2024-03-31") & (F.col("deal_changed_field") == "lost_reason"))
    got = scored.join(later.select("deal_id", F.lit(1).alias("lost")).distinct(), "deal_id", "left").fillna(0, ["lost"]).toPandas()
    assert got.deal_id.is_unique and got.loss_probability.between(0, 1).all()
    rank, lost = got.loss_probability.rank(), got.lost == 1
    area = (rank[lost].sum() - lost.sum() * (lost.sum() + 1) / 2) / (lost.sum() * (~lost).sum())
    assert area > 0.9
    assert got.loss_probability.sum() == pytest.approx(lost.sum(), rel=0.35)


def test_half_of_the_deals_leave_by_the_expected_time(log):
    changes, stages = log
    forecast = forecasts.stage_time_forecast(changes.where(F.col("deal_change_ts") < CUT), stages)
    moves = changes.where((F.col("deal_change_ts") >= CUT) & F.col("deal_changed_field").isin("stage_id", "lost_reason"))
    left = moves.groupBy("deal_id").agg(F.min("deal_change_ts").alias("left_at"))
    got = forecast.join(left, "deal_id", "left").toPandas()
    soon = got.left_at < "2024-01-31"
    assert got.leaves_soon.sum() == pytest.approx(soon.sum(), rel=0.25)
    for column, share in (("early_at", 0.25), ("expected_at", 0.5), ("late_at", 0.75)):
        some = got[got[column].notna()]
        assert len(some) > 30 and (some.left_at <= some[column]).mean() == pytest.approx(share, abs=0.15)


def test_forecast_by_hand(spark):
    # Made-up stays at stage 1 of 2, 4, 6 and 8 days; deal 5 has been there for 3 days.
    start = ts("2024-01-01 00:00:00")
    day = lambda n: start.replace(day=1 + n)
    log = [(i, day(0), "stage_id", "1") for i in (1, 2, 3, 4)] + [(i, day(2 * i), "lost_reason", "1") for i in (1, 2, 3, 4)]
    log += [(5, day(5), "stage_id", "1"), (6, day(8), "stage_id", "7"), (None, day(9), "stage_id", "1"), (7, None, "stage_id", "1")]
    changes = staging.stg_deal_changes(spark.createDataFrame(log, SCHEMAS["deal_changes"]))
    stages = spark.createDataFrame([(1, "Lead")], "stage_id int, stage_name string")
    # Of five stays one ended after 2 days; the open one leaves at 3; then a third of the rest goes at 4, 6 and 8 days.
    assert rows(forecasts.stage_time_forecast(changes, stages, days=2)) == [(5, 1, day(5), 3, round(1 / 3, 6), day(9), day(11), day(13))]
    assert forecasts.stage_time_forecast(changes.limit(0), stages).count() == 0


def test_no_past_deal_means_no_probability(spark):
    log = staging.stg_deal_changes(spark.createDataFrame([(1, ts("2024-01-01 00:00:00"), None, None)], SCHEMAS["deal_changes"]))
    stages = spark.createDataFrame([(1, "Lead")], "stage_id int, stage_name string")
    assert forecasts.deal_loss_prediction(log.limit(0), stages).count() == 0
    assert [r.deal_id for r in forecasts.deal_loss_prediction(log, stages).collect()] == [1]


def test_training_does_not_read_the_log_again(log):
    assert not any("deal_changes" in path for path in forecasts.deal_loss_prediction(*log).inputFiles())
