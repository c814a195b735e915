"""Edge inputs: empty facts, month boundaries, text-matched stages, flags, bad casts, NULL keys."""

from __future__ import annotations

import copy

import pytest
from pyspark.errors import PySparkException

from dealscope import queries as q
from tests.fixtures import ACTIVITY_TYPES, GOLDEN, write_tables
from tests.helpers import rows, ts


def _with(**changes):
    tables = copy.deepcopy(GOLDEN)
    tables.update(changes)
    return tables


def test_empty_facts(spark, scratch):
    root = write_tables(spark, scratch, _with(deal_changes=[], activity=[]))
    assert q.month_spine(spark, root).count() == 0
    assert q.sales_funnel_monthly(spark, root).count() == 0
    assert rows(q.distinct_deals_in_changes(spark, root)) == [(0,)]
    assert rows(q.stage_coverage(spark, root)) == [(None, None)]
    assert rows(q.lost_coverage(spark, root)) == [(None, None)]


def test_one_empty_fact_is_ignored(spark, scratch):
    changes = [(1, ts("2024-01-31 10:00:00"), "add_time", "x"), (1, ts("2024-03-01 00:00:00"), "stage_id", "1")]
    root = write_tables(spark, scratch, _with(deal_changes=changes, activity=[]))
    months = [r.dt_month_string for r in q.month_spine(spark, root).orderBy("dt_month").collect()]
    assert months == ["2024-01", "2024-02", "2024-03"]
    assert q.sales_funnel_monthly(spark, root).count() == 3 * 11


def test_stage_text_matching(spark, scratch):
    changes = [(1, ts("2024-01-05 10:00:00"), "stage_id", "01"), (2, ts("2024-01-06 10:00:00"), "stage_id", ""),
               (3, ts("2024-01-07 10:00:00"), "stage_id", " 1")]
    root = write_tables(spark, scratch, _with(deal_changes=changes, activity=[]))
    hist = rows(q.deal_stage_history(spark, root).select("deal_id", "stage_id"))
    assert hist == [(1, None), (2, 3), (2, 5), (3, None)]
    funnel = {r.funnel_step: r.deals_count for r in q.sales_funnel_monthly(spark, root).collect()}
    assert funnel["2.1"] == 1 and funnel["3.1"] == 1 and funnel["1"] == 0


def test_active_flags(spark, scratch):
    types = [(1, "a", "YES", "meeting"), (2, "b", "No", "sc_2"), (3, "c", " yes", "x"), (4, "d", None, "y")]
    acts = [(i, t, 1, 10, True, ts("2024-01-02 00:00:00")) for i, t in enumerate(["meeting", "sc_2", "x", "y"])]
    root = write_tables(spark, scratch, _with(activity_types=types, activity=acts))
    flags = {r.activity_type: r.is_activity_active for r in q.activities_enriched(spark, root).collect()}
    assert flags == {"meeting": True, "sc_2": False, "x": False, "y": None}


def test_inactive_meeting_zeroes_call_step(spark, scratch):
    types = [(1, "Sales Call 1", "No", "meeting")] + ACTIVITY_TYPES[1:]
    root = write_tables(spark, scratch, _with(activity_types=types))
    funnel = [r for r in q.sales_funnel_monthly(spark, root).collect() if r.funnel_step == "2.1"]
    assert funnel and all(r.deals_count == 0 for r in funnel)


def test_lost_reason_codes(spark, scratch):
    changes = [(1, ts("2024-01-05 10:00:00"), "lost_reason", "01"), (2, ts("2024-01-05 10:00:00"), "lost_reason", "6"),
               (3, ts("2024-01-05 10:00:00"), "lost_reason", None)]
    root = write_tables(spark, scratch, _with(deal_changes=changes))
    got = rows(q.deal_lost_reasons(spark, root).select("deal_id", "deal_lost_reason", "deal_lost_reason_name"))
    assert got == [(1, 1, None), (2, 6, None), (3, None, None)]
    bad = write_tables(spark, scratch, _with(deal_changes=[(1, ts("2024-01-05 10:00:00"), "lost_reason", "x")]))
    with pytest.raises(PySparkException):
        q.deal_lost_reasons(spark, bad).collect()


def test_repeated_type_multiplies_rows_not_funnel(spark, scratch):
    base = write_tables(spark, scratch + "/a", GOLDEN)
    doubled = write_tables(spark, scratch + "/b", _with(activity_types=ACTIVITY_TYPES + [(9, "again", "yes", "meeting")]))
    assert q.activities_enriched(spark, doubled).count() == q.activities_enriched(spark, base).count() + 2
    assert rows(q.sales_funnel_monthly(spark, doubled)) == rows(q.sales_funnel_monthly(spark, base))


def test_null_deal_ids(spark, scratch):
    changes = [(None, ts("2024-01-05 10:00:00"), "stage_id", "1"), (None, ts("2024-01-06 10:00:00"), "user_id", "1"),
               (None, ts("2024-01-07 10:00:00"), "stage_id", "2"), (5, ts("2024-01-08 10:00:00"), "add_time", "x")]
    acts = [(1, "meeting", 1, None, True, ts("2024-01-09 00:00:00"))]
    root = write_tables(spark, scratch, _with(deal_changes=changes, activity=acts))
    assert sum(r.deals_count for r in q.sales_funnel_monthly(spark, root).collect()) == 0
    assert rows(q.distinct_deals_in_changes(spark, root)) == [(1,)]
    assert dict(rows(q.deal_overlap(spark, root))) == {"Activity deal_id only": 2, "Stage change deal_id only": 1}
    assert rows(q.stage_coverage(spark, root)) == [(0, 2)]
    assert rows(q.late_owner_assignments(spark, root)) == []
    assert rows(q.initial_stage_distribution(spark, root)) == [("1", 1)]


def test_ties_are_stable_under_repartitioning(spark, scratch):
    changes = [(1, ts("2024-01-05 10:00:00"), "stage_id", "3"), (1, ts("2024-01-05 10:00:00"), "stage_id", "2"),
               (1, ts("2024-01-06 10:00:00"), "stage_id", "1")]
    root = write_tables(spark, scratch, _with(deal_changes=changes))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        first = rows(q.stage_regressions(spark, root))
        initial = rows(q.initial_stage_distribution(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == rows(q.stage_regressions(spark, root)) == [(1, 1)]
    assert initial == [("2", 1)]
