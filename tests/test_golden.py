"""The hand-worked case: the funnel and all fifteen audits on a tiny data set."""

from __future__ import annotations

import pytest

from dealscope import queries as q
from tests.fixtures import GOLDEN, write_tables
from tests.helpers import rows, ts


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN)


def test_funnel(spark, golden):
    out = rows(q.sales_funnel_monthly(spark, golden))
    assert len(out) == 55
    assert {r[0] for r in out} == {"2023-12", "2024-01", "2024-02", "2024-03", "2024-04"}
    nonzero = sorted(r for r in out if r[3])
    assert nonzero == sorted([
        ("2024-01", "First look", "1", 2),
        ("2024-01", "Screened", "2", 1),
        ("2024-01", "Sales Call 1", "2.1", 1),
        ("2024-03", "Sales Call 2", "3.1", 1),
        ("2024-03", "Offer written", "4", 1),
    ])


def test_orphans(spark, golden):
    assert sorted(r.activity_id for r in q.orphan_activities(spark, golden).collect()) == [3, 5]
    owners = q.orphan_owner_changes(spark, golden).collect()
    assert [(r.deal_id, r.new_value) for r in owners] == [(20, "9")]


def test_duplicates_and_counts(spark, golden):
    assert rows(q.duplicate_user_names(spark, golden)) == [("Ada", 2)]
    assert rows(q.duplicate_user_emails(spark, golden)) == [("b@example.com", 2)]
    assert rows(q.distinct_deals_in_changes(spark, golden)) == [(3,)]
    assert rows(q.distinct_deals_in_activities(spark, golden)) == [(4,)]


def test_overlaps(spark, golden):
    assert dict(rows(q.deal_overlap(spark, golden))) == {
        "Activity deal_id only": 3, "Stage change deal_id only": 2, "Both": 1}
    assert dict(rows(q.user_overlap(spark, golden))) == {
        "Activity user_id only": 2, "Stage change user_id only": 1, "Both": 2}


def test_coverage_and_first_last(spark, golden):
    assert rows(q.stage_coverage(spark, golden)) == [(2, 1)]
    assert rows(q.initial_stage_distribution(spark, golden)) == [("1", 2)]
    assert rows(q.lost_coverage(spark, golden)) == [(1, 2)]
    assert dict(rows(q.last_change_distribution(spark, golden))) == {
        "lost_reason": 1, "user_id": 1, "stage_id": 1, "add_time": 1}


def test_order_audits(spark, golden):
    assert rows(q.recreated_deals(spark, golden)) == [(20, 2)]
    assert rows(q.stage_regressions(spark, golden)) == [(10, 1)]
    assert rows(q.late_owner_assignments(spark, golden)) == [
        (10, ts("2024-03-05 09:00:00"), ts("2024-01-02 09:00:00"), True)]


def test_analytics_on_golden(spark, golden):
    assert rows(q.recreated_deal_conflicts(spark, golden)) == []
    gens = rows(q.deal_generations(spark, golden))
    assert [(g[0], g[1], g[3]) for g in gens if g[0] == 20] == [(20, 1, 3), (20, 2, 2)]
    state = {r.deal_id: r for r in q.deal_current_state(spark, golden).collect()}
    assert state[10].current_stage == "4" and state[10].current_owner == "2" and state[10].lost_reason == "2"
    assert state[30].current_stage is None and state[30].last_change_time == ts("2024-01-07 09:00:00")
    labels = {(r.deal_id, r.changed_field_key, r.new_value): r.value_label
              for r in q.decode_option_labels(spark, golden).collect()}
    assert labels[(10, "stage_id", "2")] == "Vetted" and labels[(10, "lost_reason", "2")] == "Too dear"
    assert labels[(20, "stage_id", "99")] is None
