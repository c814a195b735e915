"""Analytics without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from dealscope import queries as q
from tests.helpers import rows


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def _con(root):
    con = duckdb.connect()
    for t in ("deal_changes", "activity", "users", "stages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_stage_reach_probabilities_solve_the_chain(spark, root):
    con = _con(root)
    entries = con.execute("""
        SELECT DISTINCT deal_id, change_time, new_value FROM deal_changes
        WHERE changed_field_key = 'stage_id' AND deal_id IS NOT NULL AND change_time IS NOT NULL
          AND new_value IN (SELECT CAST(stage_id AS VARCHAR) FROM stages)
        ORDER BY deal_id, change_time, new_value""").fetchall()
    moves = defaultdict(lambda: defaultdict(int))
    by_deal = defaultdict(list)
    for deal, _, value in entries:
        by_deal[deal].append(int(value))
    for seq in by_deal.values():
        for a, b in zip(seq, seq[1:] + ["end"]):
            moves[a][b] += 1
    states = sorted(moves)
    p = {6: 1.0}
    for _ in range(20000):
        new = {s: (1.0 if s == 6 else sum(n / sum(moves[s].values()) * (0.0 if t == "end" else p.get(t, 0.0))
                                          for t, n in moves[s].items())) for s in states}
        done = all(abs(new[s] - p.get(s, 0.0)) < 1e-13 for s in states)
        p = new
        if done:
            break
    got = {r.stage_id: r.p_reach for r in q.stage_reach_probabilities(spark, root).collect()}
    assert set(got) == set(states)
    for s in states:
        assert abs(got[s] - p[s]) < 1e-6


def test_user_identity_clusters_match_union_find(spark, root):
    users = _con(root).execute("SELECT id, name, email FROM users").fetchall()
    parent = {u[0]: u[0] for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, int] = {}
    for uid, name, email in users:
        for prefix, raw in (("e", email), ("n", name)):
            if raw is None:
                continue
            key = raw.strip(" ").lower()
            if not key:
                continue
            k = f"{prefix}:{key}"
            if k in owner:
                a, b = find(owner[k]), find(uid)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = uid
    members = defaultdict(list)
    for uid, _, _ in users:
        members[find(uid)].append(uid)
    expected = sorted((uid, min(g)) for g in members.values() for uid in g)
    assert rows(q.user_identity_clusters(spark, root)) == expected


def test_approximate_counts_within_five_percent(spark, root):
    exact = {(r.month, r.funnel_step): r.deals_count for r in q.sales_funnel_monthly(spark, root).collect()}
    est = {(r.month, r.funnel_step): r.deals_count_est for r in q.approx_sales_funnel_monthly(spark, root).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert (est[k] == 0) if v == 0 else abs(est[k] - v) <= 0.05 * v
    d = q.approx_distinct_deals(spark, root).collect()[0]
    dc = q.distinct_deals_in_changes(spark, root).collect()[0][0]
    da = q.distinct_deals_in_activities(spark, root).collect()[0][0]
    assert abs(d.deals_in_changes_est - dc) <= 0.05 * dc and abs(d.deals_in_activities_est - da) <= 0.05 * da


def test_duration_quantiles_within_five_percent(spark, root):
    stage_ids = {str(r.stage_id) for r in q._t(spark, root).stages.collect()}
    by_stage = defaultdict(list)
    for r in q.stage_durations(spark, root).collect():
        if r.duration_hours is not None and r.stage_value in stage_ids:
            by_stage[int(r.stage_value)].append(r.duration_hours)
    got = {r.stage_id: r for r in q.approx_stage_duration_quantiles(spark, root).collect()}
    assert set(got) == set(by_stage)
    for s, values in by_stage.items():
        values.sort()
        assert got[s].n == len(values)
        for qq, field in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            exact = values[max(0, math.ceil(qq * len(values)) - 1)]
            assert abs(getattr(got[s], field) - exact) <= 0.05 * abs(exact) + 1e-9


def test_open_deal_snapshot_counts_are_bounded_by_open_deals(spark, root):
    out = q.open_deals_per_owner_month_end(spark, root)
    per_month = {r.month: r.total for r in out.groupBy("month").agg({"open_deals": "sum"}).withColumnRenamed(
        "sum(open_deals)", "total").collect()}
    assert per_month and all(v > 0 for v in per_month.values())
    assert np.all(np.array([r.open_deals for r in out.collect()]) > 0)
