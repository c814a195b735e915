"""The bucketed ordered operators equal a plain per-key computation, hot keys and NULLs included."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from dealscope.operators import sizing
from dealscope.operators.ordered import day_bucket, with_neighbor, with_running
from dealscope.plans import audits, lifecycles
from tests.helpers import ts


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        key = 999 if rnd.random() < 0.4 else rnd.choice([1, 2, 3, None])
        day = rnd.randint(1, 9)
        time = None if rnd.random() < 0.05 else ts(f"2024-01-0{day} {rnd.randint(0, 2):02d}:00:00")
        value = None if rnd.random() < 0.1 else rnd.randint(1, 5)
        out.append((key, time, value))
    return out


def _brute_previous(rows, direction):
    df = pd.DataFrame(rows, columns=["k", "t", "v"])
    result = []
    for key, g in df.groupby("k", dropna=False):
        g = g.assign(tn=g.t.isna(), vn=g.v.isna()).sort_values(["tn", "t", "vn", "v"], kind="stable")
        vals = list(zip(g.t, g.v, g.tn, g.vn))
        for i, (t, v, _, _) in enumerate(vals):
            j = i - 1 if direction == "previous" else i + 1
            nb = vals[j][1] if 0 <= j < len(vals) else "none"
            result.append((None if pd.isna(key) else int(key), None if pd.isna(t) else t.to_pydatetime(),
                           None if pd.isna(v) else int(v), None if (isinstance(nb, float) and pd.isna(nb)) else nb))
    return result


def _key_of(r):
    return tuple((x is None, str(x)) for x in r)


def test_neighbor_matches_plain_order(spark):
    for seed in (1, 2):
        data = _rows(seed)
        # Distinct (key, time, value) rows keep the expected neighbour unambiguous.
        data = list(dict.fromkeys(data))
        df = spark.createDataFrame(data, "k long, t timestamp_ntz, v long")
        for direction in ("previous", "next"):
            got = with_neighbor(df, ["k"], [("t", True), ("v", True)], ["v"], day_bucket("t"), "nb", direction)
            got = [(r.k, r.t, r.v, "none" if r.nb is None else r.nb.v) for r in got.collect()]
            expected = _brute_previous(data, direction)
            assert sorted(got, key=_key_of) == sorted(expected, key=_key_of)


def test_running_max_and_sum_match_plain_window(spark):
    data = [r for r in _rows(3) if r[0] is not None and r[1] is not None]
    df = spark.createDataFrame(data, "k long, t timestamp_ntz, v long")
    for agg in ("max", "sum"):
        got = with_running(df, ["k"], "t", F.col("v"), agg, day_bucket("t"), "run")
        got = [(r.k, r.t, r.v, r.run) for r in got.collect()]
        pdf = pd.DataFrame(data, columns=["k", "t", "v"])
        expected = []
        for row in data:
            peers = pdf[(pdf.k == row[0]) & (pdf.t <= row[1])].v.dropna()
            value = None if peers.empty else int(peers.max() if agg == "max" else peers.sum())
            expected.append((row[0], row[1], row[2], value))
        key = lambda r: (r[0], r[1], -1 if r[2] is None else r[2], -1 if r[3] is None else r[3])
        assert sorted(got, key=key) == sorted(expected, key=key)


def test_hot_key_spreads_over_buckets(spark):
    data = [(999, ts(f"2024-01-{d:02d} 10:00:00"), d) for d in range(1, 29)]
    df = spark.createDataFrame(data, "k long, t timestamp_ntz, v long")
    plan = with_neighbor(df, ["k"], [("t", True)], ["v"], day_bucket("t"), "nb")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in text
    assert sorted(r.nb.v if r.nb else None for r in plan.collect() if r.v > 1) == list(range(1, 28))


def test_running_count_of_distinct_event_times(spark):
    data = [r for r in _rows(4) if r[0] is not None and r[1] is not None]
    df = spark.createDataFrame(data, "k long, t timestamp_ntz, v long")
    # Event times with an odd value, counted once each, at or before each event time.
    times = df.groupBy("k", "t").agg(F.max(F.coalesce(F.col("v") % 2, F.lit(0))).alias("odd"))
    got = with_running(times, ["k"], "t", F.col("odd"), "sum", day_bucket("t"), "run")
    expected = {(k, t, len({tt for kk, tt, vv in data if kk == k and tt <= t and vv is not None and vv % 2 == 1}))
                for k, t, _ in data}
    assert {(r.k, r.t, r.run) for r in got.collect()} == expected


def test_regressions_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    log = spark.createDataFrame([(i % 7, datetime(2024, 1, 1 + i // 20), "stage_id", str(9 - i // 20 % 3)) for i in range(300)],
                                "deal_id long, deal_change_ts timestamp_ntz, deal_changed_field string, deal_field_new_value string")
    found = audits.stage_regressions(log)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["30", "30"]
    assert {tuple(r) for r in found.collect()} == {(deal, 10) for deal in range(7)}


def test_first_and_last_changes_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    log = spark.createDataFrame([(i % 7, datetime(2024, 1, 1 + i // 20), "stage_id", str(9 - i // 20 % 3)) for i in range(300)],
                                "deal_id long, deal_change_ts timestamp_ntz, deal_changed_field string, deal_field_new_value string")
    for found, expected in ((audits.initial_stage_distribution(log), ("9", 7)), (audits.last_change_distribution(log), ("stage_id", 20))):
        assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", found._jdf.queryExecution().sparkPlan().toString()) == ["30", "30"]
        assert [tuple(r) for r in found.collect()] == [expected]


def test_sessions_run_on_over_midnight_and_break_within_a_day(spark):
    times = ["2024-01-01 20:00:00", "2024-01-01 20:00:00", "2024-01-02 01:00:00", "2024-01-02 08:00:00", "2024-01-02 14:00:00"]
    log = spark.createDataFrame([(1, ts(t), "stage_id", "1") for t in times] + [(1, None, "stage_id", "1"), (None, ts(times[0]), "stage_id", "1")],
                                "deal_id long, deal_change_ts timestamp_ntz, deal_changed_field string, deal_field_new_value string")
    assert sorted(tuple(r) for r in lifecycles.deal_work_sessions(log, gap_hours=6).collect()) == [
        (1, ts(times[0]), ts(times[2]), 2), (1, ts(times[3]), ts(times[4]), 2)]
