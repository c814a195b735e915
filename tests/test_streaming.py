"""Streaming jobs equal their batch reports, also when stopped and restarted between arrivals."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealscope import queries as q
from dealscope.sources.schemas import SCHEMAS
from dealscope.streaming import jobs as st
from tests.fixtures import GOLDEN, write_tables
from tests.helpers import rows


def _arrive(spark, table, data, folder):
    spark.createDataFrame(data, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_funnel_restart_is_exact(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    t = q._t(spark, src)
    changes, acts = GOLDEN["deal_changes"], GOLDEN["activity"]
    cin, ain, out, ck = scratch + "/in/c", scratch + "/in/a", scratch + "/out", scratch + "/ck"
    # First arrivals: the later half of the log (so earlier rows arrive late), half the activities.
    _arrive(spark, "deal_changes", changes[7:], cin)
    _arrive(spark, "activity", acts[:3], ain)

    def run():
        c = st.file_stream(spark, cin, "deal_changes", 1)
        a = st.file_stream(spark, ain, "activity", 1)
        st.run_to_end(st.start_streaming_funnel(c, a, t.activity_types, t.stages, out, ck))

    run()
    _arrive(spark, "deal_changes", changes[:7] + changes[2:4], cin)
    _arrive(spark, "activity", acts[3:] + acts[:1], ain)
    run()
    run()
    assert rows(st.read_streaming_funnel(spark, out, t.stages)) == rows(q.sales_funnel_monthly(spark, src))


def test_streaming_call_counts_and_state(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    t = q._t(spark, src)
    cin, ain = scratch + "/in/c", scratch + "/in/a"
    for part in (GOLDEN["deal_changes"][:5], GOLDEN["deal_changes"][5:]):
        _arrive(spark, "deal_changes", part, cin)
    _arrive(spark, "activity", GOLDEN["activity"], ain)
    a = st.file_stream(spark, ain, "activity", 1)
    st.run_to_end(st.start_activity_completion(a, t.activity_types, t.stages, scratch + "/calls", scratch + "/ck1"))
    assert rows(st.read_activity_completion(spark, scratch + "/calls")) == rows(q.monthly_call_counts(spark, src))

    c = st.file_stream(spark, cin, "deal_changes", 1)
    st.run_to_end(st.start_deal_current_stage(c, scratch + "/stage", scratch + "/ck2"))
    expected = q.deal_current_state(spark, src).where(F.col("stage_since").isNotNull()).select(
        "deal_id", "current_stage", "stage_since")
    assert rows(st.read_deal_current_stage(spark, scratch + "/stage")) == rows(expected)

    c = st.file_stream(spark, cin, "deal_changes", 1)
    st.run_to_end(st.start_late_owner_alerts(c, scratch + "/owners", scratch + "/ck3"))
    assert rows(st.read_late_owner_alerts(spark, scratch + "/owners")) == rows(q.late_owner_assignments(spark, src))


def test_streaming_ingest_quarantines_and_dedups(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    t = q._t(spark, src)
    cin = scratch + "/in/c"
    bad = [(None, None, "stage_id", "1"), (7, None, "nope", "x" * 300)]
    _arrive(spark, "deal_changes", GOLDEN["deal_changes"] + bad, cin)

    def run():
        c = st.file_stream(spark, cin, "deal_changes", 1)
        for query in st.start_change_log_ingest(c, t.deal_fields, scratch + "/log", scratch + "/quarantine",
                                                scratch + "/ck"):
            st.run_to_end(query)

    run()
    _arrive(spark, "deal_changes", GOLDEN["deal_changes"][:4], cin)
    run()
    log = spark.read.schema(SCHEMAS["deal_changes"]).parquet(scratch + "/log")
    assert rows(log) == rows(t.deal_changes.distinct())
    reasons = sorted(r.reason for r in spark.read.parquet(scratch + "/quarantine").collect())
    assert len(reasons) == 2 and "changed_field_key not in the field catalogue" in reasons[0] + reasons[1]


def test_streaming_quality_counts_match_report(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    t = q._t(spark, src)
    cin, ain = scratch + "/in/c", scratch + "/in/a"
    _arrive(spark, "deal_changes", GOLDEN["deal_changes"], cin)
    _arrive(spark, "activity", GOLDEN["activity"], ain)
    c, a = st.file_stream(spark, cin, "deal_changes"), st.file_stream(spark, ain, "activity")
    for query in st.start_quality_counts(c, a, t.deal_fields, t.activity_types, t.users, scratch + "/out",
                                         scratch + "/ck"):
        st.run_to_end(query)
    expected = q.data_quality_report(spark, src).where(
        "table_name in ('deal_changes', 'activity') and check_name in ('not_null', 'relationships')")
    assert rows(st.read_quality_counts(spark, scratch + "/out")) == rows(expected)


def test_windowed_entries_close_months(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    t = q._t(spark, src)
    cin = scratch + "/in/c"
    _arrive(spark, "deal_changes", GOLDEN["deal_changes"], cin)
    c = st.file_stream(spark, cin, "deal_changes")
    st.run_to_end(st.start_stage_entries_windowed(c, t.stages, scratch + "/out", scratch + "/ck"))
    got = {(r.dt_month_string, r.stage_id): r.cnt_deals for r in st.read_stage_entries_windowed(
        spark, scratch + "/out").collect()}
    assert got.get(("2024-01", 1)) == 2


def test_windowed_entries_drop_rows_of_closed_months(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    enter = lambda deal, month: (deal, datetime(2024, month, 5), "stage_id", "1")
    for part in ([enter(1, 1)], [enter(2, 6)], [enter(3, 1), enter(4, 6)], [enter(6, 1), enter(7, 6)], [enter(5, 9)]):
        _arrive(spark, "deal_changes", part, scratch + "/in")
    changes = st.file_stream(spark, scratch + "/in", "deal_changes", 1)
    st.run_to_end(st.start_stage_entries_windowed(changes, q._t(spark, src).stages, scratch + "/out", scratch + "/ck"))
    got = {r.dt_month_string: r.cnt_deals for r in st.read_stage_entries_windowed(spark, scratch + "/out").collect()}
    # June's first row closes January at the end of the next batch: deal 3 still counts, deal 6 comes too late.
    assert got == {"2024-01": 2, "2024-06": 3}


def test_windowed_entries_keep_deals_in_sets(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    enter = lambda deal, month: (deal, datetime(2024, month, 5), "stage_id", "1")
    # The second arrival repeats half of the first one's deals; the last one closes January.
    for part in ([enter(d, 1) for d in range(2000)], [enter(d, 1) for d in range(1000, 3000)], [enter(1, 6)]):
        _arrive(spark, "deal_changes", part, scratch + "/in")
    changes = st.file_stream(spark, scratch + "/in", "deal_changes", 1)
    query = st.run_to_end(st.start_stage_entries_windowed(changes, q._t(spark, src).stages, scratch + "/out", scratch + "/ck"))
    got = [(r.dt_month_string, r.cnt_deals) for r in st.read_stage_entries_windowed(spark, scratch + "/out").collect()]
    assert ("2024-01", 3000) in got and len(got) == len(dict(got))
    assert max(o["numRowsUpdated"] for p in query.recentProgress for o in p["stateOperators"]) <= 256


def test_stalls_follow_late_rows_and_restarts(spark, scratch):
    def change(day, field="status", value="x", deal=1):
        return deal, datetime(2024, 1, 1) + timedelta(days=day), field, value

    folder, out, checkpoint = scratch + "/in", scratch + "/out", scratch + "/ck"

    def run(*rows_):
        _arrive(spark, "deal_changes", rows_, folder)
        st.run_to_end(st.start_stalled_deals(st.file_stream(spark, folder, "deal_changes", 1), out, checkpoint))
        day = lambda t: t and (t - datetime(2024, 1, 1)).days
        return sorted((r.deal_id, day(r.last_change_time), day(r.resumed_at), r.owner_value) for r in st.read_stalled_deals(spark, out).collect())

    assert run(change(0, "user_id", "7"), change(29, deal=None)) == []
    # The log goes on for 30 days without the deal: it has stalled, though no change of its own says so.
    assert run(change(30, deal=2)) == [(1, 0, None, "7")]
    assert run(change(70), change(100, deal=2), change(100, "lost_reason", "1", deal=3), change(140)) == [
        (1, 0, 70, "7"), (1, 70, 140, "7"), (2, 30, 100, None), (2, 100, None, None)]
    # Late rows split one stall, remove another and bring a new owner.
    assert run(change(35, "user_id", "8"), change(90), change(115), change(0, "user_id", "7")) == [
        (1, 0, 35, "7"), (1, 35, 70, "8"), (2, 30, 100, None), (2, 100, None, None)]


def test_stalls_keep_one_state_row_for_each_period(spark, scratch):
    start = datetime(2024, 1, 1)
    times = [start + timedelta(hours=5 * i) for i in range(300)] + [start + timedelta(days=200)]
    _arrive(spark, "deal_changes", [(1, t, "user_id", str(i)) for i, t in enumerate(times)], scratch + "/in")
    st.run_to_end(st.start_stalled_deals(st.file_stream(spark, scratch + "/in", "deal_changes"), scratch + "/out", scratch + "/ck"))
    assert spark.read.parquet(scratch + "/out").count() <= 5
    assert [tuple(r) for r in st.read_stalled_deals(spark, scratch + "/out").collect()] == [(1, times[-2], times[-1], "299")]


STORE = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture()
def plain_session(spark):
    """The session as if it named no state store."""
    before = spark.conf.get(STORE)
    spark.conf.unset(STORE)
    yield spark
    spark.conf.set(STORE, before)


def _state_store(spark, checkpoint):
    return next(r.value for r in spark.read.text(checkpoint + "/offsets/0").collect() if STORE in r.value)


def test_ingest_keeps_its_state_on_disk(plain_session, scratch):
    t = q._t(plain_session, write_tables(plain_session, scratch + "/src", GOLDEN))
    _arrive(plain_session, "deal_changes", GOLDEN["deal_changes"], scratch + "/in")
    changes = st.file_stream(plain_session, scratch + "/in", "deal_changes")
    for query in st.start_change_log_ingest(changes, t.deal_fields, scratch + "/log", scratch + "/quarantine", scratch + "/ck"):
        st.run_to_end(query)
    assert "RocksDB" in _state_store(plain_session, scratch + "/ck/log")
    assert STORE not in plain_session.conf.getAll


def test_a_task_sends_each_month_on_once():
    batches = [pa.record_batch([pa.array([date(2024, m, 1) if m else None for m in months], pa.date32())], ["month"])
               for months in ([1, 1, None, 2], [2, 1], [], [2, 3, 3])]
    assert [b.column(0).to_pylist() for b in st._new_months(iter(batches))] == [[date(2024, 1, 1), date(2024, 2, 1)], [date(2024, 3, 1)]]
