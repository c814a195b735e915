"""Odd inputs of the sources: text that is almost JSON, large ids, empty tables, long user chains, CSV line breaks."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from dealscope import queries as q
from dealscope.operators import sizing
from dealscope.operators.checks import is_json, not_null, quality_report, relationship
from dealscope.operators.graph import component_roots
from dealscope.plans import jobs
from dealscope.plans.analytics import _distinct_estimate
from dealscope.plans.profile import profile_columns
from dealscope.session import path_exists
from dealscope.sources.tables import read_csv_table
from tests.fixtures import GOLDEN, write_tables
from tests.helpers import rows, ts


@pytest.mark.parametrize("text, valid", [
    ('[{"id":"1","label":"A"}]', True), ('{"a":1,"a":2}', True), ("null", True), ("3", True), ('"x"', True), (" [] ", True),
    ('[{"id":"1","label":"A"}] junk', False), ("[{'id':'1'}]", False), ("", False), ('1,"w":2', False), ('1],"w":[2', False),
    ("[1,]", False), ("NaN", False), ("1,2", False),
])
def test_json_is_judged_strictly(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_json("t")).first()[0] is valid


def test_owner_ids_beyond_32_bits(spark, scratch):
    tables = {"deal_changes": [(1, ts("2024-01-01 00:00:00"), "user_id", "3000000000")],
              "activity": [(1, "meeting", 3_000_000_000, 1, True, ts("2024-01-02 00:00:00"))]}
    assert rows(q.user_overlap(spark, write_tables(spark, scratch, tables))) == [("Both", 1)]


def test_empty_tables_have_no_failures(spark, scratch):
    root = write_tables(spark, scratch, {})
    assert {r.failures for r in q.data_quality_report(spark, root).collect()} == {0}


def test_model_report_counts_planted_failures(spark, scratch):
    tables = dict(GOLDEN, users=[*GOLDEN["users"], (4, "Cy", None, None)])
    got = {(r.table_name, r.column_name, r.check_name): r.failures
           for r in q.model_quality_report(spark, write_tables(spark, scratch, tables)).collect()}
    assert len(got) == 70 and min(got.values()) >= 0
    clean = {(r.table_name, r.column_name, r.check_name): r.failures
             for r in q.model_quality_report(spark, write_tables(spark, scratch + "/clean", GOLDEN)).collect()}
    changed = {k: n - clean[k] for k, n in got.items() if n != clean[k]}
    assert changed and all(k[0] == "stg_users" and n == 1 for k, n in changed.items())


@pytest.mark.parametrize("limit", [0, 1000])
def test_both_ways_of_checking_a_parent_agree(spark, limit):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "ref long")
    parent = spark.createDataFrame([(1,), (1,)], "id long")
    report = quality_report({"c": child, "p": parent}, [relationship("c", "ref", "p", "id"), *not_null("c", "ref")], limit)
    assert rows(report.select("check_name", "failures")) == [("not_null", 1), ("relationships", 2)]


def test_long_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(5000, 5001), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in component_roots(edges).collect()}
    assert got == {i: 0 for i in range(1, 1000)} | {5001: 5000}


def test_small_distinct_estimates_stay_close(spark):
    cells = spark.range(500).select("id", F.explode(F.sequence(F.lit(1), F.col("id") % 10 + 10)).alias("v"))
    got = cells.groupBy("id").agg(_distinct_estimate(F.xxhash64("id", "v")).alias("n"))
    assert got.where(F.abs(F.col("n") / (F.col("id") % 10 + 10) - 1) > 0.05).count() == 0


def test_quoted_line_breaks_are_loaded(spark, scratch):
    path = os.path.join(scratch, "stages.csv")
    with open(path, "w") as f:
        f.write('stage_id,stage_name\n1,"two\nlines"\n2,"a \\ and ""b"""\n3,\n4,""\n')
    got = {r.stage_id: r.stage_name for r in read_csv_table(spark, path, "stages", multi_line=True).collect()}
    assert got == {1: "two\nlines", 2: 'a \\ and "b"', 3: None, 4: ""}


def test_existence_is_asked_of_hadoop(spark, scratch):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.here.link./in", f"file://{scratch}")
    assert path_exists(spark, "viewfs://here/in") and not path_exists(spark, "viewfs://here/in/none")


def test_profile_of_columns(spark, scratch):
    got = {(r.table_name, r.column_name): r for r in q.profile_sources(spark, write_tables(spark, scratch, GOLDEN)).collect()}
    assert len(got) == 24
    name, user_id = got[("users", "name")], got[("users", "id")]
    assert (name.row_count, name.distinct_count, name.min_length, name.max_length, name.min_number) == (3, 2, 0, 3, None)
    assert (user_id.min_number, user_id.max_number, user_id.min_length) == (1, 3, None)
    assert got[("users", "modified")].min_time == ts("2024-01-01 00:00:00")


def test_values_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    table = spark.createDataFrame([(i % 7 or None, "ab" * (i % 3), i % 2 == 0) for i in range(300)], "a long, b string, c boolean")
    found = profile_columns({"t": table, "empty": table.limit(0)})
    assert "30), REPARTITION_BY_NUM" in found._jdf.queryExecution().sparkPlan().toString()
    got = {(r.table_name, r.column_name): tuple(r)[2:9] for r in found.collect()}
    assert got == {("t", "a"): (300, 43, 6, None, None, 1, 6), ("t", "b"): (300, 0, 3, 0, 4, None, None), ("t", "c"): (300, 0, 2, None, None, None, None),
                   **{("empty", c): (0, 0, 0, None, None, None, None) for c in "abc"}}


def _files(folder: str) -> set[str]:
    return {f"{d}/{f}" for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_redelivered_rows_leave_the_funnel_files_alone(spark, scratch):
    src = jobs.sources_from(spark, write_tables(spark, scratch + "/src", GOLDEN))
    store = jobs.FunnelStore(spark, scratch + "/funnel", src["activity_types"], src["stages"])
    assert store.apply("one", src["deal_changes"], src["activity"])
    before = _files(scratch + "/funnel/funnel")
    assert store.apply("again", src["deal_changes"], src["activity"])
    assert _files(scratch + "/funnel/funnel") == before


def test_stop_between_facts_and_report_is_made_good(spark, scratch, monkeypatch):
    root = write_tables(spark, scratch + "/src", GOLDEN)
    src = jobs.sources_from(spark, root)
    store = jobs.FunnelStore(spark, scratch + "/funnel", src["activity_types"], src["stages"])
    with monkeypatch.context() as broken:
        broken.setattr(store, "_spine_months", lambda bounds: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.apply("one", src["deal_changes"], src["activity"])
    assert store.apply("one", src["deal_changes"], src["activity"])
    assert rows(store.funnel()) == rows(q.sales_funnel_monthly(spark, root).select("month", "kpi_name", "funnel_step", "deals_count"))
