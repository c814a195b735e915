"""Stored-table jobs: load with quarantine, rebuilds, audits, incremental refresh and log merge."""

from __future__ import annotations

import copy

import pytest
from pyspark.sql import functions as F

from dealscope import queries as q
from dealscope.plans import jobs
from dealscope.sources.schemas import SCHEMAS
from tests.fixtures import GOLDEN, write_tables
from tests.helpers import rows, ts


def _sources(spark, root):
    return jobs.sources_from(spark, root)


def test_load_quarantines_long_text_and_replaces(spark, scratch):
    tables = copy.deepcopy(GOLDEN)
    tables["deal_changes"] = tables["deal_changes"] + [(10, ts("2024-02-01 00:00:00"), "label", "x" * 256)]
    src = write_tables(spark, scratch + "/src", tables)
    target = scratch + "/stored"
    first = {r.table_name: (r.rows_loaded, r.rows_quarantined)
             for r in jobs.load_crm_sources(spark, _sources(spark, src), target).collect()}
    assert first["deal_changes"] == (14, 1)
    assert first["users"] == (3, 0)
    again = {r.table_name: (r.rows_loaded, r.rows_quarantined)
             for r in jobs.load_crm_sources(spark, _sources(spark, src), target).collect()}
    assert again == first
    held = spark.read.parquet(f"{target}/_quarantine/deal_changes").collect()
    assert held[0].reason == "new_value longer than 255 characters"


def test_load_fails_on_repeated_lookup_key(spark, scratch):
    tables = copy.deepcopy(GOLDEN)
    tables["stages"] = tables["stages"] + [(1, "Again")]
    src = write_tables(spark, scratch + "/src", tables)
    with pytest.raises(jobs.LoadError):
        jobs.load_crm_sources(spark, _sources(spark, src), scratch + "/stored")


def test_build_models_stores_fifteen_tables_and_reruns_cleanly(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    target = scratch + "/models"
    report = rows(jobs.build_crm_models(spark, _sources(spark, src), target))
    assert report == rows(q.sales_funnel_monthly(spark, src))
    stored = jobs.stored_models(spark, target)
    assert len(stored) == 15
    counts = {name: df.count() for name, df in stored.items()}
    jobs.build_crm_models(spark, _sources(spark, src), target)
    assert {name: df.count() for name, df in jobs.stored_models(spark, target).items()} == counts


def test_run_data_audits_counts_rows(spark, scratch):
    src = write_tables(spark, scratch + "/src", GOLDEN)
    out = dict(rows(jobs.run_data_audits(spark, _sources(spark, src), scratch + "/audits")))
    assert out["orphan_activities"] == 2 and out["stage_regressions"] == 1 and out["stage_coverage"] == 1
    assert len(out) == 15


def _quarters(changes, activity):
    cut = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    yield "initial", changes.where(F.col("change_time") < cut), activity.where(F.col("due_to") < cut)
    yield "late", changes.where(F.col("change_time") >= cut), activity.where(F.col("due_to") >= cut)


def test_incremental_refresh_equals_full_rebuild(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    src = _sources(spark, root)
    store = jobs.FunnelStore(spark, scratch + "/funnel", src["activity_types"], src["stages"])
    cut = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    changes, activity = src["deal_changes"], src["activity"]
    early_c = changes.where(F.col("change_time").isNull() | (F.col("change_time") < cut))
    early_a = activity.where(F.col("due_to").isNull() | (F.col("due_to") < cut))
    assert store.apply("initial", early_c, early_a)
    untouched = {r.month: r.deals_count for r in store.funnel().where("month < '2022-06'").collect()}
    assert store.apply("rest", changes.where(F.col("change_time") >= cut), activity.where(F.col("due_to") >= cut))
    assert not store.apply("rest", changes, activity)
    assert rows(store.funnel()) == rows(q.sales_funnel_monthly(spark, root))
    assert {r.month: r.deals_count for r in store.funnel().where("month < '2022-06'").collect()} == untouched


def test_incremental_refresh_restart_resumes(spark, scratch):
    src_root = write_tables(spark, scratch + "/src", GOLDEN)
    src = _sources(spark, src_root)
    batches = list(_quarters(src["deal_changes"], src["activity"]))
    root = scratch + "/funnel"
    first = jobs.FunnelStore(spark, root, src["activity_types"], src["stages"])
    first.apply(*batches[0])
    restarted = jobs.FunnelStore(spark, root, src["activity_types"], src["stages"])
    applied = [restarted.apply(*b) for b in batches]
    assert applied == [False, True]
    assert rows(restarted.funnel()) == rows(q.sales_funnel_monthly(spark, src_root))


def test_merge_never_duplicates(spark, scratch):
    data = [(1, ts("2024-01-01 10:00:00"), "stage_id", "1"), (1, ts("2024-01-01 10:00:00"), "stage_id", "1"),
            (2, None, "user_id", None), (2, None, "user_id", None), (3, ts("2025-05-05 00:00:00"), "Stage_ID", " 2")]
    df = spark.createDataFrame(data, SCHEMAS["deal_changes"])
    store = jobs.ChangeLogStore(spark, scratch + "/log")
    assert store.merge("a", df)
    assert not store.merge("a", df)
    assert store.merge("b", df)
    store2 = jobs.ChangeLogStore(spark, scratch + "/log")
    store2.merge("c", df.where(F.col("deal_id") == 3))
    assert rows(store2.log()) == rows(df.distinct())
