"""Funnel properties: grid size, no month gaps, and invariance under repeated or reshuffled facts."""

from __future__ import annotations

import csv
import datetime as dt
import os

from dealscope import queries as q
from dealscope.plans import jobs
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import read_csv_dir
from tests.fixtures import GOLDEN, write_tables
from tests.helpers import rows


def test_rows_are_months_times_steps_without_gaps(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    months = sorted(r.dt_month_string for r in q.month_spine(spark, root).collect())
    steps = q.funnel_steps(spark, root).count()
    funnel = q.sales_funnel_monthly(spark, root)
    assert funnel.count() == len(months) * steps
    assert funnel.select("month", "funnel_step").distinct().count() == funnel.count()
    for a, b in zip(months, months[1:]):
        y, m = map(int, a.split("-"))
        assert b == f"{y + m // 12}-{m % 12 + 1:02d}"


def test_repeated_and_repartitioned_facts_leave_the_funnel_unchanged(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    base = rows(q.sales_funnel_monthly(spark, root))
    for name in SCHEMAS:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        if name in ("deal_changes", "activity"):
            df = df.unionByName(df).repartition(7)
        df.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
    assert rows(q.sales_funnel_monthly(spark, scratch)) == base


def _write_csv(root: str, name: str, data):
    with open(os.path.join(root, f"{name}.csv"), "w", newline="") as f:
        w = csv.writer(f)
        w.writerow([field.name for field in SCHEMAS[name].fields])
        for row in data:
            w.writerow(["" if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime)
                                               else str(v).lower() if isinstance(v, bool) else v) for v in row])


def test_csv_to_models_round_trip_and_rerun(spark, scratch):
    csv_dir = os.path.join(scratch, "csv")
    os.makedirs(csv_dir)
    for name, data in GOLDEN.items():
        _write_csv(csv_dir, name, data)
    stored = scratch + "/stored"
    jobs.load_crm_sources(spark, read_csv_dir(spark, csv_dir), stored)
    report = rows(jobs.build_crm_models(spark, jobs.read_stored_sources(spark, stored), scratch + "/models"))
    expected = rows(q.sales_funnel_monthly(spark, write_tables(spark, scratch + "/parquet", GOLDEN)))
    assert report == expected
    again = rows(jobs.build_crm_models(spark, jobs.read_stored_sources(spark, stored), scratch + "/models"))
    assert again == report
