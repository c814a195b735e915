"""Every report with reference SQL equals that SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from dealscope import queries
from dealscope.plans import sql as reference_sql
from tests.helpers import duckdb_rows, rows

NAMES = reference_sql.names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(queries, name)(spark, root)
    cols, expected = duckdb_rows(root, reference_sql.load(name))
    assert df.columns == cols
    assert rows(df) == expected


def test_every_reference_sql_has_a_report():
    for name in NAMES:
        assert callable(getattr(queries, name))
