"""Warehouse and report jobs against their DuckDB reference SQL on the sf0.001 tables."""

from __future__ import annotations

import pytest


from compare import diff_rows, duckdb_rows
from freightline.plans import report_jobs as R
from freightline.plans import warehouse_jobs as W
from freightline.plans.oracle import ORACLE_SQL

JOBS = {
    **{name: getattr(W, name) for name in dir(W) if name in ORACLE_SQL},
    **{name: getattr(R, name) for name in dir(R) if name in ORACLE_SQL},
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, tiny_dir, name):
    duck_cols, duck_rows = duckdb_rows(tiny_dir, ORACLE_SQL[name])
    df = JOBS[name](spark, tiny_dir)
    problems = diff_rows([tuple(r) for r in df.collect()], df.columns, duck_rows, duck_cols)
    assert not problems, "\n".join(problems)
