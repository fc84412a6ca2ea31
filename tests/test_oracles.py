"""Every job with result SQL equals DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from plaza.jobs import JOBS
from plaza.result_sql import all_sql
from tests.compare import diff, duck_rows

SQL = all_sql()


def _check(spark, tables_dir, name):
    result = JOBS[name](spark, tables_dir)
    cols, expected = duck_rows(tables_dir, SQL[name])
    assert list(result.columns) == cols
    problem = diff([tuple(r) for r in result.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_at_sf001(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows next to the test tables")
    _check(spark, odd, name)


def test_every_sql_names_a_job():
    assert set(SQL) <= set(JOBS)
