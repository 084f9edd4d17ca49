"""Each job that has an expected-result SQL file beside its code must return the
same rows as that SQL run by DuckDB over the same tables.

Runs on the 0.01 scale tables and on the odd tables (NULLs, repeated rows,
repeated keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from churnlab.plans.catalog import JOBS
from tests.compare import diff, duckdb_result

SQL_DIR = Path(__file__).resolve().parent.parent / "churnlab" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_file_names_a_job():
    assert NAMES
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_at_scale_001(spark, sf001, name):
    got = JOBS[name](spark, sf001).toPandas()
    expected = duckdb_result(sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert diff(got, expected) is None


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    got = JOBS[name](spark, odd).toPandas()
    expected = duckdb_result(odd, (SQL_DIR / f"{name}.sql").read_text())
    assert diff(got, expected) is None
