"""Every job with a DuckDB statement returns the same rows and columns."""

import os

import duckdb
import pytest

from tests.compare import same_rows
from tradeloom.plans import jobs
from tradeloom.plans.jobs_sql import ORACLE_SQL

TABLE_SETS = ["sf0.001", "odd"]


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    rel = con.execute(ORACLE_SQL[name])
    cols = [c[0] for c in rel.description]
    expected = rel.fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    # Quartiles and means may differ in the last bits from a different summation order.
    assert same_rows(expected, df.collect(), rel=1e-7)
