"""Every research job with a DuckDB statement returns the same rows and columns."""

import os

import duckdb
import pytest

from tests.compare import same_rows
from tradeloom.plans import research
from tradeloom.plans.research_sql import STATEMENTS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {request.param}")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, tables, name):
    folder, con = tables
    found = con.execute(STATEMENTS[name])
    columns = [c[0] for c in found.description]
    expected = found.fetchall()
    df = getattr(research, name)(spark, folder)
    assert df.columns == columns
    assert same_rows(expected, df.collect(), rel=1e-9)
