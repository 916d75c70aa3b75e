"""Each job with reference SQL returns the same rows as DuckDB running that SQL on the extracts."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from starcube import jobs
from starcube.plans.sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


def _duck(source_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    source_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {scale} extracts")
    df = getattr(jobs, name)(spark, source_dir)
    actual = [tuple(r) for r in df.collect()]
    con = _duck(source_dir)
    cur = con.execute(SQL[name])
    expected = cur.fetchall()
    columns = [d[0] for d in cur.description]
    assert columns == df.columns
    assert_same_rows(actual, expected)
