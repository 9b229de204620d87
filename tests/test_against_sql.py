"""Every job with DuckDB SQL returns the rows its SQL states, over the sample tables."""

import os

import pytest
from oracle import duckdb_over, rows_of, same_rows

from huarache import jobs
from huarache.plans.sql import oracle_queries

QUERIES = oracle_queries()


def _folders(root):
    return [d for d in (os.path.join(root, "sf0.01"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        got = df.collect()
        con = duckdb_over(folder)
        res = con.execute(QUERIES[name])
        expected = res.fetchall()
        assert df.columns == [c[0] for c in res.description]
        ok, msg = same_rows(rows_of(got), rows_of(expected))
        assert ok, f"{folder}: {msg}"
