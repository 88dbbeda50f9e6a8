"""Each job against the SQL statement of its expected result, run by DuckDB
over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tagsage.plans import jobs
from tagsage.plans.expected_sql import all_queries
from tagsage.streaming import jobs as stream_jobs

TABLES = ["user_dump", "post_dump", "vote_dump", "user_spec", "search_requests", "tag_vocabulary", "cell_loads"]
SPECIAL = {"load_schema_spec": jobs.load_schema_spec_job, "parse_cell_lines": jobs.parse_cell_lines_job}


def job(name):
    return SPECIAL.get(name) or getattr(jobs, name, None) or getattr(stream_jobs, name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(all_queries()))
def test_job_matches_expected_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    cols, want = duck(folder, all_queries()[name])
    got_df = job(name)(spark, folder)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert canon(got) == canon(want)
