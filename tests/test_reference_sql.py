"""Every job with reference SQL returns exactly what the SQL states."""

import os

import pytest

from compare import data_dir, diff, duckdb_rows
from landfall.plans import queries as q
from landfall.plans.reference_sql import BY_JOB

JOBS = {
    "join_fields": q.join_fields_query,
    "write_avro": q.write_avro_query,
}


def _job(name):
    return JOBS.get(name) or getattr(q, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    cols, want = duckdb_rows(folder, BY_JOB[name])
    df = _job(name)(spark, folder)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    problem = diff(got, want)
    assert not problem, problem
