"""Compare each job that has a reference SQL query against that query's result, row by row."""

import pytest

from duewatch.catalog import JOBS, JOBS_BY_SUBJECT
from tests.support import assert_same_rows, query, get_reference_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Streams that correct earlier output are fed the edge-case tables incrementally in the streaming tests.
BATCH_JOBS_WITH_SQL = [
    name for name in JOBS_WITH_SQL if JOBS[name] not in JOBS_BY_SUBJECT["Streams"]
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, together, name):
    def check_job(job_name):
        assert_same_rows(
            JOBS[job_name](spark, sample_dir),
            query(sample_dir, get_reference_sql(JOBS[job_name])),
        )

    together(check_job, name)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", [*BATCH_JOBS_WITH_SQL, "stream_final_vectors"])
def test_job_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, together, name
):
    def check_job(job_name):
        expected = query(awkward_dir, get_reference_sql(JOBS[job_name]))
        assert expected.num_rows
        assert_same_rows(JOBS[job_name](spark, awkward_dir), expected)

    together(check_job, name)
