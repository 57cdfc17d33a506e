"""Check that jobs return empty or zero-valued results on empty input tables instead of failing."""

import pytest

from duewatch.catalog import JOBS
from duewatch.streaming.runner import Run
from tests.support import assert_same_rows, query, get_reference_sql, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, together, name):
    def check_job(job_name):
        result_df = JOBS[job_name](spark, empty_dir)
        sql = get_reference_sql(JOBS[job_name])
        if sql:
            assert_same_rows(result_df, query(empty_dir, sql))
        else:
            assert len(result_df.collect()) == (
                5 if job_name == "refit_score_weights" else 0
            )

    together(check_job, name)


@pytest.mark.parametrize(
    "name",
    ["stream_feature_history", "stream_cdc_window_counts", "stream_outbox_routing"],
)
def test_stream_handles_empty_source_directory(spark, empty_dir, tmp_path, name):
    assert JOBS[name](spark, empty_dir, run=Run(source=str(tmp_path))).isEmpty()
