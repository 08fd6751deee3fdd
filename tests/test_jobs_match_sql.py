"""Jobs with reference SQL must match its results on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, write_tables
from voltlake.jobs import all_jobs
from voltlake.portable_sql import job_names, get_job_sql

JOBS = all_jobs()
# These jobs preserve each element's original JSON formatting, which DuckDB cannot reproduce.
JSON_TEXT_PRESERVING_JOBS = (
    "json_array_scan",
    "tag_from_filename",
    "merge_country_files",
    "partitioned_json_sink",
    "rest_source",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Run the selected test cases in a thread pool, since one small job leaves most cores idle."""
    data_dirs = {
        "sample": sample_dir,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_case(name, data):
        result_df = JOBS[name](spark, data_dirs[data])
        if name not in job_names():
            return result_df.count()
        return assert_matches_sql(
            result_df,
            get_job_sql(name),
            data_dirs[data],
            ["doc"] if name in JSON_TEXT_PRESERVING_JOBS else [],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - set(job_names())))
def test_job_without_sql_returns_rows_only_for_non_empty_input(outcomes, name, data):
    assert (outcomes[name, data].result() > 0) == (data == "odd")
