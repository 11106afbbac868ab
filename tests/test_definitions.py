"""Check that every job with an exact result matches its reference SQL query."""

import pytest

from eventpulse.definitions import definition_files
from eventpulse.jobs import JOBS
from tests.support import assert_results_equal, run_reference_query


@pytest.mark.parametrize("name", [name for name in JOBS if name in definition_files()])
def test_job_matches_reference_query(spark, any_data, name):
    assert_results_equal(
        JOBS[name](spark, any_data), run_reference_query(name, any_data)
    )
