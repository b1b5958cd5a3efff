"""Test that jobs return no rows on empty input, except the strict sample, which raises."""

import pytest

from scoresheet.catalog import jobs
from scoresheet.errors import NoGamesError

JOBS = jobs()
STRICT_SAMPLE = JOBS.pop("rating_sample_strict")


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows(spark, folders, name):
    assert JOBS[name](spark, folders["empty"]).collect() == []


def test_strict_sample_fails_without_games(spark, folders):
    with pytest.raises(NoGamesError):
        STRICT_SAMPLE(spark, folders["empty"])
