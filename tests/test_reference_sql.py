"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import compare
from reelbandit.jobs import JOBS
from reelbandit.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, sf001, name):
    problems = compare(JOBS[name](spark, sf001), SQL[name], sf001)
    assert not problems, problems


def test_every_reference_names_a_job():
    assert set(SQL) <= set(JOBS)
