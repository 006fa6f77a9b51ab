"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from reelbandit.jobs import JOBS

from conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_runs_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    assert df.count() >= 0
