"""Jobs that write (and streams) return what their reference SQL states."""

from __future__ import annotations

import tempfile

import pytest

from claimforge.plans import intake, reference_sql, replay
from claimforge.streaming import corrections, once
from claimforge.streaming import jobs as streams
from tests.compare import assert_same_rows, duck_rows

MODULES = (intake, replay, streams, corrections, once)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    got = job(name)(spark, base, out_dir=tempfile.mkdtemp(prefix="claimforge-job-")).collect()
    assert_same_rows(got, duck_rows(base, reference_sql.BY_JOB[name]))
