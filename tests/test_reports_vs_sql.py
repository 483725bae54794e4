"""Every report with reference SQL returns what the SQL states, on clean and odd tables."""

from __future__ import annotations

import pytest

from claimforge.plans import reference_sql, reports
from tests.compare import assert_same_rows, duck_rows

NAMES = sorted(reference_sql.BY_REPORT)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    got = getattr(reports, name)(spark, base).collect()
    want = duck_rows(base, reference_sql.BY_REPORT[name])
    assert_same_rows(got, want)
