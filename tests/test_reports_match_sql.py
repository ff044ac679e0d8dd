"""Every report with a reference statement returns the statement's rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillroll.plans import gates, gold_jobs, placement, planning, reports, silver_jobs
from tillroll.plans.reference_sql import available, reference_sql

JOBS = {
    **{name: getattr(reports, name) for name in dir(reports) if not name.startswith("_")},
    **{name: getattr(planning, name) for name in dir(planning) if not name.startswith("_")},
    "product_center_placement": placement.product_center_placement,
    **{name: getattr(silver_jobs, name) for name in dir(silver_jobs) if not name.startswith("_")},
    **{name: getattr(gold_jobs, name) for name in dir(gold_jobs) if not name.startswith("_")},
    **{name: getattr(gates, name) for name in dir(gates) if name.startswith("dq_")},
}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql(name))
