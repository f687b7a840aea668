"""Every report with cross-check SQL returns the same rows as that SQL, on clean and odd samples."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs
from salesmart.plans.oracles import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_cross_check_sql(spark, name, sample):
    folder = data_dir(sample)
    job = getattr(jobs, name)
    if sample == "odd" and name == "build_star_schema":
        pytest.skip("the odd sample has repeated keys, so nothing is published; covered by test_publish")
    assert_same_rows(job(spark, folder), folder, ORACLES[name])
