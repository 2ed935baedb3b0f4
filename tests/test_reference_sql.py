"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from compare import diff
from opinari.plans import jobs, reference_sql


@pytest.mark.parametrize("name", sorted(reference_sql.queries()))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    result = getattr(jobs, name)(spark, data_dir)
    assert diff(result, data_dir, reference_sql.queries()[name]) is None
