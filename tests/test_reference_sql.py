"""Each batch job returns the same rows as its reference SQL, on the
regular tables and on the small copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from panelcast.plans import jobs
from panelcast.plans.reference_sql import BY_JOB
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(BY_JOB))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    ref_cols, ref_rows = duckdb_rows(data_dir, BY_JOB[name])
    assert_same_rows(df.collect(), df.columns, ref_rows, ref_cols)
