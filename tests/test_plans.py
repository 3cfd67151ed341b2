"""Jobs over the large wide table sum its rows before they unpivot them."""

from __future__ import annotations

import re

import pytest

from panelcast.plans import jobs


@pytest.mark.parametrize("job", [
    jobs.entity_profile,
    jobs.context_records,
    jobs.approx_variation_quantiles,
    jobs.entity_baseline_metrics,
    jobs.entity_category_period_totals,
    jobs.entity_series_diagnostics,
])
def test_no_group_per_entity_and_period(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan
    assert not re.search(r"Aggregate \[[^\]]*entity#[^\]]*period#", plan)


@pytest.mark.parametrize("job", [
    jobs.entity_baseline_metrics,
    jobs.entity_series_diagnostics,
])
def test_entity_series_are_not_sorted(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan and "Window [" not in plan
