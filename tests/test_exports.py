"""Exports are found through their list, and jobs scan the wide table once."""

from __future__ import annotations

import pytest

from panelcast.plans import jobs, storage
from panelcast.plans.panel import Panel
from panelcast.session import exports_dir
from tests.test_jobs import _rows


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_latest_exports_hold_the_rows_of_their_queries(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    jobs.export_evaluation(spark, data_dir)
    first = storage.latest_exports(spark, exports_dir(spark))
    jobs.export_evaluation(spark, data_dir)
    jobs.export_interpretability(spark, data_dir)
    paths = storage.latest_exports(spark, exports_dir(spark))
    assert paths["predictions"] != first["predictions"]
    for name, query in {
            "predictions": jobs.union_model_results, "metrics_by_split": jobs.metrics_by_split,
            "metrics_by_category": jobs.metrics_by_category,
            "forecast_difficulty": jobs.forecast_difficulty,
            "series_diagnostics": jobs.series_diagnostics, "top_entities": jobs.top_entities}.items():
        wanted = query(spark, data_dir)
        assert _rows(storage.read_csv(spark, paths[name], wanted), 9) == _rows(wanted, 9), name


def test_profiles_and_context_read_the_wide_table_once(spark, tiny, monkeypatch):
    reads = []
    write = Panel.sums.func
    monkeypatch.setattr(Panel.sums, "func", lambda panel: reads.append(1) or write(panel))
    for job in (jobs.entity_profile, jobs.context_records):
        reads.clear()
        result = job(spark, tiny)
        assert result.count() and reads == [1]
        assert not any("consumption_wide" in file for file in result.inputFiles())
