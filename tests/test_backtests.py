"""Backtests of series whose outcome is known."""

from __future__ import annotations

import pytest

from panelcast.models import gbt


@pytest.fixture(scope="module")
def lines(spark):
    """A rising line and a constant series."""
    rows = [(name, 2000 + i, f"{2000 + i}/{(i + 1) % 100:02d}", start + step * i)
            for name, start, step in (("rising", 100.0, 10.0), ("steady", 50.0, 0.0)) for i in range(20)]
    return spark.createDataFrame(rows, "category string, period int, period_label string, value double")


def test_tree_backtest_never_learns_from_the_holdout(lines):
    params = gbt.TreeParams(n_lags=3, n_estimators=5, max_depth=2, learning_rate=0.5)
    rows = gbt.gbt_backtest(lines, 2015, params).collect()
    assert {(r.period < 2015, r.split) for r in rows} == {(True, "train"), (False, "test")}
    assert len(rows) == 2 * (20 - 3)
    # Trees cannot exceed the largest value they were fitted on.
    assert max(r.prediction for r in rows) <= 240 * 1.05
    assert all(r.prediction == pytest.approx(50, abs=15) for r in rows if r.category == "steady")
