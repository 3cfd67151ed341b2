"""Models trained in tasks of their own or over barrier tasks, and their accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.models import gbt, lstm
from panelcast.models.gbt_kernel import Growth, grow
from panelcast.operators import tuning
from panelcast.operators.windows import encode_categories, sequence_windows
#: Settings that won the search over the four consumption series.
TREES = gbt.TreeParams(n_lags=5, n_estimators=300, max_depth=2, learning_rate=0.08)
NETWORK = lstm.LstmParams(sequence_length=3, hidden_size=32, learning_rate=0.01, epochs=200)


def test_first_split_is_the_best_of_all():
    draw = np.random.default_rng(2)
    x, category = draw.integers(0, 9, (60, 2)).astype(float), draw.integers(-1, 3, 60)
    target = draw.normal(size=60) + 2 * (x[:, 1] > 5) + 3 * (category == 1)
    cuts = [np.unique(x[:, i])[1:] for i in range(2)]
    forest = grow(x, category, target, np.arange(60), 3, cuts, Growth(1, 1, 1.0, 1.0, 1.0, 4, 0))
    rest = target - target.mean()

    def score(right: np.ndarray) -> float:
        return sum(rest[side].sum() ** 2 / (side.sum() + 1) for side in (right, ~right)) if min(
            right.sum(), (~right).sum()) >= 4 else 0.0

    options = {(i, cut): score(x[:, i] >= cut) for i in range(2) for cut in cuts[i]}
    options |= {(2 + c, 0.5): score(category == c) for c in range(3)}
    assert (forest.split[0, 0], forest.threshold[0, 0]) == max(options, key=options.get)


def test_tuning_finds_a_planted_setting(spark):
    """Values repeat every five periods, so only five lags tell the next one."""
    draw = np.random.default_rng(4)
    cycles = {name: draw.uniform(10, 90, 5) for name in "abcdefgh"}
    rows = [(name, 1980 + i, float(cycle[i % 5])) for name, cycle in cycles.items() for i in range(40)]
    series = spark.createDataFrame(rows, "category string, period int, value double").withColumn(
        "period_label", period_label("period"))
    folds = tuning.usable_folds(series, 2015)
    grid = gbt.parameter_grid(n_lags=[3, 5], n_estimators=[2, 60], max_depth=[3], learning_rate=[0.3])
    scores = gbt.gbt_cv_scores(series, grid, folds)
    assert scores.count() == 12
    best = tuning.cv_summary(scores, ["n_lags", "n_estimators"]).first()
    assert (best.n_lags, best.n_estimators, best.folds) == (5, 60, 3)
    changed = series.withColumn("value", F.when(F.col("period") >= 2015, 1e9).otherwise(F.col("value")))
    assert sorted(gbt.gbt_cv_scores(changed, grid, folds).collect()) == sorted(scores.collect())
