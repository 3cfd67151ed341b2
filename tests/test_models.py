"""Forecasting models: known answers, invariances and round trips."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.models import gbt, lstm
from panelcast.models import lstm_kernel as K
from panelcast.models import store
from panelcast.operators.windows import supervised_features
from panelcast.plans import storage


def _arima_path(n, phi, theta, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    d = np.zeros(n)
    for t in range(n):
        d[t] = phi * (d[t - 1] if t else 0.0) + e[t + 1] + theta * e[t]
    return 1000.0 + np.cumsum(d)


def _panel(spark, n=24, cats=("a", "b", "c"), seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for j, c in enumerate(cats):
        level = 100.0 * (j + 1)
        for t in range(n):
            level += rng.normal(2.0, 5.0)
            rows.append((c, 1990 + t, float(level)))
    df = spark.createDataFrame(rows, "category string, period int, value double")
    return df.withColumn("period_label", period_label("period"))


def test_gbt_recursive_features_match_windows(spark):
    series = _panel(spark, n=16)
    params = gbt.TreeParams(n_lags=3, n_estimators=5, max_depth=2)
    model = gbt.fit(series, params)
    history = series.filter("period < 2005")
    step = {r.category: r.prediction for r in gbt.gbt_forecast(model, history, 1).collect()}
    direct = model.transform(gbt.features(series, 3).filter("period = 2005"))
    for r in direct.collect():
        assert step[r.category] == pytest.approx(r.prediction)
    two = {(r.category, r.period): r.prediction
           for r in gbt.gbt_forecast(model, history, 2).collect()}
    assert all(two[(c, 2005)] == pytest.approx(v) for c, v in step.items())


def test_gbt_reload_predicts_the_same(spark):
    series = _panel(spark, n=12)
    params = gbt.TreeParams(n_lags=3, n_estimators=3, max_depth=2)
    model = gbt.fit(series, params)
    path = os.path.join(tempfile.mkdtemp(prefix="gbt-"), "model")
    storage.save_run(store.tree_tables(spark, model), path, spark)
    again = store.tree_model(storage.load_run(spark, path, ["trees", "tree_categories"]))
    rows = gbt.features(series, 3)
    a = sorted(model.transform(rows).select("category", "period", "prediction").collect())
    b = sorted(again.transform(rows).select("category", "period", "prediction").collect())
    assert a == b


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    d, h = 3, 4
    p = K.init_params(d, h, 7)
    x = rng.normal(size=(5, 3, d))
    y = rng.normal(size=5)
    mask = K.dropout_mask(np.arange(5, dtype=np.int64), 2, 42, 0.2)
    g, _ = K.sse_gradient(p, x, y, mask)
    v = K.flatten(p)
    num = np.zeros_like(v)
    for i in range(v.size):
        up, dn = v.copy(), v.copy()
        up[i] += 1e-6
        dn[i] -= 1e-6
        num[i] = (K.sse_gradient(K.unflatten(up, d, h), x, y, mask)[1]
                  - K.sse_gradient(K.unflatten(dn, d, h), x, y, mask)[1]) / 2e-6
    assert np.max(np.abs(num - g)) <= 1e-6 * max(1.0, np.max(np.abs(g)))


def test_dropout_mask_depends_on_keys_only():
    keys = np.array([11, 22, 33, 44], dtype=np.int64)
    full = K.dropout_mask(keys, 5, 42, 0.3)
    part = K.dropout_mask(keys[2:], 5, 42, 0.3)
    assert np.array_equal(full[2:], part)
    assert set(np.unique(full)) <= {0.0, 1 / 0.7}


def test_lstm_training_independent_of_partitions(spark):
    series = _panel(spark, n=14)
    params = lstm.LstmParams(sequence_length=3, hidden_size=4, learning_rate=0.01,
                             dropout=0.1, epochs=4)
    from panelcast.operators.windows import encode_categories, sequence_windows
    enc = encode_categories(series)
    windows = sequence_windows(series, 3, encoding=enc)
    scaler = lstm.fit_scaler(windows, 3000)
    one = lstm.lstm_train(windows.coalesce(1), 3, params, scaler)
    many = lstm.lstm_train(windows.repartition(5), 3, params, scaler)
    assert np.allclose(one.weights, many.weights, rtol=1e-9, atol=1e-12)
    assert one.losses[-1] < one.losses[0]


def test_lstm_reload_and_forecast_prefix(spark):
    series = _panel(spark, n=12)
    params = lstm.LstmParams(sequence_length=3, hidden_size=4, epochs=3)
    model, enc = lstm.lstm_fit(series, params)
    path = tempfile.mkdtemp(prefix="lstm-")
    storage.save_run(store.lstm_tables(spark, model, enc), os.path.join(path, "m"), spark)
    again, enc2 = store.lstm_model(storage.load_run(
        spark, os.path.join(path, "m"), ["lstm", "lstm_categories"]))
    a = {(r.category, r.period): r.prediction for r in lstm.lstm_forecast(model, enc, series, 4).collect()}
    b = {(r.category, r.period): r.prediction for r in lstm.lstm_forecast(again, enc2, series, 2).collect()}
    assert len(a) == 12 and len(b) == 6
    assert all(a[k] == pytest.approx(v) for k, v in b.items())


def test_supervised_features_columns(spark):
    cols = supervised_features(_panel(spark, n=6), 3).columns
    assert cols[:4] == ["category", "period", "period_label", "target"]


def test_joint_tuning_equals_separate_training(spark):
    from panelcast.functions.metrics import rmse_aggregate
    from panelcast.operators.tuning import Fold
    from panelcast.operators.windows import encode_categories, sequence_windows

    series = _panel(spark, n=16)
    params = lstm.LstmParams(sequence_length=3, hidden_size=4, learning_rate=0.01,
                             dropout=0.1, epochs=3)
    fold = Fold(1, 2000, 0, 0)
    joint = lstm.lstm_cv_scores(series, [params], [fold], 3).first()
    enc = encode_categories(series)
    windows = sequence_windows(series, 3, encoding=enc)
    scaler = lstm.fit_scaler(windows, 2000)
    model = lstm.lstm_train(windows.filter("period < 2000"), 3, params, scaler)
    valid = windows.filter("period >= 2000 AND period < 2003")
    scored = lstm.lstm_score(model, valid).join(
        valid.select("category", "period", F.col("target").alias("actual")), ["category", "period"])
    alone = scored.agg(rmse_aggregate()).first()[0]
    assert joint.rmse == pytest.approx(alone, rel=1e-9)
