"""A full run that stops and goes on, and data sets evaluated side by side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.models import gbt, lstm, store
from panelcast.operators import evaluate as ev, series as ser
from panelcast.plans import journal, reports, runs
from panelcast.plans.storage import latest_exports
from panelcast.session import exports_dir

TREES = gbt.parameter_grid(n_lags=[3], n_estimators=[5, 40], max_depth=[2])
NETWORKS = lstm.lstm_grid(sequence_length=[3], hidden_size=[4], epochs=[2, 20])


def stop(*_):
    raise RuntimeError("stopped")


def test_a_stopped_run_goes_on(spark, sf001, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(runs.lstm, "lstm_cv_scores", stop)
        runs.full_model_run(spark, sf001, TREES, NETWORKS)
    monkeypatch.setattr(runs.gbt, "gbt_cv_scores", stop)  # already done, so it must not run again
    found = {(r.model, r.split): r for r in runs.full_model_run(spark, sf001, TREES, NETWORKS).collect()}
    assert set(found) == {(m, s) for m in ("ARIMA", "XGBoost", "LSTM", "Horizon") for s in ("train", "test")}
    assert found["XGBoost", "train"].r2 > 0

    exported = latest_exports(spark, exports_dir(spark))
    settings = spark.read.option("header", "true").csv(exported["selected_settings"]).collect()
    assert {r.model: r.n_estimators or r.epochs for r in settings} == {"XGBoost": "40", "LSTM": "20"}
    assert spark.read.option("header", "true").csv(exported["cv_results_lstm"]).count() == 6
    state, trees, network, _ = store.load_models(spark, runs.saved_models(spark))
    assert (trees.params.n_estimators, network.params.epochs) == (40, 20) and state.count() > 0


def test_a_finished_run_is_not_reused(spark, tmp_path):
    built = []

    def build():
        built.append(1)
        return spark.range(3)

    first = journal.Journal(spark, str(tmp_path), "key")
    assert first.table("a", build).count() == 3
    again = journal.Journal(spark, str(tmp_path), "key")
    assert again.table("a", build).count() == 3 and len(built) == 1
    assert journal.Journal(spark, str(tmp_path), "other").table("a", build).count() == 3
    spark.range(2).write.mode("overwrite").parquet(first.saved.get("a", again.saved["a"])[0])
    assert journal.Journal(spark, str(tmp_path), "key").table("a", build).count() == 3 and len(built) == 3
    again.finish()
    journal.Journal(spark, str(tmp_path), "key").table("a", build)
    assert len(built) == 4


def test_data_sets_are_evaluated_on_their_own(spark):
    rows = [(1, "x", "A", 2000 + i, float(i * i % 7)) for i in range(12)]
    rows += [(2, "x", "A", 1990 + i, 5.0 + i) for i in range(9)] + [(2, None, "B", 1990 + i, 3.0) for i in range(4)]
    rows += [(3, "y", "A", 2001, 1.0), (4, "z", None, 2001, 1.0)]
    obs = spark.createDataFrame(rows, "file_id long, entity string, category string, period int, value double")
    found = {r.file_id: r for r in reports.data_set_summaries(obs, "file_id").collect()}
    assert set(found) == {1, 2, 3}
    assert (found[3].best_model, found[3].history_start, found[3].test_start) == (None, 2001, 1997)
    assert (found[2].categories, found[2].entities, found[2].best_model) == (2, 1, "last_value")
    assert found[2].best_test_rmse == pytest.approx(1.0)
    for number in (1, 2):
        series = ser.category_series(obs.filter(F.col("file_id") == number)).withColumn(
            "period_label", period_label("period"))
        cutoff = ser.cutoff_value(series)
        best = ev.best_model(ev.metrics_by_split(ev.baseline_predictions(series, cutoff))).first()
        assert (found[number].best_model, found[number].test_start) == (best.model, cutoff)
        assert found[number].best_test_rmse == pytest.approx(best.rmse)
        assert found[number].best_test_mape == pytest.approx(best.mape)
