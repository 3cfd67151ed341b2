"""One complete run over a panel: tune, backtest, report, fit and save.

Every step's table is saved under the run's journal, so a run that was stopped
goes on after its last finished step when it is started again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import arima, gbt, lstm, store
from panelcast.operators import diagnostics as diag, evaluate as ev
from panelcast.operators import profile as prof, series as ser, tuning
from panelcast.operators.prepare import combine_rows
from panelcast.plans.jobs import CV_H, CV_N, HOSTED_MODEL
from panelcast.plans.journal import Journal, inputs_key
from panelcast.plans.models import LSTM_GRID, TREE_GRID
from panelcast.plans.panel import Panel
from panelcast.plans.storage import export_tables
from panelcast.session import exports_dir, shared_dir

_INPUTS = ("consumption_wide", "hosted_backtest", "hosted_forecast")
TOP_ENTITIES = 5


def _winner(kind: type, scores: DataFrame) -> tuple[gbt.TreeParams | lstm.LstmParams, DataFrame]:
    """The settings with the smallest mean error, and the row that holds them."""
    names = [field.name for field in fields(kind)]
    best = tuning.best_params(tuning.cv_summary(scores, names), names)
    row = best.first()
    return kind(**{name: row[name] for name in names}), best


def full_model_run(spark: SparkSession, data_dir: str,
                   tree_grid: Sequence[gbt.TreeParams] = TREE_GRID,
                   lstm_grid: Sequence[lstm.LstmParams] = LSTM_GRID) -> DataFrame:
    """Error metrics per model and split, after all reports and models are written.

    The trees and the sequence model use the settings that win their
    cross-validation, for the backtest and for production.  Reports go out as
    CSV and are listed among the exports; ``saved_models`` finds the models.
    Starting it again after a stop, with the same input files and settings,
    takes up the stopped run; a finished run is never reused.
    """
    panel = Panel(spark, data_dir)
    paths = [os.path.join(data_dir, f"{name}.parquet") for name in _INPUTS]
    run = Journal(spark, _runs_dir(spark), inputs_key(spark, paths, f"{tree_grid}{lstm_grid}"))
    return run_steps(run, panel, tree_grid, lstm_grid)


def _runs_dir(spark: SparkSession) -> str:
    """The same folder for every session, so that a new one finds a stopped run."""
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark), "runs")


def run_steps(run: Journal, panel: Panel, tree_grid: Sequence[gbt.TreeParams],
              lstm_grid: Sequence[lstm.LstmParams]) -> DataFrame:
    """All steps of a run; those that the journal holds are only read."""
    sums = run.table("sums", lambda: combine_rows(panel.wide))
    series = run.table("series", lambda: ser.category_series(sums))
    cutoff = ser.cutoff_value(series, panel.horizon)
    folds = tuning.usable_folds(series, cutoff, CV_H, CV_N)

    tree_scores = run.table("tree_scores", lambda: gbt.gbt_cv_scores(series, tree_grid, folds, CV_H))
    lstm_scores = run.table("lstm_scores", lambda: lstm.lstm_cv_scores(series, lstm_grid, folds, CV_H))
    trees, tree_row = _winner(gbt.TreeParams, tree_scores)
    network, lstm_row = _winner(lstm.LstmParams, lstm_scores)

    backtests: dict[str, Callable[[], DataFrame]] = {
        "ARIMA": lambda: arima.arima_backtest(series, cutoff, panel.horizon, from_zero=True),
        "XGBoost": lambda: gbt.gbt_backtest(series, cutoff, trees, panel.horizon),
        "LSTM": lambda: lstm.lstm_backtest(series, cutoff, network, panel.horizon),
        HOSTED_MODEL: lambda: ev.union_model_results([
            ev.align_backtest(panel.table("hosted_backtest"), series, cutoff, HOSTED_MODEL),
            ev.align_holdout(panel.table("hosted_forecast"), series, cutoff, panel.horizon, HOSTED_MODEL)])}
    predictions = ev.union_model_results([
        run.table(f"backtest_{name.lower()}", build).withColumn("model", F.lit(name))
        for name, build in backtests.items()])
    by_split = run.table("metrics_by_split", lambda: ev.metrics_by_split(predictions))
    by_category = run.table("metrics_by_category", lambda: ev.metrics_by_category(predictions))

    def reports() -> DataFrame:
        difficulty = ev.forecast_difficulty(by_category, diag.series_diagnostics(series, order=False))
        written = export_tables({
            "predictions": predictions, "metrics_by_split": by_split, "metrics_by_category": by_category,
            "cv_results_xgboost": tree_scores, "cv_results_lstm": lstm_scores,
            "selected_settings": tuning.selected_params({"XGBoost": tree_row, "LSTM": lstm_row}),
            "forecast_difficulty": difficulty, "series_diagnostics": diag.series_diagnostics(series),
            "top_entities": prof.top_entities(prof.entity_category_share(sums), TOP_ENTITIES),
        }, panel.path("reports"), manifest=exports_dir(panel.spark))
        return panel.spark.createDataFrame(list(written.items()), "name string, path string")

    def models() -> DataFrame:
        state = arima.arima_state(arima.arima_fit(series, from_zero=True))
        location = panel.path("models")
        store.save_models(panel.spark, location, state, gbt.fit(series, trees),
                          *lstm.lstm_fit(series, network, cutoff - 1))
        return panel.spark.createDataFrame([(location,)], "location string")

    run.table("reports", reports)
    run.table("models", models)
    run.finish()
    return by_split


def saved_models(spark: SparkSession) -> str | None:
    """Where the last finished run saved its production models; null without any."""
    notes = os.path.join(_runs_dir(spark), "*", "notes", "*")
    found = spark.read.parquet(notes).select(
        "run", "step", "path", F.col("_metadata.file_modification_time").alias("written_at"))
    done = found.filter("step = 'finished'").select("run", F.col("written_at").alias("finished_at"))
    last = found.filter("step = 'models'").join(done, "run").orderBy(F.desc("finished_at")).first()
    return spark.read.parquet(last.path).first().location if last else None
