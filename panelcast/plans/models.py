"""Forecasting jobs over a data folder: backtests, tuning and forecasts of
the per-series ARIMA model and the global boosted-tree model, each a
function of ``(spark, data_dir)``.

The boosted trees and the sequence model use settings that won a search of the
full grids; ``gbt_tune`` and ``lstm_tune`` run that search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.models import arima, gbt, lstm, store
from panelcast.operators import evaluate as ev
from panelcast.operators import tuning
from panelcast.plans.jobs import BASELINE_MODELS, CV_H, CV_N
from panelcast.plans.panel import Panel
from panelcast.plans.reports import point_prediction, resolve_model
from panelcast.session import materialize
from panelcast.sources.tables import read_table

FORECAST_HORIZON = 5
TREE_PARAMS = gbt.TreeParams(n_lags=5, n_estimators=300, max_depth=2, learning_rate=0.08)
TREE_GRID = gbt.parameter_grid(n_lags=[3, 5], n_estimators=[150, 300], max_depth=[2, 4],
                               learning_rate=[0.03, 0.08], min_child_weight=[1, 3])
LSTM_PARAMS = lstm.LstmParams(sequence_length=3, hidden_size=32, learning_rate=0.01,
                              dropout=0.0, epochs=200)
LSTM_GRID = lstm.lstm_grid(sequence_length=[3, 5], hidden_size=[16, 32],
                           learning_rate=[0.005, 0.01], dropout=[0.0, 0.1], epochs=[200])
FORECAST_MODELS = [arima.MODEL, gbt.MODEL, lstm.MODEL]


def arima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) per category: in-sample and multi-step holdout predictions."""
    panel = Panel(spark, data_dir)
    return arima.arima_backtest(panel.series, panel.cutoff, panel.horizon, from_zero=True)


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA fitted on all history, five periods past each series' last one."""
    panel = Panel(spark, data_dir)
    state = arima.arima_state(arima.arima_fit(panel.series, from_zero=True))
    return arima.arima_forecast(state, horizon=FORECAST_HORIZON)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA forecasts from three origins three periods apart, as train rows,
    and from the holdout cutoff, as test rows, in the predictions layout."""
    panel = Panel(spark, data_dir)
    origins = [c for _, c in tuning.fold_cutoffs(panel.cutoff, CV_H, CV_N)]
    folds = arima.rolling_backtest(panel.series, origins, CV_H, from_zero=True).select(
        F.lit("ARIMA rolling").alias("model"), "category", "period", "period_label", "actual",
        "prediction", F.lit("train").alias("split"))
    holdout = arima.arima_backtest(panel.series, panel.cutoff, panel.horizon, from_zero=True).filter(
        F.col("split") == "test").withColumn("model", F.lit("ARIMA rolling"))
    return folds.unionByName(holdout)


def gbt_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted before the cutoff, scored one step ahead."""
    panel = Panel(spark, data_dir)
    return gbt.gbt_backtest(panel.series, panel.cutoff, TREE_PARAMS, panel.horizon)


def gbt_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time-ordered CV RMSE of each tree setting, best first."""
    panel = Panel(spark, data_dir)
    folds = tuning.usable_folds(panel.series, panel.cutoff, CV_H, CV_N)
    scores = gbt.gbt_cv_scores(panel.series, TREE_GRID, folds, CV_H)
    params = [c for c in scores.columns if c not in ("candidate_id", "fold", "fold_cutoff", "rmse")]
    return tuning.cv_summary(scores, params)


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive tree forecast five periods past each series' last one."""
    panel = Panel(spark, data_dir)
    model = gbt.fit(panel.series, TREE_PARAMS)
    return gbt.gbt_forecast(model, panel.series, FORECAST_HORIZON)


def lstm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence model fitted before the cutoff, scored one step ahead."""
    panel = Panel(spark, data_dir)
    return lstm.lstm_backtest(panel.series, panel.cutoff, LSTM_PARAMS, panel.horizon)


def lstm_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time-ordered CV RMSE of each sequence-model setting, best first;
    all settings and folds are trained in one Spark job."""
    panel = Panel(spark, data_dir)
    folds = tuning.usable_folds(panel.series, panel.cutoff, CV_H, CV_N)
    scores = lstm.lstm_cv_scores(panel.series, LSTM_GRID, folds, CV_H)
    return tuning.cv_summary(scores, ["sequence_length", "hidden_size", "learning_rate",
                                      "dropout", "epochs"])


def lstm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive sequence-model forecast five periods past each series' last
    one; the production fit leaves out the holdout, as the backtest does."""
    panel = Panel(spark, data_dir)
    model, encoding = lstm.lstm_fit(panel.series, LSTM_PARAMS, panel.cutoff - 1)
    return lstm.lstm_forecast(model, encoding, panel.series, FORECAST_HORIZON)


FORECAST_MODEL = "arima"


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of a model chosen by name (any case), five periods ahead,
    as ``model, category, period, period_label, prediction``."""
    model = resolve_model(FORECAST_MODEL, FORECAST_MODELS)
    by_model = {arima.MODEL: arima_forecast, gbt.MODEL: gbt_forecast, lstm.MODEL: lstm_forecast}
    rows = by_model[model](spark, data_dir)
    return rows.select(F.lit(model).alias("model"), "category", "period", "period_label",
                       "prediction")


def entity_arima_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of ARIMA fitted to every canonical entity and category
    series: one fit per series, all in parallel, then metrics per series."""
    from panelcast.operators.profile import entity_category_period_totals

    panel = Panel(spark, data_dir)
    series = materialize(entity_category_period_totals(panel.canonical_wide),
                         panel.path("entity_series"))
    preds = arima.arima_backtest(series, panel.cutoff, panel.horizon,
                                 keys=["entity", "category"], value="total")
    return ev.metrics_by(preds.filter(F.col("split") == "test"), ["entity", "category"])


POINT_MODEL = " Arima "


def model_point_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For a model named loosely: its stored backtest predictions of the
    first holdout year with percent error, and its forecasts of the year
    after next, each series forecast from its own last period (a series
    that ends early still gets a forecast)."""
    panel = Panel(spark, data_dir)
    model = resolve_model(POINT_MODEL, [arima.MODEL])
    past_year, future_year = panel.cutoff, panel.last_period + 2
    preds = arima.arima_backtest(panel.series, panel.cutoff, panel.horizon, from_zero=True)
    state = arima.arima_state(arima.arima_fit(panel.series, from_zero=True))
    ahead = arima.arima_forecast(state, until=future_year)
    return point_prediction(preds, ahead, model, past_year, future_year)


def _save_models(panel: Panel) -> tuple[tuple, tuple]:
    """The production models as fitted, and as saved and loaded by a new session."""
    fitted = (arima.arima_state(arima.arima_fit(panel.series, from_zero=True)),
              gbt.fit(panel.series, TREE_PARAMS),
              *lstm.lstm_fit(panel.series, LSTM_PARAMS, panel.cutoff - 1))
    store.save_models(panel.spark, panel.path("models"), *fitted)
    return fitted, store.load_models(panel.spark.newSession(), panel.path("models"))


def forecasts_ahead(series: DataFrame, models: tuple, horizon: int) -> DataFrame:
    """``model, category, period, prediction`` for the ``horizon`` periods after
    each series' own last one; null where a series is too short for a model."""
    state, trees, network, encoding = models
    parts = {"ARIMA": arima.arima_forecast(state, horizon=horizon),
             "XGBoost": gbt.gbt_forecast(trees, series, horizon),
             "LSTM": lstm.lstm_forecast(network, encoding, series, horizon)}
    found = reduce(DataFrame.union, [rows.select(F.lit(model).alias("model"), "category", "period", "prediction")
                                     for model, rows in parts.items()])
    steps = F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon))
    wanted = series.groupBy("category").agg(F.max("period").alias("last")).select(
        F.explode(F.array(*map(F.lit, parts))).alias("model"), "category", "last").select(
        "model", "category", steps.alias("period"))
    return wanted.join(found, ["model", "category", "period"], "left")


def model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production forecasts of all three models saved, loaded and run again.

    ``model, category, period, period_label, prediction, prediction_before``
    for the five periods after each series' own last one; the first prediction
    comes from the loaded model, the second from the fitted one.  Series that
    are too short for a model have null predictions.
    """
    panel = Panel(spark, data_dir)
    fitted, loaded = _save_models(panel)
    before = forecasts_ahead(panel.series, fitted, FORECAST_HORIZON)
    keys = ["model", "category", "period"]
    return forecasts_ahead(panel.series, loaded, FORECAST_HORIZON).join(
        before.withColumnRenamed("prediction", "prediction_before"), keys, "left").select(
        *keys, period_label("period").alias("period_label"), "prediction", "prediction_before")


def history_with_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed series, then the five-period forecasts of all three models."""
    panel = Panel(spark, data_dir)
    ahead = forecasts_ahead(panel.series, _save_models(panel)[1], FORECAST_HORIZON)
    history = panel.series.select(
        "category", "period", "period_label", "value", F.lit("Historical").alias("kind"))
    return history.union(ahead.select(
        "category", "period", period_label("period"), "prediction", F.concat("model", F.lit(" Forecast"))))


def price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA coefficients and expected next change of every weekly price series."""
    prices = read_table(spark, data_dir, "price_history").filter(
        F.abs("price") < float("inf")).distinct()
    return arima.change_models(prices, "series_id", "week", "price").withColumnsRenamed(
        {"last_order": "last_week", "last_value": "last_price"})


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model and split for ARIMA, the trees, the LSTM and the
    baselines on one shared holdout: the backtest of a full run."""
    panel = Panel(spark, data_dir)
    preds = ev.union_model_results([
        arima.arima_backtest(panel.series, panel.cutoff, panel.horizon, from_zero=True),
        gbt.gbt_backtest(panel.series, panel.cutoff, TREE_PARAMS, panel.horizon),
        lstm.lstm_backtest(panel.series, panel.cutoff, LSTM_PARAMS, panel.horizon),
        ev.baseline_predictions(panel.series, panel.cutoff, panel.horizon, 3),
    ])
    return ev.metrics_by_split(preds).filter(F.col("model").isin(
        [arima.MODEL, gbt.MODEL, lstm.MODEL, *BASELINE_MODELS]))
