"""Predictions tables and their evaluation.

A predictions table has ``model, category, period, period_label, actual,
prediction, split``.  Evaluation rows are those with both values present.
Metrics pool rows with one grouped aggregate; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.functions.metrics import metric_aggregates
from panelcast.operators.diagnostics import DIAGNOSTIC_COLUMNS
from panelcast.operators.windows import series_window

PREDICTION_COLUMNS = ["model", "category", "period", "period_label", "actual",
                      "prediction", "split"]
METRIC_COLUMNS = ["n", "mae", "rmse", "mape", "smape", "r2"]


def _series_values(series: DataFrame, condition) -> DataFrame:
    return series.filter(condition).select(
        F.col("category").alias("_cat"), F.col("period").alias("_per"),
        F.col("value").alias("_actual"))


def _hosted_rows(hosted: DataFrame, model: str) -> DataFrame:
    """Category, period and prediction of an outside forecaster's rows; the
    prediction is the column named with the model's name in lower case."""
    return hosted.select(
        "*", F.col("unique_id").alias("category"), F.year("ds").alias("period"),
        F.col(model.lower()).alias("prediction"))


def align_backtest(backtest: DataFrame, series: DataFrame, cutoff: int,
                   model: str = "Horizon") -> DataFrame:
    """Attach our actuals to an outside rolling backtest (``split = train``).

    Our series value wins for pre-cutoff rows that exist; the supplied
    ``y`` is the fallback and may be null.
    """
    rows = _hosted_rows(backtest, model)
    ours = _series_values(series, F.col("period") < cutoff)
    joined = rows.join(ours, (rows["category"] == ours["_cat"])
                       & (rows["period"] == ours["_per"]), "left")
    return joined.select(
        F.lit(model).alias("model"), "category", "period",
        period_label("period").alias("period_label"),
        F.coalesce(F.col("_actual"), F.col("y")).alias("actual"),
        F.col("prediction").cast("double").alias("prediction"),
        F.lit("train").alias("split"))


def align_holdout(forecast: DataFrame, series: DataFrame, cutoff: int,
                  horizon: int = 5, model: str = "Horizon") -> DataFrame:
    """Attach holdout actuals to outside forecasts (``split = test``); rows
    outside the holdout window keep a null actual."""
    rows = _hosted_rows(forecast, model)
    p = F.col("period")
    ours = _series_values(series, (p >= cutoff) & (p < cutoff + horizon))
    joined = rows.join(ours, (rows["category"] == ours["_cat"])
                       & (rows["period"] == ours["_per"]), "left")
    return joined.select(
        F.lit(model).alias("model"), "category", "period",
        period_label("period").alias("period_label"),
        F.col("_actual").alias("actual"),
        F.col("prediction").cast("double").alias("prediction"),
        F.lit("test").alias("split"))


def baseline_predictions(series: DataFrame, cutoff: int | Column, horizon: int = 5,
                         window: int = 3, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Two reference models per series row: ``last_value`` (previous row)
    and ``mean_<window>`` (mean of the previous ``window`` rows).

    Rows without enough history get no prediction row; rows at or after
    ``cutoff + horizon`` are excluded.  With series of several data sets,
    ``keys`` name the data set too, and ``cutoff`` can be a column of ``series``.
    """
    w = series_window(keys)
    feats = series.withColumn("_cutoff", F.lit(cutoff)).select(
        *keys, "period", "period_label", "_cutoff", F.col("value").alias("actual"),
        F.lag("value", 1).over(w).alias("last_value"),
        F.when(F.row_number().over(w) > window,
               F.avg("value").over(w.rowsBetween(-window, -1))).alias(f"mean_{window}"),
    ).filter(F.col("period") < F.col("_cutoff") + horizon)
    long = feats.unpivot([*keys, "period", "period_label", "_cutoff", "actual"],
                         ["last_value", f"mean_{window}"], "model", "prediction")
    return long.filter(F.col("prediction").isNotNull()).select(
        "model", *keys, "period", "period_label", "actual", "prediction",
        F.when(F.col("period") < F.col("_cutoff"), F.lit("train")).otherwise(F.lit("test")).alias("split"))


def union_model_results(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack predictions tables by column name."""
    out = tables[0].select(*PREDICTION_COLUMNS)
    for t in tables[1:]:
        out = out.unionByName(t.select(*PREDICTION_COLUMNS))
    return out


def evaluation_rows(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("actual").isNotNull() & F.col("prediction").isNotNull())


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """One row of ``n, mae, rmse, mape, smape, r2`` over the evaluation rows."""
    return evaluation_rows(predictions).agg(*metric_aggregates())


def metrics_by(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The five metrics per group of ``keys``, pooling rows within a group."""
    return evaluation_rows(predictions).groupBy(*keys).agg(*metric_aggregates())


def metrics_by_split(predictions: DataFrame) -> DataFrame:
    """Metrics per model and split, rows pooled across categories."""
    return metrics_by(predictions, ["model", "split"])


def metrics_by_category(predictions: DataFrame) -> DataFrame:
    """Metrics per model, split and category."""
    return metrics_by(predictions, ["model", "split", "category"])


def forecast_difficulty(by_category: DataFrame, diagnostics: DataFrame) -> DataFrame:
    """Test metrics per category joined to the series diagnostics, hardest
    (largest RMSE, then MAPE) first.  Unknown categories keep null
    diagnostics."""
    test = by_category.filter(F.col("split") == "test")
    return (test.join(diagnostics.select("category", *DIAGNOSTIC_COLUMNS), "category", "left")
            .select("model", "split", "category", *METRIC_COLUMNS, *DIAGNOSTIC_COLUMNS)
            .orderBy(F.desc("rmse"), F.desc("mape"), "model", "category"))


def error_matrix(by_category: DataFrame, models: Sequence[str]) -> DataFrame:
    """Test MAPE pivoted to one row per category and one column per model.

    The model list is given, so the pivot needs no extra pass to find it.
    """
    return (by_category.filter(F.col("split") == "test")
            .groupBy("category").pivot("model", list(models)).agg(F.max("mape")))


def best_model(by_split: DataFrame) -> DataFrame:
    """The model with the lowest pooled test RMSE; the name breaks ties."""
    test = by_split.filter((F.col("split") == "test") & F.col("rmse").isNotNull())
    best = test.agg(F.min_by(F.struct("model", "rmse", "mape"),
                             F.struct("rmse", "model")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.model", "b.rmse", "b.mape")


def slice_predictions(predictions: DataFrame, model: str, category: str | None = None,
                      split: str | None = None) -> DataFrame:
    """Rows of one model and, optionally, one category and one split."""
    cond = F.col("model") == model
    if category is not None:
        cond = cond & (F.col("category") == category)
    if split is not None:
        cond = cond & (F.col("split") == split)
    return predictions.filter(cond)


def actual_vs_predicted(predictions: DataFrame, model: str) -> DataFrame:
    """Chart rows: ``Actual`` and ``Predicted (train|test)`` per prediction row."""
    rows = predictions.filter(F.col("model") == model)
    return rows.select(
        "category", "period",
        F.inline(F.array(
            F.struct(F.lit("Actual").alias("series"), F.col("actual").alias("value")),
            F.struct(F.concat(F.lit("Predicted ("), F.col("split"), F.lit(")")).alias("series"),
                     F.col("prediction").alias("value")))))
