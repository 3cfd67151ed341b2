"""One job per question asked of the panel, each a function of
``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
(observation tables, exports, saved runs) write below a new folder in the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.labels import humanize_magnitude as magnitude_text
from panelcast.operators import approx, diagnostics as diag, evaluate as ev
from panelcast.operators import profile as prof, series as ser, tuning, windows as win
from panelcast.operators.prepare import filter_categories as filter_rows, unpivot_periods as melt
from panelcast.plans import reports as rep, storage as store
from panelcast.operators.series import cutoff_value
from panelcast.plans.panel import Panel
from panelcast.session import exports_dir, materialize
from panelcast.sources.tables import balanced, stream_source
from panelcast.sources.uploads import parse_uploads
from panelcast.streaming.requests import triage_stream
from panelcast.streaming.uploads import intake_stream, read_intake
from panelcast.sources.wide import period_columns

HOSTED_MODEL = "Horizon"
BASELINE_MODELS = ["last_value", "mean_3"]
FEATURE_LAGS = 3


# Preparation -----------------------------------------------------------------

def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations of the wide table, written as a table and read back."""
    panel = Panel(spark, data_dir)
    path = panel.path("obs")
    panel.obs.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unpivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period cell of the wide table as a row, null and NaN included."""
    return melt(Panel(spark, data_dir).wide)


def canonicalize_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with aliased entity names replaced by canonical ones."""
    return Panel(spark, data_dir).canonical_obs


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per category: the sum over entities per period."""
    return Panel(spark, data_dir).series_lazy


FILTER_CATEGORIES = ["Highland", "Lowland", "Volcanic"]


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category series of a chosen category list only."""
    return filter_rows(Panel(spark, data_dir).series_lazy, FILTER_CATEGORIES)


def holdout_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first holdout period shared by all series."""
    panel = Panel(spark, data_dir)
    return ser.holdout_cutoff(panel.series_lazy, panel.horizon)


def split_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows labelled train or test around the holdout cutoff."""
    panel = Panel(spark, data_dir)
    return ser.split_by_period(panel.series, panel.cutoff, panel.horizon).select(
        "category", "period", "value", "split")


def exchange_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-cutoff series in an outside forecaster's layout."""
    panel = Panel(spark, data_dir)
    return ser.exchange_frame(panel.series, panel.cutoff)


# Profiles ------------------------------------------------------------------

def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct entities and categories for selectors."""
    return prof.dimension_values(Panel(spark, data_dir).obs)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows per category, most frequent first."""
    return prof.category_counts(Panel(spark, data_dir).wide, "coffee_type")


def incomplete_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and category pairs with other than one row per period column."""
    panel = Panel(spark, data_dir)
    expected = len(period_columns(panel.wide.columns))
    return prof.incomplete_entities(panel.obs, expected)


def duplicate_wide_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and type pairs delivered more than once, with distinct versions."""
    return prof.duplicate_wide_keys(Panel(spark, data_dir).wide, "country", "coffee_type")


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time total per entity, largest first."""
    return prof.entity_totals(Panel(spark, data_dir).obs)


def entity_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per canonical entity and period."""
    return prof.entity_period_totals(Panel(spark, data_dir).canonical_obs)


def entity_category_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total per canonical entity, category and period."""
    return prof.entity_category_period_totals(Panel(spark, data_dir).canonical_wide)


TIMELINE_CATEGORY = "Highland"


def category_entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical entity and period totals of one category."""
    return prof.category_entity_timeline(Panel(spark, data_dir).canonical_obs, TIMELINE_CATEGORY)


def entity_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its entity's total."""
    return prof.entity_category_share(Panel(spark, data_dir).obs)


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest entities of each category."""
    return prof.top_entities(prof.entity_category_share(Panel(spark, data_dir).obs), 5)


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity summary with growth rates and yearly peaks."""
    return prof.entity_profile(Panel(spark, data_dir).sums)


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed periods and the next eight, for a period selector."""
    return ser.available_periods(Panel(spark, data_dir).series_lazy, 8)


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season label of every observed and forecast period."""
    panel = Panel(spark, data_dir)
    observed = panel.obs.select("period")
    ahead = ser.available_periods(panel.series_lazy, 8).filter(F.col("kind") == "forecast")
    return ser.period_labels(observed.unionByName(ahead.select("period")))


def humanize_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity totals as short magnitude text."""
    totals = prof.entity_totals(Panel(spark, data_dir).obs)
    return totals.select("entity", "total", magnitude_text(F.col("total")).alias("total_text"))


def approx_distinct_entities_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities reporting each category."""
    return approx.approx_distinct_by(Panel(spark, data_dir).obs, "category", "entity")


def approx_entity_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of all-time entity totals."""
    totals = Panel(spark, data_dir).obs.groupBy("entity").agg(F.sum("value").alias("total"))
    return approx.approx_quantiles(totals, "total", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                                   count_name="entities")


# Diagnostics ---------------------------------------------------------------

def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change and growth from the previous row of each category series."""
    return win.period_changes(Panel(spark, data_dir).series_lazy)


def lag1_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of consecutive value pairs per category series."""
    return diag.lag1_autocorrelation(Panel(spark, data_dir).series_lazy)


def trend_sign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the direction of change flips per category series."""
    return diag.trend_sign_changes(Panel(spark, data_dir).series_lazy)


def series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven statistics per category series, most variable first."""
    return diag.series_diagnostics(Panel(spark, data_dir).series_lazy)


def riskiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most variable and the most volatile category series."""
    return diag.riskiest_series(diag.series_diagnostics(Panel(spark, data_dir).series_lazy,
                                                        order=False))


def _entity_series(panel: Panel, earlier: int) -> DataFrame:
    return prof.entity_category_period_totals(panel.canonical_wide, earlier)


def entity_series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven diagnostics for every canonical entity and category series."""
    return diag.series_diagnostics(_entity_series(Panel(spark, data_dir), 2),
                                   keys=["entity", "category"], value="total", order=False)


def approx_variation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of entity-level variation per category."""
    d = entity_series_diagnostics(spark, data_dir)
    return approx.approx_quantiles(d, "coef_variation", [0.5, 0.9], ["p50", "p90"],
                                   keys=["category"], count_name="series")


# Features ------------------------------------------------------------------

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and previous three values per series row."""
    return win.lag_features(Panel(spark, data_dir).series_lazy, FEATURE_LAGS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean, deviation and trend of the previous three values."""
    return win.rolling_features(Panel(spark, data_dir).series_lazy, FEATURE_LAGS)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of the previous three values with target and category index."""
    return win.sequence_windows(Panel(spark, data_dir).series, FEATURE_LAGS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed category encoding: sorted order, no level dropped."""
    return win.encode_categories(Panel(spark, data_dir).series_lazy)


def standardize_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling constants of sequence inputs and targets over training windows."""
    panel = Panel(spark, data_dir)
    return tuning.standardize_sequences(win.sequence_windows(panel.series, FEATURE_LAGS),
                                        panel.cutoff)


# Predictions and evaluation ---------------------------------------------------

def align_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outside forecaster's backtest rows with our actuals attached."""
    panel = Panel(spark, data_dir)
    return ev.align_backtest(panel.table("hosted_backtest"), panel.series, panel.cutoff,
                             HOSTED_MODEL)


def align_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outside forecaster's forecasts with holdout actuals attached."""
    panel = Panel(spark, data_dir)
    return ev.align_holdout(panel.table("hosted_forecast"), panel.series, panel.cutoff,
                            panel.horizon, HOSTED_MODEL)


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-value and three-period-mean predictions per series row."""
    panel = Panel(spark, data_dir)
    return ev.baseline_predictions(panel.series, panel.cutoff, panel.horizon, 3)


def _predictions(panel: Panel) -> DataFrame:
    return ev.union_model_results([
        ev.align_backtest(panel.table("hosted_backtest"), panel.series, panel.cutoff, HOSTED_MODEL),
        ev.align_holdout(panel.table("hosted_forecast"), panel.series, panel.cutoff,
                         panel.horizon, HOSTED_MODEL),
        ev.baseline_predictions(panel.series, panel.cutoff, panel.horizon, 3),
    ])


def union_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """All models' predictions in one table."""
    return _predictions(Panel(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five error metrics of the outside forecaster on its holdout."""
    return ev.regression_metrics(align_holdout(spark, data_dir))


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model and split."""
    return ev.metrics_by_split(_predictions(Panel(spark, data_dir)))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model, split and category."""
    return ev.metrics_by_category(_predictions(Panel(spark, data_dir)))


def _difficulty(panel: Panel) -> DataFrame:
    by_cat = ev.metrics_by_category(_predictions(panel))
    return ev.forecast_difficulty(by_cat, diag.series_diagnostics(panel.series, order=False))


def forecast_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category test errors joined to series diagnostics, hardest first."""
    return _difficulty(Panel(spark, data_dir))


def error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAPE with one row per category and one column per model."""
    by_cat = ev.metrics_by_category(_predictions(Panel(spark, data_dir)))
    return ev.error_matrix(by_cat, [HOSTED_MODEL, *BASELINE_MODELS])


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the lowest pooled test RMSE."""
    return ev.best_model(ev.metrics_by_split(_predictions(Panel(spark, data_dir))))


SLICE = {"model": HOSTED_MODEL, "category": "Highland", "split": "test"}


def slice_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model's predictions for one category and split."""
    return ev.slice_predictions(_predictions(Panel(spark, data_dir)), **SLICE)


CHART_MODEL = "mean_3"


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long chart table of one model's actuals and predictions."""
    return ev.actual_vs_predicted(_predictions(Panel(spark, data_dir)), CHART_MODEL)


# Cross-validation ----------------------------------------------------------------

CV_H, CV_N = 3, 3
ROLLING_WINDOWS = [3, 5]
LAST_K_LAGS = [1, 2]


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds ending before the holdout."""
    panel = Panel(spark, data_dir)
    return tuning.cv_folds(panel.series, panel.cutoff, CV_H, CV_N)


def _rolling_scores(panel: Panel) -> DataFrame:
    folds = tuning.usable_folds(panel.series, panel.cutoff, CV_H, CV_N)
    preds, cols = tuning.rolling_mean_candidates(panel.series, ROLLING_WINDOWS)
    return tuning.cv_fold_scores(preds, cols, ROLLING_WINDOWS, folds, CV_H, "window")


def _last_k_scores(panel: Panel) -> DataFrame:
    folds = tuning.usable_folds(panel.series, panel.cutoff, CV_H, CV_N)
    preds, cols = tuning.last_k_candidates(panel.series, LAST_K_LAGS)
    return tuning.cv_fold_scores(preds, cols, LAST_K_LAGS, folds, CV_H, "lag")


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE per rolling-mean candidate and fold."""
    return _rolling_scores(Panel(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold RMSE per candidate, best first."""
    return tuning.cv_summary(_rolling_scores(Panel(spark, data_dir)), ["window"])


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate with the lowest mean cross-validation RMSE."""
    summary = tuning.cv_summary(_rolling_scores(Panel(spark, data_dir)), ["window"])
    return tuning.best_params(summary, ["window"])


def selected_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning settings of the rolling-mean and last-k families, stacked."""
    panel = Panel(spark, data_dir)
    rolling = tuning.best_params(tuning.cv_summary(_rolling_scores(panel), ["window"]), ["window"])
    last_k = tuning.best_params(tuning.cv_summary(_last_k_scores(panel), ["lag"]), ["lag"])
    out = tuning.selected_params({"rolling_mean": rolling, "last_k": last_k})
    return out.select("model", F.col("window").cast("int"), F.col("lag").cast("int"), "cv_rmse")


# Outside forecaster and panel-wide baselines ---------------------------------------

def hosted_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the outside forecaster's rows to our series and score each split;
    writes the aligned rows and their per-category metrics."""
    panel = Panel(spark, data_dir)
    aligned = ev.union_model_results([
        ev.align_backtest(panel.table("hosted_backtest"), panel.series, panel.cutoff, HOSTED_MODEL),
        ev.align_holdout(panel.table("hosted_forecast"), panel.series, panel.cutoff,
                         panel.horizon, HOSTED_MODEL),
    ])
    aligned.write.mode("errorifexists").parquet(panel.path("hosted_predictions"))
    saved = spark.read.parquet(panel.path("hosted_predictions"))
    ev.metrics_by_category(saved).write.mode("errorifexists").parquet(
        panel.path("hosted_metrics_by_category"))
    return ev.metrics_by_split(saved)


def entity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the previous-value baseline for every entity series."""
    panel = Panel(spark, data_dir)
    cutoff, horizon = panel.cutoff, panel.horizon
    rows = _entity_series(panel, 1).select("entity", "category", "period", F.col("total").alias("actual"),
                                           F.col("total_1").alias("prediction"))
    rows = rows.filter((F.col("period") >= cutoff) & (F.col("period") < cutoff + horizon))
    return ev.metrics_by(rows, ["entity", "category"])


# Uploaded files --------------------------------------------------------------------

def parse_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of every accepted uploaded file; rejected files are
    written with their reason beside the observation table."""
    panel = Panel(spark, data_dir)
    return parse_uploads(balanced(panel.table("upload_files")), panel.path("uploads"))[0]


def evaluate_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, holdout and best baseline of every uploaded file on its own;
    rejected files are written with their reason."""
    panel = Panel(spark, data_dir)
    files = panel.table("upload_files")
    obs, _ = parse_uploads(balanced(files), panel.path("uploads"))
    name = F.substring_index("path", "/", -1).alias("source_name")
    return rep.data_set_summaries(obs, "file_id", panel.horizon).join(
        files.select("file_id", name), "file_id").select(
        "file_id", "source_name", *rep.SUMMARY_COLUMNS)


def upload_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files taken as a stream into observations, exactly once."""
    panel = Panel(spark, data_dir)
    schema = panel.table("upload_files").schema
    query = intake_stream(spark, stream_source(data_dir, "upload_files"), "*", schema,
                          panel.path("intake"), panel.path("intake_checkpoint"))
    query.awaitTermination()
    return read_intake(spark, panel.path("intake"))[0]


def request_triage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast request log as a stream, deduplicated and classified."""
    panel = Panel(spark, data_dir)
    schema = panel.table("forecast_requests").schema
    query = triage_stream(spark, stream_source(data_dir, "forecast_requests"), "*", schema,
                          panel.first_period, panel.last_period,
                          panel.path("triage"), panel.path("triage_checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(panel.path("triage"))


# Reports and lookups --------------------------------------------------------------

def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-category metrics table as display text."""
    return rep.format_report(ev.metrics_by_category(_predictions(Panel(spark, data_dir))))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row of the run."""
    panel = Panel(spark, data_dir)
    best = ev.best_model(ev.metrics_by_split(_predictions(panel)))
    return rep.run_summary(best, panel.series, panel.obs, panel.cutoff, panel.wide_table)


def _hosted_forecasts(panel: Panel) -> DataFrame:
    return panel.table("hosted_forecast").select(
        F.col("unique_id").alias("category"), F.year("ds").alias("period"),
        F.col(HOSTED_MODEL.lower()).alias("prediction"))


POINT_MODEL = " HORIZON "


def point_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of the first holdout year and forecasts of the
    first future year for one model, named loosely."""
    panel = Panel(spark, data_dir)
    model = rep.resolve_model(POINT_MODEL, [HOSTED_MODEL, *BASELINE_MODELS])
    return rep.point_prediction(_predictions(panel), _hosted_forecasts(panel), model,
                                panel.cutoff, panel.last_period + 1)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed series with the outside forecaster's future values appended."""
    panel = Panel(spark, data_dir)
    return rep.history_with_forecast(panel.series, _hosted_forecasts(panel), HOSTED_MODEL,
                                     panel.last_period)


# Exports and saved runs -----------------------------------------------------------

def export_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes predictions and both metrics tables as CSV; returns metrics by split."""
    panel = Panel(spark, data_dir)
    preds = materialize(_predictions(panel), panel.path("predictions"))
    by_split = ev.metrics_by_split(preds)
    store.export_tables({"predictions": preds, "metrics_by_split": by_split,
                         "metrics_by_category": ev.metrics_by_category(preds)},
                        panel.path("evaluation"), manifest=exports_dir(spark))
    return by_split


def export_interpretability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes forecast difficulty, series diagnostics and top entities as CSV;
    returns forecast difficulty."""
    panel = Panel(spark, data_dir)
    panel.series_lazy = ser.category_series(panel.sums)
    difficulty = _difficulty(panel)
    store.export_tables({
        "forecast_difficulty": difficulty,
        "series_diagnostics": diag.series_diagnostics(panel.series),
        "top_entities": prof.top_entities(prof.entity_category_share(panel.sums), 5),
    }, panel.path("interpretability"), manifest=exports_dir(spark))
    return difficulty


RUN_TABLES = ["obs", "series", "predictions", "metrics_by_split", "metrics_by_category",
              "series_diagnostics", "forecast_difficulty"]


def run_tables(panel: Panel) -> dict:
    """The result tables of a run, in dependency order; each later table is
    built from the saved ones before it, so the wide table is read once."""

    def predictions(saved):
        cutoff = cutoff_value(saved["series"], panel.horizon)
        return ev.union_model_results([
            ev.align_backtest(panel.table("hosted_backtest"), saved["series"], cutoff, HOSTED_MODEL),
            ev.align_holdout(panel.table("hosted_forecast"), saved["series"], cutoff,
                             panel.horizon, HOSTED_MODEL),
            ev.baseline_predictions(saved["series"], cutoff, panel.horizon, 3),
        ])

    return {
        "obs": panel.obs,
        "series": lambda saved: ser.category_series(saved["obs"]),
        "predictions": predictions,
        "metrics_by_split": lambda saved: ev.metrics_by_split(saved["predictions"]),
        "metrics_by_category": lambda saved: ev.metrics_by_category(saved["predictions"]),
        "series_diagnostics": lambda saved: diag.series_diagnostics(saved["series"], order=False),
        "forecast_difficulty": lambda saved: ev.forecast_difficulty(
            saved["metrics_by_category"], saved["series_diagnostics"]),
    }


def save_and_reload_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves a run's seven tables, then reloads them in a new session and
    returns the reloaded metrics by split."""
    panel = Panel(spark, data_dir)
    location = panel.path("saved_run")
    store.save_run(run_tables(panel), location, spark)
    fresh = spark.newSession()
    return store.load_run(fresh, location, RUN_TABLES)["metrics_by_split"]


def context_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's metrics, diagnostics, top entities and outside forecasts as
    rounded JSON records, with one sentence per entity profile."""
    panel = Panel(spark, data_dir)
    panel.series_lazy = ser.category_series(panel.sums)
    preds = _predictions(panel)
    return rep.context_records({
        "metrics_by_split": ev.metrics_by_split(preds),
        "series_diagnostics": diag.series_diagnostics(panel.series, order=False),
        "top_entities": prof.top_entities(prof.entity_category_share(panel.sums), 5),
        "forecast": _hosted_forecasts(panel).withColumn("model", F.lit(HOSTED_MODEL)),
    }, prof.entity_profile(panel.sums))
