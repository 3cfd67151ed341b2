"""Report tables for display and lookups: formatted metrics, the summary
row, point predictions and history with a forecast appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.labels import fixed, humanize_magnitude, period_label, title_header
from panelcast.operators import evaluate as ev
from panelcast.operators.series import category_series

# Default display rules of the metrics table: amounts shown as magnitudes and
# ratios shown as percentages; other numbers get three decimals.
AMOUNT_COLUMNS = ("mae", "rmse")
PERCENT_COLUMNS = ("mape", "smape")


def format_report(df: DataFrame, amounts: Sequence[str] = AMOUNT_COLUMNS,
                  percents: Sequence[str] = PERCENT_COLUMNS, decimals: int = 3) -> DataFrame:
    """Every column as display text under a title-case header.

    Amount columns become magnitudes, percent columns get two decimals and
    ``%``, integers are printed plainly, other numbers get ``decimals``
    places; strings are unchanged and nulls become empty text.
    """
    out = []
    for field in df.schema.fields:
        c, name = F.col(field.name), field.name
        if isinstance(field.dataType, T.StringType):
            text = c
        elif name in amounts:
            text = humanize_magnitude(c)
        elif name in percents:
            text = fixed(c, 2, "%")
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            text = c.cast("string")
        elif isinstance(field.dataType, T.NumericType):
            text = fixed(c, decimals)
        else:
            text = c.cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(title_header(name)))
    return df.select(*out)


def one_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    The frames are stacked (missing columns null) and reduced by ``max``,
    which keeps each column's only non-null value: no join is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def run_summary(best: DataFrame, series: DataFrame, obs: DataFrame, cutoff: int,
                source_name: str) -> DataFrame:
    """Best model and its test errors, category and entity counts, history
    and test ranges and the source name, in one row."""
    parts = [
        best.select(F.col("model").alias("best_model"), F.col("rmse").alias("best_test_rmse"),
                    F.col("mape").alias("best_test_mape")),
        series.agg(F.count_distinct("category").alias("categories"),
                   F.min("period").alias("history_start"),
                   F.max("period").alias("history_end")),
        obs.agg(F.count_distinct("entity").alias("entities")),
    ]
    row = one_row(parts)
    return row.select(
        "best_model", "best_test_rmse", "best_test_mape",
        F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
        F.coalesce("entities", F.lit(0)).cast("long").alias("entities"),
        F.col("history_start").cast("int"), F.col("history_end").cast("int"),
        F.lit(cutoff).cast("int").alias("test_start"),
        F.col("history_end").cast("int").alias("test_end"),
        F.lit(source_name).alias("source_name"))


SUMMARY_COLUMNS = ["categories", "entities", "history_start", "history_end", "test_start",
                   "best_model", "best_test_rmse", "best_test_mape"]


def data_set_summaries(obs: DataFrame, key: str, horizon: int = 5) -> DataFrame:
    """``SUMMARY_COLUMNS`` for every data set in ``obs``, told apart by ``key``.

    Each data set has its own holdout, the last ``horizon`` periods of its
    series, and its own baselines; the best one has the smallest test error,
    ties by name.  Data sets without a series have no row.
    """
    series = category_series(obs, [key, "category"])
    spans = series.groupBy(key).agg(
        F.count_distinct("category").alias("categories"), F.min("period").alias("history_start"),
        F.max("period").alias("history_end")).withColumn(
        "test_start", (F.col("history_end") - horizon + 1).cast("int"))
    rows = ev.baseline_predictions(series.join(spans.select(key, "test_start"), key), F.col("test_start"),
                                   horizon, keys=[key, "category"])
    scores = ev.metrics_by(rows.filter(F.col("split") == "test"), [key, "model"])
    best = scores.groupBy(key).agg(F.min_by(F.struct("model", "rmse", "mape"), F.struct("rmse", "model")).alias("b"))
    entities = obs.groupBy(key).agg(F.count_distinct("entity").alias("entities"))
    return spans.join(entities, key).join(best, key, "left").select(
        key, "categories", "entities", "history_start", "history_end", "test_start",
        F.col("b.model").alias("best_model"), F.col("b.rmse").alias("best_test_rmse"),
        F.col("b.mape").alias("best_test_mape"))


def resolve_model(name: str, models: Sequence[str]) -> str:
    """The known model matching ``name`` after trimming and ignoring case."""
    wanted = name.strip().lower()
    for m in models:
        if m.lower() == wanted:
            return m
    raise ValueError(f"unknown model: {name!r}; expected one of {', '.join(models)}")


def point_prediction(predictions: DataFrame, forecasts: DataFrame, model: str,
                     past_year: int, future_year: int) -> DataFrame:
    """Stored predictions of ``past_year`` with their percent error, and
    forecasts of ``future_year`` with null actual and ``split = future``.

    ``forecasts`` has ``category, period, prediction``.
    """
    err = F.when(F.col("actual").isNotNull() & (F.col("actual") != 0),
                 F.lit(100.0) * F.abs(F.col("prediction") - F.col("actual"))
                 / F.abs(F.col("actual")))
    past = (predictions.filter((F.col("model") == model) & (F.col("period") == past_year))
            .select(F.lit(past_year).alias("year"), "category", "actual", "prediction",
                    "split", err.alias("error_pct")))
    future = (forecasts.filter(F.col("period") == future_year)
              .select(F.lit(future_year).alias("year"), "category",
                      F.lit(None).cast("double").alias("actual"), "prediction",
                      F.lit("future").alias("split"),
                      F.lit(None).cast("double").alias("error_pct")))
    return past.unionByName(future)


def history_with_forecast(series: DataFrame, forecasts: DataFrame, model: str,
                          after: int, categories: Sequence[str] | None = None) -> DataFrame:
    """History rows (``Historical``) and forecast rows later than ``after``
    (``<model> Forecast``) for a trend chart; optionally one category list.

    ``forecasts`` has ``category, period, prediction``.
    """
    hist = series.select("category", "period", "period_label", "value",
                         F.lit("Historical").alias("kind"))
    ahead = (forecasts.filter(F.col("period") > after)
             .select("category", "period", period_label("period").alias("period_label"),
                     F.col("prediction").alias("value"),
                     F.lit(f"{model} Forecast").alias("kind")))
    out = hist.unionByName(ahead)
    if categories is not None:
        out = out.filter(F.col("category").isin(list(categories)))
    return out


def _records(section: str, df: DataFrame, digits: int = 3) -> DataFrame:
    """``section, record``: each row as a JSON object, doubles rounded."""
    cols = [F.bround(F.col(f.name), digits).alias(f.name)
            if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in df.schema.fields]
    return df.select(F.lit(section).alias("section"), F.to_json(F.struct(*cols)).alias("record"))


def profile_sentences(profiles: DataFrame) -> DataFrame:
    """One plain sentence per entity profile."""
    growth = F.when(F.col("cagr_pct").isNull(), F.lit("n/a")).otherwise(
        F.concat(F.format_number("cagr_pct", 2), F.lit("%")))
    text = F.concat(
        F.col("entity"), F.lit(": total "), F.format_number("total", 0),
        F.lit(" over "), F.col("first_period").cast("string"), F.lit("–"),
        F.col("last_period").cast("string"), F.lit(", mostly "),
        F.coalesce(F.col("dominant_category"), F.lit("no category")),
        F.lit(", growth "), growth, F.lit(" a period."))
    return profiles.select(F.lit("entity_profile").alias("section"), text.alias("record"))


def context_records(sections: dict[str, DataFrame], profiles: DataFrame | None = None) -> DataFrame:
    """The summary tables of a run as one ``(section, record)`` table: each
    table's rows as rounded JSON records, plus one sentence per entity."""
    parts = [_records(name, df) for name, df in sections.items()]
    if profiles is not None:
        parts.append(profile_sentences(profiles))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
