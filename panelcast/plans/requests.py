"""Answers to logged forecast requests, from models backtested and fitted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import trimmed
from panelcast.models import arima, gbt, lstm
from panelcast.plans.models import LSTM_PARAMS, TREE_PARAMS, forecasts_ahead
from panelcast.plans.panel import Panel
from panelcast.session import materialize

#: Years after the last observed one that can be asked for.
YEARS_AHEAD = 8
#: Answers up to this number are sent to every task.
FEW_ANSWERS = 500_000
#: Copies of each answer otherwise, so that a popular question is answered by several tasks.
COPIES = 32
ANSWER_COLUMNS = ["model_key", "year", "category", "actual", "prediction", "split", "error_pct"]


def possible_answers(panel: Panel) -> DataFrame:
    """Every answer there is: per model, year and category (``ANSWER_COLUMNS``).

    Observed years come from models fitted before the holdout, later years from
    the production models; each series is forecast from its own last period.
    """
    series, cutoff, horizon = panel.series, panel.cutoff, panel.horizon
    trees = gbt.gbt_backtest(series, cutoff, TREE_PARAMS, horizon)
    network, encoding = lstm.lstm_fit(series, LSTM_PARAMS, cutoff - 1)
    backtests = {"arima": arima.arima_backtest(series, cutoff, horizon, from_zero=True), "xgboost": trees,
                 "lstm": lstm.lstm_backtest(series, cutoff, LSTM_PARAMS, horizon, (network, encoding))}
    error = F.when(F.col("actual") != 0,
                   100.0 * F.abs(F.col("prediction") - F.col("actual")) / F.abs(F.col("actual")))
    past = reduce(DataFrame.union, [
        rows.select(F.lit(key).alias("model_key"), F.col("period").alias("year"), "category", "actual",
                    "prediction", "split", error.alias("error_pct")) for key, rows in backtests.items()])
    # A series that ended early needs more steps to reach the same years.
    earliest = series.groupBy("category").agg(F.max("period").alias("last")).agg(F.min("last")).first()[0]
    production = (arima.arima_state(arima.arima_fit(series, from_zero=True)),
                  gbt.fit(series, TREE_PARAMS), network, encoding)
    ahead = forecasts_ahead(series, production, panel.last_period + YEARS_AHEAD - earliest)
    nothing = F.lit(None).cast("double")
    future = ahead.filter(F.col("period").between(panel.last_period + 1, panel.last_period + YEARS_AHEAD)).select(
        F.lower("model").alias("model_key"), F.col("period").alias("year"), "category",
        nothing.alias("actual"), "prediction", F.lit("future").alias("split"), nothing.alias("error_pct"))
    return past.union(future)


def answer_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per request and answer; a request without answers keeps one row of nulls.

    ``requests`` has ``request_id``, ``model_name``, ``year`` and ``category``,
    where null asks for every category; copies of a request count once.  The
    answers are doubled under a null category, so that both kinds of request
    meet theirs by equality.
    """
    asked = requests.select("request_id", F.lower(trimmed(F.col("model_name"))).alias("model_key"), "year",
                            F.col("category").alias("asked")).dropDuplicates(["request_id"])
    offered = answers.withColumn("asked", F.explode(F.array("category", F.lit(None))))
    offered = offered.withColumnsRenamed({"model_key": "its_model", "year": "its_year", "asked": "its_question"})
    match = ((F.col("model_key") == F.col("its_model")) & (F.col("year") == F.col("its_year"))
             & F.col("asked").eqNullSafe(F.col("its_question")))
    if answers.count() <= FEW_ANSWERS:
        offered = F.broadcast(offered)
    else:
        asked = asked.withColumn("part", F.pmod(F.xxhash64("request_id"), F.lit(COPIES)).cast("int"))
        offered = offered.withColumn("its_part", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
        match = match & (F.col("part") == F.col("its_part"))
    return asked.join(offered, match, "left").select("request_id", "asked", *ANSWER_COLUMNS)


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered by the model it names.

    Requests without an answer are written once each, with the reason, beside
    the answers.
    """
    panel = Panel(spark, data_dir)
    answers = materialize(possible_answers(panel), panel.path("possible_answers"))
    rows = materialize(answer_requests(panel.table("forecast_requests"), answers), panel.path("request_rows"))
    answered = F.col("split").isNotNull()
    known = panel.series.select(F.col("category").alias("asked"), F.lit(True).alias("known")).distinct()
    year = F.col("year")
    reason = (F.when(~F.col("model_key").isin("arima", "xgboost", "lstm"), "unknown_model")
              .when(year < panel.first_period, "before_history")
              .when(year > panel.last_period + YEARS_AHEAD, "too_far_ahead")
              .when(F.col("asked").isNotNull() & F.col("known").isNull(), "unknown_category")
              .otherwise("no_rows"))
    rows.filter(~answered).join(known, "asked", "left").select(
        "request_id", "model_key", "year", F.col("asked").alias("category"), reason.alias("reason")).write.mode(
        "errorifexists").parquet(panel.path("unanswered_requests"))
    return rows.filter(answered).select("request_id", *ANSWER_COLUMNS)
