"""One global LSTM regressor over all series, trained on Spark.

Windows hold the previous ``n`` values (scaled by one mean and deviation
over all training cells) and the series' category index.  Training is
full-batch Adam, all settings and folds of a tuning run in one Spark job; where
a model's windows are dealt over several tasks, these add up their gradients
after every epoch.  Dropout masks come from the seed, the epoch and a hash of
each row's key, so a partitioning change does not change training.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.functions.metrics import rmse_aggregate
from panelcast.models import lstm_kernel as K
from panelcast.models.training import add_over_tasks, gives_result, rows_by_model, train_models, uses
from panelcast.operators.tuning import Fold, standardize_sequences
from panelcast.operators.windows import encode_categories, sequence_windows
from panelcast.session import materialize, new_run_dir, ship_package

MODEL = "LSTM"
SEED = 42
#: Windows whose activations are in memory at a time.
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class LstmParams:
    sequence_length: int = 3
    hidden_size: int = 32
    learning_rate: float = 0.01
    dropout: float = 0.0
    epochs: int = 200


@dataclass(frozen=True)
class Scaler:
    input_mean: float
    input_std: float
    target_mean: float
    target_std: float


@dataclass
class LstmModel:
    params: LstmParams
    width: int
    weights: np.ndarray
    scaler: Scaler
    losses: list[float]


def fit_scaler(windows: DataFrame, before: int) -> Scaler:
    """Scaling constants over the windows with ``period < before``."""
    row = standardize_sequences(windows, before).first()
    if row is None or row.input_mean is None:
        raise ValueError("no training windows before the cutoff")
    return Scaler(row.input_mean, row.input_std, row.target_mean, row.target_std)


@dataclass(frozen=True)
class Task:
    """A model's part in a job: the windows of its length in a range of periods."""

    params: LstmParams
    scaler: Scaler
    first: int | None = None
    before: int | None = None


def _windows_by_task(windows: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """One row per window and task that uses it, numbered as ``model``."""
    length = F.size("history")
    rows = windows.select(
        "category", "period", "history", F.col("target").cast("double").alias("target"),
        F.coalesce(F.col("category_index"), F.lit(-1)).cast("long").alias("cat"),
        F.xxhash64("category", "period").alias("row_key"))
    return rows_by_model(rows, [
        uses(length, task.params.sequence_length, task.first, task.before) for task in tasks])


def _inputs(history: np.ndarray, scaler: Scaler) -> np.ndarray:
    return ((history - scaler.input_mean) / scaler.input_std)[:, :, None]


def _histories(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = rows["history"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class _Rows:
    """The scaled windows of one model within a task."""

    x: np.ndarray
    y: np.ndarray
    category: np.ndarray
    keys: np.ndarray


def _rows_by_task(batches: Iterator[pa.RecordBatch], tasks: Sequence[Task]) -> dict[int, _Rows]:
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return {}
    # Sorted, so that sums do not depend on the order in which rows arrive.
    table = pa.Table.from_batches(held).sort_by([("model", "ascending"), ("row_key", "ascending")])
    numbers, found = table["model"].to_numpy(), {}
    for number in np.unique(numbers).tolist():
        first, end = np.searchsorted(numbers, [number, number + 1])
        rows, scaler = table.slice(first, end - first), tasks[number].scaler
        found[number] = _Rows(
            _inputs(_histories(rows), scaler),
            (rows["target"].to_numpy() - scaler.target_mean) / scaler.target_std,
            rows["cat"].to_numpy(), rows["row_key"].to_numpy())
    return found


def _gradient(weights: np.ndarray, width: int, params: LstmParams, rows: _Rows | None,
              epoch: int) -> np.ndarray:
    """Summed gradient, then the summed squared error and the number of rows."""
    total = np.zeros(weights.size + 2)
    total[-1] = count = len(rows.y) if rows else 0
    p = K.unflatten(weights, 1 + width, params.hidden_size)
    for first in range(0, count, _BLOCK_ROWS):
        part = slice(first, first + _BLOCK_ROWS)
        mask = K.dropout_mask(rows.keys[part], epoch, SEED, params.dropout) if params.dropout > 0 else None
        gradient, loss = K.sse_gradient(p, rows.x[part], rows.y[part], mask, rows.category[part])
        total[:-2] += gradient
        total[-2] += loss
    return total


def _train_fn(tasks: Sequence[Task], width: int, shared: bool) -> Callable:
    """Train the models whose rows are here or, if ``shared``, all models with all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows_by_task(batches, tasks)
        for number in range(len(tasks)) if shared else rows:
            params = tasks[number].params
            weights = K.flatten(K.init_params(1 + width, params.hidden_size, SEED))
            optimizer, losses = K.Adam(weights.size, params.learning_rate), []
            for epoch in range(params.epochs):
                total = _gradient(weights, width, params, rows.get(number), epoch)
                total = add_over_tasks(total) if shared else total
                weights = optimizer.step(weights, total[:-2] / total[-1])
                losses.append(total[-2] / total[-1])
            if gives_result(shared):
                yield pa.RecordBatch.from_pydict(
                    {"model": pa.array([number], pa.int32()), "weights": [weights], "losses": [losses]})
    return run


def lstm_train_all(windows: DataFrame, width: int, tasks: Sequence[Task]) -> list[LstmModel]:
    """Train a model for every task, all in one Spark job.

    ``windows`` may mix sequence lengths; ``width`` is the number of categories.
    Raises if a model has no windows.
    """
    found = train_models(_windows_by_task(windows, tasks), len(tasks), partial(_train_fn, tasks, width),
                         "model int, weights array<double>, losses array<double>")
    return [LstmModel(task.params, width, np.asarray(row.weights), task.scaler, list(row.losses))
            for task, row in zip(tasks, found)]


def lstm_train(windows: DataFrame, width: int, params: LstmParams, scaler: Scaler) -> LstmModel:
    """Train one model on ``windows`` (already restricted to training rows)."""
    return lstm_train_all(windows, width, [Task(params, scaler)])[0]


def _predict(model: LstmModel, history: np.ndarray, category: np.ndarray) -> np.ndarray:
    """Unscaled predictions for unscaled histories, a block of rows at a time."""
    p = K.unflatten(model.weights, 1 + model.width, model.params.hidden_size)
    x = _inputs(history, model.scaler)
    parts = [K.forward(p, x[i:i + _BLOCK_ROWS], category=category[i:i + _BLOCK_ROWS])[0]
             for i in range(0, len(x), _BLOCK_ROWS)]
    return np.concatenate(parts) * model.scaler.target_std + model.scaler.target_mean


def _score_fn(models: Sequence[LstmModel]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["model"].to_numpy()
            for number in np.unique(numbers).tolist():
                rows = batch.filter(pa.array(numbers == number))
                predicted = _predict(models[number], _histories(rows), rows["cat"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [rows["model"], rows["category"], rows["period"], rows["target"], pa.array(predicted)],
                    ["model", "category", "period", "actual", "prediction"])
    return run


def lstm_score_all(models: Sequence[LstmModel], windows: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Predictions for the windows of every task; ``model`` is the number of its model."""
    ship_package(windows.sparkSession)
    return _windows_by_task(windows, tasks).mapInArrow(
        _score_fn(models), "model int, category string, period int, actual double, prediction double")


def lstm_score(model: LstmModel, windows: DataFrame) -> DataFrame:
    """``category, period, prediction`` for each window, unscaled."""
    return lstm_score_all([model], windows, [Task(model.params, model.scaler)]).select(
        "category", "period", "prediction")


def lstm_fit(series: DataFrame, params: LstmParams, last_train_period: int | None = None):
    """Production fit on windows up to ``last_train_period`` (all if None);
    returns the model and the category encoding it was trained with."""
    encoding = encode_categories(series)
    width = encoding.count()
    windows = sequence_windows(series, params.sequence_length, encoding=encoding)
    if last_train_period is not None:
        windows = windows.filter(F.col("period") <= last_train_period)
    bound = (last_train_period + 1) if last_train_period is not None else 10 ** 9
    scaler = fit_scaler(windows, bound)
    return lstm_train(windows, width, params, scaler), encoding


def lstm_backtest(series: DataFrame, cutoff: int, params: LstmParams, horizon: int = 5,
                  fitted: tuple[LstmModel, DataFrame] | None = None) -> DataFrame:
    """Fit before ``cutoff`` (scalers included) and score train and holdout
    windows one step ahead, as a predictions table.  A model that ``lstm_fit``
    already ``fitted`` on the same periods is used as it is."""
    model, encoding = fitted or lstm_fit(series, params, cutoff - 1)
    windows = sequence_windows(series, params.sequence_length, encoding=encoding)
    windows = windows.filter(F.col("period") < cutoff + horizon)
    return lstm_score_all([model], windows, [Task(params, model.scaler)]).select(
        F.lit(MODEL).alias("model"), "category", "period", period_label("period").alias("period_label"),
        "actual", "prediction",
        F.when(F.col("period") < cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def _forecast_fn(model: LstmModel, horizon: int):
    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            tails = np.asarray(list(pdf["tail"]), dtype=np.float64)
            cats = pdf["cat"].to_numpy()
            out = []
            for step in range(1, horizon + 1):
                value = _predict(model, tails, cats)
                out.append(pd.DataFrame({"category": pdf["category"],
                                         "period": pdf["last_period"] + step,
                                         "step": step, "prediction": value}))
                tails = np.concatenate([tails[:, 1:], value[:, None]], axis=1)
            yield pd.concat(out, ignore_index=True)
    return run


def lstm_forecast(model: LstmModel, encoding: DataFrame, series: DataFrame,
                  horizon: int) -> DataFrame:
    """Recursive forecast of every series ``horizon`` periods past its own
    last period: scale the last ``n`` values, predict, unscale, append.  One
    row per series carries its tail, and all steps run in one pass."""
    n = model.params.sequence_length
    spark = series.sparkSession
    ship_package(spark)
    latest_first = Window.partitionBy("category").orderBy(F.desc("period"))
    tails = (series.withColumn("_rn", F.row_number().over(latest_first)).filter(F.col("_rn") <= n)
             .groupBy("category").agg(F.max("period").alias("last_period"),
                                      F.sort_array(F.collect_list(F.struct("period", "value")))
                                      .alias("_t")))
    tails = tails.select("category", "last_period",
                         F.transform("_t", lambda r: r["value"]).alias("tail")).filter(
        F.size("tail") == n)
    tails = tails.join(encoding.select("category", F.col("category_index").alias("cat")),
                       "category", "left").fillna({"cat": -1})
    out = tails.mapInPandas(_forecast_fn(model, horizon),
                            "category string, period int, step int, prediction double")
    return out.select("category", "period", period_label("period").alias("period_label"),
                      "step", "prediction")


def lstm_grid(**choices) -> list[LstmParams]:
    """All combinations of the given settings, the last name varying fastest."""
    names = list(choices)
    return [LstmParams(**dict(zip(names, combo)))
            for combo in itertools.product(*[choices[n] for n in names])]


def _fold_scalers(windows: DataFrame, lengths: Sequence[int], folds: Sequence[Fold]) -> dict[tuple, Scaler]:
    """Scaling constants of each sequence length and fold, from one job."""
    parts = [standardize_sequences(windows.filter(F.size("history") == n), fold.fold_cutoff).select(
        F.lit(n).alias("n"), F.lit(fold.fold).alias("fold"), "*") for n in lengths for fold in folds]
    return {(r.n, r.fold): Scaler(r.input_mean, r.input_std, r.target_mean, r.target_std)
            for r in reduce(DataFrame.union, parts).collect() if r.input_mean is not None}


def lstm_cv_scores(series: DataFrame, grid: Sequence[LstmParams], folds: Sequence[Fold],
                   h: int = 3) -> DataFrame:
    """Validation RMSE of every setting in every fold, all trained in one job.

    Each fold is scaled on its own training windows.  A fold whose periods leave
    a setting without training or validation windows has no row for it.
    """
    if not folds:
        raise ValueError("no usable cross-validation fold")
    spark = series.sparkSession
    encoding = encode_categories(series)
    lengths = sorted({params.sequence_length for params in grid})
    windows = reduce(DataFrame.union, [sequence_windows(series, n, encoding=encoding) for n in lengths])
    windows = materialize(windows, new_run_dir(spark, "windows"))
    scalers = _fold_scalers(windows, lengths, folds)
    pairs = [(candidate, params, fold) for candidate, params in enumerate(grid, start=1)
             for fold in folds if (params.sequence_length, fold.fold) in scalers]
    scaled = [(params, scalers[params.sequence_length, fold.fold], fold.fold_cutoff)
              for _, params, fold in pairs]
    if not pairs:
        raise ValueError("no cross-validation fold has training windows")
    models = lstm_train_all(windows, encoding.count(),
                            [Task(params, scaler, before=cutoff) for params, scaler, cutoff in scaled])
    scored = lstm_score_all(models, windows, [
        Task(params, scaler, cutoff, cutoff + h) for params, scaler, cutoff in scaled])
    settings = spark.createDataFrame(
        [(number, candidate, fold.fold, fold.fold_cutoff, *asdict(params).values())
         for number, (candidate, params, fold) in enumerate(pairs)],
        "model int, candidate_id int, fold int, fold_cutoff int, sequence_length int, hidden_size int, "
        "learning_rate double, dropout double, epochs int")
    names = ["candidate_id", "fold", "fold_cutoff", "rmse", *asdict(grid[0])]
    return settings.join(scored.groupBy("model").agg(rmse_aggregate()), "model").select(*names)
