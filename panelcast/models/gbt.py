"""One global gradient-boosted tree regressor over all series.

Features per series row are the category, the period, the previous ``n``
values, their mean and population deviation, and ``lag_1 - lag_n``; the target
is the level.  Each category can be split from all others; an unseen one is
like none.  Trees are grown from histograms, so rows dealt over several tasks
give the same trees, and all settings and folds of a tuning run are trained in
one Spark job.

Tuning uses time-ordered folds: train before the fold cutoff, validate on the
next periods.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.functions.metrics import rmse_aggregate
from panelcast.models.gbt_kernel import BINS, Forest, Growth, grow
from panelcast.models.training import add_over_tasks, gives_result, rows_by_model, train_models, uses
from panelcast.operators.tuning import Fold
from panelcast.operators.windows import encode_categories, supervised_features
from panelcast.session import materialize, new_run_dir, ship_package

MODEL = "GBT"
SEED = 42
#: Inputs besides the lags: period, rolling mean and deviation, trend.
_OTHER_INPUTS = 4


@dataclass(frozen=True)
class TreeParams:
    n_lags: int = 5
    n_estimators: int = 300
    max_depth: int = 2
    learning_rate: float = 0.08
    subsample: float = 0.9
    colsample_bytree: float = 0.9
    min_child_weight: int = 1


@dataclass(frozen=True)
class TreeModel:
    """A forest, its settings and the ``category, category_index`` table it was trained with."""

    params: TreeParams
    forest: Forest
    encoding: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` of ``features`` with a column ``prediction``."""
        ship_package(rows.sparkSession)
        indexed = _with_index(rows, self.encoding).withColumn("inputs", _inputs(self.params.n_lags))
        return indexed.withColumn("prediction", _predictor(self.forest)("inputs", "category_index")).drop(
            "inputs", "category_index")


def parameter_grid(**choices: Sequence) -> list[TreeParams]:
    """All combinations of the given choices, the last name varying fastest."""
    names = list(choices)
    return [TreeParams(**dict(zip(names, combo)))
            for combo in itertools.product(*[choices[n] for n in names])]


def features(series: DataFrame, n_lags: int) -> DataFrame:
    """Supervised rows with the tree features (first ``n_lags`` rows of each
    series dropped)."""
    return supervised_features(series, n_lags)


def _inputs(n_lags: int) -> Column:
    names = ["period", *[f"lag_{k}" for k in range(1, n_lags + 1)], "rolling_mean", "rolling_std", "trend"]
    return F.array(*[F.col(name).cast("double") for name in names])


def _with_index(rows: DataFrame, encoding: DataFrame) -> DataFrame:
    indexed = rows.join(encoding.select("category", "category_index"), "category", "left")
    return indexed.withColumn("category_index", F.coalesce("category_index", F.lit(-1)).cast("long"))


def _matrix(inputs: pa.Array) -> np.ndarray:
    return inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)


def _predictor(forest: Forest) -> Callable:
    @F.arrow_udf("double")
    def predict(inputs: pa.Array, category: pa.Array) -> pa.Array:
        if not len(inputs):
            return pa.array([], pa.float64())
        return pa.array(forest.predict(_matrix(inputs), category.to_numpy(zero_copy_only=False)))
    return predict


@dataclass(frozen=True)
class Task:
    """A model's part in a job: the rows with its lags in a range of periods."""

    params: TreeParams
    first: int | None = None
    before: int | None = None

    @property
    def uses(self) -> Column:
        return uses(F.size("inputs"), self.params.n_lags + _OTHER_INPUTS, self.first, self.before)


def _training_rows(series: DataFrame, encoding: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Inputs and target of every series row, for each number of lags."""
    parts = [features(series, n).select("category", "period", "target", _inputs(n).alias("inputs"))
             for n in lags]
    return _with_index(reduce(DataFrame.union, parts), encoding).withColumn(
        "row_key", F.xxhash64("category", "period"))


def _cut_points(rows: DataFrame, tasks: Sequence[Task]) -> dict[tuple[int, int | None], list[np.ndarray]]:
    """Thresholds of every input, by number of lags and end of the training rows."""
    spans = {(task.params.n_lags, task.before): task for task in tasks}
    cells = rows_by_model(rows, [task.uses for task in spans.values()]).select(
        "model", F.posexplode("inputs").alias("input", "value"))
    shares = [i / BINS for i in range(1, BINS)]
    found = cells.groupBy("model", "input").agg(
        F.percentile_approx("value", shares, 10_000).alias("cuts")).orderBy("model", "input").collect()
    cuts: list[list[np.ndarray]] = [[] for _ in spans]
    for row in found:
        cuts[row.model].append(np.unique(row.cuts))
    return dict(zip(spans, cuts))


def _grow_fn(tasks: Sequence[Task], cuts: dict, width: int, shared: bool) -> Callable:
    """Grow the forests whose rows are here or, if ``shared``, all of them with all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        # Sorted, so that sums do not depend on the order in which rows arrive.
        table = pa.Table.from_batches(held).sort_by(
            [("model", "ascending"), ("row_key", "ascending")]) if held else None
        numbers = table["model"].to_numpy() if held else np.empty(0, np.int32)
        for number in range(len(tasks)) if shared else np.unique(numbers).tolist():
            params = tasks[number].params
            inputs = params.n_lags + _OTHER_INPUTS
            x, category = np.empty((0, inputs)), np.empty(0, np.int64)
            target, keys = np.empty(0), np.empty(0, np.int64)
            first, end = np.searchsorted(numbers, [number, number + 1])
            if end > first:
                rows = table.slice(first, end - first)
                x = _matrix(rows["inputs"].combine_chunks())
                category, target, keys = (rows[n].to_numpy() for n in ("category_index", "target", "row_key"))
            forest = grow(x, category, target, keys, width, cuts[params.n_lags, tasks[number].before], Growth(
                params.n_estimators, params.max_depth, params.learning_rate, params.subsample,
                params.colsample_bytree, params.min_child_weight, SEED), *[add_over_tasks][:shared])
            if gives_result(shared):
                yield pa.RecordBatch.from_pydict({
                    "model": pa.array([number], pa.int32()), "base": [forest.base],
                    "split": [forest.split.ravel()], "threshold": [forest.threshold.ravel()],
                    "leaf": [forest.leaf.ravel()]})
    return run


FOREST_COLUMNS = "base double, split array<long>, threshold array<double>, leaf array<double>"


def forest_of(row, params: TreeParams) -> Forest:
    """The forest stored in a row of ``FOREST_COLUMNS``."""
    return Forest(row.base, *[np.asarray(values).reshape(params.n_estimators, -1)
                              for values in (row.split, row.threshold, row.leaf)])


def _fit_all(rows: DataFrame, encoding: DataFrame, tasks: Sequence[Task]) -> list[TreeModel]:
    cuts = _cut_points(rows, tasks)
    found = train_models(rows_by_model(rows, [task.uses for task in tasks]), len(tasks),
                         partial(_grow_fn, tasks, cuts, encoding.count()), f"model int, {FOREST_COLUMNS}")
    return [TreeModel(task.params, forest_of(row, task.params), encoding) for task, row in zip(tasks, found)]


def fit(series: DataFrame, params: TreeParams, before: int | None = None) -> TreeModel:
    """Fit on the feature rows with ``period < before`` (all rows if None)."""
    spark = series.sparkSession
    encoding = materialize(encode_categories(series), new_run_dir(spark, "encoding"))
    rows = materialize(_training_rows(series, encoding, [params.n_lags]), new_run_dir(spark, "tree-rows"))
    return _fit_all(rows, encoding, [Task(params, before=before)])[0]


def gbt_backtest(series: DataFrame, cutoff: int, params: TreeParams,
                 horizon: int = 5) -> DataFrame:
    """Fit before ``cutoff`` and score train and holdout rows one step ahead
    (each row's features use the true earlier values)."""
    scored = fit(series, params, cutoff).transform(
        features(series, params.n_lags).filter(F.col("period") < cutoff + horizon))
    return scored.select(
        F.lit(MODEL).alias("model"), "category", "period", "period_label",
        F.col("target").alias("actual"), "prediction",
        F.when(F.col("period") < cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def _score_fn(forests: Sequence[Forest]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["model"].to_numpy()
            for number in np.unique(numbers).tolist():
                rows = batch.filter(pa.array(numbers == number))
                predicted = forests[number].predict(_matrix(rows["inputs"]), rows["category_index"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [rows["model"], rows["target"], pa.array(predicted)], ["model", "actual", "prediction"])
    return run


def gbt_cv_scores(series: DataFrame, grid: Sequence[TreeParams], folds: Sequence[Fold],
                  h: int = 3) -> DataFrame:
    """Validation RMSE of every candidate in every fold (categories pooled), all
    trained in one job.  A fold whose periods leave a candidate without rows on
    either side has no row for it."""
    if not folds:
        raise ValueError("no usable cross-validation fold")
    spark = series.sparkSession
    encoding = materialize(encode_categories(series), new_run_dir(spark, "encoding"))
    lags = sorted({params.n_lags for params in grid})
    rows = materialize(_training_rows(series, encoding, lags), new_run_dir(spark, "tree-rows"))
    starts = {r.size - _OTHER_INPUTS: r.first for r in rows.groupBy(F.size("inputs").alias("size")).agg(
        F.min("period").alias("first")).collect()}
    pairs = [(candidate, params, fold) for candidate, params in enumerate(grid, start=1) for fold in folds
             if starts.get(params.n_lags, fold.fold_cutoff) < fold.fold_cutoff]
    if not pairs:
        raise ValueError("no cross-validation fold has training rows")
    models = _fit_all(rows, encoding, [Task(params, before=fold.fold_cutoff) for _, params, fold in pairs])
    valid = rows_by_model(rows, [Task(params, fold.fold_cutoff, fold.fold_cutoff + h).uses
                                 for _, params, fold in pairs])
    scored = valid.mapInArrow(_score_fn([model.forest for model in models]),
                              "model int, actual double, prediction double")
    settings = spark.createDataFrame(
        [(number, candidate, fold.fold, fold.fold_cutoff, *asdict(params).values())
         for number, (candidate, params, fold) in enumerate(pairs)],
        "model int, candidate_id int, fold int, fold_cutoff int, n_lags int, n_estimators int, max_depth int, "
        "learning_rate double, subsample double, colsample_bytree double, min_child_weight int")
    names = ["candidate_id", "fold", "fold_cutoff", "rmse", *asdict(grid[0])]
    return settings.join(scored.groupBy("model").agg(rmse_aggregate()), "model").select(*names)


def _forecast_fn(forest: Forest, horizon: int) -> Callable:
    """All steps of each series: its tail moves on by its own predictions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tail, category = _matrix(batch["tail"]), batch["category_index"].to_numpy()
            last = batch["last_period"].to_numpy()
            for step in range(1, horizon + 1):
                period = last + step
                inputs = np.column_stack([period, tail[:, ::-1], tail.mean(axis=1), tail.std(axis=1),
                                          tail[:, -1] - tail[:, 0]])
                predicted = forest.predict(inputs, category)
                yield pa.RecordBatch.from_arrays(
                    [batch["category"], pa.array(period, pa.int32()),
                     pa.array(np.full(len(period), step), pa.int32()), pa.array(predicted)],
                    ["category", "period", "step", "prediction"])
                tail = np.column_stack([tail[:, 1:], predicted])
    return run


def gbt_forecast(model: TreeModel, series: DataFrame, horizon: int) -> DataFrame:
    """Recursive forecast of every series ``horizon`` periods past its own
    last period; all steps run in one pass over the tails of the series.  A
    series shorter than the model's lags gets no forecast."""
    n = model.params.n_lags
    ship_package(series.sparkSession)
    latest_first = Window.partitionBy("category").orderBy(F.desc("period"))
    tails = (series.withColumn("_rn", F.row_number().over(latest_first))
             .filter(F.col("_rn") <= n)
             .groupBy("category")
             .agg(F.max("period").alias("last_period"),
                  F.sort_array(F.collect_list(F.struct("period", "value"))).alias("_tail")))
    tails = tails.filter(F.size("_tail") == n).select(
        "category", "last_period", F.transform("_tail", lambda s: s["value"].cast("double")).alias("tail"))
    out = _with_index(tails, model.encoding).mapInArrow(
        _forecast_fn(model.forest, horizon), "category string, period int, step int, prediction double")
    return out.select("category", "period", period_label("period").alias("period_label"),
                      "step", "prediction")
