"""Time-ordered cross-validation: folds, fold scores and parameter choice.

Fold ``i`` of ``n`` (from 1) cuts at ``cutoff - h * (n - i + 1)`` and
validates on the next ``h`` periods.  Validation windows of different folds
never overlap, so a row belongs to at most one fold: folds are assigned by
an expression, never by joining the series to a fold table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import rmse_aggregate
from panelcast.operators.windows import series_window


@dataclass(frozen=True)
class Fold:
    fold: int
    fold_cutoff: int
    train_rows: int
    valid_rows: int


def fold_cutoffs(cutoff: int, h: int = 3, n: int = 3) -> list[tuple[int, int]]:
    """``(fold, fold_cutoff)`` for folds 1..n."""
    return [(i, cutoff - h * (n - i + 1)) for i in range(1, n + 1)]


def cv_folds(series: DataFrame, cutoff: int, h: int = 3, n: int = 3) -> DataFrame:
    """``fold, fold_cutoff, train_rows, valid_rows`` for folds with both sides
    non-empty; all folds are counted in one aggregate over the series."""
    p = F.col("period")
    aggs = []
    for i, fc in fold_cutoffs(cutoff, h, n):
        aggs.append(F.count_if(p < fc).alias(f"t{i}"))
        aggs.append(F.count_if((p >= fc) & (p < fc + h)).alias(f"v{i}"))
    counts = series.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("fold"), F.lit(fc).alias("fold_cutoff"),
                 F.col(f"t{i}").cast("long").alias("train_rows"),
                 F.col(f"v{i}").cast("long").alias("valid_rows"))
        for i, fc in fold_cutoffs(cutoff, h, n)])
    return (counts.select(F.inline(rows))
            .filter((F.col("train_rows") > 0) & (F.col("valid_rows") > 0)))


def usable_folds(series: DataFrame, cutoff: int, h: int = 3, n: int = 3) -> list[Fold]:
    """The usable folds as a short list on the driver (at most ``n`` rows)."""
    return [Fold(r.fold, r.fold_cutoff, r.train_rows, r.valid_rows)
            for r in cv_folds(series, cutoff, h, n).collect()]


def fold_of(period: Column, folds: Sequence[Fold], h: int) -> tuple[Column, Column]:
    """The fold and fold cutoff whose validation window holds ``period``."""
    fold, fcut = F.lit(None).cast("int"), F.lit(None).cast("int")
    for f in reversed(list(folds)):
        inside = (period >= f.fold_cutoff) & (period < f.fold_cutoff + h)
        fold = F.when(inside, F.lit(f.fold)).otherwise(fold)
        fcut = F.when(inside, F.lit(f.fold_cutoff)).otherwise(fcut)
    return fold, fcut


def rolling_mean_candidates(series: DataFrame, windows: Sequence[int]) -> tuple[DataFrame, list[str]]:
    """Per series row, the mean of the previous ``window`` rows for each
    candidate window (null with fewer rows)."""
    w = series_window(["category"])
    cols = []
    exprs = []
    for k, win in enumerate(windows, start=1):
        name = f"c{k}"
        cols.append(name)
        exprs.append(F.when(F.row_number().over(w) > win,
                            F.avg("value").over(w.rowsBetween(-win, -1))).alias(name))
    return series.select("category", "period", "value", *exprs), cols


def last_k_candidates(series: DataFrame, lags: Sequence[int]) -> tuple[DataFrame, list[str]]:
    """Per series row, the value ``lag`` rows earlier for each candidate."""
    w = series_window(["category"])
    exprs = [F.lag("value", lag).over(w).alias(f"c{k}") for k, lag in enumerate(lags, start=1)]
    return series.select("category", "period", "value", *exprs), [f"c{k}" for k in range(1, len(lags) + 1)]


def cv_fold_scores(candidate_predictions: DataFrame, candidate_cols: Sequence[str],
                   params: Sequence[int], folds: Sequence[Fold], h: int = 3,
                   param_name: str = "window") -> DataFrame:
    """Validation RMSE of each candidate in each fold, categories pooled.

    ``candidate_predictions`` has ``period, value`` and one prediction column
    per candidate; one grouped aggregate scores all candidates and folds.
    """
    fold, fcut = fold_of(F.col("period"), folds, h)
    rows = candidate_predictions.select("value", *candidate_cols,
                                        fold.alias("fold"), fcut.alias("fold_cutoff"))
    rows = rows.filter(F.col("fold").isNotNull())
    stacked = F.array(*[
        F.struct(F.lit(k).alias("candidate_id"), F.lit(p).alias(param_name),
                 F.col(c).alias("prediction"))
        for k, (c, p) in enumerate(zip(candidate_cols, params), start=1)])
    long = rows.select("fold", "fold_cutoff", F.col("value").alias("actual"),
                       F.inline(stacked))
    return (long.filter(F.col("prediction").isNotNull())
            .groupBy("candidate_id", param_name, "fold", "fold_cutoff")
            .agg(rmse_aggregate())
            .select(F.col("candidate_id").cast("int"), F.col(param_name).cast("int"),
                    F.col("fold").cast("int"), F.col("fold_cutoff").cast("int"), "rmse"))


def cv_summary(scores: DataFrame, params: Sequence[str] = ("window",)) -> DataFrame:
    """Unweighted mean of fold RMSEs per candidate, best first."""
    return (scores.groupBy("candidate_id", *params)
            .agg(F.avg("rmse").alias("cv_rmse"), F.count(F.lit(1)).alias("folds"))
            .orderBy(F.asc_nulls_last("cv_rmse"), "candidate_id"))


def best_params(summary: DataFrame, params: Sequence[str] = ("window",)) -> DataFrame:
    """The candidate with the smallest mean CV RMSE; the earlier candidate
    wins a tie and a null score never wins.  Raises when no candidate has a
    score, since then no fold was usable."""
    scored = summary.filter(F.col("cv_rmse").isNotNull())
    best = scored.agg(F.min_by(F.struct("candidate_id", *params, "cv_rmse"),
                               F.struct("cv_rmse", "candidate_id")).alias("b"))
    if scored.limit(1).count() == 0:
        raise ValueError("no usable cross-validation fold: every candidate lacks a score")
    return best.select("b.candidate_id", *[f"b.{p}" for p in params], "b.cv_rmse")


def selected_params(winners: dict[str, DataFrame]) -> DataFrame:
    """Stack the winning rows of several families; absent parameters are null."""
    out = None
    for model, row in winners.items():
        part = row.drop("candidate_id").withColumn("model", F.lit(model))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def standardize_sequences(windows: DataFrame, cutoff: int) -> DataFrame:
    """Scaling constants over training windows only: one mean and population
    deviation over all history cells together, and the same over targets.
    A zero deviation is reported as 1."""
    train = windows.filter(F.col("period") < cutoff)
    cells = train.select(F.explode("history").alias("x"), F.lit(None).cast("double").alias("t"),
                         F.lit(0).alias("w"))
    targets = train.select(F.lit(None).cast("double").alias("x"), F.col("target").alias("t"),
                           F.lit(1).alias("w"))
    both = cells.unionByName(targets)

    def sd(c):
        s = F.stddev_pop(c)
        return F.when(s == 0, F.lit(1.0)).otherwise(s)

    return both.agg(
        F.avg("x").alias("input_mean"), sd("x").alias("input_std"),
        F.avg("t").alias("target_mean"), sd("t").alias("target_std"),
        F.sum("w").cast("long").alias("windows"))
