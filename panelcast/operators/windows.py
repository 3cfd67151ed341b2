"""Row-based window features per series.

Every frame counts rows, not periods: a missing year is skipped over, never
filled.  All features of one call share a single window specification, so
Spark sorts each series once.  A series is one window partition; series are
short (one row per period), so no partition holds more than one series'
periods however many rows the input had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.metrics import EPS
from panelcast.operators.ranking import number_in_order


def series_window(keys: Sequence[str], order: str = "period"):
    return Window.partitionBy(*keys).orderBy(order)


def period_changes(series: DataFrame, keys: Sequence[str] = ("category",),
                   value: str = "value") -> DataFrame:
    """``prev``, ``diff = value - prev`` and ``growth = diff / max(prev, eps)``."""
    w = series_window(keys)
    prev = F.lag(value, 1).over(w)
    return (
        series.select(*keys, "period", value, prev.alias("prev"))
        .withColumn("diff", F.col(value) - F.col("prev"))
        .withColumn("growth", F.col("diff") / F.greatest(F.col("prev"), F.lit(EPS)))
    )


def lag_columns(value: str, n: int, w) -> list[Column]:
    return [F.lag(value, k).over(w).alias(f"lag_{k}") for k in range(1, n + 1)]


def lag_features(series: DataFrame, n: int = 3, keys: Sequence[str] = ("category",),
                 value: str = "value") -> DataFrame:
    """``target`` and ``lag_1..lag_n``; each series' first ``n`` rows are dropped."""
    w = series_window(keys)
    return (
        series.select(*keys, "period", F.col(value).alias("target"),
                      *lag_columns(value, n, w),
                      F.row_number().over(w).alias("_row"))
        .filter(F.col("_row") > n).drop("_row")
    )


def rolling_columns(value: str, n: int, w) -> list[Column]:
    """Mean and population deviation of the previous ``n`` values and
    ``trend = lag_1 - lag_n``."""
    frame = w.rowsBetween(-n, -1)
    return [
        F.avg(value).over(frame).alias("rolling_mean"),
        F.stddev_pop(value).over(frame).alias("rolling_std"),
        (F.lag(value, 1).over(w) - F.lag(value, n).over(w)).alias("trend"),
    ]


def rolling_features(series: DataFrame, n: int = 3, keys: Sequence[str] = ("category",),
                     value: str = "value") -> DataFrame:
    """Rolling statistics of the previous ``n`` values, current row excluded."""
    w = series_window(keys)
    return (
        series.select(*keys, "period", *rolling_columns(value, n, w),
                      F.row_number().over(w).alias("_row"))
        .filter(F.col("_row") > n).drop("_row")
    )


def supervised_features(series: DataFrame, n: int = 3, keys: Sequence[str] = ("category",),
                        value: str = "value") -> DataFrame:
    """Lags and rolling statistics together, as the tree model's features."""
    w = series_window(keys)
    return (
        series.select(*keys, "period", "period_label", F.col(value).alias("target"),
                      *rolling_columns(value, n, w), *lag_columns(value, n, w),
                      F.row_number().over(w).alias("_row"))
        .filter(F.col("_row") > n).drop("_row")
    )


def encode_categories(series: DataFrame, key: str = "category") -> DataFrame:
    """``category, category_index, width``: 0-based positions in ascending
    binary order, no level dropped.

    The distinct keys are numbered range by range, so no task sees them all.
    """
    distinct = series.select(key).filter(F.col(key).isNotNull()).distinct()
    ranked = number_in_order(distinct, [key], "category_index", first=0)
    return ranked.select(key, F.col("category_index").cast("int"), F.lit(ranked.count()).alias("width"))


def sequence_windows(series: DataFrame, n: int = 3, key: str = "category",
                     value: str = "value", encoding: DataFrame | None = None) -> DataFrame:
    """The previous ``n`` values oldest first as ``history``, the ``target``
    and the ``category_index``; each series' first ``n`` rows are dropped."""
    w = series_window([key])
    windows = (
        series.select(key, "period", F.col(value).alias("target"),
                      F.collect_list(value).over(w.rowsBetween(-n, -1)).alias("history"),
                      F.row_number().over(w).alias("_row"))
        .filter(F.col("_row") > n).drop("_row")
    )
    enc = encoding if encoding is not None else encode_categories(series, key)
    enc = enc.select(key, "category_index")
    return windows.join(enc, key, "left").select(
        key, "period", F.col("history").cast("array<double>").alias("history"),
        "target", "category_index")
