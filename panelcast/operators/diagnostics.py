"""Why a series is hard to forecast: seven statistics per series.

One window pass adds the previous value and the previous change, unless the
series come with their earlier values (``value_1``, ``value_2``); one grouped
aggregate then computes all statistics.  The same code serves the
category series and the entity x category panel; only ``keys`` differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import EPS
from panelcast.operators.windows import series_window

DIAGNOSTIC_COLUMNS = ["mean_value", "std_value", "coef_variation", "mean_abs_change",
                      "mean_abs_growth_pct", "lag1_autocorr", "sign_changes"]


def _with_changes(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    if f"{value}_2" in series.columns:
        prev, prev2 = F.col(f"{value}_1"), F.col(f"{value}_2")
    else:
        w = series_window(keys)
        prev, prev2 = F.lag(value, 1).over(w), F.lag(value, 2).over(w)
    return series.select(
        *keys, F.col(value).alias("_y"), prev.alias("_prev"),
        (F.col(value) - prev).alias("_d"), (prev - prev2).alias("_prev_d"))


def _autocorr():
    """Pearson correlation of consecutive pairs; null under 3 rows or when
    either side of the pairs is constant."""
    y_paired = F.when(F.col("_prev").isNotNull(), F.col("_y"))
    corr = F.try_divide(F.covar_pop("_prev", "_y"),
                        F.stddev_pop("_prev") * F.stddev_pop(y_paired))
    return F.when(F.count(F.lit(1)) > 2, corr)


def _sign_changes():
    return F.count_if(F.signum("_d") != F.signum("_prev_d")).cast("long")


def series_diagnostics(series: DataFrame, keys: Sequence[str] = ("category",),
                       value: str = "value", order: bool = True) -> DataFrame:
    """``mean_value, std_value, coef_variation, mean_abs_change,
    mean_abs_growth_pct, lag1_autocorr, sign_changes`` per series.

    With ``order`` the result is sorted most variable first; leave it off for
    the many-series panel, where a global sort would be a wasted shuffle.
    """
    keys = list(keys)
    growth = F.col("_d") / F.greatest(F.col("_prev"), F.lit(EPS))
    stats = _with_changes(series, keys, value).groupBy(*keys).agg(
        F.avg("_y").alias("mean_value"),
        F.stddev_pop("_y").alias("std_value"),
        F.coalesce(F.avg(F.abs("_d")), F.lit(0.0)).alias("mean_abs_change"),
        F.coalesce(F.lit(100.0) * F.avg(F.abs(growth)), F.lit(0.0)).alias("mean_abs_growth_pct"),
        _autocorr().alias("lag1_autocorr"),
        _sign_changes().alias("sign_changes"),
    ).withColumn("coef_variation",
                 F.col("std_value") / F.greatest(F.col("mean_value"), F.lit(EPS)))
    out = stats.select(*keys, *DIAGNOSTIC_COLUMNS)
    if order:
        out = out.orderBy(F.desc("coef_variation"), *keys)
    return out


def lag1_autocorrelation(series: DataFrame, keys: Sequence[str] = ("category",),
                         value: str = "value") -> DataFrame:
    """Lag-one autocorrelation per series as the correlation of consecutive pairs."""
    keys = list(keys)
    return _with_changes(series, keys, value).groupBy(*keys).agg(
        _autocorr().alias("lag1_autocorr"))


def trend_sign_changes(series: DataFrame, keys: Sequence[str] = ("category",),
                       value: str = "value") -> DataFrame:
    """How often the sign (-1, 0, 1) of consecutive changes differs."""
    keys = list(keys)
    return _with_changes(series, keys, value).groupBy(*keys).agg(
        _sign_changes().alias("sign_changes"))


def riskiest_series(diagnostics: DataFrame, key: str = "category") -> DataFrame:
    """One row: ``hardest`` has the largest variation (larger growth, then
    the smaller name, break ties); ``most_volatile`` has the largest mean
    absolute growth (the smaller name breaks ties).

    ``min_by`` over a struct of negated statistics and the name gives both
    rankings in one aggregate, without a sort.
    """
    d = diagnostics.filter(F.col(key).isNotNull())
    return d.agg(
        F.min_by(key, F.struct(-F.col("coef_variation"), -F.col("mean_abs_growth_pct"),
                               F.col(key))).alias("hardest"),
        F.min_by(key, F.struct(-F.col("mean_abs_growth_pct"), F.col(key))).alias("most_volatile"),
    )
