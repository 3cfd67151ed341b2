"""Forecasts of price-like series with intervals, checked on known values.

The model is that of ``arima.change_models``: an ARMA(1,1) of the changes.  A
forecast error has two parts: the shocks still to come, and what is not known
about the last one, which matters for short series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.arima import MIN_VALUES
from panelcast.models.arima_kernel import fit_many
from panelcast.session import ship_package, task_slots

#: Standard deviations on either side of a forecast that hold 90% of a normal distribution.
WIDTH_90 = 1.645


def error_deviation(phi: float, theta: float, sigma2: float, changes: int, steps: int) -> np.ndarray:
    """Standard deviation of the error of level forecasts 1 to ``steps`` ahead.

    ``changes`` is the number of changes that the forecast knows.  The result
    never falls from one step to the next.
    """
    last_error = (1 + 2 * phi * theta + theta * theta) / (1 - phi * phi)
    for _ in range(changes):
        last_error = 1 + theta * theta - theta * theta / last_error
    powers = phi ** np.arange(steps)
    carried = np.cumsum(powers)
    # A shock moves the level by 1 at once and by (phi + theta) phi^k after k + 1 more steps.
    shocks = 1 + (phi + theta) * np.append(0.0, carried[:-1])
    variance = np.cumsum(shocks ** 2) + (last_error - 1) * carried ** 2
    return np.sqrt(sigma2 * np.maximum.accumulate(variance))


def forecast_levels(series: list[np.ndarray], steps: int) -> list[np.ndarray]:
    """For each series an array of ``steps`` rows: forecast, lower and upper end.

    NaN for series of fewer than ten values.  A series whose changes are all
    equal goes on in the same way, without a margin.
    """
    ahead = np.arange(1, steps + 1)
    found = [np.full((steps, 3), np.nan) for _ in series]
    moving = []
    for i, values in enumerate(series):
        changes = np.diff(values)
        if len(values) < MIN_VALUES:
            continue
        if np.ptp(changes) <= 1e-9 * np.abs(changes).max() + 1e-12 * np.abs(values).max():
            found[i][:] = (values[-1] + ahead * changes.mean())[:, None]
        else:
            moving.append(i)
    for i, fit in zip(moving, fit_many([series[i] for i in moving]) if moving else []):
        level = series[i][-1] + fit["next_diff"] * np.cumsum(fit["phi"] ** (ahead - 1))
        margin = WIDTH_90 * error_deviation(
            fit["phi"], fit["theta"], fit["sigma2"], len(series[i]) - 1, steps)
        found[i] = np.stack([level, level - margin, level + margin], axis=1)
    return found


def forecast_intervals(values: DataFrame, key: str, order: str, value: str, steps: int) -> DataFrame:
    """Forecasts of every series with 90% intervals, and how its last values fared.

    One row per ``key`` and ``step``: ``last_order``, ``prediction``, ``lo_90``,
    ``hi_90``, and ``held``, which tells whether the value of that step among the last ``steps``
    lay inside the interval forecast without them (null if too few values are
    left to forecast from).  A series is fitted in one task, its two fits together.
    """
    spark = values.sparkSession
    ship_package(spark)
    columns = [key, "step", "last_order", "prediction", "lo_90", "hi_90", "held"]

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        levels = pdf[value].to_numpy(dtype="float64")
        ahead, known = forecast_levels([levels, levels[:-steps]], steps)
        rows = pd.DataFrame(ahead, columns=columns[3:6])
        held = pd.array([None] * steps, dtype="boolean")
        if not np.isnan(known).any():
            held[:] = (known[:, 1] <= levels[-steps:]) & (levels[-steps:] <= known[:, 2])
        return rows.assign(**{key: pdf[key].iloc[0], "step": np.arange(1, steps + 1),
                              "last_order": pdf[order].iloc[-1], "held": held})[columns]

    kinds = {name: values.schema[name].dataType.simpleString() for name in (key, order)}
    # Few bytes but much work a series: an explicit count keeps all cores busy.
    spread = values.select(key, order, value).repartition(task_slots(spark), key)
    rows = spread.groupBy(key).applyInPandas(forecast, (
        f"{key} {kinds[key]}, step int, last_order {kinds[order]}, prediction double, "
        "lo_90 double, hi_90 double, held boolean"))
    return rows.select(*[F.when(~F.isnan(name), F.col(name)).alias(name)
                         if name in columns[3:6] else F.col(name) for name in columns])


def interval_coverage(forecasts: DataFrame) -> DataFrame:
    """Per step the share of series whose known value lay inside its interval."""
    return forecasts.filter("held IS NOT NULL").groupBy("step").agg(
        F.count(F.lit(1)).alias("series"), F.avg(F.col("held").cast("double")).alias("share_inside"))
