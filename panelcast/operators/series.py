"""Series per key, the holdout cutoff, train/test labels and the period axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.operators.common import scalar
from panelcast.operators.prepare import sums_by_period


def category_series(obs: DataFrame, keys: Sequence[str] = ("category",),
                    value: str = "value", out: str = "value") -> DataFrame:
    """Sum ``value`` over all other columns into one series per key and period.

    ``obs`` may also be a wide table with normal column names.

    Rows with a null key are dropped; keys are compared exactly.  The
    aggregation is partial on the map side, so a key holding a large share
    of the rows costs no more than any other.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        sums_by_period(obs.filter(not_null), keys, value, out)
        .select(*keys, "period", period_label("period").alias("period_label"), out)
    )


def holdout_cutoff(series: DataFrame, horizon: int = 5) -> DataFrame:
    """One row: ``last_period``, ``cutoff = last_period - horizon + 1``, ``horizon``."""
    return series.agg(F.max("period").alias("last_period")).select(
        "last_period",
        (F.col("last_period") - F.lit(horizon) + F.lit(1)).cast("int").alias("cutoff"),
        F.lit(horizon).cast("int").alias("horizon"),
    )


def cutoff_value(series: DataFrame, horizon: int = 5) -> int:
    """The holdout cutoff as a Python integer (one scalar to the driver)."""
    value = scalar(holdout_cutoff(series, horizon), "cutoff")
    if value is None:
        raise ValueError("no series rows: the holdout cutoff is undefined")
    return int(value)


def period_range(series: DataFrame) -> tuple[int, int]:
    """Smallest and largest period of the series."""
    row = series.agg(F.min("period"), F.max("period")).first()
    if row is None or row[0] is None:
        raise ValueError("no series rows")
    return int(row[0]), int(row[1])


def split_by_period(series: DataFrame, cutoff: int, horizon: int = 5) -> DataFrame:
    """Label ``train`` before the cutoff and ``test`` in the holdout window;
    later rows are dropped."""
    p = F.col("period")
    split = (F.when(p < cutoff, F.lit("train"))
             .when((p >= cutoff) & (p < cutoff + horizon), F.lit("test")))
    return series.withColumn("split", split).filter(F.col("split").isNotNull())


def exchange_frame(series: DataFrame, cutoff: int, key: str = "category") -> DataFrame:
    """Pre-cutoff rows as ``unique_id, ds, y`` with ``ds`` the 1 January of
    the period, the layout an outside forecaster takes."""
    return series.filter(F.col("period") < cutoff).select(
        F.col(key).alias("unique_id"),
        F.make_date(F.col("period"), F.lit(1), F.lit(1)).alias("ds"),
        F.col("value").alias("y"),
    )


def available_periods(series: DataFrame, ahead: int = 8) -> DataFrame:
    """Distinct observed periods (``history``) and the next ``ahead`` periods
    after the last one (``forecast``)."""
    history = series.select("period").distinct().withColumn("kind", F.lit("history"))
    future = series.agg(F.max("period").alias("last")).select(
        F.explode(F.sequence(F.col("last") + 1, F.col("last") + ahead)).alias("period")
    ).withColumn("kind", F.lit("forecast"))
    return history.unionByName(future)


def period_labels(periods: DataFrame) -> DataFrame:
    """``period, label`` for each distinct period."""
    return periods.select("period").distinct().select(
        "period", period_label("period").alias("label"))
