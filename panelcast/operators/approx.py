"""Approximate aggregates for dashboards over very many entities.

Both are mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so they aggregate partially on the map side and never
gather a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, column: str, rsd: float = 0.02,
                       out: str = "entities") -> DataFrame:
    """Estimated distinct non-null ``column`` values per non-null ``key``."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.approx_count_distinct(column, rsd).cast("long").alias(out)))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     names: Sequence[str], keys: Sequence[str] = (),
                     accuracy: int = 10000, count_name: str = "series") -> DataFrame:
    """Approximate quantiles of ``column`` (nulls dropped) per group, with the
    exact row count; rank error is at most ``1 / accuracy`` of the count."""
    rows = df.filter(F.col(column).isNotNull())
    q = F.percentile_approx(column, list(probabilities), accuracy)
    grouped = rows.groupBy(*keys) if keys else rows
    agg = grouped.agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(*keys, count_name,
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
