"""Profiles of the panel: counts, totals, shares, rankings and entity summaries.

All are grouped aggregates with map-side partial aggregation, so a hot
entity or category is reduced before the shuffle.  Rankings use a window
partitioned by category over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import period_label
from panelcast.functions.metrics import EPS
from panelcast.operators.prepare import sums_by_key, sums_by_period


def category_counts(wide: DataFrame, column: str = "category") -> DataFrame:
    """Wide rows per non-null category, most frequent first."""
    return (wide.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("category"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), "category"))


def dimension_values(obs: DataFrame, dimensions=("entity", "category")) -> DataFrame:
    """``dimension, value``: sorted distinct non-null values of each dimension.

    One pass: each row is exploded into one (dimension, value) pair per
    dimension, then a single distinct.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    return (obs.select(F.inline(pairs)).filter(F.col("value").isNotNull())
            .distinct().orderBy("dimension", "value"))


def incomplete_entities(obs: DataFrame, expected: int) -> DataFrame:
    """Entity and non-null category pairs whose row count is not ``expected``."""
    return (obs.filter(F.col("category").isNotNull())
            .groupBy("entity", "category")
            .agg(F.count(F.lit(1)).alias("observations"))
            .filter(F.col("observations") != expected))


def duplicate_wide_keys(wide: DataFrame, entity: str = "entity",
                        category: str = "category") -> DataFrame:
    """Keys delivered in more than one wide row: ``copies`` is the row count,
    ``versions`` the number of distinct rows over all columns (null equals
    null, NaN equals NaN; a null category is its own key).

    The repeated keys are found first from the two key columns alone; only
    rows of those keys are then grouped over every column, so the wide rows
    of the (usually few) repeated keys are the only full rows shuffled.
    """
    key_cols = [F.col(entity).alias("_e"), F.col(category).alias("_c")]
    repeated = (wide.select(*key_cols).groupBy("_e", "_c")
                .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))
    cond = wide[entity].eqNullSafe(repeated["_e"]) & wide[category].eqNullSafe(repeated["_c"])
    rows = wide.join(repeated, cond, "left_semi")
    versions = rows.groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("_n"))
    counted = (versions.groupBy(F.col(entity).alias("_e"), F.col(category).alias("_c"))
               .agg(F.count(F.lit(1)).alias("versions")))
    return (repeated.join(counted, repeated["_e"].eqNullSafe(counted["_e"])
                          & repeated["_c"].eqNullSafe(counted["_c"]), "inner")
            .select(repeated["_e"].alias("entity"), repeated["_c"].alias("category"),
                    F.col("copies"), F.col("versions")))


def entity_totals(obs: DataFrame) -> DataFrame:
    """All-time total per entity, null categories included, largest first."""
    return (obs.groupBy("entity").agg(F.sum("value").alias("total"))
            .orderBy(F.desc("total"), "entity"))


def entity_period_totals(obs: DataFrame) -> DataFrame:
    """Total per entity and period (all categories)."""
    return (obs.groupBy("entity", "period").agg(F.sum("value").alias("total"))
            .select("entity", "period", period_label("period").alias("period_label"), "total"))


def entity_category_period_totals(table: DataFrame, earlier: int = 0) -> DataFrame:
    """Total per entity, non-null category and period: the entity-level panel.

    ``table`` holds observations or, which takes far less memory, is a wide table
    with normal column names.  ``total_1`` and so on are the ``earlier`` totals of
    the series.
    """
    return (sums_by_period(table.filter(F.col("category").isNotNull()), ["entity", "category"],
                           out="total", earlier=earlier)
            .select("entity", "category", "period", period_label("period").alias("period_label"),
                    "total", *[f"total_{k}" for k in range(1, earlier + 1)]))


def category_entity_timeline(obs: DataFrame, category: str) -> DataFrame:
    """Entity and period totals for one category (exact match)."""
    return entity_period_totals(obs.filter(F.col("category") == F.lit(category)))


def entity_category_share(table: DataFrame) -> DataFrame:
    """Each category's share of its entity's total, from observations or a wide table.

    The entity total (null categories included) comes from a window over the
    entity's already-aggregated rows, so no join is needed:
    ``share = category_total / max(entity_total, eps)``.
    """
    per_pair = sums_by_key(table, ["entity", "category"], "category_total")
    with_total = per_pair.withColumn(
        "entity_total", F.sum("category_total").over(Window.partitionBy("entity")))
    return (with_total.filter(F.col("category").isNotNull())
            .withColumn("share", F.col("category_total")
                        / F.greatest(F.col("entity_total"), F.lit(EPS)))
            .select("entity", "category", "category_total", "entity_total", "share"))


def top_entities(shares: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest entities per category by category total; ties by name.

    Spark plans the rank filter as a per-partition group limit before the
    window, so only ``k`` rows per category survive the sort.
    """
    w = Window.partitionBy("category").orderBy(F.desc("category_total"), F.asc("entity"))
    return (shares.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("category", "rank", "entity", "category_total", "entity_total", "share"))


def _growth_pct(start, end, years):
    ratio = F.try_divide(end, start)
    rate = F.lit(100.0) * (F.pow(ratio, F.lit(1.0) / F.greatest(years, F.lit(1))) - F.lit(1.0))
    return F.when((start != 0) & (ratio >= 0), F.round(rate, 2))


def entity_profile(table: DataFrame) -> DataFrame:
    """Per entity: dominant category, total, period range, chronological and
    min-to-max growth rates (``cagr_pct``, ``range_cagr_pct``), latest and
    peak yearly totals.  Growth is rounded half-up to 2 places and null when
    the start is zero or the ratio is negative.

    ``table`` holds observations or is a wide table.  It is read twice; give a
    saved table of ``combine_rows`` where it is large.
    """
    yearly = (sums_by_period(table, ["entity"], out="y")
              .groupBy("entity").agg(
                  F.sum("y").alias("total"),
                  F.min("period").alias("first_period"),
                  F.max("period").alias("last_period"),
                  F.min_by("y", "period").alias("first_value"),
                  F.max_by("y", "period").alias("recent_value"),
                  F.min("y").alias("low_value"),
                  F.max("y").alias("peak_value")))
    dominant = (sums_by_key(table, ["entity", "category"], "ct")
                .filter(F.col("category").isNotNull())
                .groupBy("entity").agg(
                    F.min_by("category", F.struct(-F.col("ct"), F.col("category")))
                    .alias("dominant_category")))
    years = F.col("last_period") - F.col("first_period")
    return yearly.join(dominant, "entity", "left").select(
        "entity", "dominant_category", "total", "first_period", "last_period",
        _growth_pct(F.col("first_value"), F.col("recent_value"), years).alias("cagr_pct"),
        _growth_pct(F.col("low_value"), F.col("peak_value"), years).alias("range_cagr_pct"),
        "recent_value", "peak_value")
