"""Keep a panel of observations sound: wrong units, newer figures, late figures
and names in several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.prepare import ID_COLUMNS, identifiers, period_cells
from panelcast.operators.series import category_series
from panelcast.sources.wide import normalize_columns, period_columns

#: How many times larger than both neighbours a figure in the wrong unit is, at least.
UNIT_RATIO = 100.0


def check_units(wide: DataFrame, least_ratio: float = UNIT_RATIO) -> DataFrame:
    """The observations of a wide table, marked where the unit looks wrong.

    A figure is compared with the nearest figures before and after it in its
    wide row that are finite and not 0.  If its size is at least
    ``least_ratio`` times the larger of them, ``neighbour`` holds that size
    and ``ratio`` the quotient; both are null in all other rows.  A row with one
    such figure has nothing to compare it with.  Needs no shuffle: the cells of
    a wide row are compared where they are read.
    """
    df = normalize_columns(wide)
    in_order = sorted(period_columns(df.columns), key=lambda p: p.period)
    known = F.filter(period_cells(df, in_order),
                     lambda cell: cell["value"].isNotNull() & ~F.isnan(cell["value"]))
    rows = df.select(*identifiers(df), known.alias("known"))
    rows = rows.withColumn("usable", F.filter("known", lambda cell: (
        cell["value"] != 0) & (F.abs(cell["value"]) < float("inf"))))

    def size_at(place: Column) -> Column:
        return F.abs(F.get("usable", place)["value"])

    compared = F.transform("usable", lambda cell, i: F.struct(
        cell.alias("cell"), F.greatest(size_at(i - 1), size_at(i + 1)).alias("neighbour")))
    slips = F.filter(compared, lambda c: F.abs(c["cell"]["value"]) / c["neighbour"] >= least_ratio)
    rows = rows.withColumn("slips", slips)
    # Equal figures of one season are neighbours, so no two slips are the same cell.
    marked = F.transform("known", lambda cell: F.struct(
        cell["period_label"].alias("period_label"), cell["period"].alias("period"),
        cell["value"].alias("value"),
        F.get(F.filter("slips", lambda slip: slip["cell"] == cell), F.lit(0))["neighbour"].alias(
            "neighbour")))
    return rows.select(*ID_COLUMNS, F.inline(marked)).withColumn(
        "ratio", F.abs("value") / F.col("neighbour"))


def merge_figures(obs: DataFrame, uploaded: DataFrame, files: DataFrame) -> DataFrame:
    """The panel with the newest figure of every entity, category and period.

    ``obs`` is the panel, as observations or as a wide table with normal column
    names, ``uploaded`` holds observations with a ``file_id`` and
    ``files`` tells when each was received (``received_at``).  A source's
    figure is the sum of its rows.  The file received last wins, of equals the
    one with the larger id, and any file wins over the panel.  Returns the
    keys, ``value``, the ``file_id`` it is from (null: the panel) and
    ``panel_value``.  Rows without an entity or category are left out.
    """
    keys = ["entity", "category", "period"]
    held = category_series(obs, keys[:2], out="panel_value").drop("period_label")
    figures = category_series(uploaded, ["file_id", *keys[:2]]).join(
        files.select("file_id", "received_at"), "file_id")
    newest = figures.groupBy(*keys).agg(
        F.max_by(F.struct("value", "file_id"), F.struct("received_at", "file_id")).alias("newest"))
    return held.join(newest, keys, "full").select(
        *keys, F.coalesce("newest.value", "panel_value").alias("value"), "newest.file_id", "panel_value")


def complete_season(totals: DataFrame, last: int) -> DataFrame:
    """What each category's partly reported ``last`` period will reach.

    ``totals`` has one ``total`` per entity, category and period.  Entities that
    have reported both periods tell the growth since the period before; it is
    applied to that period's sum, and what newcomers reported is added.  One row
    per category with a total in the period before: ``previous`` and
    ``reported`` sums, the entities counted then (``markets``) and in both
    (``matched``), and ``estimate``, null where there is no growth to go by.
    """
    def total_of(period: int) -> Column:
        return F.max(F.when(F.col("period") == period, F.col("total")))

    markets = totals.filter(F.col("period").isin(last - 1, last)).groupBy("category", "entity").agg(
        total_of(last - 1).alias("before"), total_of(last).alias("now"))
    both = F.col("before").isNotNull() & F.col("now").isNotNull()
    sums = markets.groupBy("category").agg(
        F.sum("before").alias("previous"), F.coalesce(F.sum("now"), F.lit(0.0)).alias("reported"),
        F.count("before").alias("markets"), F.count(F.when(both, 1)).alias("matched"),
        F.sum(F.when(both, F.col("before"))).alias("matched_before"),
        F.sum(F.when(both, F.col("now"))).alias("matched_now"),
        F.coalesce(F.sum(F.when(F.col("before").isNull(), F.col("now"))), F.lit(0.0)).alias("new"))
    grown = F.col("matched_now") * (F.col("previous") / F.col("matched_before")) + F.col("new")
    return sums.filter("markets > 0").select(
        "category", F.lit(last).cast("int").alias("period"), "previous", "reported", "markets",
        "matched", F.when(F.col("matched_before") != 0, grown).alias("estimate"))


def with_estimates(totals: DataFrame, estimates: DataFrame) -> DataFrame:
    """One series per category from ``totals``, with the ``estimates`` that there are."""
    series = category_series(totals, value="total")
    known = estimates.select("category", "period", "estimate")
    return series.join(known, ["category", "period"], "left").select(
        "category", "period", "period_label", F.coalesce("estimate", "value").alias("value"))


def plain_name(name: str) -> str:
    """Letters and digits of a name, without case and accents; '&' reads 'and'."""
    text = unicodedata.normalize("NFD", name).lower().replace("&", "and")
    return "".join(c for c in text if unicodedata.category(c)[0] in "LN")


def propose_aliases(wide: DataFrame) -> DataFrame:
    """Other spellings of names, each with the spelling that most rows use.

    Names belong together if their ``plain_name`` is equal; names without letters
    and digits are left out.  Returns ``alias``, ``canonical`` and the ``rows``
    that use the alias.  Only distinct names are compared, not rows.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    names = normalize_columns(wide).filter(F.col("entity").isNotNull()).groupBy(
        F.col("entity").alias("alias")).agg(F.count(F.lit(1)).alias("rows"))
    spellings = Window.partitionBy("plain").orderBy(F.desc("rows"), "alias")
    return names.withColumn("plain", plain("alias")).filter("plain <> ''").withColumn(
        "canonical", F.first("alias").over(spellings)).filter("alias <> canonical").select(
        "alias", "canonical", "rows")
