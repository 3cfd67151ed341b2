"""Jobs that keep the panel sound, each a function of ``(spark, data_dir)``.

Tables that a job writes lie below a new folder in the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.intervals import forecast_intervals as intervals_of, interval_coverage
from panelcast.operators import upkeep
from panelcast.operators.profile import entity_category_period_totals
from panelcast.plans.panel import Panel
from panelcast.session import materialize, write_parts
from panelcast.sources.tables import balanced
from panelcast.sources.uploads import parse_uploads
from panelcast.sources.wide import normalize_columns

PRICE_STEPS = 8


def quarantine_unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures about 1000 times too large; all others are written as ``sound`` observations.

    One pass over the wide table writes both, split by ``outcome``.
    """
    panel = Panel(spark, data_dir)
    checked = upkeep.check_units(panel.wide).withColumn(
        "outcome", F.when(F.col("ratio").isNull(), "sound").otherwise("quarantined"))
    write_parts(checked, panel.path("checked-units"), "outcome", 2)
    written = spark.read.schema(checked.schema).parquet(panel.path("checked-units"))
    return written.filter("outcome = 'quarantined'").select(
        "entity", "category", "period", "value", "neighbour", "ratio")


def merge_uploads_into_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel brought up to date with all uploaded files, written as a table.

    Rejected files are written with their reason, beside the uploaded observations.
    """
    panel = Panel(spark, data_dir)
    files = panel.table("upload_files")
    uploaded, _ = parse_uploads(balanced(files), panel.path("uploads"))
    return materialize(upkeep.merge_figures(normalize_columns(panel.wide), uploaded, files), panel.path("merged-panel"))


def complete_late_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each category's partly reported last season will reach.

    The category series are written with the estimates in place of the sums so far.
    """
    panel = Panel(spark, data_dir)
    totals = materialize(entity_category_period_totals(panel.canonical_wide), panel.path("totals"))
    last = totals.agg(F.max("period")).first()[0]
    if last is None:
        raise ValueError("no observations: there is no last season")
    estimates = materialize(upkeep.complete_season(totals, last), panel.path("estimates"))
    upkeep.with_estimates(totals, estimates).write.mode("errorifexists").parquet(
        panel.path("completed-series"))
    return estimates


def price_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price series eight weeks ahead with 90% intervals.

    How often such intervals hold is written per step, from the last eight known prices.
    """
    panel = Panel(spark, data_dir)
    prices = panel.table("price_history").filter(F.abs("price") < float("inf")).distinct()
    forecasts = materialize(intervals_of(prices, "series_id", "week", "price", PRICE_STEPS),
                            panel.path("price-forecasts"))
    interval_coverage(forecasts).write.mode("errorifexists").parquet(panel.path("interval-coverage"))
    return forecasts.select("series_id", "step", F.date_add("last_order", F.col("step") * 7).alias(
        "week"), "prediction", "lo_90", "hi_90")


def propose_entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries delivered under several spellings, as a proposed alias list."""
    return upkeep.propose_aliases(Panel(spark, data_dir).wide)
