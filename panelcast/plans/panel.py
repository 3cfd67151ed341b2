"""The inputs of one job over a data folder, each built at most once.

``obs`` is lazy; ``series`` is small (categories x periods) and is written
once to shared storage when a job needs it more than once, so the wide table
is scanned a single time per job.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.prepare import canonicalize_entities, combine_rows, load_observations
from panelcast.operators.series import category_series
from panelcast.session import materialize, new_run_dir
from panelcast.sources.tables import balanced, read_table
from panelcast.sources.wide import normalize_columns

WIDE_TABLE = "consumption_wide"
HORIZON = 5


class Panel:
    """Lazily built inputs of the panel jobs over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                 wide_table: str = WIDE_TABLE, spread: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.horizon = horizon
        self.wide_table = wide_table
        self.spread = spread

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, "run")

    def path(self, name: str) -> str:
        return os.path.join(self.run_dir, name)

    @cached_property
    def wide(self) -> DataFrame:
        """The wide table; with ``spread``, dealt over all cores first, which
        helps a small table stored in one piece."""
        wide = self.table(self.wide_table)
        return balanced(wide) if self.spread else wide

    @cached_property
    def obs(self) -> DataFrame:
        return load_observations(self.wide)

    @cached_property
    def sums(self) -> DataFrame:
        """The wide table with one row per entity and category, written once and read back."""
        return materialize(combine_rows(self.wide), self.path("sums"))

    @cached_property
    def canonical_wide(self) -> DataFrame:
        """The wide table with normal column names and canonical entity names."""
        return canonicalize_entities(normalize_columns(self.wide), self.table("entity_aliases"))

    @cached_property
    def canonical_obs(self) -> DataFrame:
        """Observations with canonical entity names.  The aliases are applied
        to the wide rows, before the unpivot, so the join probes one row per
        wide row instead of one per period cell; the result is the same."""
        return load_observations(self.canonical_wide)

    @cached_property
    def series_lazy(self) -> DataFrame:
        return category_series(self.obs)

    @cached_property
    def series(self) -> DataFrame:
        """The category series, written once and read back; the largest
        period is observed by the same write job."""
        seen = Observation()
        bounds = [F.max("period").alias("last"), F.min("period").alias("first")]
        path = self.path("series")
        self.series_lazy.observe(seen, *bounds).write.mode("errorifexists").parquet(path)
        self._bounds = seen.get
        return self.spark.read.parquet(path)

    @cached_property
    def cutoff(self) -> int:
        self.series
        last = self._bounds.get("last")
        if last is None:
            raise ValueError("no series rows: the holdout cutoff is undefined")
        return int(last) - self.horizon + 1

    @cached_property
    def last_period(self) -> int:
        return self.cutoff + self.horizon - 1

    @cached_property
    def first_period(self) -> int:
        self.series
        first = self._bounds.get("first")
        if first is None:
            raise ValueError("no series rows")
        return int(first)
