"""Writing evaluation and interpretability tables, and saving a run's
tables so a later session can load them without recomputing.

Writers never delete: a target folder must be new unless the caller passes
``mode="overwrite"`` explicitly.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

COMPLETE_MARKER = "_RUN_COMPLETE"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A CSV folder with a header line; numbers keep full precision and text
    keeps its leading and trailing spaces."""
    (df.write.mode(mode).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a folder written by ``write_csv`` with the schema of ``like``."""
    return (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", "").schema(like.schema).csv(path))


def export_tables(tables: Mapping[str, DataFrame], folder: str, mode: str = "errorifexists",
                  manifest: str | None = None) -> dict[str, str]:
    """Write each table as ``<folder>/<name>`` CSV; returns the paths by name.

    With ``manifest``, a folder that lists exports, the new ones replace
    earlier ones of the same names for readers that ask ``latest_exports``.
    """
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(folder, name)
        write_csv(df, paths[name], mode)
    if manifest and tables:
        spark = next(iter(tables.values())).sparkSession
        listed = spark.createDataFrame(list(paths.items()), "name string, path string")
        listed.withColumn("written_at", F.current_timestamp()).coalesce(1).write.parquet(
            os.path.join(manifest, uuid.uuid4().hex))
    return paths


def latest_exports(spark: SparkSession, manifest: str) -> dict[str, str]:
    """Path of the last written export of each name."""
    listed = spark.read.option("recursiveFileLookup", "true").parquet(manifest)
    return {row.name: row.path for row in listed.groupBy("name").agg(
        F.max_by("path", "written_at").alias("path")).collect()}


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at a new ``path``; returns the rows written,
    counted by the write job itself."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(seen.get["rows"])


def save_run(tables: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
             location: str, spark: SparkSession) -> dict[str, DataFrame]:
    """Write every table as Parquet below ``location``, then a marker listing
    the tables and their row counts.  The marker is written last, so a save
    that stopped part-way is never taken as complete.

    A table may be given as a function of the tables saved before it, so
    later tables are computed from saved ones rather than from the inputs.
    Returns the saved tables as read back.
    """
    counts, saved = {}, {}
    for name, table in tables.items():
        df = table(saved) if callable(table) else table
        path = os.path.join(location, name)
        counts[name] = write_counted(df, path)
        saved[name] = spark.read.parquet(path)
    marker = spark.createDataFrame([(json.dumps(counts),)], "tables string")
    marker.coalesce(1).write.mode("errorifexists").text(os.path.join(location, COMPLETE_MARKER))
    return saved


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def load_run(spark: SparkSession, location: str, names: list[str]) -> dict[str, DataFrame]:
    """Load the tables of a complete save; raise naming any table that is
    missing or incomplete."""
    marker_path = os.path.join(location, COMPLETE_MARKER)
    try:
        marker = json.loads(spark.read.text(marker_path).first()[0])
    except Exception as exc:
        missing = [name for name in names if not _readable(spark, os.path.join(location, name))]
        what = ", ".join(missing) if missing else "only the completion marker"
        raise FileNotFoundError(f"no complete saved run at {location}; missing: {what}") from exc
    tables = {}
    for name in names:
        if name not in marker:
            raise FileNotFoundError(f"saved run lacks table {name!r}")
        try:
            df = spark.read.parquet(os.path.join(location, name))
            rows = df.count()
        except Exception as exc:
            raise FileNotFoundError(f"saved run table {name!r} cannot be read") from exc
        if rows != marker[name]:
            raise ValueError(f"saved run table {name!r} is incomplete: "
                             f"{rows} rows, expected {marker[name]}")
        tables[name] = df
    return tables
