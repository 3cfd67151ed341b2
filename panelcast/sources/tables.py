"""Named Parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stream_source(data_dir: str, name: str) -> str:
    """The source folder to give a stream over ``<data_dir>/<name>.parquet``.

    It is a pattern that matches just this table, whether that is one file or a
    folder of files; a folder's name alone would not let a single file pass.
    """
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def balanced(df: DataFrame) -> DataFrame:
    """Spread a table whose scan yields fewer partitions than the cluster has
    cores (one large row group, say) over all cores.

    Such a table is small by construction, at most cores x split size, so the
    round-robin shuffle is cheap; a large table already has many splits and
    is returned unchanged, keeping its scan narrow.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
