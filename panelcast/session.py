"""Spark session and shared-storage helpers.

Jobs that must write (exports, saved runs, streaming sinks and checkpoints)
write below the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "panelcast", cores: int | str = "*",
                  shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without ``spark.checkpoint.dir`` gets a new folder of its
    own; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="panelcast-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared folder for one run of a job."""
    base = shared_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def exports_dir(spark: SparkSession) -> str:
    """The folder, the same for every session, that lists written exports."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(base, "exports")


def materialize(df, path: str):
    """Write ``df`` as Parquet at a new ``path`` and read it back.

    Used for small derived tables that several later steps read, so the
    large input is scanned once and the lineage is cut at shared storage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_parts(df, path: str, column: str, parts: int) -> None:
    """Write ``df`` as Parquet at a new ``path``, a folder per value of ``column``.

    A task keeps a file open for each of up to ``parts`` values, so it need not
    sort its rows first, which would hold them all in memory.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(parts))
    try:
        df.write.partitionBy(column).mode("errorifexists").parquet(path)
    finally:
        conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (file decoding, model kernels)
    call this; it zips the package's modules and adds the archive with
    ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    import panelcast

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(panelcast.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="panelcast-code-"), "panelcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def task_slots(spark: SparkSession) -> int:
    """Partitions to give a CPU-heavy Python stage: one per core.

    Adaptive execution sizes partitions by bytes, which for small inputs
    with expensive per-row work (model fits) would leave most cores idle;
    the shuffle-partition setting, sized for data volume, would instead add
    many near-empty tasks to every training epoch.
    """
    return spark.sparkContext.defaultParallelism
