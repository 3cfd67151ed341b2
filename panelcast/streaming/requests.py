"""Triage of the dashboard's forecast request log as a stream.

Log rows arrive in log order, some hours or days late, and about one in
fifty is delivered twice.  The stream keeps the first row of each request
id for the whole stream (a copy can arrive at any delay, so no watermark
may drop its state) and classifies the request against the period range of
the series.  The file sink and the checkpoint make the output exactly-once
across restarts.  On a large log, run it with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so the seen ids stay on
local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import trimmed

# Model names the dashboard can forecast with, as lower-case keys.
KNOWN_MODELS = ("arima", "xgboost", "lstm")


def classify_requests(requests: DataFrame, first_period: int, last_period: int,
                      models: Sequence[str] = KNOWN_MODELS) -> DataFrame:
    """``request_id, requested_at, model_key, year, category, status,
    steps_ahead`` for each request row."""
    key = F.lower(trimmed(F.col("model_name")))
    year = F.col("year")
    status: Column = (
        F.when(~key.isin(list(models)) | key.isNull(), F.lit("unknown_model"))
        .when(year < first_period, F.lit("before_history"))
        .when(year <= last_period, F.lit("past"))
        .otherwise(F.lit("future")))
    return requests.select(
        "request_id", "requested_at", key.alias("model_key"), "year", "category",
        status.alias("status"),
        F.when(status == "future", year - F.lit(last_period)).cast("int").alias("steps_ahead"))


def triage_stream(spark: SparkSession, source_dir: str, file_pattern: str, schema,
                  first_period: int, last_period: int, output: str,
                  checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the triage stream from Parquet files in ``source_dir`` matching
    ``file_pattern`` into a Parquet sink; returns the running query."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    unique = raw.dropDuplicates(["request_id"])
    triaged = classify_requests(unique, first_period, last_period)
    return (triaged.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(output))
