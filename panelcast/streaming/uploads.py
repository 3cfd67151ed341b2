"""Intake of uploaded files as a stream.

Each micro-batch of newly arrived file rows is decoded on the executors
(the same decoder as the batch job) into one table partitioned by outcome:
``outcome=accepted`` holds observations, ``outcome=rejected`` one row per
rejected file with its reason.  The file sink records each committed batch
in its log and the checkpoint records the files read, so a restart resumes
after the last committed batch and every file is processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.uploads import by_outcome, decode_uploads

def intake_stream(spark: SparkSession, source_dir: str, file_pattern: str, schema,
                  output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the intake stream into a Parquet sink partitioned by outcome;
    files are picked oldest first.  Returns the running query."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source_dir)
    return (decode_uploads(files).writeStream.format("parquet").outputMode("append")
            .partitionBy("outcome").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(output))


def read_intake(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """``(observations, rejected)`` committed so far by the intake stream; the
    sink's log decides which files count, so a failed batch is never read."""
    return by_outcome(spark.read.parquet(output))
