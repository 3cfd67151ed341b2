"""Result tables of a long run, kept so that a stopped run goes on where it ended.

A run belongs to a key, such as its inputs and settings.  Every finished table is
noted with its path; a run with the same key that never finished is taken up
again, and its tables are read instead of computed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.storage import write_counted

_FINISHED = "finished"
_NOTE = "run string, step string, path string, rows long"


def inputs_key(spark: SparkSession, paths: list[str], settings: str) -> str:
    """A digest of the settings and of the name, size and time of every input file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    total = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    return sha256(f"{settings}|{total[0]}|{total[1]}".encode()).hexdigest()[:24]


class Journal:
    """The tables of one run below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self.spark = spark
        self.folder = os.path.join(folder, key)
        notes = self._notes()
        finished = {run for run, step in notes if step == _FINISHED}
        open_runs = sorted({run for run, _ in notes} - finished)
        self.run = open_runs[0] if open_runs else uuid.uuid4().hex
        self.saved = {step: note for (run, step), note in notes.items() if run == self.run}

    def _notes(self) -> dict[tuple[str, str], tuple[str, int]]:
        """Path and row count by run and step; one short row per finished step."""
        path = os.path.join(self.folder, "notes")
        try:
            rows = self.spark.read.schema(_NOTE).option("recursiveFileLookup", "true").parquet(path).collect()
        except AnalysisException:  # no run has noted anything yet
            return {}
        return {(r.run, r.step): (r.path, r.rows) for r in rows}

    def _note(self, step: str, path: str | None = None, rows: int = 0) -> None:
        # A folder of its own for each note, so that none can be half replaced.
        self.spark.createDataFrame([(self.run, step, path, rows)], _NOTE).coalesce(1).write.parquet(
            os.path.join(self.folder, "notes", uuid.uuid4().hex))

    def table(self, step: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of a step: as saved before or, if absent or damaged, built and saved now."""
        if step in self.saved:
            path, rows = self.saved[step]
            try:
                table = self.spark.read.parquet(path)
                if table.count() == rows:
                    return table
            except AnalysisException:  # its files are gone
                pass
        path = os.path.join(self.folder, self.run, f"{step}-{uuid.uuid4().hex[:12]}")
        self._note(step, path, write_counted(build(), path))
        return self.spark.read.parquet(path)

    def finish(self) -> None:
        """Close the run: the next one with this key starts anew."""
        self._note(_FINISHED)
