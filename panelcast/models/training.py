"""Train any number of models over one table in one Spark job.

While the rows of a model fit one task, each model is trained by a task of its
own.  Beyond that, all rows are dealt over barrier tasks that train one model
after the other and add up what they compute of it, such as gradients.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelcast.session import materialize, new_run_dir, ship_package, task_slots

#: Training rows that one task holds.
TASK_ROWS = 200_000


def uses(length: Column, wanted: int, first: int | None = None, before: int | None = None) -> Column:
    """Whether a model takes a row: by its number of inputs and its period."""
    fits = length == wanted
    fits = fits if first is None else fits & (F.col("period") >= first)
    return fits if before is None else fits & (F.col("period") < before)


def rows_by_model(rows: DataFrame, users: Sequence[Column]) -> DataFrame:
    """A copy of each row for every model that takes it, with its number as ``model``."""
    numbers = F.array(*[F.when(fits, F.lit(number)) for number, fits in enumerate(users)])
    return rows.select(F.explode(F.array_compact(numbers)).alias("model"), "*")


def train_models(rows: DataFrame, count: int, train: Callable[[bool], Callable], schema: str) -> list[Row]:
    """The trained models in order, each a row of ``schema``, which starts with ``model``.

    ``rows`` come from ``rows_by_model``.  ``train`` makes the function for
    ``mapInArrow``; its argument tells whether all tasks share every model.
    Only the models reach the driver.  Raises if one has no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = materialize(rows, new_run_dir(spark, "training-rows"))
    sizes = [r["count"] for r in rows.groupBy("model").count().collect()]
    if len(sizes) < count:
        raise ValueError("no training rows for at least one model")
    shared = max(sizes) > TASK_ROWS
    if shared:
        rows = rows.repartition(min(-(-sum(sizes) // TASK_ROWS), task_slots(spark)))
    else:
        # An explicit number of partitions is kept, however small they are.
        rows = rows.repartitionByRange(count, "model")
    return sorted(rows.mapInArrow(train(shared), schema, barrier=shared).collect(), key=lambda r: r.model)


def add_over_tasks(part: np.ndarray) -> np.ndarray:
    """The sum of all barrier tasks' arrays, added in the same order by each."""
    messages = BarrierTaskContext.get().allGather(base64.b64encode(part.tobytes()).decode())
    return sum(np.frombuffer(base64.b64decode(message), part.dtype) for message in messages).reshape(part.shape)


def gives_result(shared: bool) -> bool:
    """Whether this task returns the models it trained; of tasks that share them, one does."""
    return not shared or BarrierTaskContext.get().partitionId() == 0
