"""Saving fitted models as tables and loading them for scoring.

A saved set of models is a saved run: every table with its row count, and a
marker written last.  A model that is missing or lost rows is named on loading.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelcast.models.gbt import FOREST_COLUMNS, TreeModel, TreeParams, forest_of
from panelcast.models.lstm import LstmModel, LstmParams, Scaler
from panelcast.plans.storage import load_run, save_run

MODEL_TABLES = ["arima", "trees", "tree_categories", "lstm", "lstm_categories"]


def tree_tables(spark: SparkSession, model: TreeModel) -> dict[str, DataFrame]:
    """The forest and its settings in one row, and the category encoding."""
    forest = model.forest
    row = (json.dumps(asdict(model.params)), forest.base, forest.split.ravel().tolist(),
           forest.threshold.ravel().tolist(), forest.leaf.ravel().tolist())
    return {"trees": spark.createDataFrame([row], f"params string, {FOREST_COLUMNS}"),
            "tree_categories": model.encoding}


def tree_model(tables: Mapping[str, DataFrame]) -> TreeModel:
    """The model that ``tree_tables`` described."""
    row = tables["trees"].first()
    params = TreeParams(**json.loads(row.params))
    return TreeModel(params, forest_of(row, params), tables["tree_categories"])


def lstm_tables(spark: SparkSession, model: LstmModel, encoding: DataFrame) -> dict[str, DataFrame]:
    """Weights, scaler and settings in one row, and the category encoding."""
    row = (json.dumps(asdict(model.params)), json.dumps(asdict(model.scaler)), model.width,
           model.weights.tolist(), model.losses)
    return {"lstm": spark.createDataFrame([row], "params string, scaler string, width int, "
                                                 "weights array<double>, losses array<double>"),
            "lstm_categories": encoding}


def lstm_model(tables: Mapping[str, DataFrame]) -> tuple[LstmModel, DataFrame]:
    """The model that ``lstm_tables`` described, and its category encoding."""
    row = tables["lstm"].first()
    model = LstmModel(LstmParams(**json.loads(row.params)), row.width,
                      np.asarray(row.weights, dtype=np.float64),
                      Scaler(**json.loads(row.scaler)), list(row.losses))
    return model, tables["lstm_categories"]


def save_models(spark: SparkSession, location: str, state: DataFrame, trees: TreeModel,
                network: LstmModel, encoding: DataFrame) -> None:
    """Save all fitted models below a new ``location``, a marker last."""
    save_run({"arima": state, **tree_tables(spark, trees), **lstm_tables(spark, network, encoding)},
             location, spark)


def load_models(spark: SparkSession, location: str) -> tuple[DataFrame, TreeModel, LstmModel, DataFrame]:
    """Load all models of a complete save; the error names any missing or incomplete one."""
    tables = load_run(spark, location, MODEL_TABLES)
    return tables["arima"], tree_model(tables), *lstm_model(tables)
