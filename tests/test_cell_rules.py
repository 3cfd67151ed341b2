"""How single cells of delivered files are read; all input is made up for the tests."""

from __future__ import annotations

import io
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.functions.numbers import strict_number
from panelcast.models import store
from panelcast.sources.uploads import decode_file
from panelcast.sources.wide import normalize_columns

HEADER = "Country,Coffee type,Total_domestic_consumption,1990/91"


def test_numbers_may_stand_in_any_white_space(spark):
    cells = spark.createDataFrame([("\t12",), (" 3\r\n",), ("1 2",)], "cell string")
    assert [r[0] for r in cells.select(strict_number("cell")).collect()] == [12.0, 3.0, None]


def test_long_cells_do_not_reject_a_file():
    name = "x" * 200_000
    rows = list(decode_file(1, "a.csv", f"{HEADER}\n{name},Arabica,5,7\n".encode()))
    assert any(name in row for row in rows) and not any(row[1] for row in rows)


def test_infinite_numbers_of_parquet_files_are_kept():
    table = pa.table({"country": ["A"], "coffee_type": ["b"], "total_domestic_consumption": [1.0],
                      "1990/91": [math.inf]})
    pq.write_table(table, buffer := io.BytesIO())
    assert any(math.inf in row for row in decode_file(1, "a.parquet", buffer.getvalue()))


def test_a_stray_category_column_does_not_replace_the_type(spark):
    wide = spark.createDataFrame([("A", "Arabica", 1.0, "stray")],
                                 "country string, coffee_type string, "
                                 "total_domestic_consumption double, category string")
    assert normalize_columns(wide).select("category").first()[0] == "Arabica"


def test_loading_models_names_the_missing_ones(spark, tmp_path):
    spark.range(1).select(F.lit("a").alias("category")).write.parquet(str(tmp_path / "arima"))
    with pytest.raises(FileNotFoundError, match="trees, tree_categories, lstm, lstm_categories"):
        store.load_models(spark, str(tmp_path))
