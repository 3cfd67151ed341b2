"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

def scalar(df: DataFrame, column: str):
    """The value of ``column`` in the first row of a one-row aggregate."""
    row = df.select(column).first()
    return None if row is None else row[0]
