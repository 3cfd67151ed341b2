"""Numbering rows in sorted order over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.operators.ranking import number_in_order


def test_numbers_follow_the_order_across_partitions(spark):
    rows = spark.range(5000).select(F.pmod(F.col("id") * 7919, F.lit(1250)).alias("key"), "id")
    found = number_in_order(rows.repartition(7), [F.desc("key"), "id"], "place", first=0)
    places = {(r.key, r.id): r.place for r in found.collect()}
    assert places == {key: i for i, key in enumerate(sorted(places, key=lambda k: (-k[0], k[1])))}
    assert len(places) == 5000


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "name string")
    found = number_in_order(rows, ["name"], "place").orderBy("place").collect()
    assert [tuple(r) for r in found] == [(None, 1), ("a", 2), ("b", 3), ("b", 4)]
    assert number_in_order(rows.limit(0), ["name"], "place").count() == 0
