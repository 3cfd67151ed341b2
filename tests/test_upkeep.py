"""Upkeep of the panel: answers worked out by hand, and the same rows as the
reference SQL on the regular tables and on the copy with odd rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.models.intervals import error_deviation
from panelcast.operators import upkeep
from panelcast.plans import jobs, upkeep as upkeep_jobs, upkeep_sql
from panelcast.session import write_parts
from panelcast.sources.wide import normalize_columns
from tests.compare import assert_same_rows, duckdb_rows

WIDE = ("country string, coffee_type string, total_domestic_consumption double, "
        "s1992_93 double, s1990_91 double, s1991_92 double, s1993_94 double")


@pytest.mark.parametrize("name", ["quarantine_unit_slips", "complete_late_season"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_same_rows_as_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(upkeep_jobs, name)(spark, data_dir)
    columns, rows = duckdb_rows(data_dir, getattr(upkeep_sql, name.upper()))
    assert_same_rows(df.collect(), df.columns, rows, columns)


def test_unit_slips_stand_out_from_their_neighbours(spark):
    inf, nan = float("inf"), float("nan")
    wide = spark.createDataFrame([
        ("A", None, 1.0, 6000.0, 5.0, 0.0, 7.0),      # seasons are not in order in the table
        ("A", None, 1.0, 6000.0, 5.0, 0.0, 7.0),
        ("B", "x", 1.0, None, None, 9000.0, None),    # nothing to compare with
        ("C", "x", 1.0, inf, nan, -500.0, 5.0),       # first and last have one neighbour
        ("D", "x", 1.0, 499.0, 5.0, 5.0, 5.0),
    ], WIDE)
    rows = upkeep.check_units(wide)
    slips = rows.filter("ratio IS NOT NULL").select("entity", "period", "value", "neighbour", "ratio")
    assert sorted(map(tuple, slips.collect())) == [
        ("A", 1992, 6000.0, 7.0, 6000 / 7)] * 2 + [("C", 1991, -500.0, 5.0, 100.0)]
    assert rows.count() == 4 + 4 + 1 + 3 + 4  # every observation is returned once
    assert upkeep.check_units(wide.limit(0)).count() == 0


def test_quarantine_and_sound_rows_are_all_observations(spark, odd):
    checked = upkeep.check_units(spark.read.parquet(os.path.join(odd, "consumption_wide.parquet")))
    columns = ["entity", "category", "declared_total", "period_label", "period", "value"]
    every = jobs.load_observations(spark, odd)
    assert Counter(map(repr, checked.select(columns).collect())) == Counter(
        map(repr, every.select(columns).collect()))


def test_parts_are_written_without_a_sort(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "if(id % 7 = 0, 'odd', 'sound') AS kind").coalesce(1)
    write_parts(rows, str(tmp_path / "parts"), "kind", 2)
    sound = spark.read.parquet(str(tmp_path / "parts" / "kind=sound"))
    assert [row.id for row in sound.collect()] == [i for i in range(100) if i % 7]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_newest_figure_wins(spark):
    key = "entity string, category string, period int, value double"
    panel = spark.createDataFrame([
        ("A", "x", 2000, 1.0), ("A", "x", 2000, 2.0), ("A", "x", 2001, 4.0), ("A ", "x", 2000, 5.0),
        ("A", None, 2000, 9.0)], key)
    uploaded = spark.createDataFrame([
        (1, "A", "x", 2000, 10.0), (2, "A", "x", 2000, 20.0), (2, "A", "x", 2000, 1.0),
        (3, "A", "x", 2000, 30.0), (3, "A", "x", 2001, 0.0), (1, "B", "x", 1999, 7.0),
        (1, None, "x", 1999, 7.0)], "file_id long, " + key)
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    files = spark.createDataFrame([(1, late), (2, late), (3, early)], "file_id long, received_at timestamp")
    merged = upkeep.merge_figures(panel, uploaded, files)
    assert {tuple(row) for row in merged.collect()} == {
        ("A", "x", 2000, 21.0, 2, 3.0), ("A", "x", 2001, 0.0, 3, 4.0),
        ("A ", "x", 2000, 5.0, None, 5.0), ("B", "x", 1999, 7.0, 1, None)}
    assert upkeep.merge_figures(panel, uploaded.limit(0), files).filter("file_id IS NOT NULL").count() == 0


def test_wide_panel_is_merged_as_its_observations_are(spark):
    wide = spark.createDataFrame([("A", "x", 2.0, None, 1.0, 3.0, float("nan")),
                                  ("A", "x", 2.0, 5.0, None, 3.0, None)], WIDE)
    wide = normalize_columns(wide)
    uploaded = spark.createDataFrame([(1, "A", "x", 1991, 10.0)], (
        "file_id long, entity string, category string, period int, value double"))
    files = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "file_id long, received_at timestamp")
    assert {tuple(row) for row in upkeep.merge_figures(wide, uploaded, files).collect()} == {
        ("A", "x", 1990, 1.0, None, 1.0), ("A", "x", 1991, 10.0, 1, 6.0), ("A", "x", 1992, 5.0, None, 5.0)}


def test_merged_panel_of_the_tables(spark, tiny):
    merged = upkeep_jobs.merge_uploads_into_panel(spark, tiny)
    known = jobs.load_observations(spark, tiny).filter("category IS NOT NULL").groupBy(
        "entity", "category", "period").agg(F.sum("value").alias("sum"))
    both = merged.join(known, ["entity", "category", "period"], "full")
    assert both.filter("NOT panel_value <=> sum AND abs(panel_value - sum) > 1e-6 * abs(sum)").count() == 0
    assert merged.filter("file_id IS NOT NULL").count() > 0
    assert merged.count() == merged.select("entity", "category", "period").distinct().count()


def test_late_season_grows_like_the_markets_that_reported(spark):
    totals = spark.createDataFrame([
        ("a", "x", 2009, 100.0), ("b", "x", 2009, 300.0), ("c", "x", 2009, 600.0),
        ("a", "x", 2010, 110.0), ("b", "x", 2010, 330.0), ("d", "x", 2010, 50.0),
        ("a", "y", 2009, 0.0), ("a", "y", 2010, 5.0),     # no growth from 0
        ("a", "z", 2009, 5.0), ("a", "z", 2008, 4.0),     # nobody has reported
        ("a", "new", 2010, 5.0),                          # no season before
        ("a", "full", 2009, 3.0), ("a", "full", 2010, 7.0),
    ], "entity string, category string, period int, total double")
    estimates = upkeep.complete_season(totals, 2010)
    assert {row.category: tuple(row)[1:] for row in estimates.collect()} == {
        "x": (2010, 1000.0, 490.0, 3, 2, pytest.approx(1150.0)),
        "y": (2010, 0.0, 5.0, 1, 1, None), "z": (2010, 5.0, 0.0, 1, 0, None),
        "full": (2010, 3.0, 7.0, 1, 1, 7.0)}
    series = {(r.category, r.period): r.value for r in upkeep.with_estimates(totals, estimates).collect()}
    assert series["x", 2010] == pytest.approx(1150.0)
    assert (series["x", 2009], series["y", 2010], series["new", 2010]) == (1000.0, 5.0, 5.0)


def test_spellings_of_one_name(spark):
    names = (["Viet Nam"] * 3 + ["VIETNAM "] + ["Vietnam"] * 3 + ["C\u00f4te & Sud", "Co\u0302te & Sud"]
             + ["cote and sud"] * 2 + ["--", " "] + ["Peru"])
    wide = spark.createDataFrame([(n, "x", 1.0, *[1.0] * 4) for n in names], WIDE)
    assert {tuple(row) for row in upkeep.propose_aliases(wide).collect()} == {
        ("VIETNAM ", "Viet Nam", 1), ("Vietnam", "Viet Nam", 3),
        ("C\u00f4te & Sud", "cote and sud", 1), ("Co\u0302te & Sud", "cote and sud", 1)}
    assert upkeep.propose_aliases(wide.limit(0)).count() == 0


def test_proposed_aliases_leave_one_name_per_group(spark, odd):
    aliases = {r.alias: r.canonical for r in upkeep_jobs.propose_entity_aliases(spark, odd).collect()}
    names = spark.read.parquet(os.path.join(odd, "consumption_wide.parquet")).select("country").collect()
    groups = defaultdict(set)
    for (name,) in names:
        groups[upkeep.plain_name(name)].add(aliases.get(name, name))
    assert all(len(group) == 1 for plain, group in groups.items() if plain)
    assert not aliases.keys() & set(aliases.values())


@pytest.mark.parametrize("phi, theta, known", [(0.6, 0.3, 200), (-0.5, 0.9, 12), (0.9, -0.95, 15)])
def test_deviation_equals_that_of_simulated_errors(phi, theta, known):
    """The best linear forecast from the covariances of the changes has the same error."""
    steps, size = 8, known + 8
    spread = np.array([(1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)] + [
        phi ** (k - 1) * (1 + phi * theta) * (phi + theta) / (1 - phi ** 2) for k in range(1, size)])
    covariance = spread[np.abs(np.subtract.outer(np.arange(size), np.arange(size)))]
    past, cross, ahead = covariance[:known, :known], covariance[known:, :known], covariance[known:, known:]
    error = ahead - cross @ np.linalg.solve(past, cross.T)
    expected = [np.sqrt(error[:h, :h].sum()) for h in range(1, steps + 1)]
    found = error_deviation(phi, theta, 1.0, known, steps)
    assert found == pytest.approx(np.maximum.accumulate(expected), rel=1e-6)
