"""Operators on small inputs built here, against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from panelcast.functions.labels import humanize_magnitude, period_label
from panelcast.functions.numbers import strict_number
from panelcast.operators import diagnostics as diag
from panelcast.operators import evaluate as ev
from panelcast.operators import profile as prof
from panelcast.operators import series as ser
from panelcast.operators import tuning
from panelcast.operators import windows as win
from panelcast.operators.prepare import (canonicalize_entities, combine_rows, filter_categories,
                                         load_observations, unpivot_periods)
from panelcast.sources.wide import normalize_columns


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-6)


@pytest.fixture(scope="module")
def dirty_wide(spark):
    # Text cells as an uploaded CSV would deliver them; '2001' is not a period.
    rows = [("North", "A", "10", "20", "30", "99", "60"),
            ("North", "B", "5", "n/a", "15", "99", "20"),
            ("Île d'Or", "A", "0", None, "40", "99", "40")]
    cols = ["Country", "Coffee type", "1998/99", "1999/00", "2000/01", "2001",
            "Total_domestic_consumption"]
    return spark.createDataFrame(rows, cols)


def series_of(spark, values, start=2000, category="c"):
    return spark.createDataFrame(
        [(category, start + i, float(v)) for i, v in enumerate(values)],
        "category string, period int, value double").withColumn(
        "period_label", period_label("period"))


def test_dirty_wide_gives_seven_observations(dirty_wide):
    obs = load_observations(dirty_wide)
    assert obs.columns == ["entity", "category", "declared_total", "period_label", "period", "value"]
    assert obs.count() == 7
    labels = {r.period_label for r in obs.collect()}
    assert labels == {"1998/99", "1999/00", "2000/01"}


def test_unpivot_keeps_null_cells(dirty_wide):
    assert unpivot_periods(dirty_wide).count() == 9


def test_category_series_sums_entities(dirty_wide):
    s = ser.category_series(load_observations(dirty_wide))
    got = {(r.category, r.period): r.value for r in s.collect()}
    assert got == {("A", 1998): 10, ("A", 1999): 20, ("A", 2000): 70, ("B", 1998): 5, ("B", 2000): 15}


def test_lag_skips_missing_year(dirty_wide):
    s = ser.category_series(load_observations(dirty_wide))
    b = {r.period: r.prev for r in win.period_changes(s).filter("category = 'B'").collect()}
    assert b[2000] == 5


def test_entity_shares(dirty_wide):
    shares = prof.entity_category_share(load_observations(dirty_wide))
    got = {(r.entity, r.category): r.share for r in shares.collect()}
    assert got[("North", "A")] == approx(0.75)
    assert got[("North", "B")] == approx(0.25)


def test_wide_rows_and_observations_give_equal_sums(dirty_wide):
    wide = normalize_columns(dirty_wide.union(dirty_wide))
    obs, combined = load_observations(wide), combine_rows(wide)
    assert combined.count() == 3
    for of in (ser.category_series, prof.entity_category_share, prof.entity_profile,
               prof.entity_category_period_totals):
        assert sorted(of(combined).collect()) == sorted(of(obs).collect()) == sorted(of(wide).collect())


def test_earlier_totals_skip_missing_periods(dirty_wide):
    wide = normalize_columns(dirty_wide.union(dirty_wide))
    for table in (wide, load_observations(wide)):
        totals = prof.entity_category_period_totals(table, 2).collect()
        assert {(r.entity, r.category, r.period): (r.total, r.total_1, r.total_2) for r in totals} == {
            ("North", "A", 1998): (20, None, None), ("North", "A", 1999): (40, 20, None),
            ("North", "A", 2000): (60, 40, 20), ("North", "B", 1998): (10, None, None),
            ("North", "B", 2000): (30, 10, None), ("Île d'Or", "A", 1998): (0, None, None),
            ("Île d'Or", "A", 2000): (80, 0, None)}


def test_missing_identifier_is_named(spark):
    df = spark.createDataFrame([("x", 1.0)], ["Country", "1990/91"])
    with pytest.raises(ValueError, match="Coffee type"):
        normalize_columns(df)


SHAPES = [
    ([10, 20, 20, 15, 30, 25], (20, 6.454972, 0.322749, 7, 48.333333, 0.059131, 4)),
    ([5, 5, 5, 5], (5, 0, 0, 0, 0, None, 0)),
    ([7], (7, 0, 0, 0, 0, None, 0)),
    ([4, 6], (5, 1, 0.2, 2, 50, None, 0)),
    ([0, 10, 5], (5, 4.082483, 0.816497, 7.5, 50000000025, -1, 1)),
]


@pytest.mark.parametrize("values,expected", SHAPES)
def test_series_diagnostics_shapes(spark, values, expected):
    row = diag.series_diagnostics(series_of(spark, values)).first()
    got = [row[c] for c in diag.DIAGNOSTIC_COLUMNS]
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        else:
            assert g == approx(e)


def test_riskiest_series_ties(spark):
    d = spark.createDataFrame(
        [("b", 0.5, 10.0), ("a", 0.5, 10.0), ("c", 0.4, 20.0)],
        "category string, coef_variation double, mean_abs_growth_pct double")
    row = diag.riskiest_series(d).first()
    assert (row.hardest, row.most_volatile) == ("a", "c")


def test_lag_rolling_and_sequence_features(spark):
    s = series_of(spark, [10, 20, 20, 15, 30, 25])
    lags = {r.period: r for r in win.lag_features(s, 3).collect()}
    roll = {r.period: r for r in win.rolling_features(s, 3).collect()}
    seqs = {r.period: r for r in win.sequence_windows(s, 3).collect()}
    assert sorted(lags) == [2003, 2004, 2005]
    assert (lags[2003].target, lags[2003].lag_1, lags[2003].lag_2, lags[2003].lag_3) == (15, 20, 20, 10)
    assert roll[2003].rolling_mean == approx(16.666667)
    assert roll[2004].rolling_std == approx(2.357023)
    assert roll[2005].trend == 10
    assert seqs[2005].history == [20.0, 15.0, 30.0]
    assert seqs[2005].category_index == 0


def test_encoding_is_sorted_and_full_width(spark):
    s = spark.createDataFrame([("b", 1), ("a", 1), ("B", 1)], "category string, period int")
    enc = {r.category: (r.category_index, r.width) for r in win.encode_categories(s).collect()}
    assert enc == {"B": (0, 3), "a": (1, 3), "b": (2, 3)}


METRIC_CASES = [
    ([100, 200, 300], [110, 190, 330], (16.666667, 19.148542, 8.333333, 8.058608, 0.945)),
    ([0, 0], [1, 0], (0.5, 0.707107, 5000000000, 100, 0)),
    ([5, 5], [5, 5], (0, 0, 0, 0, 1)),
    ([10], [8], (2, 2, 20, 22.222222, None)),
]


@pytest.mark.parametrize("actual,pred,expected", METRIC_CASES)
def test_regression_metrics(spark, actual, pred, expected):
    df = spark.createDataFrame([(float(a), float(p)) for a, p in zip(actual, pred)],
                               "actual double, prediction double")
    row = ev.regression_metrics(df).first()
    assert row.n == len(actual)
    for name, e in zip(["mae", "rmse", "mape", "smape", "r2"], expected):
        assert (row[name] is None) if e is None else row[name] == approx(e)


def test_metrics_ignore_rows_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (4.0, 5.0)],
                               "actual double, prediction double")
    assert ev.regression_metrics(df).first().n == 1


def test_shrinking_entity_profile(spark):
    obs = spark.createDataFrame(
        [("E", "x", 2000, 400.0), ("E", "x", 2001, 200.0), ("E", None, 2002, 100.0)],
        "entity string, category string, period int, value double")
    row = prof.entity_profile(obs).first()
    assert row.cagr_pct == -50
    assert row.range_cagr_pct == 100
    assert (row.recent_value, row.peak_value) == (100, 400)
    assert row.dominant_category == "x"
    assert (row.first_period, row.last_period, row.total) == (2000, 2002, 700)


def test_profile_growth_null_on_zero_start(spark):
    obs = spark.createDataFrame([("E", "x", 2000, 0.0), ("E", "x", 2001, 5.0)],
                                "entity string, category string, period int, value double")
    row = prof.entity_profile(obs).first()
    assert row.cagr_pct is None and row.range_cagr_pct is None


def test_aliases_applied_once(spark):
    obs = spark.createDataFrame([("St. A", "x", 1.0), ("Saint A", "x", 2.0), ("B", "x", 3.0)],
                                "entity string, category string, value double")
    aliases = spark.createDataFrame([("St. A", "Saint A"), ("Saint A", "A")], "alias string, canonical string")
    got = sorted(r.entity for r in canonicalize_entities(obs, aliases).collect())
    assert got == ["A", "B", "Saint A"]


def test_filter_categories_none_and_empty(spark):
    s = series_of(spark, [1, 2])
    assert filter_categories(s, None).count() == 2
    assert filter_categories(s, []).count() == 0
    assert filter_categories(s, ["c"]).count() == 2


def test_split_and_cutoff(spark):
    s = series_of(spark, list(range(10)), start=1990)
    cutoff = ser.cutoff_value(s, 5)
    assert cutoff == 1995
    split = {r.period: r.split for r in ser.split_by_period(s, cutoff, 3).collect()}
    assert split[1994] == "train" and split[1995] == "test" and 1999 not in split


def test_available_periods(spark):
    s = series_of(spark, [1, 2, 3], start=2000)
    got = {(r.period, r.kind) for r in ser.available_periods(s, 8).collect()}
    assert len(got) == 11 and (2010, "forecast") in got and (2002, "history") in got


def test_period_label_wraps_century(spark):
    df = spark.createDataFrame([(1999,), (2000,), (2099,)], "p int")
    assert [r[0] for r in df.select(period_label("p")).collect()] == ["1999/00", "2000/01", "2099/00"]


def test_strict_number(spark):
    # Made-up cell texts covering the accepted and rejected forms.
    cells = [" 12 ", "12d", "1,234", "n/a", "NaN", "-", "", "1e3", "-.5", "+2.", "1e999", None]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(strict_number("t")).collect()]
    assert got == [12.0, None, None, None, None, None, None, 1000.0, -0.5, 2.0, None, None]


def test_humanize_magnitude(spark):
    vals = [1.234e9, -4.56e6, 999.0, 1500.0, None, 0.04]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(humanize_magnitude("x")).collect()]
    assert got == ["1.23 B", "-4.6 M", "999.0", "1.5 K", "", "0.0"]


def test_cv_folds_and_scores(spark):
    s = series_of(spark, [float(v) for v in range(1, 21)], start=2000)
    cutoff = ser.cutoff_value(s, 5)
    folds = tuning.usable_folds(s, cutoff, 3, 3)
    assert [(f.fold, f.fold_cutoff) for f in folds] == [(1, 2006), (2, 2009), (3, 2012)]
    preds, cols = tuning.rolling_mean_candidates(s, [3, 5])
    scores = {(r.candidate_id, r.fold): r.rmse for r in
              tuning.cv_fold_scores(preds, cols, [3, 5], folds, 3).collect()}
    # A linear series: the mean of the previous w values lags by (w + 1) / 2.
    assert scores[(1, 1)] == approx(2.0) and scores[(2, 3)] == approx(3.0)
    best = tuning.best_params(tuning.cv_summary(
        tuning.cv_fold_scores(preds, cols, [3, 5], folds, 3)), ["window"]).first()
    assert (best.candidate_id, best.window) == (1, 3)


def test_best_params_without_folds_fails(spark):
    empty = spark.createDataFrame([], "candidate_id int, window int, cv_rmse double")
    with pytest.raises(ValueError, match="no usable"):
        tuning.best_params(empty, ["window"])


def test_standardize_zero_deviation_is_one(spark):
    w = spark.createDataFrame([("c", 2000, [1.0, 1.0, 1.0], 1.0)],
                              "category string, period int, history array<double>, target double")
    row = tuning.standardize_sequences(w, 2010).first()
    assert (row.input_mean, row.input_std, row.target_std, row.windows) == (1.0, 1.0, 1.0, 1)


def test_duplicate_wide_keys_counts_versions(spark):
    nan = float("nan")
    wide = spark.createDataFrame(
        [("a", "x", 1.0), ("a", "x", 1.0), ("a", "x", 2.0), ("b", None, nan), ("b", None, nan),
         ("c", "x", 1.0)], "entity string, category string, v double")
    got = {(r.entity, r.category): (r.copies, r.versions)
           for r in prof.duplicate_wide_keys(wide).collect()}
    assert got == {("a", "x"): (3, 2), ("b", None): (2, 1)}


def test_results_do_not_depend_on_partitioning(spark):
    s = series_of(spark, [3, 1, 4, 1, 5, 9, 2, 6], start=2000)
    one = sorted(diag.series_diagnostics(s.coalesce(1)).collect())
    many = sorted(diag.series_diagnostics(s.repartition(7)).collect())
    assert one == many


def test_growth_uses_eps_floor(spark):
    s = series_of(spark, [0, 10])
    g = [r.growth for r in win.period_changes(s).collect() if r.growth is not None][0]
    assert math.isclose(g, 10 / 1e-8)
