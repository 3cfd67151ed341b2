"""Jobs over the project tables: written outputs read back equal, saved runs
reload, approximate answers stay within their bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from panelcast.plans import jobs, storage
from panelcast.plans.panel import Panel


def _rows(df, digits=12):
    def norm(v):
        if isinstance(v, float):
            return float(f"{v:.{digits}g}") if not math.isnan(v) else "nan"
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_csv_export_round_trip(spark, sf001):
    by_split = jobs.metrics_by_split(spark, sf001)
    preds = jobs.union_model_results(spark, sf001)
    folder = Panel(spark, sf001).path("export")
    paths = storage.export_tables({"metrics_by_split": by_split, "predictions": preds}, folder)
    assert _rows(storage.read_csv(spark, paths["metrics_by_split"], by_split)) == _rows(by_split)
    assert _rows(storage.read_csv(spark, paths["predictions"], preds)) == _rows(preds)


def test_export_never_replaces_without_asking(spark, sf001):
    df = jobs.holdout_cutoff(spark, sf001)
    folder = Panel(spark, sf001).path("once")
    storage.export_tables({"t": df}, folder)
    with pytest.raises(Exception):
        storage.export_tables({"t": df}, folder)


def test_saved_run_reloads_equal(spark, sf001):
    panel = Panel(spark, sf001)
    location = panel.path("saved")
    saved = storage.save_run(jobs.run_tables(panel), location, spark)
    loaded = storage.load_run(spark.newSession(), location, jobs.RUN_TABLES)
    for name in jobs.RUN_TABLES:
        assert _rows(loaded[name]) == _rows(saved[name]), name
    assert _rows(loaded["metrics_by_split"], 9) == _rows(jobs.metrics_by_split(spark, sf001), 9)


def test_incomplete_save_fails_naming_table(spark, sf001):
    panel = Panel(spark, sf001)
    location = panel.path("partial")
    tables = jobs.run_tables(panel)
    # A save that stopped after two tables: no completion marker.
    saved, counts = {}, {}
    for name in ["obs", "series"]:
        df = tables[name](saved) if callable(tables[name]) else tables[name]
        counts[name] = storage.write_counted(df, os.path.join(location, name))
        saved[name] = spark.read.parquet(os.path.join(location, name))
    with pytest.raises(FileNotFoundError, match="missing: predictions"):
        storage.load_run(spark, location, jobs.RUN_TABLES)
    # A marker that lists only the two written tables: the third is named.
    marker = '{"obs": %d, "series": %d}' % (counts["obs"], counts["series"])
    spark.createDataFrame([(marker,)], "tables string").write.text(
        os.path.join(location, storage.COMPLETE_MARKER))
    with pytest.raises(FileNotFoundError, match="predictions"):
        storage.load_run(spark, location, jobs.RUN_TABLES)
    # A marker whose count disagrees with the files: the table is incomplete.
    other = panel.path("short")
    storage.write_counted(saved["series"], os.path.join(other, "series"))
    spark.createDataFrame([('{"series": %d}' % (counts["series"] + 1),)], "tables string").write.text(
        os.path.join(other, storage.COMPLETE_MARKER))
    with pytest.raises(ValueError, match="series"):
        storage.load_run(spark, other, ["series"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_ten_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    approx = {r.category: r.entities for r in jobs.approx_distinct_entities_by_category(spark, d).collect()}
    exact = {r.category: r.n for r in Panel(spark, d).obs.filter(F.col("category").isNotNull())
             .groupBy("category").agg(F.count_distinct("entity").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.1 * n, k


def _rank_ok(values, got, p):
    m = len(values)
    target = math.ceil(p * m)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= 0.01 * m + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_within_rank_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    row = jobs.approx_entity_total_quantiles(spark, d).first()
    totals = [r.total for r in jobs.entity_totals(spark, d).collect()]
    assert row.entities == len(totals)
    for p, got in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
        assert _rank_ok(totals, got, p)
    diag = jobs.entity_series_diagnostics(spark, d).filter(F.col("coef_variation").isNotNull())
    lists = {}
    for r in diag.select("category", "coef_variation").collect():
        lists.setdefault(r.category, []).append(r.coef_variation)
    for r in jobs.approx_variation_quantiles(spark, d).collect():
        assert r.series == len(lists[r.category])
        assert _rank_ok(lists[r.category], r.p50, 0.5) and _rank_ok(lists[r.category], r.p90, 0.9)


def test_upload_jobs_agree(spark, sf001):
    batch = jobs.parse_uploaded_files(spark, sf001)
    stream = jobs.upload_intake_stream(spark, sf001)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))


def test_unknown_model_name_fails():
    from panelcast.plans.reports import resolve_model
    assert resolve_model(" HORIZON ", ["Horizon", "mean_3"]) == "Horizon"
    with pytest.raises(ValueError, match="unknown model"):
        resolve_model("prophet", ["Horizon"])


def test_wide_csv_round_trip(spark, sf001):
    from panelcast.operators.prepare import load_observations
    from panelcast.sources.wide import read_wide_csv

    panel = Panel(spark, sf001)
    wide = panel.table("consumption_wide").drop("notes")
    path = panel.path("wide_csv")
    storage.write_csv(wide, path)
    from_csv = load_observations(read_wide_csv(spark, path))
    from_parquet = load_observations(wide)
    assert _rows(from_csv) == _rows(from_parquet)


def test_cutoff_observed_by_series_write(spark, sf001):
    panel = Panel(spark, sf001)
    assert panel.cutoff == jobs.holdout_cutoff(spark, sf001).first().cutoff
    assert panel.first_period == panel.series.agg(F.min("period")).first()[0]


def test_forecast_and_point_lookup_shapes(spark, tiny):
    from panelcast.plans import models

    fc = models.forecast(spark, tiny)
    assert fc.columns == ["model", "category", "period", "period_label", "prediction"]
    rows = fc.collect()
    assert rows and {r.model for r in rows} == {"ARIMA"}
    steps = {}
    for r in rows:
        steps.setdefault(r.category, []).append(r.period)
    assert all(len(p) == 5 and p == list(range(min(p), min(p) + 5)) for p in map(sorted, steps.values()))
    point = models.model_point_prediction(spark, tiny)
    assert point.columns == ["year", "category", "actual", "prediction", "split", "error_pct"]
    got = point.collect()
    assert {r.split for r in got} <= {"test", "future"}
    assert all(r.actual is None and r.error_pct is None for r in got if r.split == "future")
