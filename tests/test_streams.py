"""Streaming jobs: a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from panelcast.plans import jobs
from panelcast.sources.uploads import parse_uploads
from panelcast.streaming.requests import classify_requests, triage_stream
from panelcast.streaming.uploads import intake_stream, read_intake
from tests.test_uploads import FILES

REQUEST_SCHEMA = ("request_id long, requested_at timestamp_ntz, logged_at timestamp_ntz, "
                  "session_id string, model_name string, year int, category string, horizon int")


def _requests(spark, rows):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(rid, t, t + dt.timedelta(hours=late), "s1", name, year, None, None)
         for rid, name, year, late in rows], REQUEST_SCHEMA)


def test_triage_classification(spark):
    # Made-up dashboard requests.
    df = _requests(spark, [(1, " ARIMA ", 2030, 0), (2, "ets", 2000, 0), (3, "lstm", 1980, 0),
                           (4, "XGBoost", 2010, 0), (5, "", 2010, 0)])
    got = {r.request_id: (r.model_key, r.status, r.steps_ahead)
           for r in classify_requests(df, 1990, 2020).collect()}
    assert got == {1: ("arima", "future", 10), 2: ("ets", "unknown_model", None),
                   3: ("lstm", "before_history", None), 4: ("xgboost", "past", None),
                   5: ("", "unknown_model", None)}


def test_triage_stream_restart_exactly_once(spark):
    src = tempfile.mkdtemp(prefix="req-src-")
    out = tempfile.mkdtemp(prefix="req-out-")
    first = [(1, "arima", 2030, 0), (2, "lstm", 2000, 0), (1, "arima", 2030, 0)]
    second = [(3, "xgboost", 2025, 72), (2, "lstm", 2000, 48)]
    _requests(spark, first).write.parquet(os.path.join(src, "part=1"))
    schema = _requests(spark, first).schema
    sink, ckpt = os.path.join(out, "sink"), os.path.join(out, "ckpt")
    triage_stream(spark, src, "*.parquet", schema, 1990, 2020, sink, ckpt).awaitTermination()
    assert sorted(r.request_id for r in spark.read.parquet(sink).collect()) == [1, 2]
    # A later delivery holds a new request and a late copy of an old one.
    _requests(spark, second).write.parquet(os.path.join(src, "part=2"))
    triage_stream(spark, src, "*.parquet", schema, 1990, 2020, sink, ckpt).awaitTermination()
    ids = sorted(r.request_id for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 3]


def test_intake_stream_matches_batch_and_resumes(spark):
    files = spark.createDataFrame(FILES, "file_id long, path string, content binary")
    src = tempfile.mkdtemp(prefix="up-src-")
    out = tempfile.mkdtemp(prefix="up-out-")
    files.filter("file_id <= 3").write.parquet(os.path.join(src, "batch=1"))
    sink, ckpt = os.path.join(out, "sink"), os.path.join(out, "ckpt")
    intake_stream(spark, src, "*.parquet", files.schema, sink, ckpt).awaitTermination()
    files.filter("file_id > 3").write.parquet(os.path.join(src, "batch=2"))
    intake_stream(spark, src, "*.parquet", files.schema, sink, ckpt).awaitTermination()
    intake_stream(spark, src, "*.parquet", files.schema, sink, ckpt).awaitTermination()
    accepted, rejected = read_intake(spark, sink)
    batch_obs, batch_rejected = parse_uploads(files)
    assert sorted(map(tuple, accepted.collect())) == sorted(map(tuple, batch_obs.collect()))
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, batch_rejected.collect()))


def test_triage_reads_a_table_of_many_files(spark):
    data = tempfile.mkdtemp(prefix="req-table-")
    # Made-up dashboard requests, stored as a folder of files.
    rows = [(1, "arima", 2030, 0), (2, "lstm", 1995, 0), (3, "ets", 1995, 0), (1, "arima", 2030, 0)]
    _requests(spark, rows).repartition(3).write.parquet(os.path.join(data, "forecast_requests.parquet"))
    spark.createDataFrame([("Avoria", "Highland", 3.0, 1.0, 2.0)], (
        "country string, coffee_type string, total_domestic_consumption double, s1990_91 double, "
        "s1999_00 double")).write.parquet(os.path.join(data, "consumption_wide.parquet"))
    got = {r.request_id: r.status for r in jobs.request_triage_stream(spark, data).collect()}
    assert got == {1: "future", 2: "past", 3: "unknown_model"}


def test_intake_reads_a_table_of_many_files(spark):
    data = tempfile.mkdtemp(prefix="up-table-")
    files = spark.createDataFrame(FILES, "file_id long, path string, content binary")
    files.repartition(3).write.parquet(os.path.join(data, "upload_files.parquet"))
    expected, _ = parse_uploads(files)
    got = jobs.upload_intake_stream(spark, data)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
