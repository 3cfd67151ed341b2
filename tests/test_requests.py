"""Requests matched with possible answers; all rows are made up for the test."""

from __future__ import annotations

import pytest

from panelcast.plans import requests

ANSWERS = [("arima", 2010, "A", 8.0, 10.0, "train", 25.0), ("arima", 2010, "B", 4.0, 4.0, "train", 0.0),
           ("arima", 2030, "A", None, 9.0, "future", None), ("lstm", 2010, "A", 8.0, 8.0, "train", 0.0)]


@pytest.mark.parametrize("few", [1000, 1])
def test_requests_meet_their_answers(spark, monkeypatch, few):
    monkeypatch.setattr(requests, "FEW_ANSWERS", few)
    answers = spark.createDataFrame(ANSWERS, "model_key string, year int, category string, actual double, "
                                             "prediction double, split string, error_pct double")
    asked = [(1, " ARIMA\t", 2010, None), (1, " ARIMA\t", 2010, None), (2, "arima", 2010, "B"),
             (3, "Arima", 2030, None), (4, "lstm", 2010, "b"), (5, "", 2010, None), (6, "lstm", 2011, "A")]
    table = spark.createDataFrame(asked, "request_id long, model_name string, year int, category string")
    found = requests.answer_requests(table, answers).collect()
    assert sorted((r.request_id, r.model_key, r.category, r.prediction) for r in found if r.split) == [
        (1, "arima", "A", 10.0), (1, "arima", "B", 4.0), (2, "arima", "B", 4.0), (3, "arima", "A", 9.0)]
    assert sorted((r.request_id, r.year, r.asked) for r in found if not r.split) == [
        (4, 2010, "b"), (5, 2010, None), (6, 2011, "A")]
