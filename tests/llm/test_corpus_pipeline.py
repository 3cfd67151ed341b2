"""Pipeline stages on rows whose ids are null or repeated; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def texts(count: int) -> list[str]:
    draw = random.Random(6)
    return [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(count)]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three, four = texts(4)
    rows = [(7, one, "a"), (7, one, "a"), (3, one, "b"), (None, one, "a"),
            (None, two, "a"), (None, two, "a"), (5, three, "a"), (5, four, "a")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[2], rows[4], rows[6], rows[7]])


def test_mix_keeps_rows_without_an_id_and_its_shards(spark):
    rows = [((None, 1, i)[i % 3], text, "a") for i, text in enumerate(texts(300))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    mix = corpus_pipeline.mix_sources(spark, docs, "").collect()
    # One source fills the whole mix, so every row is drawn once.
    assert Counter((r.doc_id, r.text, r.source) for r in mix) == Counter(rows)
    shards = [r.shard for r in mix]
    assert shards == sorted(shards) and set(shards) == set(range(16))


CLASHING = "doc_id long, text string, source string, n_chars long, row string, shard int, copy string, part int"


@pytest.fixture
def folder(spark, tmp_path):
    """Good texts, junk, copies, shared lines, odd rows and columns named like those of the stages."""
    good, shared = texts(120), "a line that many texts repeat"
    rows = [(i, f"{text}\n{shared}", "ab"[i % 2], 0, "own", 7, "own", i) for i, text in enumerate(good)]
    rows += [(200 + i, " ".join(w + "%%%" for w in text.split()), "a", 0, "own", 7, "own", i)
             for i, text in enumerate(texts(60))]
    rows += [(None, rows[0][1], "a", 0, None, None, None, None), rows[1], (300, None, None, None, "own", 7, "own", 1)]
    spark.createDataFrame(rows, CLASHING).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(row[0], int(row[0] < 120), 0) for row in rows[:180]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns[:8] == before.columns[:8], name
        assert {tuple(r) for r in docs.select("row", "shard", "copy").distinct().collect()} <= {
            ("own", 7, "own"), (None, None, None)}
    ids = {r.doc_id for r in docs.collect()}
    assert ids <= {*range(120), 300, None} and len(ids) > 60
    lines = docs.filter("text LIKE '%many texts repeat'").select("doc_id").distinct().count()
    assert lines <= 1
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert "shard_" in encoded.columns and encoded.count() == docs.count()


def test_the_whole_run_and_empty_tables(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "decoded"} <= set(found.columns) and found.count() > 60
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, folder)
        assert nothing.count() == 0, name
