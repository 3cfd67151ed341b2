"""Resampled documents against a word-by-word count; all texts are made up."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from panelcast.llm import importance, queries

RNG = random.Random(12)
COLUMNS = "doc_id long, text string, n_features string, rank string"


def text(letters: str, count: int) -> str:
    return " ".join("".join(RNG.choices(letters, k=RNG.randint(1, 3))) for _ in range(count))


def buckets(value: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), value or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % importance.BUCKETS for run in runs]


def expected(documents: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    found = {row[0]: buckets(row[1]) for row in documents}
    corpus, wanted = Counter(b for f in found.values() for b in f), Counter(b for t in target for b in buckets(t))
    total, target_total = corpus.total(), wanted.total()

    def gain(b: int) -> int:
        return math.floor(1000 * math.log(
            (wanted[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (target_total + 10000))))

    rows = {}
    for key, features in found.items():
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((k for k, r in rows.items() if (r[0] + 1) // 2 >= 20), key=lambda k: (-rows[k][2], k))
    drawn = {k: i + 1 for i, k in enumerate(able[:25 * len(able) // 100])}
    return {k: (*r, drawn.get(k)) for k, r in rows.items()}


@pytest.mark.parametrize("step", [1 << 18, 7])
def test_every_row_matches_brute_force(spark, tmp_path, monkeypatch, step):
    monkeypatch.setattr(importance, "_STEP", step)
    texts = [text("abc", 30) if i % 3 else text("xyz", 25) for i in range(90)]
    texts += [texts[0], texts[0], None, "", "É\x00é KK ſ 7\n\n", text("ab", 19), text("ab", 20),
              text("abcdé", 40000), "--"]
    documents = [(i, t, "x", None) for i, t in enumerate(texts)]
    target = [text("abc", 40), None, "É é"]
    spark.createDataFrame(documents, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = queries.resampled_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(documents)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(documents, target)
    assert sum(r["rank"] is not None for r in found) == 23


def test_texts_like_the_target_are_drawn(spark):
    rows = [(i, text("abc" if i % 4 == 0 else "xyz", 60)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = importance.resample(table, table.filter("doc_id % 4 = 0")).filter("rank IS NOT NULL").collect()
    assert len(drawn) == 50 and sum(r.doc_id % 4 == 0 for r in drawn) > 35


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    value = text("abc", 30)
    rows = spark.createDataFrame([(1, value)] * 6 + [(None, value)] * 2, "doc_id long, text string")
    found = importance.resample(rows, rows).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert importance.resample(rows.limit(0), rows).count() == 0
    assert importance.resample(rows, rows.limit(0)).count() == 8
