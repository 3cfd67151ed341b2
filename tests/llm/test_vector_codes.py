"""Vector codes against a direct search of every entry; all vectors are made up."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from panelcast.llm import queries, vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, code int, error int"


def brute_force(rows: list[tuple]) -> tuple[dict[int, tuple[str, int]], str]:
    """Codes and errors by comparing every part with every entry in whole numbers."""
    rows = sorted((r for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()),
                  key=lambda r: r[0])
    size = len(rows[0][1]) // 8
    whole = {r[0]: [int(np.floor(4096 * float(np.float32(x)))) for x in r[1]] for r in rows}
    parts = {i: [v[p * size:(p + 1) * size] for p in range(8)] for i, v in whole.items()}
    books = [[parts[r[0]][p] for r in rows[:16]] for p in range(8)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups: dict[int, list] = {}
            for value in parts.values():
                groups.setdefault(nearest(value[p], book)[1], []).append(value[p])
            books[p] = [[sum(column) // len(groups[k]) for column in zip(*groups[k])] if k in groups else entry
                        for k, entry in enumerate(book)]
    codes = {}
    for i, value in parts.items():
        found = [nearest(part, book) for part, book in zip(value, books)]
        codes[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
    flat = [str(x) for book in books for entry in book for x in entry]
    return codes, sha256(",".join(flat).encode()).hexdigest()


@pytest.mark.parametrize(("count", "scale", "few_labels"), [(300, 0.3, 100), (300, 900.0, 1), (5, 0.3, 100)])
def test_codes_match_brute_force(spark, tmp_path, monkeypatch, count, scale, few_labels):
    monkeypatch.setattr(vector_codes, "_FEW_LABELS", few_labels)
    draw = np.random.default_rng(count)
    rows = [(3 * i, (draw.standard_normal(16) * scale).tolist(), (None, 1, 2)[i % 3]) for i in range(count)]
    rows += [(1000 + i, rows[4][1], 2) for i in range(20)]
    rows += [(1, None, 1), (2, [None] * 16, 1), (4, [float("nan")] * 16, None), (5, [float("inf")] * 16, 2),
             (7, [0.0] * 16, 1)]
    table = spark.createDataFrame([(*r, 9, 9) for r in rows], COLUMNS).repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    codes, digest = brute_force(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == len(codes)
    assert {r.codebooks_sha256 for r in found} == {digest}
    label = {r[0]: r[2] for r in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in codes.items() if label[i] == label[r.vec_id])


def test_other_lengths_missing_ids_and_empty_tables(spark):
    rows = [(1, [0.5] * 12, 1), (2, [0.5] * 9, 1), (3, [], 1), (None, [1e30] * 12, None), (1, [0.5] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_codes.compress_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.code is None, r.error) for r in found) == [
        (0, False, 0), (1, False, 0), (1, False, 0), (2, True, None), (3, True, None)]
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0
