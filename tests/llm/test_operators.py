"""The language-data operators against brute force, round trips and held-out labels.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import (
    components, html_text, imatch, language_model, line_dedup, mixing, neighbours, passages,
    perfect_hash, quality, sentencepiece_bpe, simhash)

DOCUMENTS = "doc_id long, text string, source string, lang string, seed string, row string"
RNG = random.Random(4)


def words(count: int) -> list[str]:
    return ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 8))) for _ in range(count)]


def sentence(count: int) -> str:
    return " ".join(words(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Plain texts, copies, shared lines, and null, empty, odd and very long ones."""
    shared, copy = sentence(6), sentence(80)
    texts = [sentence(60) + "\n" + shared for _ in range(12)]
    texts += [copy, copy, copy + " x", None, None, "", " \t\n", "é\n\n" + shared.upper() + " ",
              "\n".join(sentence(9) for _ in range(3000)), "日本語 テキスト", "a"]
    return [(i, text, ("a", "b", None)[i % 3], None, "s", "r") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, rows[3]], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_simhash_groups_match_brute_force(documents, rows, monkeypatch):
    def fingerprint(text: str | None) -> int:
        tokens = (text or "").encode().lower().split()
        runs = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {row[0]: fingerprint(row[1]) for row in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    for limit in (simhash.PAIRWISE, 1):  # with pairs, and by shared values only
        monkeypatch.setattr(simhash, "PAIRWISE", limit)
        found = simhash.near_duplicate_groups(documents).collect()
        assert len(found) == len(rows) + 1
        assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
        assert {r.doc_id: r.component_id for r in found} == group


def test_fingerprints_two_bits_apart_share_a_key():
    draw = np.random.default_rng(1)
    one = draw.integers(0, 1 << 63, 400, dtype=np.int64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(63, 2, replace=False)) for _ in one])
    keys = [set() for _ in range(800)]
    for row, key in zip(*simhash.candidate_keys(np.concatenate([one, one ^ flips]))):
        keys[row].add(int(key))
    assert all(keys[i] & keys[i + 400] for i in range(400))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(99, 98), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 98: 98, 99: 98}


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 5000).astype(np.uint64))
    index = perfect_hash.PerfectHash(keys)
    assert sorted(index.lookup(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("shard_lines", [1 << 18, 5])  # with 5, common lines split their shards
def test_repeated_lines_match_brute_force(documents, rows, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    white = " \t\n\x0b\f\r"

    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(white))

    holders: dict[str, set[int]] = {}
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders.setdefault(key(line), set()).add(row[0])
    expected = {}
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or row[0] == min(holders[key(x)])]
        expected[row[0]] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = line_dedup.drop_repeated_lines(documents, carry=["source", "row"]).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected
    assert all(r.carried.row == "r" for r in found)


def test_hypergeometric_distribution(spark):
    draws = spark.range(40_000).select(mixing.hypergeometric(
        F.lit(50.0), F.lit(20.0), F.lit(25.0), mixing._uniform(F.col("id"))).alias("x"))
    found = {int(r.x): r["count"] / 40_000 for r in draws.groupBy("x").count().collect()}
    for x in range(5, 16):
        exact = math.comb(20, x) * math.comb(30, 25 - x) / math.comb(50, 25)
        assert abs(found.get(x, 0) - exact) < 0.01


def test_mix_reaches_capped_targets(documents):
    mix = mixing.mix_documents(documents)
    found = mixing.words_taken(mix).collect()
    assert sorted(found) == sorted(mixing.words_taken(mixing.mix_documents(documents)).collect())
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    totals = mix.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias(
        "target"), F.sum(F.expr("aggregate(draws, 0L, (a, d) -> a + d.words)")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 3 * r.size for r in totals)
    assert sum(r.target for r in totals) == pytest.approx(sum(r.size for r in totals))


def test_quality_model_separates_held_out_texts(spark, monkeypatch):
    rows = [(i, sentence(40) if i % 3 else " ".join(w + "%%%" for w in words(40))) for i in range(400)]
    documents = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    monkeypatch.setattr(quality, "BLOCK_TEXTS", 7)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    scores = quality.score_quality(documents, model).withColumn(
        "held_out", quality.held_out(F.col("doc_id"))).collect()
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    held = [r for r in scores if r.held_out and r.doc_id < 400]
    assert held and all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held)


def test_encoding_equals_the_library(documents, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in sentencepiece_bpe.encode_documents(documents, model).collect()}
    for row in rows:
        ids = library.encode(row[1] or "", add_bos=True, add_eos=True)
        assert list(found[row[0]].ids) == ids and found[row[0]].decoded == library.decode(ids)
    encoder = sentencepiece_bpe.Encoder(model)
    encoder.check(["".join(RNG.choices(" ▁\nab1é语😀.\t", k=RNG.randint(0, 30))) for _ in range(500)])
    encoder.check(["".join(RNG.choices(letters, k=size)) + " end" for letters, size in (
        ("ab1é語😀.", 3000), ("etaoinshr", 201), ("=", 5000), ("語", 700))])


def test_a_difference_late_in_a_text_is_found():
    encoder = sentencepiece_bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [sentence(2000) + "\n  end", ""]
    ids, bounds = encoder.encode(texts)
    decoded = [encoder.decode_bytes(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    encoder.compare(texts, ids, bounds, decoded)
    ids[bounds[1] - 2] += 1
    with pytest.raises(RuntimeError, match="differs"):
        encoder.compare(texts, ids, bounds, decoded)


def test_long_units_take_little_more_than_linear_time():
    encoder = sentencepiece_bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    begin = time.monotonic()
    encoder.encode(["".join(RNG.choices("etaoinshrdlu", k=300_000))])
    assert time.monotonic() - begin < 20  # a search of all pairs for every merge takes minutes


def test_text_probabilities(documents, rows):
    learn = F.col("doc_id") % 4 != 1
    found = language_model.score_texts(documents.dropDuplicates(["doc_id"]), learn).collect()
    tokens = {row[0]: [*(row[1] or "").encode().lower().split(), None] for row in rows}
    counts = Counter(t for i, text in tokens.items() if i % 4 != 1 for t in text)
    floor = counts.total() + 0.5 * (len(counts) + 1)
    for r in found:
        text = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(text), sum(t in counts for t in text))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / floor) for t in text))


def brute_force_scores(tokens: dict[int, list], learned: list[int], counts: Counter) -> dict[int, float]:
    """Each text's log10 probability: half from the longest known context, half from shorter ones."""
    runs = Counter(tuple(tokens[i][a:a + n]) for i in learned for n in (1, 2, 3) for a in range(len(tokens[i]) - n + 1))
    floor = counts.total() + 0.5 * (len(counts) + 1)

    def chance(context: tuple, word) -> float:
        if not context:
            return (counts[word] + 0.5) / floor
        shorter = chance(context[1:], word)
        return (runs[(*context, word)] / runs[context] + shorter) / 2 if runs[context] else shorter

    return {i: sum(math.log10(chance(tuple(text[max(a - 2, 0):a]), word)) for a, word in enumerate(text))
            for i, text in tokens.items()}


@pytest.mark.parametrize(("block", "part"), [(1 << 22, 1 << 24), (300, 2000)])
def test_ngram_scores_match_brute_force(spark, monkeypatch, block, part):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    monkeypatch.setattr(language_model, "PART_BYTES", part)
    texts = [" ".join(RNG.choices("abcdef", weights=[8, 5, 3, 2, 1, 1], k=RNG.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "A b\tC", "zz zz a b", texts[0], "a b " * 5000]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, block string, part int").repartition(3)
    found = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") % 4 != 1).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    learned = [i for i in tokens if i % 4 != 1]
    expected = brute_force_scores(tokens, learned, Counter(t for i in learned for t in tokens[i]))
    assert found == {i: pytest.approx(score) for i, score in expected.items()}


def test_backoff_probabilities_add_up_to_one():
    training = ["a b a b c", "b a c a b", "c c a"]
    contexts = ["", "a ", "b ", "a b ", "b a ", "c c ", "d a ", "d d "]
    texts = training + [context + word for context in contexts for word in "abcd"] + contexts
    ngrams = language_model.BlockNgrams(pa.array(texts, pa.large_string()), 3)
    counts = [np.bincount(n[(ngrams.text < 3) & (n >= 0)], minlength=len(k)) for n, k in zip(ngrams.numbers, ngrams.keys)]
    automaton = language_model.BackoffAutomaton(ngrams, counts, int(counts[0].sum()), int((counts[0] > 0).sum()))
    walked = [automaton.walk(list(zip(*[n[ngrams.text == i] for n in ngrams.numbers]))) for i in range(len(texts))]
    for i, context in enumerate(contexts):
        size = len(context.split())
        known = [10 ** walked[3 + 4 * i + k][size] for k in range(4)]  # "d" stands for any unseen word
        assert sum(known) + 10 ** walked[3 + 4 * len(contexts) + i][size] == pytest.approx(1)


def test_nearest_vectors_are_found_exactly_in_small_tables(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.standard_normal(16).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[50][1]) for i in range(9)]
    bad = [(400, None), (450, [0.0] * 16), (500, [float("nan")] * 16), (550, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    data = np.array([v for _, v in vectors])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    for query in range(0, 309, 50):
        score = np.round(unit @ unit[query], 12)
        order = [int(i) for i in np.lexsort((np.arange(len(score)), -score)) if i != query]
        assert found.pop(query) == order[:5]
    assert not found


def test_passages_with_edits_are_found(spark):
    passage = words(70)
    edited = passage[:20] + ["new"] + passage[21:45] + ["two", "more"] + passage[46:]
    rows = [(i, sentence(150)) for i in range(8)] + [
        (10, " ".join(words(30) + passage + words(40))), (11, " ".join(words(90) + edited)),
        (12, " ".join(passage[:40])), (13, None), (14, ""), (None, " ".join(passage))]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.other_id, r.other_first_word, r.other_end_word) for r in found] == [(11, 10, 30, 100)]


def test_every_passage_of_a_chain_is_found(spark):
    first, second, phrase = words(60), words(60), words(30)
    pairs = [(first + words(80) + second, first + words(90) + second),
             (phrase + words(50) + second[::-1], phrase + words(50) + second[::-1]),
             (first[:45][::-1] + second[:45], first[:45][::-1] + words(10) + second[:45]),
             ((long := words(900))[:400] + words(300) + long[400:], long[:400] + words(310) + long[400:])]
    rows = [(10 * i + k, " ".join(text)) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.end_word, r.other_first_word, r.other_end_word)
                  for r in found) == [(1, 0, 60, 0, 60), (1, 150, 210, 140, 200),
                                      (11, 80, 140, 80, 140), (21, 0, 100, 0, 90),
                                      (31, 0, 400, 0, 400), (31, 710, 1210, 700, 1200)]


def test_passages_joined_from_sentences_of_earlier_texts_are_found(spark):
    rows, expected = [], []
    for i in range(0, 160, 4):
        one, other = words(30), words(30)
        texts = one + words(40), other + words(40), words(20) + one + other, words(35) + one + other
        rows += [(i + k, " ".join(text)) for k, text in enumerate(texts)]
        expected.append((i + 3, 35, 95, i + 2, 20, 80))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:6] for r in found) == expected


def test_common_words_are_a_longest_common_subsequence():
    draw = np.random.default_rng(5)
    for _ in range(300):
        one, other = (draw.integers(0, 5, draw.integers(0, 14)).astype(np.uint32) for _ in range(2))
        table = np.zeros((len(one) + 1, len(other) + 1), int)
        for i, j in np.ndindex(len(one), len(other)):
            table[i + 1, j + 1] = table[i, j] + 1 if one[i] == other[j] else max(table[i, j + 1], table[i + 1, j])
        here, there = passages.common_words(one, other)
        assert len(here) == table[-1, -1] and (one[here] == other[there]).all()
        assert (np.diff(here) > 0).all() and (np.diff(there) > 0).all()


def test_fingerprints_of_edited_texts(documents, rows):
    found = imatch.fingerprint_versions(documents).collect()
    assert len(found) == len(rows) + 1
    by_text: dict[str, set[str]] = {}
    for r in found:
        by_text.setdefault(rows[r.doc_id][1] or "", set()).add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(prints) == 1 for prints in by_text.values())
    plain = [r for r in found if r.doc_id < 12]
    assert sum(r.near_edited for r in plain) > sum(r.near_next for r in plain) + 2


def test_one_changed_term_changes_the_fingerprint(spark):
    texts = [words(400) for _ in range(40)]
    texts[1] = texts[0][:399] + ["changed"]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in imatch.fingerprint_versions(table).collect()}
    assert found[0].fingerprint != found[1].fingerprint and found[1].near_next > 0.8
    for r in found.values():  # the next document in descending order, after the last the first
        text, following = (" ".join(texts[i]) for i in (r.doc_id, r.doc_id - 1))
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_main_text_of_pages(spark):
    pages = [
        (1, "u", '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav><article>'
                 "<h1>A &amp; B</h1><p>First <b>bold</b>  words here, with a few more to read.<p>Second\n"
                 "block of the same article, also some words.</article><footer>&copy; me</footer>"),
        (2, "u", None), (3, "u", ""), (4, None, "<p"),
        (5, "u", "<article><h1>On speed</h1><p>Speed is <math><mrow><mi>v</mi></mrow><annotation>\\v"
                 "</annotation></math> in this text, as in many others of its kind.</article>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = html_text.extract_main_text(table, html_text.fit_trees(spark)).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "A & B\nFirst bold words here, with a few more to read.\n"
           "Second block of the same article, also some words.", 2: "", 3: "", 4: "",
        5: "On speed\nSpeed is v in this text, as in many others of its kind."}
    assert html_text.extract_main_text(table.limit(0), html_text.fit_trees(spark)).count() == 0


def test_empty_tables(spark, nothing):
    assert simhash.near_duplicate_groups(nothing).count() == 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert mixing.mix_documents(nothing).count() == 0
    assert passages.shared_passages(nothing).count() == 0
    assert imatch.fingerprint_versions(nothing).count() == 0
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(nothing, quality.fit_quality(nothing, labels)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(vectors, F.lit(True)).count() == 0
