"""The language-data operators applied to the tables of a data folder.

Each job takes a session and the folder, reads whole tables through Spark and
returns one row per document, page or match with numbers and digests derived
from the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcast.llm import (
    html_text, imatch, importance, language_model, line_dedup, mixing, neighbours, passages, quality,
    secret_scan, sentencepiece_bpe, simhash, vector_codes)

#: Documents below this score are taken for bad ones.
GOOD_SCORE = 0.3
#: Every fifth document by checksum of its id is kept from the language model.
FOLDS = 5
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, edits included."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_text.extract_main_text(_table(spark, data_dir, "pages"), html_text.fit_trees(spark))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    return mixing.words_taken(mixing.mix_documents(_table(spark, data_dir, "documents")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    model = quality.fit_quality(documents, _table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str,
                      model_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and decoded text.

    The model file defaults to the one in the folder ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = sentencepiece_bpe.encode_documents(
        _table(spark, data_dir, "documents"), model_file, digests=True)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited version."""
    return imatch.fingerprint_versions(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of every document without repeated lines."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under an n-gram model of four fifths."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 1
    scores = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one by id."""
    return neighbours.nearest_vectors(
        _table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = _table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(documents, secret_scan.random_strings(spark))
    found = secret_scan.find_secrets(documents, model)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.KNOWN]
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts, and the weights of all."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-byte code for every vector, with its error."""
    return vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))
