"""Prepare a training corpus: five stages over the documents of a data folder.

Low-quality documents go first, then lines that other documents repeat and
near-duplicate documents; the sources are mixed to their target weights, and
the mix is turned into tokens.  Every stage takes ``(spark, docs, data_dir)``
and returns a table that is written before the next stage reads it.

Documents may have any further columns; all stages but the last keep them.  A
null text counts as an empty one.  Null and repeated ids are no errors: every row
is a document of its own.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.llm import (
    line_dedup, mixing, quality, sentencepiece_bpe, simhash)
from panelcast.llm.queries import GOOD_SCORE, PIECE_MODEL
from panelcast.session import materialize, new_run_dir, ship_package


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality model takes for bad ones."""
    ship_package(spark)
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(quality.quality_score(model)(F.col("text")) >= GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each repeated line in one document only."""
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    kept = line_dedup.drop_repeated_lines(docs, carry=others)
    kept = kept.select("doc_id", "text", F.length("text").alias("n_chars"), "carried.*")
    return kept.select([F.col(f.name).cast(f.dataType) for f in docs.schema])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as the columns of ``docs`` require."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def number_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Give each row a number of its own, since ids can be null or repeated.

    The numbers are written with the rows, so every reader sees the same ones.
    Also returns the name of their column.
    """
    name = free_name(docs, "row")
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()),
                       new_run_dir(spark, "numbered-rows")), name


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id."""
    rows, row = number_rows(spark, docs)
    groups = simhash.near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id")
    # A null id comes after all others.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(
        F.min(place)[row].alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target weights.

    The mix has one more column, ``shard``, or ``shard_`` if the documents have
    that one, and is ordered by it; each shard is in random order.
    """
    rows, row = number_rows(spark, docs)
    draws = mixing.mix_documents(rows.select("doc_id", "text", "source", F.col(row).alias("place_of_row")),
                                 key="place_of_row")
    shard, copy = free_name(docs, "shard"), free_name(docs, "copy")
    draws = draws.select(F.col("place_of_row").alias(row), F.explode("draws").alias("draw")).select(
        row, F.col("draw.copy").alias(copy), F.col("draw.shard").alias(shard))
    order = [shard, F.xxhash64(copy, "doc_id", row), row]
    mix = rows.join(draws, row).repartitionByRange(*order).sortWithinPartitions(*order)
    return mix.select(*docs.columns, shard)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard, token ids and decoded text of every document of the mix."""
    shard = max(name for name in docs.columns if name.rstrip("_") == "shard")
    return sentencepiece_bpe.encode_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), carry=[shard])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("subword encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs
