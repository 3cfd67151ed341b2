"""Connected components of a link table, without collecting links or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelcast.session import materialize, new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two long columns ``a`` and ``b``; direction and repeats do
    not matter, and rows with a null end are left out.  Returns ``id`` and
    ``component``, one row per id that has a link to another one.

    Large-star and small-star steps alternate (Kiveris et al., 2014), which
    halves path lengths and never gathers the neighbours of an id in one
    task: each step is a grouped minimum and a join.  Every step is written
    to the shared folder, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()
    links = materialize(links, f"{folder}/0")
    step, seen = 0, _signature(links)
    while seen[0]:
        step += 1
        links = materialize(_small_star(_large_star(links)), f"{folder}/{step}")
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the id's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return both.filter("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    own = least.select("a", F.col("least").alias("b"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return own.union(moved.filter("a <> b")).distinct()
