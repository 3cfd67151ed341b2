"""Mix sources to target weights with exact quotas, in DataFrame functions only.

The mix takes a set number of words from every source.  Each source is put in
a random order and cut into blocks of equal length, which gives its quota of
blocks.  A splitting tree then divides all quotas among the output shards: at
each node the left half draws its blocks from the node's blocks without
replacement, so the counts per source follow the multivariate hypergeometric
distribution, as if all blocks had been shuffled together, while the quotas
stay exact.  Shards own disjoint runs of each source's permuted blocks and
are shuffled on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.session import materialize, new_run_dir

#: A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one window task orders, about.
BUCKET_ROWS = 4096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _uniform(*parts: Column) -> Column:
    """A repeatable random number in [0, 1) for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def hypergeometric(population: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` blocks taken without replacement are marked.

    Inverts the distribution at ``chance``, walking outwards from the mode;
    weights are relative to the mode's and beyond 12 deviations they vanish.
    Arguments are doubles that hold whole numbers.
    """
    mode = F.floor((draws + 1) * (marked + 1) / (population + 2)).cast("double")
    spread = F.sqrt(draws * marked / F.greatest(population, F.lit(1.0)))
    steps = F.sequence(F.lit(1), F.ceil(12 * spread + 20).cast("int"))
    rest = population - marked - draws

    def walk(mode: Column, start: Column, visit: Callable) -> Column:
        def step(s: Column, k: Column) -> Column:
            x, y = mode + k - 1, mode - k + 1
            up = s["up"] * F.greatest(marked - x, F.lit(0.0)) * F.greatest(
                draws - x, F.lit(0.0)) / F.greatest((x + 1) * (rest + x + 1), F.lit(1.0))
            down = s["down"] * F.greatest(y, F.lit(0.0)) * F.greatest(
                rest + y, F.lit(0.0)) / F.greatest((marked - y + 1) * (draws - y + 1), F.lit(1.0))
            return _let(F.struct(up.alias("up"), down.alias("down")), lambda w: visit(s, w, x, y))
        return F.aggregate(steps, start, step)

    def state(up: Column, down: Column, left: Column, pick: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), left.alias("left"), pick.alias("pick"))

    def add(s: Column, w: Column, x: Column, y: Column) -> Column:
        return state(w["up"], w["down"], s["left"] + w["up"] + w["down"], s["pick"])

    def choose(s: Column, w: Column, x: Column, y: Column) -> Column:
        pick = (F.when(s["left"] < 0, s["pick"])
                .when(s["left"] < w["up"], x + 1)
                .when(s["left"] < w["up"] + w["down"], y - 1)
                .otherwise(s["pick"]))
        return state(w["up"], w["down"], s["left"] - w["up"] - w["down"], pick)

    one = F.lit(1.0)

    def draw(mode: Column) -> Column:
        total = walk(mode, state(one, one, one, mode), add)["left"]
        return walk(mode, state(one, one, chance * total - 1, mode), choose)["pick"]

    return _let(mode, draw)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Divide block quotas among ``2**levels`` shards of equal size.

    ``quotas`` has ``source_no`` and ``quota`` (blocks).  Returns, for each
    source, ``edges``: the number of its blocks in the shards up to each one.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "quota"))).alias("q"))
    nodes = nodes.select(F.lit(0).cast("long").alias("node"), F.col("q.source_no").alias("names"),
                         F.transform("q.quota", lambda x: x.cast("double")).alias("counts"))

    def share(node: Column, half: Column) -> Callable[[Column, Column], Column]:
        def step(s: Column, count: Column) -> Column:
            chance = _uniform(F.lit(seed), node, F.size(s["taken"]))
            drawn = hypergeometric(s["population"], count, s["draws"], chance)
            return _let(drawn, lambda x: F.struct(
                (s["population"] - count).alias("population"), (s["draws"] - x).alias("draws"),
                F.array_append(s["taken"], x).alias("taken")))
        return step

    for level in range(levels):
        total = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
        node = F.col("node") + F.lit(1 << level)
        half = F.floor((total + F.pmod("node", F.lit(2))) / 2).cast("double")
        start = F.struct(total.alias("population"), half.alias("draws"),
                         F.array().cast("array<double>").alias("taken"))
        nodes = nodes.select("node", "names", "counts", F.aggregate(
            "counts", start, share(node, half))["taken"].alias("left"))
        nodes = nodes.select("names", F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"),
                     F.zip_with("counts", "left", lambda a, b: a - b).alias("counts")),
        )).alias("half")).select("half.node", "names", "half.counts")
    each = nodes.select("node", F.explode(F.arrays_zip("names", "counts")).alias("x"))
    running = Window.partitionBy("x.names").orderBy("node").rowsBetween(
        Window.unboundedPreceding, 0)
    upto = each.select(F.col("x.names").alias("source_no"), "node",
                       F.sum("x.counts").over(running).cast("long").alias("edge"))
    return upto.groupBy("source_no").agg(
        F.array_sort(F.collect_list(F.struct("node", "edge")))["edge"].alias("edges"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words of each source: the total shared by weight under a cap.

    Sources take ``weights`` in turn, by code point with null last.  A source
    gives at most ``max_repeats`` times its words; the excess is shared among
    the others by weight.  One row per source: the table of sources is small
    next to the documents and is ordered in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("documents"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          F.pmod(F.col("source_no"), F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(max_repeats)
    by_cap = Window.orderBy("fill", "source_no")
    rows = totals.withColumn("source_no", F.row_number().over(order) - 1)
    rows = rows.withColumn("weight", weight).withColumn("fill", cap / F.col("weight"))
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("total", F.sum("source_size").over(everything))
    rows = rows.withColumn("level", (F.col("total") - capped) / open_weight)
    level = F.min_by("level", F.when(F.col("fill") > F.col("level"), F.col("fill"))).over(everything)
    return rows.withColumn("target", F.coalesce(F.least(cap, F.col("weight") * level), cap)).select(
        "source", "source_no", "source_size", "documents", "total", "target")


def mix_documents(documents: DataFrame, weights: Sequence[float] = (1, 2, 3),
                  max_repeats: int = 3, levels: int = 4, blocks: int = 4096,
                  seed: int = 17, key: str | None = None) -> DataFrame:
    """Draw a mix as large as ``documents`` with sources at their target weights.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words of its source in the mix) and
    ``draws``, an array of (``copy``, ``shard``, ``words``), empty if the mix
    leaves the document out.  A draw is the whole document, except at the
    end of a source's quota, which may fall inside its last document.

    A null text has no words and is never drawn.  A null source is a source of
    its own.  Repeated rows are drawn like different documents.  An empty table
    gives an empty result, and columns other than ``doc_id``, ``source`` and
    ``text`` are ignored.  Equal input, settings and ``seed`` give equal
    draws.

    ``key`` names a column that tells all rows apart; it is returned too.  Rows
    without an id then have places of their own in the random order.
    """
    spark = documents.sparkSession
    own = [key] if key else []
    unnamed = [F.when(F.col("doc_id").isNull(), F.col(name)) for name in own]
    sizes = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size"), F.xxhash64(F.lit(seed), "doc_id", *unnamed).alias("place"), *own)
    sizes = materialize(sizes, new_run_dir(spark, "mix-sizes"))
    sources = materialize(source_targets(sizes, weights, max_repeats),
                          new_run_dir(spark, "mix-sources"))
    block = F.greatest(F.ceil(F.col("total") / blocks), F.lit(1).cast("long"))
    sources = sources.withColumn("words", F.round("target").cast("long")).withColumn("block", block)
    quotas = sources.select("source_no", F.ceil(F.col("words") / F.col("block")).alias("quota"))
    edges = materialize(split_quotas(quotas, levels, seed), new_run_dir(spark, "mix-shards"))
    sources = sources.join(edges, "source_no").withColumnRenamed("source", "name")

    # Where a document begins in its source's random order: a sum over buckets
    # of that order, then one inside the bucket, so no task holds a whole source.
    spot = (F.col("place") / F.lit(float(1 << 64)) + 0.5) * F.ceil(F.col("documents") / BUCKET_ROWS)
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "bucket", F.floor(spot))
    sums = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "bucket", F.coalesce(
        F.sum("bucket_words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "bucket").orderBy(
        "place", "doc_id", "size", *own).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("upto", F.sum("size").over(inside)).join(sums, ["source_no", "bucket"])
    begin = F.col("before") + F.col("upto") - F.col("size")

    def draw(copy: Column) -> Column:
        start = begin + copy * F.col("source_size")
        words = F.least(F.col("words") - start, F.col("size"))
        shard = F.size(F.filter("edges", lambda edge: edge <= F.floor(start / F.col("block"))))
        return F.struct(copy.alias("copy"), shard.alias("shard"), words.alias("words"))

    draws = F.transform(F.array(*(F.lit(c) for c in range(max_repeats))), draw)
    return placed.select(*own, "doc_id", "source", "size", "source_size", "target",
                         F.filter(draws, lambda d: d["words"] > 0).alias("draws"))


def shuffled_draws(mix: DataFrame, seed: int = 17) -> DataFrame:
    """One row per draw, each shard in one partition and in random order."""
    rows = mix.select("doc_id", F.explode("draws").alias("draw")).select("doc_id", "draw.*")
    return rows.repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64(F.lit(seed), "copy", "doc_id"))


def words_taken(mix: DataFrame) -> DataFrame:
    """The mix as numbers: words each document has and gives, repeats counted."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
