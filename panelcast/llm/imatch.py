"""Document fingerprints by I-Match, in DataFrame functions only.

I-Match (Chowdhury et al., 2002) keeps the terms whose inverse document
frequency lies in a band, sorts the distinct ones and hashes them.  One changed
term changes such a hash, so the lexicon is also split at random into subsets
that are hashed one by one (Kolcz et al., 2004): two versions of a text agree
on the subsets that the edit left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.session import materialize, new_run_dir

#: Shares of all documents that a term of the lexicon may occur in.  The lower
#: one bounds the lexicon: at most 1,000 times the distinct terms of a document.
BAND = (0.001, 0.1)
SUBSETS = 16
_BREAKS = r"[\x20\x09-\x0D]+"


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased terms of a text."""
    words = F.array_distinct(F.split(F.lower(text), _BREAKS))
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def lexicon(texts: DataFrame) -> DataFrame:
    """The terms whose share of documents lies inside the band."""
    found = materialize(texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "term").agg(F.count(F.lit(1)).alias("documents")), new_run_dir(
            texts.sparkSession, "term-counts"))
    total = texts.count()
    return found.filter(F.col("documents").between(BAND[0] * total, BAND[1] * total)).select(
        "term", F.lit(True).alias("inside"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _signature(terms: Column, level: Column) -> Column:
    """A 16-bit hash of the sorted terms in each lexicon subset, 0 for none.

    Each level keeps half the terms of the level before, so that some level
    leaves about one term to a subset whatever the length of the text.
    """
    def hashed(part: Column) -> Column:
        return F.when(F.size(part) > 0, F.pmod(F.xxhash64(part), F.lit(65535)) + 1).otherwise(0)

    one_in = F.pow(F.lit(2.0), level).cast("long")
    kept = F.filter(terms, lambda term: F.pmod(F.shiftrightunsigned(term, 32), one_in) == 0)
    return _let(kept, lambda own: F.transform(
        F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
        lambda subset: _let(F.filter(own, lambda term: F.pmod(term, F.lit(SUBSETS)) == subset),
                            hashed).cast("int")))


def _fingerprint(terms: Column) -> Column:
    """A hash of the ``whole`` sorted terms, ``level``, and the ``hashes`` of the
    subsets at that level and the next, which serve to compare texts."""
    def hashes(terms: Column) -> Column:
        level = F.floor(F.log2(F.greatest(F.size(terms) * 2.0 / SUBSETS, F.lit(1.0)))).cast("int")
        return F.struct(F.xxhash64(terms).alias("whole"), level.alias("level"), F.concat(
            _signature(terms, level), _signature(terms, level + 1)).alias("hashes"))

    return _let(F.sort_array(terms), hashes)


def _as_text(fingerprint: Column) -> Column:
    digits = F.transform(fingerprint["hashes"], lambda x: F.lower(F.lpad(F.hex(x), 4, "0")))
    return F.concat(F.lower(F.lpad(F.hex(fingerprint["whole"]), 16, "0")),
                    F.lpad(F.hex(fingerprint["level"]), 2, "0"), F.array_join(digits, ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of subsets on which two fingerprints agree, from 0 to 1.

    Subsets that are empty in both texts do not count.  Texts whose numbers of
    terms differ so much that they have no level in common get 0.
    """
    def at_level(fingerprint: Column, against: Column) -> Column:
        start = F.when(against["level"] > fingerprint["level"], SUBSETS + 1).otherwise(1)
        return F.slice(fingerprint["hashes"], start, F.lit(SUBSETS))

    def share(pairs: Column) -> Column:
        used = F.size(F.filter(pairs, lambda p: (p["a"] > 0) | (p["b"] > 0)))
        same = F.size(F.filter(pairs, lambda p: (p["a"] > 0) & (p["a"] == p["b"])))
        return F.when(used > 0, same / used).otherwise(
            (one["hashes"] == other["hashes"]).cast("double"))

    pairs = F.zip_with(at_level(one, other), at_level(other, one),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.when(F.abs(one["level"] - other["level"]) > 1, 0.0).otherwise(_let(pairs, share))


def _followers(texts: DataFrame) -> DataFrame:
    """Each distinct row with the row that follows it in descending ``doc_id``.

    Ids are dealt into ranges; each range is ordered on its own and takes the
    first row of the next one as its last row's follower.
    """
    spark = texts.sparkSession
    rows = texts.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.min("n_chars").alias("n_chars"),
                                    F.count(F.lit(1)).cast("int").alias("copies"))
    rows = materialize(rows.repartitionByRange(F.desc("doc_id"), "row").withColumn(
        "part", F.spark_partition_id()), new_run_dir(spark, "row-order"))
    place = F.struct("doc_id", F.bitwise_not("row"))
    firsts = rows.groupBy("part").agg(F.max_by("row", place).alias("first"))
    by_part = Window.orderBy("part")  # one row per range
    firsts = firsts.withColumn("next_first", F.coalesce(
        F.lead("first").over(by_part), F.first("first").over(by_part)))
    order = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), "row")
    follower = F.coalesce(F.lead("row").over(order), F.col("next_first"))
    return rows.join(firsts, "part").select(
        "row", "doc_id", "n_chars", "copies", follower.alias("next_row"))


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a version of it whose last third is replaced.

    The replacement is as many characters from the start of the next document
    in descending order of ``doc_id`` (after the last, the first), or all it
    has.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).

    A text without terms in the band is fingerprinted by all its terms.  A null
    text is an empty one.  Rows without an id come last in the order;
    rows that share an id follow each other in a fixed order, and repeated rows
    count as one in it but are all returned.  A single document follows itself.
    An empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"))
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = rows.select(row, "text")
    order = materialize(_followers(rows.select(row, "doc_id", F.length("text").cast("long").alias(
        "n_chars"))), new_run_dir(spark, "followers"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = order.select(F.col("next_row").alias("row"), F.col("row").alias("target"), cut.alias("cut"))
    heads = texts.join(wanted, "row").groupBy("target").agg(
        F.first(F.substring("text", F.lit(1), F.col("cut"))).alias("head"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), "head")
    versions = texts.join(order, "row").join(heads, F.col("row") == F.col("target"))
    own = F.transform(_terms(F.col("text")), lambda t: F.struct(t.alias("term"), F.lit(0).alias("v")))
    changed = F.transform(_terms(edited), lambda t: F.struct(t.alias("term"), F.lit(1).alias("v")))
    # All that belongs to a row is in one partition since the joins, and stays there.
    listed = versions.select("row", "next_row", "doc_id", "n_chars", "copies", F.unhex(
        F.sha2(edited, 256)).alias("sha"), F.concat(own, changed).alias("terms"))
    terms = listed.withColumn("t", F.explode_outer("terms")).drop("terms").select("*", "t.*").drop("t")
    known = terms.join(F.broadcast(lexicon(rows)), "term", "left")

    def inside(version: int) -> Column:
        mine = F.col("v") == version
        found = F.collect_set(F.when(mine & F.col("inside"), F.col("term")))
        everything = F.coalesce(F.bit_xor(F.when(mine, F.col("term"))), F.lit(0))
        return F.when(F.size(found) > 0, found).otherwise(F.array(everything))

    sets = known.groupBy("row", "next_row", "doc_id", "n_chars", "copies").agg(
        F.lower(F.hex(F.first("sha"))).alias("edited_sha256"),
        inside(0).alias("own"), inside(1).alias("changed"))
    prints = materialize(sets.withColumn("own", _fingerprint(F.col("own"))).withColumn(
        "changed", _fingerprint(F.col("changed"))), new_run_dir(spark, "fingerprints"))
    following = prints.select(F.col("row").alias("next_row"), F.col("own").alias("next"))
    return prints.join(following, "next_row").withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        "doc_id", "n_chars", "edited_sha256", _as_text(F.col("own")).alias("fingerprint"),
        _as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
