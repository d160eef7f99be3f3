"""Benchmark passages in documents.

Documents are compared with benchmark items window by window, each window as
long as an item.  A window can only be similar to an item if it shares a shingle
with it, which also tells where such a window starts.  A document that holds too
few shingles of an item for any window to reach the similarity asked for is left
out; all other windows are verified by the exact weighted similarity of their
shingles, so no passage above the limit is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shingles of benchmark items that are broadcast at once, about 10 MB.
BROADCAST_SHINGLES = 200_000


def split_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.length(plain) > 0, F.split(plain, " ")).otherwise(F.array().cast("array<string>"))


def shingles(words: Column) -> Column:
    """Hash of the shingle that starts at each word (the last ones are short)."""
    following = [lambda i, k=k: F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]
    return F.transform(words, lambda word, i: F.xxhash64(word, *[at(i) for at in following]))


def whole_shingles(hashes: Column) -> Column:
    return F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - SHINGLE_WORDS + 1, F.lit(0)))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two shingle lists in which repeats count: each
    occurrence is a member of its own, numbered among its equals."""

    def numbered(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(hashes, 1, i + 1), lambda x: x == h))))

    def jaccard(left: Column, right: Column) -> Column:
        return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))

    # Numbers only matter where a list repeats a shingle.
    plain = (F.size(F.array_distinct(left)) == F.size(left)) & (F.size(F.array_distinct(right)) == F.size(right))
    return F.when(plain, jaccard(left, right)).otherwise(jaccard(numbered(left), numbered(right)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``documents`` (``doc_id``, ``text``) that repeat an item of
    ``benchmark`` (``item_id``, ``text``): ``doc_id``, ``item_id``, ``start``
    (words before the passage), ``length`` (words) and ``similarity``, the best
    for each document and item.  Letter case and punctuation do not matter.

    NULL and empty texts repeat nothing, and items of fewer than five words are
    too short to search for.  Rows that share a ``doc_id`` are searched each, and
    reported as one document.
    """
    items = stored(
        benchmark.select("item_id", split_words(F.col("text")).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS)
        .select("item_id", "words", whole_shingles(shingles(F.col("words"))).alias("item_shingles")),
        "benchmark",
    )
    total = items.agg(F.sum(F.size("item_shingles"))).first()[0] or 0
    parts = total // BROADCAST_SHINGLES + 1
    places = items.select("item_id", F.posexplode("item_shingles").alias("place", "shingle"))
    hashed = documents.select("doc_id", split_words(F.col("text")).alias("words")).select(
        "doc_id", shingles(F.col("words")).alias("hashes")
    )
    # The outer form keeps the optimizer from testing the size of the array in a
    # filter of its own, which would split the text again for every word.
    hits = hashed.select("doc_id", F.posexplode_outer("hashes").alias("at", "shingle"))
    shared = None
    for part in range(parts):  # one, unless the benchmark is very large
        known = places.where(F.pmod("shingle", F.lit(parts)) == part)
        start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
        found = hits.join(F.broadcast(known), "shingle").select("doc_id", "item_id", "at", start.alias("start"))
        shared = found if shared is None else shared.unionByName(found)
    # A window has at most as many shingles in common with an item as its
    # document has places with a shingle of the item.
    sizes = items.select("item_id", F.size("words").alias("length"), F.size("item_shingles").alias("n")).distinct()
    spans = stored(
        shared.groupBy("doc_id", "item_id").agg(F.collect_set("at").alias("places"), F.collect_set("start").alias("starts"))
        .join(sizes, "item_id").where(F.size("places") >= F.col("n") * similarity - 1e-6)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct("item_id", "length", "starts")).alias("spans")),
        "windows",
    )
    # Stored, so that a text is split once and not for every window.
    tainted = stored(hashed.join(spans, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "hashes", "spans"), "windows")
    # The windows are small but take long to compare: a fixed number of
    # partitions keeps them from being merged into few tasks.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = F.least(F.col("span.length"), F.size("hashes") - F.col("start"))
    window_shingles = F.slice("hashes", F.col("start") + 1, F.greatest(length - SHINGLE_WORDS + 1, F.lit(0)))
    return (
        tainted.select("doc_id", "hashes", F.explode("spans").alias("span"))
        .select("doc_id", "hashes", "span", F.explode("span.starts").alias("start"))
        .where(F.col("start") < F.size("hashes"))
        .select("doc_id", "span.item_id", "start", length.alias("length"), window_shingles.alias("window_shingles"))
        .join(items.select("item_id", "item_shingles"), "item_id")
        .repartition(tasks, "doc_id", "start", "item_id")
        .withColumn("similarity", weighted_similarity(F.col("window_shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "length")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.length", "best.similarity")
    )
