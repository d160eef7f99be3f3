"""Document fingerprints from spot signatures.

Very common words are anchors.  The first content words after an anchor form a
chain, and the set of a text's chains is its fingerprint: it follows the running
text and ignores lists, menus and other parts without common words.

Similar fingerprints have similar lengths.  A search therefore deals them into
bands of length and compares only within a band and with the next.  There it
meets pairs through their rarest chains and drops those whose lengths, or whose
places of the shared chain, leave too little in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import stored

# Articles, conjunctions, prepositions and forms of "to be" in English, German,
# French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "das den der des die ein eine im ist und von zu "
    "au dans des du est et la le les par pour que un une "
    "con de del el en es la las los por que se su y"
).split()
# Ids that lie next to each other, in rows at the average density.
NEIGHBOURS = 1_000
SIMILARITY = 0.8


def with_chains(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds column ``name``: the distinct chains of a text as sorted hashes.  A
    chain is a content word after an anchor, or at the start of the text, and the
    next content word within three.  NULL and texts without letters and digits
    have none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    marked = F.transform(words, lambda word: F.when(~word.isin(ANCHORS) & (word != ""), word))

    def chain(word: Column, i: Column) -> Column:
        following = F.coalesce(*[F.get(name, i + k) for k in (1, 2, 3)])
        return F.when(word.isNotNull() & ((i == 0) | F.get(name, i - 1).isNull()), F.hash(word, following))

    chains = F.filter(F.transform(name, chain), lambda c: c.isNotNull())
    return df.withColumn(name, marked).withColumn(
        name, F.coalesce(F.array_sort(F.array_distinct(chains)), F.array().cast("array<int>"))
    )


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike."""
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)


def fingerprint_text(chains: Column) -> Column:
    """A fingerprint as text: its hashes in ascending order."""
    return F.array_join(chains.cast("array<string>"), " ")


def fingerprint_classes(documents: DataFrame) -> DataFrame:
    """``class_id`` and ``chains`` of every distinct fingerprint of
    ``documents`` (``doc_id``, ``text``), the id being the smallest of the
    documents that have it (NULL if none of them has one).  Texts without chains
    form one class."""
    # Stored, as a filter on the chains would otherwise find them again for every word.
    found = stored(with_chains(documents.select("doc_id", "text"), F.col("text"), "chains").select("doc_id", "chains"), "signatures")
    return found.groupBy("chains").agg(F.min("doc_id").alias("class_id")).select("class_id", "chains")


def similar_classes(classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of ``classes`` (as :func:`fingerprint_classes` returns them) whose
    fingerprints are at least ``similarity`` alike: ``class_id``, ``other_id``
    (the longer fingerprint, or either of equal lengths) and ``similarity``.

    Fingerprints without chains are similar to nothing.  Copies are one class, so
    the pairs grow with the texts that differ, not with their repeats.  A class
    without an id is compared like any other.
    """
    sets = stored(
        classes.where(F.size("chains") > 0)
        .select("class_id", "chains", F.xxhash64("chains").alias("print"), F.size("chains").alias("length")),
        "signatures",
    )
    postings = sets.select("print", "length", F.explode("chains").alias("chain"))
    frequency = stored(postings.groupBy("chain").agg(F.count("*").alias("texts")), "signatures")
    # Similar sets share one of their rarest chains; so many of them are enough.
    enough = F.col("length") - F.ceil(F.col("length") * similarity - 1e-6) + 1
    # One band holds lengths up to 1 / similarity times its least.
    band = F.floor(F.log("length") / -math.log(similarity - 1e-6)) if similarity < 1 else F.col("length")
    rare = stored(
        postings.join(frequency, "chain")
        .groupBy("print", "length").agg(F.array_sort(F.collect_list(F.struct("texts", "chain"))).alias("ordered"))
        .select("print", "length", band.alias("band"), F.posexplode(F.slice("ordered", F.lit(1), enough.cast("int"))).alias("place", "entry"))
        .select("print", "length", "band", "place", "entry.chain"),
        "signatures",
    )
    longer = rare.select("band", "chain", *[F.col(c).alias(f"other_{c}") for c in ("print", "length", "place")])
    shorter = rare.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    in_common = F.least(F.col("length") - F.col("place"), F.col("other_length") - F.col("other_place"))
    needed = (F.col("length") + F.col("other_length")) * (similarity / (1 + similarity)) - 1e-6
    candidates = (
        shorter.join(longer, ["band", "chain"])
        .where(F.struct("length", "print") < F.struct("other_length", "other_print"))
        .where((F.col("length") >= F.col("other_length") * similarity - 1e-6) & (in_common >= needed))
        .select("print", "other_print").distinct()
    )
    others = sets.select(F.col("print").alias("other_print"), F.col("class_id").alias("other_id"), F.col("chains").alias("other_chains"))
    return (
        candidates.join(sets, "print").join(others, "other_print")
        .select("class_id", "other_id", likeness(F.col("chains"), F.col("other_chains")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>``: the value in the next row by ascending ``doc_id``;
    the first row follows the last.

    Rows are sorted in ranges of neighbouring ids, and the first row of each
    range is copied to the end of the range before.  Rows without an id come
    first; rows with the same id follow each other in any order.
    """
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = low or 0, high or 0
    width = ((high - low) // max(rows, 1) + 1) * NEIGHBOURS
    place = F.coalesce("doc_id", F.lit(low - 1))
    keyed = documents.withColumn("_place", place).withColumn("_range", F.floor((F.col("_place") - low) / width))
    firsts = keyed.groupBy("_range").agg(F.min("_place").alias("_place"))
    before = stored(  # one row per range
        firsts.select("_place", F.coalesce(F.lag("_range").over(Window.orderBy("_range")), F.max("_range").over(Window.partitionBy()))
                      .alias("_before")),
        "ranges",
    )
    copied = keyed.join(before, "_place", "left").withColumn(
        "_copy", F.explode(F.when(F.col("_before").isNotNull(), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    ).withColumn("_range", F.when(F.col("_copy") == 1, F.col("_before")).otherwise(F.col("_range")))
    order = Window.partitionBy("_range").orderBy("_copy", "_place")
    return (
        copied.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where("_copy = 0").drop("_copy", "_range", "_place", "_before")
    )


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How fingerprints of ``documents`` (``doc_id``, ``text``) change with an
    edit: the second half of each text is replaced by the beginning of the next
    document.  Returns ``n_chars``, the SHA-256 of the edited text, both
    fingerprints, and the likeness of the document's fingerprint to that of the
    edited text and of the next document.  A NULL text counts as empty."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_chains(texts, F.col("text"), "chains"), ["text", "chains"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = pairs.withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    )
    return with_chains(edited, F.col("edited"), "edited_chains").select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("chains")).alias("fingerprint"),
        fingerprint_text(F.col("edited_chains")).alias("edited_fingerprint"),
        likeness(F.col("chains"), F.col("edited_chains")).alias("near_edited"),
        likeness(F.col("chains"), F.col("next_chains")).alias("near_next"),
    )
