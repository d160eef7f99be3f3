"""Groups of documents whose sets of word shingles are alike (Jaccard similarity).

The join is exact.  The range of shingle hashes is cut into parts, a few more
than two similar sets can differ in, so that at least one part holds the same
shingles in both.  The contents of whole parts are the index entries: texts that
merely share a common line or passage hardly ever meet in one.  Answers are
shared between similar sets: sets found to be linked form one class, and a set
is only compared with entries that the classes of its relatives do not hold yet.
So a large family of near copies costs a few comparisons per member, not one
per pair.  Sets that share parts with others without being linked to them are
looked up again by their rarest shingles, which loose copies seldom share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.corpus import stored
from ledgerlens.llm.words import REMEMBERED_WORDS, blocks

# Shingles are counted in so many buckets; the table of counts has this fixed size.
BUCKET_BITS = 18
# Sets to be compared are marked in so many words of 64 bits, whatever their number.
MARK_WORDS = 1 << 18
# Each round compares so many times more entries of a list with all others.
GROWTH = 16


# Each byte's share in the hash of a word; white space has none.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
BYTE_VALUES = np.where(SPACE, np.uint64(0), np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64))
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


@lru_cache(2)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2, ... modulo 2 to the 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some UTF-8 texts, and where each text's
    words begin and end: A-Z lower-cased, words between ASCII white space."""
    joined = np.frombuffer(b" ".join([b"", *texts]).lower(), np.uint8)
    space = SPACE[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in texts]))
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    room = 1 << len(joined).bit_length()  # so that most blocks find their powers ready
    sums = np.add.reduceat(BYTE_VALUES[joined] * powers(STEP, room)[: len(joined)], starts)
    return sums * powers(BACK, room)[starts], bounds


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.  A text with fewer than
    ``size`` words is one shingle, a text without words has none."""
    factors = np.random.default_rng(size).integers(1, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    words, bounds = word_hashes(texts)
    words ^= words >> np.uint64(29)
    whole = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i, factor in enumerate(factors):
        whole += words[i : len(whole) + i] * factor
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            found = whole[start : end - size + 1]
        else:
            found = (words[start:end] * factors[: end - start]).sum(keepdims=True)[: end - start] + np.uint64(end - start)
        found = (found ^ found >> np.uint64(32)) * np.uint64(STEP)
        found ^= found >> np.uint64(32)
        found.sort()
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def described_sets(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each row's batch, with the id and the shingles of its set."""
    for part in parts:
        for block in blocks(part.column("text").to_pylist()):
            for shingles in shingle_sets([text or b"" for text in block], size):
                yield part, xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63), shingles


def describe(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``set_id`` and ``n_shingles`` of every row.  Further rows, with
    ``bucket`` filled, tell how many shingles of a task fall into each bucket."""
    schema = T.StructType([
        documents.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in ("set_id", "n_shingles", "bucket", "uses"))
    ])

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, batch, ids, sizes = np.zeros(1 << BUCKET_BITS, np.int64), None, [], []

        def finished() -> pa.RecordBatch:
            none = pa.nulls(len(ids), pa.int64())
            return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), none, none], names=schema.names)

        for part, set_id, shingles in described_sets(parts, size):
            if part is not batch:
                if batch is not None:
                    yield finished()
                batch, ids, sizes = part, [], []
            ids.append(set_id)
            sizes.append(len(shingles))
            np.add.at(counts, shingles & np.uint64(len(counts) - 1), 1)
        if batch is not None:
            yield finished()
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        doc_ids = none.cast(batch.schema.field("doc_id").type) if batch is not None else none
        if len(used):
            yield pa.record_batch([doc_ids, none, none, pa.array(used), pa.array(counts[used])], names=schema.names)

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(rows, schema)


def index_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Numbers of which two similar sets have at least one in common.

    Sets are compared by the parts that suit the smaller one, whose size is
    known up to a power of two.  If n shingles at most are in only one of the
    sets, n + 1 parts of a set include one that the other has as well.  Both take
    the first n + 1 in the same order: parts with a shingle that is not ``common``
    first, and full ones before those with few shingles.  Sets with fewer parts
    give all they have, and for each other their first single shingles.
    """
    count, keys, few = len(shingles), [], False
    usual = common[(shingles & np.uint64(len(common) - 1)).astype(np.int64)]
    for bits in range(count.bit_length(), 0, -1):
        smaller = (1 << bits) - 1
        if 100 * smaller < percent * count:
            break
        other = smaller if smaller < count else 100 * count // percent
        needed = (100 - percent) * (count + other) // (100 + percent) + 1
        parts = 5 * (100 - percent) * (smaller + 1) // (4 * percent) + 4
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums = (np.add.reduceat(shingles, starts) + np.uint64(bits)) * np.uint64(STEP)
        held = np.minimum(np.diff(starts, append=count), 127).astype(np.uint64)
        found = ordered(np.logical_and.reduceat(usual, starts), np.uint64(127) - held, sums)
        keys.append(found[:needed])
        few |= len(found) < needed
    if few:
        keys.append(ordered(usual, np.uint64(127), shingles * np.uint64(STEP))[: count - -(-percent * count // 100) + 1])
    return np.concatenate(keys)


def ordered(last: np.ndarray, rank: np.ndarray | np.uint64, hashes: np.ndarray) -> np.ndarray:
    """Sorted numbers of one bit, a rank of seven bits and the rest of a hash."""
    return np.sort(last.astype(np.uint64) << np.uint64(63) | rank << np.uint64(56) | hashes >> np.uint64(8))


def index_entries(documents: DataFrame, size: int, percent: int, uses: np.ndarray) -> DataFrame:
    """``entry`` and ``set_id`` for all index keys of every set.  Copies are merged
    within every task.  A shingle is common if its bucket has far more ``uses``
    than chance would give it."""
    mean = uses.mean()
    shared = documents.sparkSession.sparkContext.broadcast(uses > mean + 10 * mean**0.5 + 10)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value, set()

        def new_sets() -> Iterator[tuple[int, np.ndarray]]:
            for _, set_id, shingles in described_sets(parts, size):
                if set_id in seen or not len(shingles):
                    continue
                if len(seen) > REMEMBERED_WORDS:
                    seen.clear()
                seen.add(set_id)
                yield set_id, index_keys(shingles, percent, common)

        found = new_sets()
        while some := list(islice(found, 500)):
            ids = np.repeat(np.array([set_id for set_id, _ in some]), [len(keys) for _, keys in some])
            yield pa.record_batch([pa.array(np.concatenate([keys for _, keys in some]).view(np.int64)), pa.array(ids)], names=["entry", "set_id"])

    return documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(rows, "entry long, set_id long")


def parities(shingles: np.ndarray, places: int) -> np.ndarray:
    """For each of some places, a power of two from 64 on, whether an odd number of
    shingles falls there; 64 places in a number."""
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def marks(listed: DataFrame) -> np.ndarray:
    """A bit for every ``set_id``; sets that are not listed rarely have theirs set."""
    words = (
        listed.groupBy(F.shiftright("set_id", 6).bitwiseAND(F.lit(MARK_WORDS - 1)).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(set_id & 63 as int))")).alias("bits")).toArrow()
    )
    found = np.zeros(MARK_WORDS, np.int64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return found


def whole_sets(documents: DataFrame, size: int, listed: DataFrame) -> DataFrame:
    """``set_id``, ``shingles``, their number ``size``, their ``parities`` on about as
    many places and, as ``bits``, on 256 places, once for each ``listed`` set.  A
    few other sets may be there, too.  Most texts are left out before any is moved."""
    shared = documents.sparkSession.sparkContext.broadcast(marks(listed))  # 2 MB, whatever the corpus

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        found = (
            (set_id, shingles) for _, set_id, shingles in described_sets(parts, size)
            if len(shingles) and int(marked[set_id >> 6 & MARK_WORDS - 1]) >> (set_id & 63) & 1
        )
        while some := list(islice(found, 500)):
            sets = [shingles for _, shingles in some]
            bits = np.stack([parities(s, 256) for s in sets])
            yield pa.record_batch(
                [pa.array([set_id for set_id, _ in some], pa.int64()), as_lists([s.view(np.int64) for s in sets]),
                 pa.array([len(s) for s in sets], pa.int64()), as_lists([parities(s, max(64, 1 << (len(s) - 1).bit_length())) for s in sets]),
                 pa.StructArray.from_arrays([pa.array(column) for column in bits.T.copy()], names=list("abcd"))],
                names=["set_id", "shingles", "size", "parities", "bits"],
            )

    return documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "set_id long, shingles array<long>, size long, parities array<long>, bits struct<a long, b long, c long, d long>"
    ).dropDuplicates(["set_id"])


def as_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(array) for array in arrays], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Lists of the sets that hold a shingle (``entry``) among their rarest ones.

    ``place`` tells how many shingles of the set are rarer, with ties in a fixed
    order.  The first shingle that two sets share comes after ``place`` shingles of
    either that the other lacks, so similar sets have it early, and in at least one
    of them it is not ``late``.  Shingles of one set only are counted, not listed.
    """
    shared = (
        sets.select("set_id", "size", F.explode("shingles").alias("entry"))
        .withColumn("uses", F.count("*").over(Window.partitionBy("entry"))).where("uses > 1")
        .groupBy("set_id", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "entry"))).alias("shared"))
    )
    listed = F.size("shared") - F.ceil(percent * F.col("size") / 100).cast("int") + 1
    return (
        shared.where(listed > 0)
        .select("set_id", "size", (F.col("size") - F.size("shared")).alias("alone"), F.posexplode(F.slice("shared", 1, listed)))
        .select("set_id", F.col("col.entry").alias("entry"), (F.col("alone") + F.col("pos")).alias("place"), "size")
        .select("entry", "set_id", "place", ((100 + percent) * F.col("place") > (100 - percent) * F.col("size")).alias("late"))
    )


def open_lists(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """The lists whose sets are not all in one class yet, with the ``class`` of each set."""
    known = lists.join(classes, F.col("set_id") == F.col("node"), "left").select(*lists.columns, F.coalesce("root", "set_id").alias("class"))
    return known.join(known.groupBy("entry").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most"), "entry", "left_semi")


def candidates(lists: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of a pivot and another entry of its list that are in
    different classes and, by sizes, places and parities, can be similar enough.
    If the entry is the first that they share, all before it differ."""
    parity = sum((F.bit_count(F.col(f"bits.{part}").bitwiseXOR(F.col(f"pivot.bits.{part}"))) for part in "abcd"), F.lit(0))
    before = F.col("place") + F.col("pivot.place")
    after = F.abs(F.col("size") - F.col("place") - F.col("pivot.size") + F.col("pivot.place"))
    return (
        lists.join(pivots, "entry")
        .where(F.col("pivot.class") != F.col("class"))
        .where((100 + percent) * F.greatest(parity, before + after) <= (100 - percent) * (F.col("size") + F.col("pivot.size")))
        .select(F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b"))
        .distinct()
    )


def possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose parities differ in more places than similar
    sets have shingles that only one of them holds.  Every place that differs
    needs such a shingle, so no similar pair is lost."""
    ends = [sets.select(F.col("set_id").alias(end), F.struct("size", "parities").alias(f"of_{end}")) for end in "ab"]
    short, long = F.col("pair")[0]["parities"], F.col("pair")[1]["parities"]
    half = F.size(short)
    # The larger of two sets may have twice the places; its halves are laid over each other.
    folded = F.when(F.size(long) > half, F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(long)
    differ = F.aggregate(F.zip_with(short, folded, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (
        pairs.join(ends[0], "a").join(ends[1], "b")
        .select("a", "b", F.array_sort(F.array("of_a", "of_b")).alias("pair"))
        .where((100 + percent) * differ <= (100 - percent) * (F.col("pair")[0]["size"] + F.col("pair")[1]["size"]))
        .select("a", "b").distinct()
    )


def checked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.  Only sets of pairs are moved."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set_id"))
    # A set that several rows bring counts once.
    both = sets.join(ends, "set_id").groupBy("a", "b").agg(F.collect_set("shingles").alias("sets"))
    left, right = F.col("sets")[0], F.col("sets")[1]
    shared = F.size(F.array_intersect(left, right))
    return both.where((100 + percent) * shared >= percent * (F.size(left) + F.size(right))).select("a", "b")


def similar_links(documents: DataFrame, size: int, percent: int, uses: np.ndarray) -> DataFrame:
    """Classes of linked sets: ``node`` (a set) and ``root`` (its class).

    First the least set of each list is compared with the rest of it.  Sets in
    lists that do not come into one class by that are listed by their rarest
    shingles.  Every round then compares some entries of each such list, the
    pivots, with the rest of it and removes them, each time many more.
    """
    of_list = Window.partitionBy("entry")
    lists = stored(
        index_entries(documents, size, percent, uses)
        .select("*", F.min("set_id").over(of_list).alias("least"), F.max("set_id").over(of_list).alias("most"), F.count("*").over(of_list).alias("sets"))
        .where("least < most")  # a list with one set holds no pair
        .select("entry", "set_id", "least", (F.col("sets") > 2).alias("long")).distinct(),
        "shingle_lists",
    )
    pairs = stored(lists.where("least < set_id").select(F.col("least").alias("a"), F.col("set_id").alias("b")).distinct(), "shingle_pairs")
    sets = stored(whole_sets(documents, size, pairs.select(F.explode(F.array("a", "b")).alias("set_id"))), "shingle_sets")
    links, classes = pairs.limit(0), pairs.limit(0).toDF("node", "root")
    rest, pivots_per_list = lists.where("long and least < set_id").select("entry", "set_id"), 1
    while True:
        pairs = stored(possible(pairs, sets, percent), "shingle_pairs")
        new = stored(checked(pairs, sets, percent), "shingle_links")
        if not new.isEmpty():
            links = links.unionByName(new)
            classes = stored(connected_components(links), "shingle_classes")
        if pivots_per_list == 1:
            apart = open_lists(rest, classes).select("set_id").distinct()
            rest = stored(rarest_shingles(sets.join(apart, "set_id", "left_semi"), percent), "shingle_lists")
        # Of two similar sets, one at least is not late in the list of their first common shingle.
        early = rest.where("not late").select("entry").distinct()
        lists = stored(
            open_lists(rest.join(early, "entry", "left_semi"), classes).join(sets.select("set_id", "size", "bits"), "set_id"), "shingle_lists"
        )
        if lists.isEmpty():
            return classes
        pivots_per_list *= GROWTH
        dealt = lists.withColumn("lot", F.pmod(F.xxhash64("set_id"), F.lit(pivots_per_list)))
        pivots = dealt.groupBy("entry", "lot").agg(F.min(F.struct("late", "set_id", "place", "size", "bits", "class")).alias("pivot"))
        pairs = stored(candidates(lists, pivots, percent), "shingle_pairs")
        rest = dealt.join(pivots, ["entry", "lot"]).where("set_id <> pivot.set_id").select("entry", "set_id", "place", "late")


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct
    shingles of the text) and ``component_id``, the smallest id that chains of
    links reach from there.  Two texts are linked if they share ``percent``
    per cent or more of all shingles that either has.

    Only ``doc_id`` and ``text`` are read.  NULL texts and texts without words
    have no shingles and no links.  A row without an id is grouped like any
    other, but gives no id to its group.  Repeated rows stay.
    """
    rows = stored(describe(documents, shingle_words), "shingle_counts")
    described = rows.where("bucket is null")
    counted = rows.where("bucket is not null").groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(1 << BUCKET_BITS, np.int64)
    uses[counted.column("bucket").to_numpy()] = counted.column("uses").to_numpy()
    classes = similar_links(documents, shingle_words, percent, uses)
    groups = (
        described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
        .join(classes, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    )
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the join below can split a set with very many rows.
    named = stored(groups.join(lowest, "root").select("set_id", "component_id"), "shingle_groups")
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
