"""Near-duplicate documents by SimHash fingerprints.

Each fingerprint is indexed under the values of its bytes at fixed positions.
Two fingerprints that differ in at most k bits share at least 8 - k bytes, so
they meet under some combination of positions that every such choice of shared
bytes contains.  Where they meet, the shared bytes are counted, pairs below the
guaranteed minimum are dropped, and the rest is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.corpus import stored

SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash over the word shingles of a UTF-8 text: A-Z lower-cased,
    words between ASCII white space, repeats counted.  A bit is set if more than
    half of the shingle hashes have it; a text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) > shingle_words:
        starts = np.append(0, ends[:-1] + 1)[: len(words) - shingle_words + 1].tolist()
        cuts = zip(starts, ends[shingle_words - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], dtype="<u8")
    else:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a long; NULL counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return hashed(text.cast("binary"))


def byte_positions(shared: int) -> list[tuple[int, ...]]:
    """Combinations of byte positions to index by: one less than ``shared``
    positions each, and every choice of ``shared`` positions contains one."""
    size = max(shared - 1, 1)
    open_choices, picked = set(combinations(range(8), shared)), []
    while open_choices:
        best = max(combinations(range(8), size), key=lambda c: sum(set(c) <= set(o) for o in open_choices))
        picked.append(best)
        open_choices = {o for o in open_choices if not set(best) <= set(o)}
    return picked


def join_postings(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``keys`` that connect all fingerprints which
    chains of at most ``max_bits`` differing bits connect there; at most one
    link per fingerprint, however many of them are alike."""
    root = np.arange(len(keys))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, step = np.flatnonzero(keys[1:] == keys[:-1]), 1
    members = np.union1d(left, left + 1)
    while len(left):
        right = left + step
        differing = prints[left] ^ prints[right]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        kept = shared >= 8 - max_bits
        kept[kept] = np.bitwise_count(differing[kept].view(np.uint64)) <= max_bits
        apart = np.flatnonzero(kept)
        apart = apart[root[left[apart]] != root[right[apart]]]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if len(apart):
            while (root[root[members]] != root[members]).any():
                root[members] = root[root[members]]
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
    linked = members[root[members] != members]
    return prints[linked], prints[root[linked]]


def links_between(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``print``)
    that connect whatever differs in at most ``max_bits`` bits (7 at most)."""
    masks = [sum(0xFF << 8 * p for p in c) for c in byte_positions(8 - max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select(
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
        .alias("posting"),
        "print",
    )

    def connect(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in parts:
            keys = np.append(keys, part.column(0).to_numpy())
            own = np.append(own, part.column(1).to_numpy())
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last posting may go on
            yield pa.record_batch([*join_postings(keys[:whole], own[:whole], max_bits)], names=["a", "b"])
            keys, own = keys[whole:], own[whole:]
        yield pa.record_batch([*join_postings(keys, own, max_bits)], names=["a", "b"])

    return postings.repartition("posting").sortWithinPartitions("posting").mapInArrow(connect, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``print`` (its fingerprint)
    and ``component_id``, the smallest id among all documents that chains of
    fingerprints with at most ``max_bits`` differing bits connect with it.

    Only ``doc_id`` and ``text`` are read.  A NULL text counts as empty; empty
    texts have fingerprint 0.  A row without an id is grouped like any other, but
    gives no id to its group (NULL if no row there has one).  Repeated rows stay.

    Equal fingerprints are merged before anything is compared, so exact copies
    cost one row, and links between them join each fingerprint only once.
    """
    prints = stored(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")), "simhash")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    classes = connected_components(links_between(groups.select("print"), max_bits))
    linked = groups.join(classes, F.col("print") == F.col("node")).select("print", "root", "first_id")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    named = linked.join(lowest, "root").select("print", "lowest_id")
    # Stored, so that the join below can split a fingerprint with very many rows.
    ids = stored(
        groups.join(named, "print", "left").select("print", F.coalesce("lowest_id", "first_id").alias("component_id")),
        "simhash",
    )
    return prints.join(ids, "print").select("doc_id", "print", "component_id")
