"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers split a text into runs of bytes.  Where a token of each ends at
the same byte, the tokens since the last such place form a group, and each of the
first tokenizer's tokens in it is linked with each of the second's.  The corpus
tells in how many documents a pair of tokens is linked, and each document is
measured by these counts.

Equal texts are brought together first, so every text is encoded once, however
many documents repeat it.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.corpus import stored
from ledgerlens.llm.words import blocks

# Where byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space that the fast tokenizer has no stack for.
LONG_SPACE = re.compile(r"\s{1000}")
# Pairs whose counts every task holds; all others are looked up by a join.
FREQUENT_PAIRS = 500_000
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
BYTE_OF = {b: b for b in PRINTABLE} | {256 + i: b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def byte_level_bytes(token: str) -> bytes:
    """Bytes of a byte-level token."""
    return token.translate(BYTE_OF).encode("latin-1")


def piece_bytes(piece: str) -> bytes:
    """Bytes of a SentencePiece token: its sign for a blank is a blank, and
    ``<0xHH>`` is a single byte."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


@dataclass(frozen=True)
class Aligned:
    """Tokens of some texts, lined up: for each text how many there are, how many
    groups and links, the groups as text, and each link as ``A id * tokens of B +
    B id``."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    links: list[np.ndarray]


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        added = {token.content for token in self.a.get_added_tokens_decoder().values()}
        names = sorted(self.a.get_vocab().items(), key=itemgetter(1))
        self.bytes_a = [b"" if token in added else byte_level_bytes(token) for token, _ in names]
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Every id followed by each of the signs that can come after it.
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [b"%d%c" % (i, sign) for i in range(most) for sign in b",|;"]
        # Reads the same vocabulary and is several times as fast.
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token}
        self.fast_a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode_a(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast_a.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[tuple[array, array] | None]:
        """Token ids of texts, by A and by B; None if their bytes are not those of a
        blank and the text, or the text is empty."""
        encoded = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, whole = self.encode_a(" " + text), b" " + text.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == whole
            encoded.append((array("I", a), array("I", b)) if same and text else None)
        return encoded

    def align(self, encoded: list[tuple[array, array]]) -> Aligned:
        """Line up the tokens of some texts."""
        a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in zip(*encoded))
        text_a, text_b = (np.cumsum([0] + [len(ids) for ids in side]) for side in zip(*encoded))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        # The last tokens of each group, and where the next group begins.
        place = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[place] == ends_a)
        last_b = place[last_a]
        from_a, from_b = np.append(0, last_a + 1), np.append(0, last_b + 1)
        size_a, size_b = np.diff(from_a), np.diff(from_b)
        group_a, group_b = np.repeat(np.arange(len(size_a)), size_a), np.repeat(np.arange(len(size_b)), size_b)
        # Each token of A meets all tokens of B in its group.
        partners = size_b[group_a]
        before = np.append(0, np.cumsum(partners))
        partner = np.arange(before[-1]) - np.repeat(before[:-1] - from_b[group_a], partners)
        links = (np.repeat(a, partners) * len(self.bytes_b) + b[partner]).astype(np.uint32)
        # Ids in the order of writing: a group's tokens of A, then those of B.
        signs_a, signs_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 2
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + from_b[group_a]] = 3 * a + signs_a
        order[np.arange(len(b)) + from_a[group_b + 1]] = 3 * b + signs_b
        cuts, link_cuts = (text_a + text_b).tolist(), before[text_a].tolist()
        written = list(map(self.written.__getitem__, order.tolist()))
        return Aligned(
            np.diff(text_a), np.diff(text_b), np.diff(np.searchsorted(last_a, text_a)), np.diff(before[text_a]),
            [b"".join(written[i:j])[:-1] for i, j in zip(cuts, cuts[1:])],
            [links[i:j] for i, j in zip(link_cuts, link_cuts[1:])],
        )


@lru_cache(1)
def aligner_of(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process, kept between tasks."""
    return Aligner(path_a, path_b)


def align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``texts`` (``text``, never empty, and ``copies``): ``text_id``,
    ``copies``, the measures, ``groups_sha256``, and the distinct links of the
    text with how often each occurs there.  A text whose tokens do not give back
    its bytes has no row."""
    names = ["text_id", "copies", *MEASURES, "groups_sha256", "pairs", "times"]

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(path_a, path_b)
        for part in parts:
            first = 0
            for block in blocks(part.column("text").to_pylist()):
                encoded = aligner.encode(block)
                kept = [i for i, ids in enumerate(encoded) if ids]
                if kept:
                    found = aligner.align([encoded[i] for i in kept])
                    distinct = [np.unique(links, return_counts=True) for links in found.links]
                    yield pa.record_batch(
                        [*part.select(["text_id", "copies"]).take(pa.array([first + i for i in kept])).columns,
                         *(pa.array(getattr(found, name)) for name in MEASURES),
                         pa.array([hashlib.sha256(groups).hexdigest() for groups in found.groups]),
                         pa.array([pairs.tobytes() for pairs, _ in distinct]),
                         pa.array([times.astype(np.uint32).tobytes() for _, times in distinct])],
                        names=names,
                    )
                first += len(block)

    numbers = ", ".join(f"{name} long" for name in MEASURES)
    return texts.select(F.sha2("text", 256).alias("text_id"), "copies", "text").mapInArrow(
        rows, f"text_id string, copies long, {numbers}, groups_sha256 string, pairs binary, times binary"
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``docs``, the number of documents that hold the link."""

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Added up within the task, about four million links at a time.
        pairs, copies, held = [], [], 0

        def added() -> pa.RecordBatch:
            found, place = np.unique(np.concatenate(pairs), return_inverse=True)
            return pa.record_batch([pa.array(found.astype(np.int64)), pa.array(np.bincount(place, np.concatenate(copies)).astype(np.int64))], names=["pair", "docs"])

        for part in parts:
            for some, weight in zip(part.column("pairs").to_pylist(), part.column("copies").to_pylist()):
                pairs.append(np.frombuffer(some, np.uint32))
                copies.append(np.full(len(pairs[-1]), weight, np.float64))
                held += len(pairs[-1])
                if held > 1 << 22:
                    yield added()
                    pairs, copies, held = [], [], 0
        if held:
            yield added()

    return aligned.select("pairs", "copies").mapInArrow(rows, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def measure_frequent(aligned: DataFrame, frequent: pa.Table) -> DataFrame:
    """Per text the sum of ``docs`` and the number of ``best`` links over its
    links in ``frequent``, and all other links as ``pairs`` and ``times``."""
    order = np.argsort(frequent.column("pair").to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast(
        [frequent.column(name).to_numpy(zero_copy_only=False)[order] for name in ("pair", "docs", "best")]
    )

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shared.value
        for part in parts:
            sums, bests, rest, rest_times = [], [], [], []
            for pairs, times in zip(part.column("pairs").to_pylist(), part.column("times").to_pylist()):
                pairs, times = np.frombuffer(pairs, np.uint32).astype(np.int64), np.frombuffer(times, np.uint32).astype(np.int64)
                place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                hit = known[place] == pairs
                place, often = place[hit], times[hit]
                sums.append(int(docs[place] @ often))
                bests.append(int(best[place] @ often))
                rest.append(pairs[~hit])
                rest_times.append(times[~hit])
            yield pa.record_batch(
                [part.column("text_id"), pa.array(sums, pa.int64()), pa.array(bests, pa.int64()),
                 pa.array(rest, pa.list_(pa.int64())), pa.array(rest_times, pa.list_(pa.int64()))],
                names=["text_id", "count_sum", "n_best", "pairs", "times"],
            )

    return aligned.select("text_id", "pairs", "times").mapInArrow(
        rows, "text_id string, count_sum long, n_best long, pairs array<long>, times array<long>"
    )


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, tokens by A and by B (``n_a``,
    ``n_b``), ``n_groups``, ``n_links``, ``n_best`` (links that no other partner
    of the same A token beats in documents), ``count_sum`` (documents that hold
    the link, summed over all links) and ``groups_sha256``, a digest of the
    groups as text: ``a1,a2|b1;a3|b2,b3``.

    ``path_a`` names a byte-level tokenizer, ``path_b`` a SentencePiece model that
    puts a blank before each text; both are read on every executor.  Together
    they have fewer than 2 to the 32 pairs of tokens.  Only ``doc_id`` and
    ``text`` are read.  NULL and empty texts, and texts that the tokens do not
    give back byte by byte, have zeros and an empty digest.
    """
    tokens_b = sentencepiece.SentencePieceProcessor(model_file=path_b).get_piece_size()
    if Tokenizer.from_file(path_a).get_vocab_size() * tokens_b > 1 << 32:
        raise ValueError("the vocabularies are too large")
    texts = documents.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(align_texts(texts, path_a, path_b), "aligned_texts")
    counts = stored(count_pairs(aligned), "token_pairs").withColumn("token_a", F.floor(F.col("pair") / tokens_b))
    highest = counts.groupBy("token_a").agg(F.max("docs").alias("highest"))
    # One row per token of A at most.
    ranked = counts.join(F.broadcast(highest), "token_a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    ranked = stored(ranked, "token_pairs")
    frequent = ranked.orderBy(F.desc("docs"), "pair").limit(FREQUENT_PAIRS).toArrow()
    if not frequent.num_rows:
        measured = aligned.select("text_id", *MEASURES, F.lit(0).alias("n_best"), F.lit(0).alias("count_sum"), "groups_sha256")
    else:
        partly = stored(measure_frequent(aligned, frequent), "frequent_links")
        others = (
            partly.where(F.size("pairs") > 0)
            .select("text_id", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("text_id", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(ranked, "pair")
            .groupBy("text_id")
            .agg(F.sum(F.col("docs") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
        )
        measured = (
            aligned.select("text_id", *MEASURES, "groups_sha256").join(partly.drop("pairs", "times"), "text_id")
            .join(others, "text_id", "left")
            .select("text_id", *MEASURES, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
        )
    # Stored, so that the join below can split a text with very many copies.
    measured = stored(measured, "text_measures")
    numbers = [*MEASURES, "n_best", "count_sum"]
    return (
        documents.select("doc_id", F.sha2("text", 256).alias("text_id")).join(measured, "text_id", "left")
        .select("doc_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers),
                F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    )
