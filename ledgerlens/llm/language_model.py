"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte: its words in lower case, joined by single
blanks, then an end sign.  The context of a prediction has no fixed length.  A
longer context is kept as a state only if it is frequent enough and its next
bytes diverge from those of the context without its first byte; its
distribution is smoothed with that shorter one.  A byte is scored in the longest
state that ends the text before it, so words never seen still have a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.corpus import stored
from ledgerlens.llm.words import blocks

DEPTH = 5  # bytes of the longest context
# A context is kept from this share of all predictions on, so there are at most
# DEPTH / LEAST_SHARE of them in a corpus of any size.
LEAST_SHARE = 4e-6
# Log-likelihood in nats that a state has to gain over the shorter context.
LEAST_GAIN = 10.0
# Words from this share of all tokens on are looked up in a broadcast table,
# which has at most 1 / FREQUENT_SHARE entries; rarer ones are joined.
FREQUENT_SHARE = 2e-6
END = b"\n"


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or b"").lower().split()


def stream(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of normalised texts with end signs, each after DEPTH end signs of
    padding, and where each text ends in it."""
    padded = [END * DEPTH + text + END for text in texts]
    return np.frombuffer(b"".join(padded), np.uint8), np.cumsum([len(p) for p in padded])


def count_contexts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of DEPTH + 1 bytes, as numbers, and their counts."""
    data, ends = stream(texts)
    runs = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        runs = runs << 8 | data[i : len(data) - DEPTH + i]
    inside = np.ones(len(data), bool)  # a run belongs to a text if its last byte does
    for i in range(DEPTH):
        inside[np.append(0, ends[:-1]) + i] = False
    runs = np.sort(runs[inside[DEPTH:]])
    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    return runs[first], np.diff(np.append(first, len(runs)))


@dataclass(frozen=True)
class SuffixTree:
    """States as an automaton: for each state and byte class the next state and
    the log10 probability of a byte of that class."""

    classes: np.ndarray
    following: np.ndarray
    log10: np.ndarray


def grow_tree(contexts: Sequence[dict]) -> SuffixTree:
    """Tree from rows with ``size`` (bytes of the context), ``context`` (as a
    number), and the lists ``symbols`` and ``counts`` of what follows it."""
    known = {(row["size"], row["context"]): row for row in contexts}
    seen = sorted({s for row in contexts for s in row["symbols"]})
    classes = np.full(256, len(seen), np.int64)  # the last class is any byte never seen
    classes[seen] = np.arange(len(seen))
    unseen = max(256 - len(seen), 1)
    chances: dict[tuple[int, int], np.ndarray] = {}
    uniform = np.append(np.full(len(seen), 1 / 256), (256 - len(seen)) / 256)

    def shorter(key: tuple[int, int]) -> tuple[int, int]:
        return key[0] - 1, key[1] & (1 << 8 * (key[0] - 1)) - 1

    kept = {(0, 0)}
    for key in sorted(known):
        row = known[key]
        counts = np.zeros(len(seen) + 1)
        counts[classes[row["symbols"]]] = row["counts"]
        below = chances[shorter(key)] if key[0] else uniform
        kinds = np.count_nonzero(counts)
        chances[key] = (counts + kinds * below) / (counts.sum() + kinds)
        here = counts > 0
        if counts[here] @ np.log(chances[key][here] / below[here]) >= LEAST_GAIN:
            while key not in kept:  # with every shorter context it ends in
                kept.add(key)
                key = shorter(key)
    chances.setdefault((0, 0), uniform)
    # The automaton reaches a state through the states it starts with.
    for size, context in sorted(kept, reverse=True):
        while size > 0:
            size, context = size - 1, context >> 8
            kept.add((size, context))
    states = sorted(kept)
    number = {key: i for i, key in enumerate(states)}
    following = np.zeros((len(states), len(seen) + 1), np.int32)
    log10 = np.zeros((len(states), len(seen) + 1), np.float32)
    for i, (size, context) in enumerate(states):
        source = (size, context)
        while source not in chances:
            source = shorter(source)
        log10[i] = np.log10(np.maximum(chances[source], 1e-300))
        if size:
            following[i] = following[number[shorter((size, context))]]
        for c, symbol in enumerate(seen):
            longer = number.get((size + 1, context << 8 | symbol))
            if longer is not None:
                following[i, c] = longer
    log10[:, -1] -= np.log10(unseen)
    return SuffixTree(classes, following, log10)


def score_texts(texts: Sequence[bytes], tree: SuffixTree) -> np.ndarray:
    """Log10 probability of each normalised text.  The stream is read in many
    places at once; DEPTH bytes of lead bring each place into the right state."""
    data, ends = stream(texts)
    symbols = tree.classes[data]
    lanes = max(1, int(np.sqrt(len(symbols))))
    steps = -(-len(symbols) // lanes)
    padded = np.full(steps * lanes + DEPTH, tree.classes[END[0]])
    padded[DEPTH : DEPTH + len(symbols)] = symbols
    starts = np.arange(lanes) * steps
    state, width = np.zeros(lanes, np.int64), tree.following.shape[1]
    following, log10 = tree.following.ravel(), tree.log10.ravel()
    scores = np.empty((steps, lanes), np.float32)
    for step in range(steps + DEPTH):
        at = state * width + padded[starts + step]
        if step >= DEPTH:
            scores[step - DEPTH] = log10[at]
        state = following[at].astype(np.int64)
    flat = scores.T.ravel()[: len(symbols)].astype(np.float64)
    begins = np.append(0, ends[:-1])
    for i in range(DEPTH):
        flat[begins + i] = 0
    return np.add.reduceat(flat, begins)


def train_tree(texts: DataFrame) -> SuffixTree:
    """Suffix tree of the binary column ``text``.  Only the contexts above the
    least share reach the driver."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for block in blocks(part.column(0).to_pylist(), 1 << 22):
                runs, counts = count_contexts([b" ".join(tokens(t or b"")) for t in block])
                yield pa.record_batch([pa.array(runs), pa.array(counts)], names=["run", "n"])

    runs = stored(texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")), "suffix_tree")
    total = runs.agg(F.sum("n")).first()[0] or 0
    masks = F.array(*[F.struct(F.lit(k).alias("size"), F.lit((1 << 8 * (k + 1)) - 1).alias("mask")) for k in range(DEPTH + 1)])
    contexts = (
        runs.select("run", "n", F.explode(masks).alias("m"))
        .groupBy(F.col("m.size").alias("size"), F.col("run").bitwiseAND(F.col("m.mask")).alias("run")).agg(F.sum("n").alias("n"))
        .groupBy("size", F.shiftright("run", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct(F.col("run").bitwiseAND(255).alias("symbol"), "n")).alias("next"))
        .where(F.col("total") >= LEAST_SHARE * total)
        .select("size", "context", F.col("next.symbol").alias("symbols"), F.col("next.n").alias("counts"))
    )
    return grow_tree(contexts.toArrow().to_pylist())


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` in the binary column ``text``, where an end
    sign counts as a word of every text."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for block in blocks(part.column(0).to_pylist(), 1 << 22):
                counts = Counter({END: len(block)})
                for text in block:
                    counts.update(tokens(text))
                yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, trained_on: Column) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``; NULL counts as
    empty), learning from the rows where ``trained_on`` holds.

    ``n_tokens`` counts words and the end sign, ``n_known`` those of them that
    occur in the training texts, ``train_tokens`` all training tokens;
    ``base_score`` is the log10 probability under word frequencies with 0.5
    added, ``score`` that under the suffix tree.
    """
    spark = documents.sparkSession
    texts = documents.where(trained_on).select(F.col("text").cast("binary").alias("text"))
    words = stored(count_words(texts), "vocabulary")
    size, total = words.agg(F.count("*"), F.sum("n")).first()
    total = total or 0
    frequent = words.where(F.col("n") >= max(1.0, FREQUENT_SHARE * total)).toArrow()
    shared = spark.sparkContext.broadcast((
        train_tree(texts), dict(zip(frequent.column("word").to_pylist(), frequent.column("n").to_pylist()))
    ))
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType)] + [
        T.StructField(name, kind) for name, kind in (
            ("n_tokens", T.LongType()), ("known", T.LongType()), ("base", T.DoubleType()), ("score", T.DoubleType()),
            ("rare", T.ArrayType(T.BinaryType())))
    ])

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, counts = shared.value
        logs = {word: float(np.log10(n + 0.5)) for word, n in counts.items()}
        for part in parts:
            first = 0
            for block in blocks(part.column(1).to_pylist()):
                lengths, known, base, rare, plain = [], [], [], [], []
                for text in block:
                    found = tokens(text or b"")
                    plain.append(b" ".join(found))
                    found.append(END)
                    values = list(map(logs.get, found))
                    missing = [word for word, value in zip(found, values) if value is None]
                    lengths.append(len(found))
                    known.append(len(found) - len(missing))
                    base.append(sum(filter(None, values)))
                    rare.append(missing)
                ids = part.column(0).slice(first, len(block))
                first += len(block)
                yield pa.record_batch([
                    ids, pa.array(lengths, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                    pa.array(score_texts(plain, tree), pa.float64()), pa.array(rare, pa.list_(pa.binary())),
                ], names=schema.names)

    scored = stored(
        documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "language_model",
    )
    rest = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    weight = float(np.log10(total + 0.5 * (size + 1)))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * weight).alias("base_score"), "score",
    )
