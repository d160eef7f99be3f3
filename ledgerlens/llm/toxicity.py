"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage the mean
of its words, and a linear softmax over that mean tells toxic from clean.  The
vectors and the softmax are trained together.  A misspelling never seen before
shares most n-grams, hence most of its vector, with the word it stands for.

A text counts as toxic as its most toxic passage, so that a few words in a long
text are not averaged away.  For the same reason training follows, in every
step, the passage of each text that the current model finds most toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import blocks, look_up

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 16
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every n-gram bucket (its vector times the softmax weights)
    and the offset of the softmax."""

    weights: np.ndarray
    offset: float


def ngram_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word's character n-grams and of the word itself,
    as (bucket, position of the word) pairs ordered by size, not by word."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = codes.astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # characters up to the word's end
    prime = np.uint64(0x100000001B3)
    found, owners, rolled = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, max(NGRAM_SIZES) + 1):
        rolled = rolled[: len(codes) - n + 1] * prime + codes[n - 1 :]
        if n in NGRAM_SIZES:
            whole = left[: len(rolled)] >= n
            found.append(rolled[whole] * np.uint64(n))
            owners.append(owner[: len(rolled)][whole])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    mixed = codes * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * prime
    found.append(np.add.reduceat(mixed * (mixed >> np.uint64(7)), np.cumsum(lengths) - lengths))
    owners.append(np.arange(len(words)))
    hashed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> np.uint64(64 - 18)).astype(np.int64), np.concatenate(owners)


def word_weights(words: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Mean bucket weight of each word."""
    if not len(words):
        return np.zeros(0)
    bucket, owner = ngram_buckets(words)
    return np.bincount(owner, weights[bucket], len(words)) / np.bincount(owner, minlength=len(words))


def passages(lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the passages of texts with ``lengths`` words each, laid end
    to end, and the text of each passage; a text without words has none."""
    lengths = np.asarray(lengths, dtype=np.int64)
    parts = -(-lengths // PASSAGE_WORDS)
    text = np.repeat(np.arange(len(lengths)), parts)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    # Passages of one text differ by at most one word in length.
    starts = within * lengths[text] // np.maximum(parts[text], 1)
    return starts + (np.cumsum(lengths) - lengths)[text], text


def train_toxicity(
    texts: Sequence[str | None], toxic: Sequence[int], epochs: int = 12, batch: int = 128, rate: float = 0.5
) -> ToxicityModel:
    """Fit on labelled texts.  Texts without words are left out; without any
    text the model scores everything 0.5."""
    index: dict[str, int] = {}
    docs, labels = [], []
    for text, label in zip(texts, toxic):
        ids = [index.setdefault(w, len(index)) for w in WORD.findall((text or "").lower())]
        if ids:
            docs.append(np.array(ids, dtype=np.int32))
            labels.append(int(label))
    if not docs:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    words, buckets, sizes = list(index), [], []
    del index
    for i in range(0, len(words), 20_000):
        bucket, owner = ngram_buckets(words[i : i + 20_000])
        buckets.append(bucket[np.argsort(owner, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(owner))
    del words
    bucket, counts = np.concatenate(buckets), np.concatenate(sizes)
    first = np.cumsum(counts) - counts
    label = np.array(labels)
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.uniform(-0.1, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_v, seen_s, seen_b = np.full(BUCKETS, 1e-6, np.float32), 1e-6, 1e-6
    share = np.bincount(label, minlength=2) / len(label)
    emphasis = np.sqrt(0.5 / np.maximum(share, 1e-3))
    for epoch in range(epochs):
        per_word = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[bucket], first) / counts
        for part in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // batch)):
            lengths = [len(docs[i]) for i in part]
            words = np.concatenate([docs[i] for i in part])
            starts, text = passages(lengths)
            sizes = np.diff(np.append(starts, len(words)))
            if epoch < 2:
                strength = rng.random(len(starts))  # any passage, until there is something to follow
            else:
                strength = np.add.reduceat(per_word[words], starts) / sizes
            best = np.lexsort((strength, text))
            best = best[np.append(text[best][1:] != text[best][:-1], True)]
            start, size, y = starts[best], sizes[best], label[part]
            chosen = words[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
            n = counts[chosen]
            grams = bucket[np.repeat(first[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            share_of = np.repeat(1 / (n * np.repeat(size, size)), n).astype(np.float32)
            passage = np.repeat(np.repeat(np.arange(len(y)), size), n)
            edges = np.append(0, np.cumsum(np.bincount(passage)))[:-1]
            mean = np.add.reduceat(vectors[grams] * share_of[:, None], edges)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            p *= emphasis[y][:, None] / len(y)
            back = p @ softmax.T
            grad_s, grad_b = mean.T @ p, p.sum(0)
            unique, where = np.unique(grams, return_inverse=True)
            step = np.stack([np.bincount(where, back[passage, d] * share_of) for d in range(DIMENSIONS)], 1)
            seen_v[unique] += (step**2).mean(1)
            vectors[unique] -= rate * step / np.sqrt(seen_v[unique])[:, None]
            seen_s, seen_b = seen_s + (grad_s**2).mean(), seen_b + (grad_b**2).mean()
            softmax -= rate * 0.2 * grad_s / np.sqrt(seen_s)
            bias -= rate * 0.2 * grad_b / np.sqrt(seen_b)
    direction = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel((vectors @ direction).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(texts: Sequence[str | None], model: ToxicityModel, known: dict) -> np.ndarray:
    """Probability of each text's most toxic passage to be toxic; a text
    without words scores as an average of nothing, by the offset alone."""
    scores = []
    for block in blocks(texts):
        words, lengths = [], []
        for text in block:
            found = WORD.findall(text.lower()) if text else []
            words += found
            lengths.append(len(found))
        strongest = np.full(len(block), -np.inf)
        if words:
            values = np.array(look_up(words, known, lambda new: word_weights(new, model.weights).tolist()))
            starts, text = passages(lengths)
            means = np.add.reduceat(values, starts) / np.diff(np.append(starts, len(words)))
            np.maximum.at(strongest, text, means)
        strongest[np.isneginf(strongest)] = 0
        scores.append(1 / (1 + np.exp(-np.clip(strongest + model.offset, -30, 30))))
    return np.concatenate(scores) if scores else np.zeros(0)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column between 0 and 1, higher for toxic texts.  NULL
    and texts without words score by the softmax offset alone."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for part in texts:
            yield pa.array(score_texts(part.to_pylist(), shared.value, known), pa.float64())

    return score(text)
