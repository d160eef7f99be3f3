"""Text quality from naive Bayes support vectors.

A text is the set of its n-grams: words and word pairs, and the shapes of words
(letter case, digits, punctuation) and runs of up to three shapes, in which a
word that repeats the one before it has a shape of its own.  Each indicator is
scaled by the log ratio of its frequencies in good and bad texts, and a linear
model with hinge loss is fitted to the scaled indicators by dual coordinate
descent.  Scaled texts have unit length, so long texts score like short ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import blocks, look_up

BUCKETS = 1 << 20
SMOOTHING = 1.0
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
REPEATED = np.uint64(0x5EED)
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratio and fitted weight of every n-gram bucket, and the line
    from the margin to the log odds of a good text."""

    ratios: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    intercept: float


def letter_case(run: re.Match) -> str:
    """What stands for a run of letters in the shape of a word."""
    letters = run[0]
    return "A" if letters.isupper() else "Aa" if letters[0].isupper() else "a"


def word_codes(words: Sequence[str]) -> list[int]:
    """Hash of each lower-cased word in the high half, of its shape in the low."""
    if not words:
        return []
    # Words hold no white space, so all of them can be changed at once as the lines of one text.
    lines = "\n".join(words)
    lowered = lines.lower().encode("utf-8", "surrogatepass").split(b"\n")
    shapes = DIGITS.sub("9", LETTERS.sub(letter_case, lines)).split("\n")
    hashes = {shape: zlib.crc32(shape.encode("utf-8", "surrogatepass")) for shape in set(shapes)}
    return [zlib.crc32(word) << 32 | hashes[shape] for word, shape in zip(lowered, shapes)]


def indicators(texts: Sequence[str | None], known: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram bucket) pairs of a block of texts, by text."""
    words, lengths = [], []
    for text in texts:
        found = text.split() if text else []
        words += found
        lengths.append(len(found))
    codes = np.array(look_up(words, known, word_codes), dtype=np.uint64)
    owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    word, shape = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    same_text = owner[1:] == owner[:-1]
    shape[1:][same_text & (codes[1:] == codes[:-1])] = REPEATED
    shapes2 = shape[1:] * np.uint64(3) + shape[:-1] * np.uint64(31)
    shapes3 = shape[2:] * np.uint64(7) + shapes2[:-1] * np.uint64(131)
    pairs = word[1:] * np.uint64(5) + word[:-1] * np.uint64(37)
    same3 = same_text[1:] & same_text[:-1]
    found = []
    for kind, (gram, text) in enumerate((
        (word, owner), (shape, owner), (pairs[same_text], owner[1:][same_text]),
        (shapes2[same_text], owner[1:][same_text]), (shapes3[same3], owner[2:][same3]),
    )):
        found.append(text << np.uint64(20) | ((gram + np.uint64(kind + 1)) * MIX) >> np.uint64(44))
    ordered = np.sort(np.concatenate(found))
    unique = ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]
    return (unique >> np.uint64(20)).astype(np.int64), (unique & np.uint64(BUCKETS - 1)).astype(np.int64)


def margins(texts: Sequence[str | None], model: QualityModel, known: dict) -> np.ndarray:
    """Signed distance of each text from the fitted boundary."""
    found = []
    for block in blocks(texts):
        text, gram = indicators(block, known)
        norm = np.sqrt(np.bincount(text, model.ratios[gram] ** 2, len(block)))
        found.append(np.bincount(text, model.weights[gram], len(block)) / np.maximum(norm, 1e-9) + model.offset)
    return np.concatenate(found) if found else np.zeros(0)


def score_texts(texts: Sequence[str | None], model: QualityModel, known: dict) -> np.ndarray:
    """Probability of each text to be good; a text without words scores by the
    offset alone."""
    odds = model.slope * margins(texts, model, known) + model.intercept
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(texts: Sequence[str | None], good: np.ndarray, penalty: float, epochs: int) -> QualityModel:
    """Log-count ratios and hinge-loss weights, not yet calibrated."""
    rows, known, start = [], {}, 0
    counts = np.full((2, BUCKETS), 0.0)
    for block in blocks(texts):
        text, gram = indicators(block, known)
        label = good[start : start + len(block)]
        for y in (0, 1):
            counts[y] += np.bincount(gram[label[text] == y], minlength=BUCKETS)
        rows += np.split(gram.astype(np.int32), np.cumsum(np.bincount(text, minlength=len(block)))[:-1])
        start += len(block)
    seen = counts.sum(0) >= 2
    share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(1, keepdims=True)
    ratios = np.where(seen, np.log(share[1] / share[0]), 0.0)
    scaled = []
    for i, row in enumerate(rows):
        row = row[seen[row]]
        x = ratios[row]
        scaled.append((row, x / max(np.sqrt(x @ x), 1e-9)))
        rows[i] = None
    # Dual coordinate descent for the squared hinge loss; the offset is the
    # weight of one more indicator that every text has.
    y = np.where(good == 1, 1.0, -1.0)
    dual, weights, offset = np.zeros(len(y)), np.zeros(BUCKETS), 0.0
    rng, ridge = np.random.default_rng(11), 0.5 / penalty
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            row, x = scaled[i]
            gradient = y[i] * (weights[row] @ x + offset) - 1 + ridge * dual[i]
            new = max(dual[i] - gradient / (x @ x + 1 + ridge), 0.0)
            if new != dual[i]:
                change = (new - dual[i]) * y[i]
                weights[row] += change * x
                offset += change
                dual[i] = new
    return QualityModel(ratios.astype(np.float32), (weights * ratios).astype(np.float32), offset, 1.0, 0.0)


def train_quality(
    texts: Sequence[str | None], good: Sequence[int], penalty: float = 1.0, epochs: int = 10
) -> QualityModel:
    """Fit on labelled texts.  The margin becomes a probability by a logistic
    line fitted to a fifth of the texts, which a first fit has not seen."""
    good = np.asarray(good, dtype=np.int64)
    if len(set(good.tolist())) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 0.0, 0.0,
                            float(np.log(share / (1 - share))))
    apart = np.arange(len(good)) % 5 == 0
    first = fit([t for t, a in zip(texts, apart) if not a], good[~apart], penalty, epochs)
    margin = margins([t for t, a in zip(texts, apart) if a], first, {})
    target = good[apart]
    slope, intercept = 4.0, 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -30, 30)))
        error = target - p
        slope += 4.0 * (error @ margin / len(margin) - 1e-4 * slope)
        intercept += 4.0 * error.mean()
    full = fit(texts, good, penalty, epochs)
    return QualityModel(full.ratios, full.weights, full.offset, float(max(slope, 0.0)), float(intercept))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text column between 0 and 1, higher for good texts.  NULL
    and texts without words score by the model's offset alone."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for part in texts:
            yield pa.array(score_texts(part.to_pylist(), shared.value, known), pa.float64())

    return score(text)
