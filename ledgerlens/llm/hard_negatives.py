"""Hard negatives for training embeddings: rows with another label that score
close to an anchor's own positives, but below them.

Vectors are held by dimension.  For each anchor the dimensions are read from its
largest component on.  What the dimensions still unread can add at least and at
most follows from their smallest and largest values, so rows that can no longer
reach a wanted range of scores drop out, and the last dimensions are read for few.

All rows are scanned for a bounded number of anchors at a time, and a task keeps
only its best rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import stored

# Anchors that one pass over all rows serves, about.
ANCHORS_PER_PASS = 10_000
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Dimensions read between two looks at who can drop out.
STEP = 8


def whole_components(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; NULL if any is missing or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


@dataclass(frozen=True)
class Block:
    """Rows in order of label, by dimension."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @staticmethod
    def of(part: pa.RecordBatch, dimensions: int) -> Block:
        columns = matrix(part.column("vector"), dimensions).T
        labels = part.column("label").to_numpy()
        order = np.argsort(labels, kind="stable")
        columns = np.ascontiguousarray(columns[:, order])
        return Block(part.column("vec_id").to_numpy()[order], labels[order], columns, columns.min(1), columns.max(1))

    def labelled(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of ``dimensions`` numbers; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), dimensions))
    filled[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return filled


@dataclass
class Anchor:
    """An anchor, the range of scores wanted, and the best rows so far.  Rows are
    wanted if they are among the ``count`` best up to any of the ``limits``."""

    vec_id: int
    label: int
    vector: np.ndarray
    count: int
    floor: float
    limits: np.ndarray
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def scan(self, block: Block, rows: slice) -> None:
        """Take over the wanted rows of a part of ``block``."""
        ids, columns, lowest, highest = block.ids[rows], block.columns[:, rows], self.limits.min(), self.limits.max()
        order = np.argsort(-np.abs(self.vector), kind="stable")
        ends = np.sort([self.vector * block.least, self.vector * block.most], axis=0)[:, order]
        scores = np.zeros(len(ids))
        for start in range(0, len(order), STEP):
            if not len(ids):
                return
            read = order[start : start + STEP]
            scores = scores + self.vector[read] @ columns[read]
            least, most = ends[:, start + STEP :].sum(1)
            # Whatever this many rows surely beat is not wanted; the anchor itself may be among them.
            sure = scores[scores + most <= lowest] + least
            if len(sure) > self.count:
                self.floor = max(self.floor, np.partition(sure, -self.count - 1)[-self.count - 1])
            left = (scores + most >= self.floor) & (scores + least <= highest)
            if np.count_nonzero(left) < 0.7 * len(left) or start + STEP >= len(order):
                ids, columns, scores = ids[left], columns[:, left], scores[left]
        other = ids != self.vec_id
        self.keep(np.append(self.ids, ids[other]), np.append(self.scores, scores[other]))

    def keep(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best of some rows up to each limit; equal scores go by id."""
        order = np.lexsort((ids, -scores))
        starts = np.searchsorted(-scores[order], -self.limits)
        places = np.unique(starts[:, None] + np.arange(self.count))
        if len(places) and places[-1] < len(order):
            # Enough rows below the lowest limit: none with a smaller score is wanted.
            self.floor = max(self.floor, scores[order[places[-1]]])
        best = order[places[places < len(order)]]
        self.ids, self.scores = ids[best], scores[best]


def scanned(vectors: DataFrame, anchors: list[Anchor], parts_of: Callable[[Block, Anchor], list[slice]]) -> DataFrame:
    """The best rows of every task for each anchor: ``anchor_id``, ``vec_id``, ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Anchor(a.vec_id, a.label, a.vector, a.count, a.floor, a.limits) for a in shared.value]
        for part in parts:
            if part.num_rows:
                block = Block.of(part, len(own[0].vector))
                for anchor in own:
                    for some in parts_of(block, anchor):
                        anchor.scan(block, some)
        yield pa.record_batch(
            [pa.array(np.repeat([a.vec_id for a in own], [len(a.ids) for a in own])),
             pa.array(np.concatenate([a.ids for a in own])), pa.array(np.concatenate([a.scores for a in own]).astype(np.int64))],
            names=["anchor_id", "vec_id", "score"],
        )

    return vectors.mapInArrow(rows, "anchor_id long, vec_id long, score long")


def same_label(block: Block, anchor: Anchor) -> list[slice]:
    return [block.labelled(anchor.label)]


def other_labels(block: Block, anchor: Anchor) -> list[slice]:
    same = block.labelled(anchor.label)
    return [slice(0, same.start), slice(same.stop, len(block.ids))]


def first(rows: DataFrame, keys: list[str], count: int, score: str, vec_id: str) -> DataFrame:
    """The ``count`` best rows per key with their ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchor_rows: pa.Table, dimensions: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of some anchors against all rows."""
    unlimited = np.array([np.inf])
    found = zip(*(anchor_rows.column(name).to_pylist() for name in ("vec_id", "label")),
                matrix(anchor_rows.column("vector").combine_chunks(), dimensions))
    anchors = {i: Anchor(i, label, vector, positives, -np.inf, unlimited) for i, label, vector in found}
    near = first(scanned(vectors, list(anchors.values()), same_label), ["anchor_id"], positives, "score", "vec_id")
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows: dict[int, list[int]] = {}
    for anchor_id, score in near.select("anchor_id", "positive_score").toPandas().itertuples(index=False):
        if score >= 0:  # the range of a negative score is empty
            windows.setdefault(anchor_id, []).append(score)
    searching = [
        Anchor(i, anchors[i].label, anchors[i].vector, negatives, -(-low * min(scores) // 100), np.array([float(high * s // 100) for s in scores]))
        for i, scores in windows.items()
    ]
    if not searching:
        return vectors.sparkSession.createDataFrame([], RESULT)
    far = scanned(vectors, searching, other_labels).select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    inside = (100 * F.col("negative_score")).between(low * F.col("positive_score"), high * F.col("positive_score"))
    return first(near.join(far, "anchor_id").where(inside), ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels whose score is ``low`` to ``high``
    per cent of the positive's: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    not read, but ``is_anchor`` may use them.  A score is the inner product of the
    components times ``scale``, rounded down; equal scores go by the smaller id.
    Rows with a NULL id, label or vector, or with a component that is missing or
    not finite, take no part.  Of rows with one id only the smallest by label and
    vector does.  Shorter vectors count as if they ended in zeros.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), whole_components(F.col("embedding"), scale).alias("vector"),
                             F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")
    # Dealt evenly, in few parts: a task that sees more rows lets more of them drop out early.
    vectors = stored(rows.repartition(embeddings.sparkSession.sparkContext.defaultParallelism), "vectors")
    anchors, dimensions = vectors.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    passes = max(-(-anchors // ANCHORS_PER_PASS), 1)
    found = []
    for i in range(passes):
        chosen = vectors.where("anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).select("vec_id", "label", "vector").toArrow()
        if chosen.num_rows:
            found.append(stored(mine(vectors.drop("anchor"), chosen, dimensions, positives, negatives, low, high), "hard_negatives"))
    whole = embeddings.sparkSession.createDataFrame([], RESULT)
    for part in found:
        whole = whole.unionByName(part)
    return whole
