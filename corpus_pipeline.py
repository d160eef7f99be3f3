"""From raw documents to packed training sequences.

Five stages, each working on what the one before has kept: toxic documents go,
poor ones go, one document of each group of near duplicates stays, documents that
repeat benchmark items go, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing, quality, simhash, toxicity
from ledgerlens.llm.corpus import read, stored
from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.queries import SEQUENCE_TOKENS, quality_model, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose toxicity score is below 0.5."""
    return docs.where(toxicity.toxicity_score(F.col("text"), toxicity_model(spark, sf_dir)) < 0.5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose quality score is at least 0.7."""
    return docs.where(quality.quality_score(F.col("text"), quality_model(spark, sf_dir)) >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or
    any without an id if no row of the group has one."""
    rows = numbered(docs)
    # Rows without an id come last; the number tells rows with one id apart.
    missing = F.col("document.doc_id").isNull().alias("missing")
    key = F.struct(missing, F.col("document.doc_id").alias("doc_id"), "row").alias("doc_id")
    groups = simhash.near_duplicates(rows.select(key, "document.text"), shingle_words=4, max_bits=4)
    return without(rows, stored(groups.where("doc_id <> component_id").select("doc_id.row"), "near_duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that repeat no benchmark item."""
    rows = numbered(docs)
    leaks = find_leaks(rows.select(F.col("row").alias("doc_id"), "document.text"), read(spark, sf_dir, "benchmark"))
    return without(rows, stored(leaks.select(F.col("doc_id").alias("row")).distinct(), "leaks"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, end_id=2, window=SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, with a number of its own in ``row``:
    ids may be missing or repeated.  Stored, so that the numbers stay the same
    each time the rows are read."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents of numbered ``rows`` whose number is not in ``dropped``."""
    return rows.join(dropped, "row", "left_anti").select("document.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written to the shared
    folder and read back as the input of the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
