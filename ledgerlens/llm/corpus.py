"""What the corpus operators share: tables, training samples and stored
intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import store_table, table_path

# Labelled texts longer than this are scored like any other, but not learnt
# from: the training sample has to fit into one process.
TRAINING_TEXT_CHARS = 50_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    return store_table(df, os.path.join(new_run_dir(df.sparkSession, job), "table"))


def remainder(key: Column, divisor: int) -> Column:
    """Fold of a row: CRC-32 of its key's text, modulo ``divisor``."""
    return F.crc32(key.cast("string")) % divisor


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int
) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, picked by a
    hash of their ids, whatever the size and the order of the tables."""
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "target")
        .limit(rows)
    )
    found = (
        documents.select("doc_id", "text")
        .where(F.length("text") <= TRAINING_TEXT_CHARS)
        .join(F.broadcast(picked), "doc_id")  # at most ``rows`` rows of two numbers
        .select("text", "target")
        .toArrow()
    )
    return found.column("text").to_pylist(), found.column("target").to_pylist()
