"""The corpus operators applied to the tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing, quality, simhash, toxicity
from ledgerlens.llm.alignment import align_tokenizers
from ledgerlens.llm.archives import read_archives, write_archives
from ledgerlens.llm.corpus import read, remainder, training_sample
from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.hard_negatives import hard_negatives
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.licenses import find_licences
from ledgerlens.llm.shingle_join import similar_documents
from ledgerlens.llm.spotsigs import compare_with_edits
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.session import new_run_dir

# Labelled documents a classifier learns from, at most.
TOXICITY_SAMPLE = 10_000
QUALITY_SAMPLE = 3_000
SEQUENCE_TOKENS = 4096


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fitted on labelled documents outside the held-out fifth."""
    labels = read(spark, data_dir, "labels").where(remainder(F.col("doc_id"), 5) != 0)
    return toxicity.train_toxicity(*training_sample(read(spark, data_dir, "documents"), labels, "toxic", TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, whether it is held out from
    training, ``score`` and ``predicted`` (1 from 0.5)."""
    model = toxicity_model(spark, data_dir)
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                toxicity.toxicity_score(F.col("text"), model).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fitted on labelled documents outside the held-out quarter."""
    labels = read(spark, data_dir, "labels").where(remainder(F.col("doc_id"), 4) != 2)
    return quality.train_quality(*training_sample(read(spark, data_dir, "documents"), labels, "quality", QUALITY_SAMPLE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, whether it is held out from
    training, ``score`` and ``predicted`` (1 from 0.7)."""
    model = quality_model(spark, data_dir)
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
                quality.quality_score(F.col("text"), model).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document as 16 hexadecimal digits, and the
    smallest id of its group of near duplicates."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens in sequences of at most 4096: where each piece
    of a document lies, and a checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), path, end_id=2, window=SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests, SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds 4096
    tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices each document carries."""
    return find_licences(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back from there: size and
    digest of each payload, and which page a repeated payload refers to."""
    path = os.path.join(new_run_dir(spark, "archives"), "bundles")
    write_archives(read(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree and under word
    frequencies, both learnt outside the held-out fifth."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 1, F.lit(False))
    scores = score_documents(read(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, and where."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot signatures of every document, and how alike they stay when half of
    its text is replaced."""
    return compare_with_edits(read(spark, data_dir, "documents"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.  A seventh of the labels is moved
    on by one first, so that some positives are as far away as negatives."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, data_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up in every document."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read(spark, data_dir, "documents"), a, b)


def similar_shingle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(read(spark, data_dir, "documents"), shingle_words=5, percent=80)
