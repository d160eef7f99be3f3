"""The stages keep clean documents, drop the rest, and stand odd rows."""

import os
import random
import zlib

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_each_stage_works_on_what_the_last_one_kept(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    # Made-up additions: repeated rows, missing values, and a column the stages do not know.
    again = docs.limit(3).unionByName(docs.limit(3))
    rows = spark.createDataFrame([(10**6, None, None, None, None), (None, "", None, None, None)], docs.schema)
    docs = docs.unionByName(again).unionByName(rows).withColumn("score", docs["doc_id"] * 0 + zlib.crc32(b"x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        kept = corpus_pipeline.stored(kept, "test")
        assert 0 < kept.count() <= docs.count(), name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
        docs = kept
    assert docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, small):
    rng = random.Random(7)
    one, two, three, four = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))  # made up
    rows = [(3, one), (5, one), (5, two), (8, two), (None, one), (None, three), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (5, two), (None, three), (None, four)], key=str)
    item = max((r.text or "" for r in spark.read.parquet(os.path.join(small, "benchmark.parquet")).collect()), key=len)
    docs = spark.createDataFrame([(None, item), (None, one), (4, item), (4, two)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, one), (4, two)], key=str)
