"""The whole pipeline over the tables: each stage's decisions hold in the packed sequences."""

from __future__ import annotations

import corpus_pipeline
from bibstats.llm.decontaminate import find_leaks


def test_stages(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    docs, left = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == documents.columns
        assert 0.3 * left < docs.count() <= left, name
        left = docs.count()
    assert find_leaks(docs, benchmark).count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == left
