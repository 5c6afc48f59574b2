"""The whole pipeline over a stored table and over an empty one."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == columns, name
        assert docs.count() * 0.7 < kept.count() <= docs.count(), name
        assert kept.limit(0).union(docs).count() == docs.count(), name
    encoded = corpus_pipeline.run(spark, small_dir)
    assert encoded.where("n_tokens > 0").count() > 100


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0, name
