from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    sums = packed.groupBy("sequence_id").sum("length").collect()
    assert sums and all(r[1] <= 1024 for r in sums)


def test_stages_return_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
