import corpus_pipeline
from quarry.llm.staging import stored


def test_stages_keep_clean_documents_and_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small_dir), "stage")
        assert kept.schema == docs.schema, name
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() > 0
