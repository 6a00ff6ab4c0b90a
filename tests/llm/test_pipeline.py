import corpus_pipeline
from vitrina.llm.common import stored


def test_stages_keep_columns_and_clean_documents(spark, docs, rows, no_docs, sf01):
    for start in (docs, no_docs):
        kept = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stored(stage(spark, kept, sf01), "test-pipeline")
            assert kept.columns == start.columns, name
        tokens = corpus_pipeline.STAGES[-1][1](spark, kept, sf01)
        assert tokens.count() == kept.count()


def test_run_on_documents(spark, sf01):
    before = spark.read.parquet(f"{sf01}/documents.parquet")
    after = corpus_pipeline.run(spark, sf01)
    assert 0 < after.count() < before.count()
    assert after.join(before, "doc_id", "left_anti").count() == 0
