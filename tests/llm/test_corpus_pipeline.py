import corpus_pipeline
from boardfeed.llm.tables import documents


def test_each_stage_works_on_what_the_last_one_kept(spark, sf001):
    docs = documents(spark, sf001)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() < before
    encoded = corpus_pipeline.encode(spark, docs, sf001)
    assert encoded.count() == docs.count() and encoded.where("n_tokens <> size(ids)").count() == 0


def test_odd_tables_run(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
