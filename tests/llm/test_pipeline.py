import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages_chain(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_and_empty_tables(spark, sf0001):
    docs = documents(spark, [(1, prose(1, 50), "en"), (1, prose(1, 50), "en"), (None, None, None), (2, "", None), (None, "a", "en")], extra=True)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, sf0001).collect()
