from pyspark.sql import functions as F

from saleslens.llm.toxicity import toxic_documents, train
from tests.llm.rows import documents, prose


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    chain = train(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("text", "toxic").collect()
    flagged = chain.probabilities([r.text for r in rows])[:, 1] > 0.5
    caught = sum(f and r.toxic for f, r in zip(flagged, rows))
    assert caught > 0.9 * sum(r.toxic for r in rows)
    assert caught > 0.95 * flagged.sum()


def test_one_row_per_document(spark, sf001):
    found = toxic_documents(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert found.where("p_toxic BETWEEN 0 AND 1 AND p_quality BETWEEN 0 AND 1").count() == found.count()


def test_odd_tables(spark):
    texts = [(i, prose(i, 20) + (" dreadful" if i % 2 else " lovely"), None) for i in range(40)]
    docs = documents(spark, texts + [(90, None, None), (91, "", None), (None, "dreadful", None), (1, "dreadful again", None)], extra=True)
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(40)] + [(1, 0, 1), (90, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    chain = train(docs, labels)
    found = chain.probabilities(["dreadful " * 100_000, "lovely", None, ""])
    assert found[0, 1] > 0.5 > found[1, 1] and found.shape == (4, 2)
    for no_docs, no_labels in ((docs.limit(0), labels), (docs, labels.limit(0))):
        assert (train(no_docs, no_labels).probabilities(["dreadful"]) == 0.5).all()


def test_clashing_labels_teach_nothing(spark):
    docs = documents(spark, [(i, prose(i, 20) + (" dreadful" if i % 2 else " lovely"), None) for i in range(40)])
    plain = [(i, 1 - i % 2, i % 2) for i in range(30)]
    clashing = [(i, *labels) for i in range(30, 40) for labels in ((1, 0), (0, 1))]
    schema, text = "doc_id long, quality int, toxic int", ["dreadful day", "lovely day"]
    expected = train(docs, spark.createDataFrame(plain, schema)).probabilities(text)
    for labels in (plain + clashing, clashing[::-1] + plain[::-1]):
        assert abs(train(docs, spark.createDataFrame(labels, schema)).probabilities(text) - expected).max() < 1e-9
