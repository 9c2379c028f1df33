from pyspark.sql import functions as F

from saleslens.llm.language import identify_languages, keep_identified, train
from tests.llm.rows import documents


def test_held_out_accuracy(spark, sf001):
    found = identify_languages(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    row = found.join(labels, "doc_id").where("held_out").agg(
        F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"),
        F.min("score").alias("low"), F.max("score").alias("high")).first()
    assert row.n > 150 and row.right > 0.98
    assert 0 <= row.low <= row.high <= 1


TEACHING = [(i, t, lang) for i, (t, lang) in enumerate(
    [("the cat sat with the other cat on the thin mat", "en"), ("der Hund und die Katze schlafen nicht auf dem Dach", "de")] * 5)]


def test_odd_texts(spark):
    rows = TEACHING + [(100, None, "en"), (101, "", "en"), (102, "12 + 34 = 46 !!", None), (None, "the mat", None),
                       (104, "die Katze und der Hund " * 100_000, None), (104, "die Katze", None)]
    docs = documents(spark, rows, extra=True)
    model = train(docs)
    assert model.languages == ("de", "en")
    labels, scores = model.predict([r[1] for r in rows[10:]])
    assert labels == ["und", "und", "und", "en", "de", "de"]
    assert list(scores[:3]) == [0, 0, 0] and all(scores[3:] > 0.5)
    kept = keep_identified(spark, docs)
    assert kept.columns == docs.columns
    assert kept.count() == 13 and kept.where("found_language = 'kept'").count() == 13


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "some text", None)])
    assert train(docs).predict(["some text"])[0] == ["und"]
    assert keep_identified(spark, docs).count() == 1
    assert keep_identified(spark, docs.limit(0)).count() == 0
