import re

from saleslens.llm.decontamination import benchmark_leaks, drop_contaminated, find_leaks
from tests.llm.rows import documents, prose


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_matches_brute_force(spark, sf001):
    docs = {r.doc_id: shingles(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: shingles(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    expected = {(d, i): len(s & t) for d, s in docs.items() for i, t in items.items() if t and len(s & t) >= 0.8 * len(t)}
    found = {(r.doc_id, r.item_id): r.n_shared for r in benchmark_leaks(spark, sf001).collect()}
    assert expected and found == expected


def test_partial_passages_and_odd_rows(spark):
    item = prose(5, 24)  # 20 shingles
    words = item.split()
    docs = documents(spark, [
        (1, prose(9, 3000) + " " + item.upper() + " " + prose(8, 3000), "en"),
        (2, prose(9, 50) + " " + " ".join(words[:20]) + " " + prose(8, 50), "en"),  # 16 of 20
        (3, prose(9, 50) + " " + " ".join(words[:19]) + " " + prose(8, 50), "en"),  # 15 of 20
        (4, None, None), (5, "", None), (None, item, None), (6, "too short", None), (1, item, None)], extra=True)
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, ""), (None, item), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_shared for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1): 20, (2, 1): 16, (6, 3): 1}
    kept = drop_contaminated(spark, docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [3, 4, 5]
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0


def test_rows_are_dropped_by_their_text_not_their_id(spark):
    item = prose(5, 24)
    docs = documents(spark, [(None, item, None), (None, prose(8, 50), None), (1, item, None), (1, prose(9, 50), None)])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = drop_contaminated(spark, docs, items).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, prose(8, 50)), (1, prose(9, 50))} and len(kept) == 2


def test_short_items_are_found_whole(spark):
    docs = documents(spark, [(1, "What is the capital, Paris? More text", None), (2, "capital is what the Paris", None), (3, "paris", None)])
    items = spark.createDataFrame([(1, "the capital paris"), (2, "Paris"), (3, "what is the capital"), (4, "more text than there is"), (5, "")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_shared, r.n_item) for r in find_leaks(docs, items).collect()}
    assert found == dict.fromkeys([(1, 1), (1, 2), (1, 3), (2, 2), (3, 2)], (1, 1))
