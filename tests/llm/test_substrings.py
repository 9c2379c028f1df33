import hashlib

import numpy as np

from saleslens.llm import substrings
from saleslens.llm.packed import pack_documents
from saleslens.llm.substrings import batch_windows, plan_prefixes, remove_repeats, repeated_passages
from tests.llm.rows import documents, prose


def brute_force(texts, window):
    """Kept words of every document, from a table of all windows."""
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone))
    return kept


def test_matches_brute_force(spark, sf001, monkeypatch):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    expected = {i: (n, gone, hashlib.sha256(k).hexdigest()) for i, (n, gone, k) in brute_force(texts, 13).items()}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, sf001).collect()}
    assert found == expected and sum(gone for _, gone, _ in expected.values()) > 1000


def test_odd_texts_and_hot_prefixes(spark, monkeypatch):
    monkeypatch.setattr(substrings.plan_prefixes, "__defaults__", (50,))  # so that most prefixes need more words
    passage = prose(4, 30)
    texts = {5: passage, 2: f"{prose(6, 20)} {passage}\n\n{prose(7, 20)}", 9: f"{passage} {passage}", 11: None, 12: "", 13: "a b",
             14: "again " * 5000, 15: "again " * 14, 16: passage.replace(" ", "\t"), 17: " é".join("xyz")}
    docs = documents(spark, [(i, t, None) for i, t in texts.items()] + [(None, passage, None), (5, passage, None)], extra=True)
    rows = remove_repeats(docs, with_text=True).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, r.text.encode()) for r in rows if r.doc_id}
    assert found == brute_force(texts, 13)
    assert [(r.n_words, r.n_removed) for r in rows if r.doc_id is None] == [(30, 30)]
    assert len(rows) == len(texts) + 2
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_batch_lists_a_repeated_line_once(spark):
    line = prose(4, 20)
    copies = documents(spark, [(i, f"{line}\n" * 100, None) for i in (7, 3, 5)] + [(None, None, None)]).coalesce(1)
    packed = pack_documents(copies)
    windows = batch_windows(packed.first(), plan_prefixes(packed, 13))
    assert len(windows.codes) == len(np.unique(windows.codes)) == 20
    assert set(windows.docs.tolist()) == {3}
    found = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(copies).collect()}
    assert found == {3: (2000, 0), 5: (2000, 2000), 7: (2000, 2000), None: (0, 0)}
    assert [r.n_words for r in remove_repeats(documents(spark, [(1, None, None)])).collect()] == [0]
