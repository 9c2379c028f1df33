import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from saleslens.llm import spelling
from saleslens.llm.spelling import differ_by_one, group_variants, letter_counts, search, spelling_variants
from tests.llm.rows import documents


def edits(word, letters):
    """Every other string one letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_variants(rows, misspelt=199):
    """Tries every edit of every word."""
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % misspelt == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            n[run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    letters, form, near = sorted(set("".join(n))), {}, {}
    for word, k in n.items():
        near[word] = [w for w in edits(word, letters) if w in n] if len(word) < 100 else []
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 5 * k else None
    found = []
    for word, k in n.items():
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, k, len(near[word]), n[form[word]] if form[word] else None))
    return sorted(found, key=str)


def test_one_letter_apart():
    pairs = [("abc", "abc", False), ("abc", "abd", True), ("abc", "ab", True), ("aab", "ab", True), ("", "a", True), ("", "", False),
             ("abc", "acb", False), ("abc", "bcd", False), ("abc", "a", False), ("aaaa", "aaa", True), ("xabc", "abc", True)]
    for a, b, expected in pairs:
        assert differ_by_one(a, b) == differ_by_one(b, a) == expected


def test_search_reaches_every_vector_within_the_budget():
    draw = np.random.default_rng(3)
    vectors = draw.integers(0, 3, (400, 5))
    vectors = vectors[np.lexsort(vectors.T[::-1])]
    found = {(int(i), k) for who, start, end in search(vectors, vectors) for i in who for k in range(start, end)}
    gap = vectors[None] - vectors[:, None]
    fits = (np.maximum(gap, 0).sum(axis=2) <= 1) & (np.maximum(-gap, 0).sum(axis=2) <= 1)
    assert found == set(zip(*(a.tolist() for a in np.nonzero(fits))))
    assert letter_counts(["eel", "Ã", "x"]).sum(axis=1).tolist() == [3, 1, 1]


@pytest.mark.parametrize("shelf_rows", [1 << 17, 60])
def test_matches_trying_every_edit(spark, monkeypatch, shelf_rows):
    monkeypatch.setattr(spelling, "_SHELF_ROWS", shelf_rows)
    draw = random.Random(shelf_rows)
    words = ["".join(draw.choices("enistéàx", k=draw.randint(5, 9))) for _ in range(60)]
    words += [draw.choice(sorted(edits(w, "enß"))) for w in words for _ in range(3)]
    texts = [" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=300)) for _ in range(80)]
    texts += [None, "", "Straße STRAßE straße straße straße Strasse×÷ " * 3, "ÀÉÎ" * 4000 + " " + ("q" * 40_000 + " ") * 6, texts[0]]
    rows = [(i if i != 7 else None, t) for i, t in enumerate(texts)]
    docs = documents(spark, [(i, t, None) for i, t in rows], extra=True).selectExpr("*", "'kept' AS word", "1 AS n", "2 AS run")
    found = sorted(map(tuple, group_variants(docs, 19).collect()), key=str)
    assert found == plain_variants(rows, 19) and sum(r[1] is not None for r in found) > 5
    assert group_variants(docs.limit(0)).count() == 0


def test_query(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, spelling_variants(spark, sf001).collect()), key=str) == plain_variants(rows)
