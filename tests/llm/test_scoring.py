import math
from collections import Counter

import pytest

from saleslens.llm.scoring import score_documents
from tests.llm.rows import documents, prose


def plain_scores(texts, order):
    """Scores from plain n-gram tables, leaving each document's own counts out."""
    words = [(t or "").split() for t in texts]
    grams = [[Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for n in range(order + 1)] for w in words]
    total = [sum((g[n] for g in grams), Counter()) for n in range(order + 1)]
    scores = []
    for own, w in zip(grams, words):
        others, score = sum(map(len, words)) - len(w), 0.0
        for i in range(len(w)):
            factor = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1:i + 1])
                seen = total[n][gram] - own[n][gram]
                if seen or n == 1:
                    history = total[n - 1][gram[:-1]] - own[n - 1][gram[:-1]] if n > 1 else max(others, 1)
                    score += math.log(factor * max(seen, 0.5) / max(history, 1))
                    break
                factor *= 0.4
        scores.append(score)
    return scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_plain_tables(spark, order):
    texts = [prose(1, 60), prose(1, 40) + " " + prose(2, 30), None, "", "the", "the the the end", prose(2, 50), prose(1, 60)]
    docs = documents(spark, [(i if i else None, t, None) for i, t in enumerate(texts)], extra=True)
    found = {r.doc_id or 0: r for r in score_documents(docs, order).collect()}
    for i, expected in enumerate(plain_scores(texts, order)):
        assert found[i].log_score == pytest.approx(expected, abs=1e-6)
        assert found[i].n_words == len((texts[i] or "").split())
    assert found[2].mean_log_score is None
    assert score_documents(docs.limit(0)).count() == 0


def test_default_looks_at_two_words_of_context(spark):
    texts = [prose(1, 60), "one two three", "one two four", "five two four", "one two three two four"]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    found = {r.doc_id: r.log_score for r in score_documents(docs).collect()}
    assert found == pytest.approx(dict(enumerate(plain_scores(texts, 3))), abs=1e-6)
    assert found[4] != pytest.approx(plain_scores(texts, 2)[4], abs=1e-3)
