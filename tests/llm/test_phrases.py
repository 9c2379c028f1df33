import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from saleslens.llm.phrases import collocations, write_counts
from tests.llm.rows import documents


def plain_collocations(rows, top, min_count):
    """Counts every phrase of every language, then scores and ranks them all."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, 7):
                    if i + k <= len(words):
                        f[lang or "und"][tuple(words[i:i + k])] += 1
    found = []
    for lang, times in f.items():
        candidates = {p: a for p, a in times.items() if 2 <= len(p) <= 5 and a >= min_count}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                 if j - i < len(p) and times[p[i:j]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw, words = random.Random(5), [f"w{i}" for i in range(40)] + ["Été", "É", "one|two", " "]
    rows = []
    for i in range(300):
        chosen = draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=60)
        for at in range(0, 60, 12):
            chosen[at] = draw.choice(["New York City", "new York", "a b c d e f g.", "x y,", "ha ha ha ha", "\t", "!\n"])
        rows.append((" ".join(chosen), ["en", "de", None][i % 3]))
    return rows + rows[:3] + [(None, "en"), ("", "fr"), (" ,. ", None), ("w1 " * 500, "en")]


@pytest.mark.parametrize(("top", "min_count"), [(2000, 5), (3, 8), (12, 5), (1, 40)])
def test_matches_counting_everything(spark, texts, top, min_count):
    docs = documents(spark, [(i, text, lang) for i, (text, lang) in enumerate(texts)], extra=True)
    docs = docs.selectExpr("*", "'kept' AS phrase", "1 AS a", "2 AS rank")
    assert sorted(map(tuple, collocations(docs, top, min_count).collect())) == plain_collocations(texts, top, min_count)


def test_no_documents(spark):
    assert collocations(documents(spark, []).limit(0)).count() == 0
    assert collocations(documents(spark, [(1, "too few words", "en")])).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_texts_reach_the_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    found = write_counts(spark.range(0, 2500, 1, 1).mapInArrow(sizes, "rows long"), "sizes")
    assert sorted(r["rows"] for r in found.collect()) == [500, 1000, 1000]
    assert spark.conf.get(setting) == before
