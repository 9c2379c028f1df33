import random

import pytest
from tokenizers import Tokenizer

from saleslens.llm import tokens
from saleslens.llm.tokens import count_tokens, default_vocabulary, token_counts, with_token_counts
from tests.llm.rows import documents, prose

# Made-up texts with whatever could make a boundary unsafe: special strings, marks, contractions, no blanks.
PARTS = ["<|endoftext|>", "<|startoftext|>", "we'll", "'re", "e\u0301", "\u0323\u0301", "\u1112\u1161\u11ab", "\u4e2d\u6587", "12345", "  \n", ". ",
         "\u0130\u03a3", "ab", "\U0001f600", "...", "\u00a0", "<|", "|>", "x", " "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


@pytest.mark.parametrize("seed", range(40))
def test_spliced_chunks_count_like_the_whole_text(tokenizer, seed):
    draw = random.Random(seed)
    text = "".join(draw.choices(PARTS[:draw.randint(3, len(PARTS))], k=1500))
    chunk = draw.choice([300, 700, 1500])
    assert count_tokens(tokenizer, text, chunk, 80) == len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("text", ["a" * 5000, "ab" * 2000 + " end", "\u4e2d" * 4000, "x " + "e\u0301" * 3000, " " * 5000, "<|endoftext|>" * 400, "!" * 3001])
def test_overlaps_widen_where_no_word_starts(tokenizer, text):
    assert count_tokens(tokenizer, text, 300, 80) == len(tokenizer.encode(text, add_special_tokens=False))


def test_query(spark, sf001, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = token_counts(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), expected, expected > 2048)


def test_odd_rows(spark, tokenizer):
    texts = [None, "", " \n", prose(3, 20_000), "same", "same", "".join(PARTS), "a" * (tokens.CHUNK * 3)]
    docs = documents(spark, [(i if i != 1 else None, t, None) for i, t in enumerate(texts)], extra=True)
    counted = with_token_counts(docs, default_vocabulary())
    assert counted.columns == [*docs.columns, "n_tokens"]
    for row in counted.collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False))
    assert with_token_counts(docs.limit(0), default_vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_long_words_between_short_ones(tokenizer, seed):
    draw = random.Random(seed)
    text = "".join(draw.choice(["ab" * draw.randint(50, 900), " ", "some short words, ", "中" * 500]) for _ in range(30))
    assert count_tokens(tokenizer, text, 300, 80) == len(tokenizer.encode(text, add_special_tokens=False))
