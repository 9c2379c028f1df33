"""Token counts of whole texts; huge ones are encoded in overlapping chunks.

A tokenizer needs memory for a whole text at once. A huge text is therefore cut into
chunks that overlap, and each chunk is encoded with the place of every token. Two
neighbours are spliced where both start a word at the same character: a word's tokens
depend on that word alone, so from there on the later chunk goes on as the whole text
would. Where an overlap holds no such place, as in a run of letters without blanks,
it is doubled.
"""

from __future__ import annotations

import os
import unicodedata
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from saleslens.llm.corpus import ascii_words, read_corpus
from saleslens.llm.packing import RecentlyUsed

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 2048
# Characters of a chunk, and how many of them the next chunk repeats at first.
CHUNK = 1 << 15
OVERLAP = 1 << 11
# How far ahead a word may depend on the text: no special string or contraction is longer.
LOOK_AHEAD = 64
_TEXTS_AT_ONCE = 256
_KEPT_WORDS = 200_000


def _word_starts(encoding: Encoding, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the text at which words start, and the number of tokens before each."""
    places = np.array(encoding.offsets, np.int64).reshape(-1, 2)
    words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
    return start + places[first, 0], first


def _stands_alone(text: str, at: int) -> bool:
    """Whether normalizing the text cannot join or swap the characters on both sides of ``at``."""
    before, after = text[at - 1], text[at]
    return not unicodedata.combining(after) and unicodedata.normalize("NFC", before + after) == (
        unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", after))


def splice(text: str, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray],
           begin: int, end: int) -> tuple[int, int, int] | None:
    """The last common word start from ``begin`` on, and the tokens of both chunks before it; none without one.

    ``end`` is where the left chunk ends; its last words may be cut off, so they don't count.
    """
    common, i, j = np.intersect1d(left[0], right[0], return_indices=True)
    for k in np.flatnonzero((common >= begin) & (common < end - LOOK_AHEAD))[::-1]:
        if _stands_alone(text, int(common[k])):
            return int(common[k]), int(left[1][i[k]]), int(right[1][j[k]])
    return None


def count_tokens(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoding no more than about two chunks at a time."""
    def encoded(start: int, end: int):
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        return len(encoding), _word_starts(encoding, start)

    # Tokens of the current chunk count from ``begin`` on; ``skipped`` are those before.
    total, start, begin, skipped = 0, 0, 0, 0
    end = min(chunk + overlap, len(text))
    tokens, words = encoded(0, end)
    while end < len(text):
        after, width = start + chunk, overlap
        while True:
            next_end = min(after + chunk + width, len(text))
            next_tokens, next_words = encoded(after, next_end)
            if found := splice(text, words, next_words, max(begin, after), end):
                break
            width *= 2
            end = min(start + chunk + width, len(text))
            tokens, words = encoded(start, end)
            if end == len(text):
                return total + tokens - skipped
        begin, before, skips = found
        total, skipped = total + before - skipped, skips
        start, end, tokens, words = after, next_end, next_tokens, next_words
    return total + tokens - skipped


class TokenCounter:
    """Token counts of texts: short ones word by word, huge ones in chunks.

    The vocabulary never joins characters across blanks, so a short text has the
    tokens of its words, and those of frequent words are kept.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = RecentlyUsed(_KEPT_WORDS)

    def _of_short(self, texts: list[str]) -> list[int]:
        split = [ascii_words(text) for text in texts]
        known, missing = self.words.find(set().union(*split))
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "surrogatepass") for w in missing], add_special_tokens=False)
        new = dict(zip(missing, map(len, encoded)))
        self.words.add(new)
        known |= new
        return [sum(map(known.__getitem__, words)) for words in split]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, none for null."""
        counts = [0] * len(texts)
        short = [i for i, text in enumerate(texts) if text and len(text) <= CHUNK + OVERLAP]
        for at in range(0, len(short), _TEXTS_AT_ONCE):
            part = short[at:at + _TEXTS_AT_ONCE]
            for i, n in zip(part, self._of_short([texts[i] for i in part])):
                counts[i] = n
        for i, text in enumerate(texts):
            if text and len(text) > CHUNK + OVERLAP:
                counts[i] = count_tokens(self.tokenizer, text)
        return counts


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(vocabulary: bytes) -> TokenCounter:
    """The counter for a vocabulary file's content, made once per worker process."""
    key = zlib.crc32(vocabulary)
    if key not in _COUNTERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _COUNTERS[key] = TokenCounter(vocabulary)
    return _COUNTERS[key]


def with_token_counts(docs: DataFrame, vocabulary_path: str, column: str = "n_tokens") -> DataFrame:
    """The same rows with the number of tokens of ``text`` in a new ``column``; a null text has none."""
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(shared.value).count(list(texts)), dtype="int64")

    return docs.withColumn(column, counted("text"))


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document: doc_id, n_bytes (UTF-8), n_tokens and whether it exceeds 2048 tokens."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    return with_token_counts(docs, default_vocabulary()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
