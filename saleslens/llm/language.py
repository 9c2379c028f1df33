"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on a bounded, evenly drawn sample of the
labelled rows. The result is one small matrix of log-probabilities (buckets x
languages) that travels to every task; tasks score whole texts in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.corpus import read_corpus, spare_name

BUCKETS = 1 << 16
ORDERS = (2, 3)
# Rows per language that training reads at most (in expectation: they are drawn by hash).
ROWS_PER_LANGUAGE = 2_000
# A text's evidence counts as that of at most so many n-grams, so long texts of
# mixed languages keep a score that tells them from pure ones.
EVIDENCE = 100
UNDETERMINED = "und"
_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_CHUNK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _chunks(texts: list[str]):
    """Runs of consecutive texts of about a million characters, so arrays stay small."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _CHUNK:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def ngram_buckets(texts: list[str]):
    """Bucket of every n-gram of the texts, per order, and where each text starts.

    Texts are lower-cased and all but letters count as blanks. N-grams of blanks
    alone and n-grams that would span two texts get the extra bucket ``BUCKETS``.
    """
    texts = [t.lower() + " " for t in texts]
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    found = []
    for n in ORDERS:
        size = max(len(codes) - n + 1, 0)
        mixed = np.full(size, n, np.uint32)
        some = np.zeros(size, bool)
        for k in range(n):
            mixed = (mixed ^ codes[k:k + size]) * _MULTIPLIERS[k]
            mixed ^= mixed >> np.uint32(15)
            some |= letter[k:k + size]
        bucket = np.full(len(codes), BUCKETS, np.int32)
        bucket[:size] = np.where(some, mixed >> np.uint32(16), BUCKETS)
        for k in range(1, n):
            bucket[ends - k] = BUCKETS
        found.append(bucket)
    return found, starts, np.logical_or.reduceat(letter, starts)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and the log-probability of each bucket in each of them."""

    languages: tuple[str, ...]
    log_prob: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every text; ``und`` and 0 without any letter."""
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return labels, scores
        for first, part in _chunks([t or "" for t in texts]):
            found, starts, letters = ngram_buckets(part)
            total = np.zeros((len(part), len(self.languages)))
            grams = np.zeros(len(part))
            for bucket in found:
                grams += np.add.reduceat((bucket < BUCKETS).astype(np.int64), starts)
                for k in range(len(self.languages)):
                    total[:, k] += np.add.reduceat(self.log_prob[k][bucket], starts, dtype=np.float64)
            total *= np.minimum(1.0, EVIDENCE / np.maximum(grams, 1))[:, None]
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            for i in np.flatnonzero(letters):
                labels[first + i] = self.languages[best[i]]
                scores[first + i] = 1.0 / odds[i].sum()
        return labels, scores


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
          rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams per language over about ``rows_per_language`` rows of each.

    Rows with a null text or language teach nothing. Without labelled rows the
    model knows no language and calls every text undetermined.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, BUCKETS + 1), np.float32))
    draw = F.pmod(F.xxhash64(F.col(key_col)), F.lit(1_000_000))
    share = F.lit(None)
    for name, rows in sizes.items():
        share = F.when(F.col(lang_col) == name, F.lit(int(1_000_000 * min(1.0, rows_per_language / rows)) + 1)).otherwise(share)
    sample = known.where(draw < share).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).repartition(8)
    place = {name: i for i, name in enumerate(languages)}

    def count(batches):
        counts = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                for _, part in _chunks(list(rows["text"])):
                    for bucket in ngram_buckets(part)[0]:
                        counts[place[name]] += np.bincount(bucket, minlength=BUCKETS + 1)
        yield pd.DataFrame({"lang": range(len(languages)), "counts": [c.tobytes() for c in counts]})

    counts = np.zeros((len(languages), BUCKETS + 1))
    for row in sample.mapInPandas(count, "lang int, counts binary").collect():
        counts[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    counts[:, BUCKETS] = 0
    smooth = counts[:, :BUCKETS] + 0.5
    log_prob = np.zeros((len(languages), BUCKETS + 1), np.float32)
    log_prob[:, :BUCKETS] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_prob)


def predict_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct column (lang, score) of a text column; the model is broadcast once."""
    shared = spark.sparkContext.broadcast((model.languages, model.log_prob))

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        labels, scores = LanguageModel(*shared.value).predict(list(texts))
        return pd.DataFrame({"lang": labels, "score": scores})

    return predicted(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of them.

    Columns doc_id, held_out, lang_pred, score. One row per input row; a null
    text, or one without letters, is ``und`` with score 0.
    """
    docs = read_corpus(spark, base, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict_column(spark, model, F.col("text")).alias("found"))
                .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_identified(spark: SparkSession, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Documents whose language can be told; the rest (no letters, undecided) go.

    The classifier learns from the documents' own ``lang`` labels. Columns and
    kept rows stay as they are, repeated rows included.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = spare_name(docs, "found_language")
    return (docs.withColumn(found, predict_column(spark, model, F.col("text")))
                .where((F.col(f"{found}.lang") != UNDETERMINED) & (F.col(f"{found}.score") >= min_score)).drop(found))
