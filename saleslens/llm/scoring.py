"""Language-model scores: stupid backoff over n-gram counts of the whole corpus.

The count table is partitioned by the hash of the n-gram. Each batch of documents
sends its distinct n-grams, with how often it holds them, to their partitions,
where they are added up; the totals are joined back to the batch and its documents'
scores summed. A document's own n-grams are taken off the counts it is scored with,
so that text found nowhere else scores low.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saleslens.llm.corpus import read_corpus
from saleslens.llm.packed import NO_ID, mixed, pack_documents, pressed, shuffles_freed, unpacked, unpressed
from saleslens.session import materialize

ORDER = 3
BACKOFF = 0.4
# Bytes of n-grams that one partition of the count table may hold.
PARTITION_BYTES = 128 << 20


def ngram_codes(words: list[bytes], order: int) -> list[np.ndarray]:
    """Codes of the n-grams that end at each word, for n from 1 to ``order``."""
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    found = [mixed(single)]
    for n in range(2, order + 1):
        found.append(mixed(found[-1][:-1] * np.uint64(2 * n + 1) + single[n - 1:]) if len(words) >= n else single[:0])
    return found


def backoff_scores(totals: list[np.ndarray], own: list[np.ndarray], corpus_words: int) -> np.ndarray:
    """Natural logarithm of each word's score from counts without the document itself.

    ``totals`` and ``own`` hold, per n, the counts of the n-grams that end at each
    word. The longest n-gram seen elsewhere counts, times 0.4 for every shorter
    step. A word seen nowhere else counts as half an occurrence.
    """
    words = len(totals[0])
    seen = [np.maximum(t - o, 0) for t, o in zip(totals, own)]
    score = np.log(np.maximum(seen[0], 0.5) / max(corpus_words - words, 1))
    for n in range(1, len(seen)):
        history = seen[n - 1][:-1]
        longer = np.log(np.maximum(seen[n], 1)) - np.log(np.maximum(history, 1))
        score[n:] = np.where(seen[n] > 0, longer, score[n:] + np.log(BACKOFF))
    return score


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Backoff score of every document against all the others.

    Columns doc_id, n_words, log_score (sum over the words) and mean_log_score
    (null without words). One row per input row; repeated rows count as further
    documents, so copies score high.
    """
    packed = pack_documents(docs)
    size = 8 * (packed.agg(F.sum(F.octet_length("texts"))).first()[0] or 0)
    top = max(7, (size // PARTITION_BYTES).bit_length())  # leading bits of a code that, with the length, name its partition

    def grams(row):
        """Ids and word counts of a batch's documents, and for each length the codes of all their n-grams."""
        ids, sizes, codes = [], [], [[] for _ in range(order)]
        for doc_id, words in unpacked(row.ids, row.sizes, row.texts):
            ids.append(doc_id)
            sizes.append(len(words))
            for own, found in zip(codes, ngram_codes(words, order)):
                own.append(found)
        return ids, np.array(sizes), codes

    def send(batches):
        for batch in batches:
            for row in batch.itertuples():
                codes = grams(row)[2]
                for n in range(order):  # one length after another, so that a worker holds little at a time
                    own, counts = np.unique(np.concatenate(codes[n]), return_counts=True)
                    codes[n] = None
                    parts = (own >> np.uint64(64 - top)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(parts, prepend=-1))
                    # Sorted codes are sent as steps: the low 40 bits of a step are random, the rest is small.
                    steps = [np.diff(c, prepend=np.uint64(0)) for c in np.split(own, cuts[1:])] if len(own) else []
                    yield pd.DataFrame({"part": parts[cuts] + (n << top), "batch": row.batch,
                                        "low": [s.view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for s in steps],
                                        "high": [pressed(s >> np.uint64(40)) for s in steps],
                                        "counts": [pressed(c) for c in np.split(counts, cuts[1:])][:len(steps)]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        codes = []
        for low, high in zip(rows["low"], rows["high"]):
            steps = np.zeros((len(low) // 5, 8), np.uint8)
            steps[:, :5] = np.frombuffer(low, np.uint8).reshape(-1, 5)
            codes.append(np.cumsum(steps.view(np.uint64).ravel() + (unpressed(high) << np.uint64(40)), dtype=np.uint64))
        place = np.unique(np.concatenate(codes), return_inverse=True)[1]
        totals = np.bincount(place, np.concatenate([unpressed(c) for c in rows["counts"]]))[place]
        return pd.DataFrame({"part": rows["part"], "batch": rows["batch"],
                             "totals": [pressed(t) for t in np.split(totals, np.cumsum([len(c) for c in codes])[:-1])]})

    with shuffles_freed(packed.sparkSession):
        totals = materialize(packed.select("batch", "ids", "sizes", "texts")
                                   .mapInPandas(send, "part int, batch long, low binary, high binary, counts binary")
                                   .groupBy("part").applyInPandas(add_up, "part int, batch long, totals binary"), "ngram-totals")

    def count_words(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [sum(len(words) for row in batch.itertuples()
                                          for _, words in unpacked(row.ids, row.sizes, row.texts))]})

    corpus_words = packed.select("ids", "sizes", "texts").mapInPandas(count_words, "n long").agg(F.sum("n")).first()[0] or 0

    def score(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, codes = grams(next(batch.itertuples()))
        answers = answers.sort_values("part")
        totals, owns = [], []  # for each length, those of each document
        for n in range(order):
            place = np.unique(np.concatenate(codes[n]), return_inverse=True)[1]
            codes[n] = None
            sent = answers["totals"][answers["part"] // (1 << top) == n]
            total = np.concatenate([unpressed(t) for t in sent] or [np.zeros(0)]).astype(np.float64)
            ends = np.cumsum(np.maximum(sizes - n, 0))[:-1]
            totals.append(np.split(total[place], ends))
            owns.append([])
            for where in np.split(place, ends):
                _, same, times = np.unique(where, return_inverse=True, return_counts=True)
                owns[-1].append(times[same] if len(where) else np.zeros(0))
        rows = []
        for doc_id, n_words, total, own in zip(ids, sizes.tolist(), zip(*totals), zip(*owns)):
            log_score = float(backoff_scores(total, own, corpus_words).sum())
            rows.append((None if doc_id == NO_ID else doc_id, n_words, log_score, log_score / n_words if n_words else None))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "log_score", "mean_log_score"]).astype({"doc_id": "Int64"})

    return packed.groupBy("batch").cogroup(totals.groupBy("batch")).applyInPandas(
        score, "doc_id long, n_words long, log_score double, mean_log_score double")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Backoff score of every document of the corpus."""
    return score_documents(read_corpus(spark, base, "documents"))
