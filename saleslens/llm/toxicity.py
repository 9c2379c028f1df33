"""Toxicity by a classifier chain of linear models.

Labels are predicted one after another; each model sees the words of a document
and the probabilities of the labels before it. While a later model is trained,
those probabilities are out-of-fold predictions, as good as they will be on new text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.corpus import drawn, read_corpus
from saleslens.session import materialize

LABELS = ("quality", "toxic")
# Labelled documents that training reads at most (in expectation: they are drawn by hash).
TRAINING_DOCUMENTS = 8_000
FEATURES_PER_LABEL = 1_000
FOLDS = 3
_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def features(text: str | None) -> list[str]:
    """Distinct words and punctuation runs, and the first four and six letters of longer ones."""
    found = []
    for word in set(_TOKEN.findall((text or "").lower())):
        found.append(word)
        if len(word) > 4:
            found.append(word[:4] + "*")
            if len(word) > 6:
                found.append(word[:6] + "*")
    return found


@dataclass(frozen=True)
class ToxicityChain:
    """Per label: an offset, a weight for every known feature and one for each label before it."""

    labels: tuple[str, ...]
    index: dict[str, int]
    offsets: np.ndarray
    weights: np.ndarray
    before: np.ndarray

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.labels)))
        for i, text in enumerate(texts):
            known = [k for f in features(text) if (k := self.index.get(f)) is not None]
            found[i] = self.weights[:, known].sum(axis=1)
        for k in range(len(self.labels)):
            found[:, k] = _sigmoid(found[:, k] + self.offsets[k] + found[:, :k] @ self.before[k, :k])
        return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: np.ndarray, columns: np.ndarray, width: int, extra: np.ndarray, truth: np.ndarray, use: np.ndarray):
    """Logistic regression on the rows marked in ``use``; returns the linear score of all rows and the weights."""
    dense = np.hstack([np.ones((len(truth), 1)), extra])
    share = use.sum() or 1
    weights, tail = np.zeros(width), np.zeros(dense.shape[1])
    moments = [np.zeros(width + len(tail)) for _ in range(2)]
    for step in range(1, 301):
        score = np.bincount(rows, weights[columns], len(truth)) + dense @ tail
        gap = np.where(use, _sigmoid(score) - truth, 0.0)
        slope = np.concatenate([np.bincount(columns, gap[rows], width) / share + 1e-4 * weights, gap @ dense / share])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        change = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, tail = weights - change[:width], tail - change[width:]
    return np.bincount(rows, weights[columns], len(truth)) + dense @ tail, weights, tail


def train(docs: DataFrame, labels: DataFrame, names: tuple[str, ...] = LABELS,
          expected_documents: int = TRAINING_DOCUMENTS) -> ToxicityChain:
    """Fit the chain on a drawn sample of the labelled documents.

    Rows without an id, a text or one of the labels teach nothing, nor do documents
    whose labels disagree. Without any labelled document every probability is one half.
    """
    given = labels.dropna(subset=["doc_id", *names]).select("doc_id", F.struct(*[F.col(n).cast("double").alias(f"_{n}") for n in names]).alias("own"))
    known = given.groupBy("doc_id").agg(F.min("own").alias("own"), F.max("own").alias("other")).where("own = other").select("doc_id", "own.*")
    sample = materialize(drawn(known, "doc_id", expected_documents), "label-sample")

    def extract(batches):
        for batch in batches:
            yield batch.assign(found=[features(t) for t in batch["text"]]).drop(columns="text")

    kinds = ", ".join(f"_{n} double" for n in names)
    taught = materialize(docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id").mapInPandas(
        extract, f"doc_id long, {kinds}, found array<string>"), "label-features")
    sums = taught.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"_{n}").alias(n) for n in names]).first()
    per_feature = (taught.select(F.explode("found").alias("feature"), *[f"_{n}" for n in names]).groupBy("feature")
                         .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"_{n}").alias(n) for n in names]).where("n >= 5"))
    per_feature = materialize(per_feature, "feature-counts")
    chosen: set[str] = set()
    for name in names:
        if not 0 < (sums[name] or 0) < sums["n"]:
            continue
        gap = F.col(name) / sums[name] - (F.col("n") - F.col(name)) / (sums["n"] - sums[name])
        strength = F.abs(gap) / F.sqrt(F.col("n") * (sums["n"] + 1 - F.col("n")))
        chosen |= {r["feature"] for r in per_feature.orderBy(strength.desc(), "feature").limit(FEATURES_PER_LABEL).collect()}
    index = {feature: i for i, feature in enumerate(sorted(chosen))}
    wanted = taught.sparkSession.sparkContext.broadcast(index)

    def numbered(batches):
        for batch in batches:
            yield batch.assign(found=[[wanted.value[f] for f in found if f in wanted.value] for found in batch["found"]])

    rows = taught.mapInPandas(numbered, f"doc_id long, {kinds}, found array<int>").orderBy("doc_id").toPandas()
    truth = rows[[f"_{n}" for n in names]].to_numpy(float)
    row = np.repeat(np.arange(len(rows)), [len(f) for f in rows["found"]])
    column = np.concatenate([*rows["found"], np.zeros(0)]).astype(int)
    fold = np.arange(len(rows)) % FOLDS
    before, offsets = np.zeros((len(names), len(names))), np.zeros(len(names))
    weights, earlier = np.zeros((len(names), len(index))), np.zeros((len(rows), 0))
    for k in range(len(names)):
        unseen = np.zeros(len(rows))
        for f in range(FOLDS):
            unseen[fold == f] = _sigmoid(_fit(row, column, len(index), earlier, truth[:, k], fold != f)[0])[fold == f]
        _, weights[k], tail = _fit(row, column, len(index), earlier, truth[:, k], np.ones(len(rows), bool))
        offsets[k], before[k, :k] = tail[0], tail[1:]
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityChain(tuple(names), index, offsets, weights, before)


def probability_column(spark: SparkSession, chain: ToxicityChain, text: Column) -> Column:
    """Struct column with the probability of each label, named p_<label>."""
    shared = spark.sparkContext.broadcast((chain.labels, chain.index, chain.offsets, chain.weights, chain.before))
    names = [f"p_{label}" for label in chain.labels]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def probabilities(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(ToxicityChain(*shared.value).probabilities(list(texts)), columns=names)

    return probabilities(text)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: doc_id, p_quality, p_toxic and is_toxic (more likely than not).

    One row per input row; a null text counts as empty.
    """
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    chain = train(docs, read_corpus(spark, base, "labels"))
    found = docs.select("doc_id", probability_column(spark, chain, F.col("text")).alias("p")).select("doc_id", "p.*")
    return found.withColumn("is_toxic", F.col("p_toxic") > 0.5)
