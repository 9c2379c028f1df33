"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions on the unit sphere; a vector belongs to every filter whose
cap it lies in. Near vectors share caps, so only vectors of the same filter are
compared. Filters are the sums of one code word from each of two random codes,
each over half of the (randomly rotated) dimensions. A vector's filters are then
read off its products with a few code words, although there are about as many
filters as vectors. Several such product codes with rotations of their own even
out how many filters a vector has.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.blocks import comparison_blocks, each_block
from saleslens.llm.components import connected_components
from saleslens.llm.corpus import read_corpus
from saleslens.session import materialize

MIN_COSINE = 0.9
CODES = 8
# Mean number of filters of a vector in each product code, and of vectors in a filter.
FILTERS_PER_CODE = 5
VECTORS_PER_FILTER = 24
LEAST_WORDS = 64


def largest_sums(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest sums of one number of each array (all of them, if there are fewer).

    Only the ``n`` largest numbers of either array can be part of them.
    """
    sums = np.add.outer(np.sort(first)[-n:], np.sort(second)[-n:]).ravel()
    return np.partition(sums, len(sums) - n)[-n:] if len(sums) > n else sums


@lru_cache(maxsize=4 * CODES)
def product_code(dimensions: int, words: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Rotation, the two codes of ``words`` unit vectors each, and the cap's least product.

    The same for every task. The limit is set on random vectors, so that one
    lies in FILTERS_PER_CODE of the words**2 caps on average. They are taken one by
    one, so memory does not grow with the number of caps.
    """
    chance = np.random.default_rng([dimensions, words, number])
    rotation = np.linalg.qr(chance.normal(size=(dimensions, dimensions)))[0]
    half = (dimensions + 1) // 2
    codes = [chance.normal(size=(words, size)) for size in (half, dimensions - half)]
    first, second = (c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12) for c in codes)
    probe = chance.normal(size=(max(20, 4_000_000 // words ** 2), dimensions))
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)
    held = FILTERS_PER_CODE * len(probe)
    largest = np.zeros(0)
    for left, right in zip(probe[:, :half] @ first.T, probe[:, half:] @ second.T):
        sums = largest_sums(left, right, held)
        if len(largest) == held:
            sums = sums[sums > largest[0]]
        largest = np.sort(np.concatenate([largest, sums]))[-held:]
    return rotation, first, second, float(largest[0])


def caps_of(vectors: np.ndarray, words: int) -> list[np.ndarray]:
    """Ascending numbers of all filters whose cap holds each unit vector; the nearest filter where none does."""
    found = [[] for _ in vectors]
    for number in range(CODES):
        rotation, first, second, least = product_code(vectors.shape[1], words, number)
        turned = vectors @ rotation
        left, right = turned[:, :first.shape[1]] @ first.T, turned[:, first.shape[1]:] @ second.T
        for caps, a, b in zip(found, left, right):
            i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
            at = np.nonzero(a[i][:, None] + b[j][None, :] >= least)
            i, j = (i[at[0]], j[at[1]]) if len(at[0]) else ([a.argmax()], [b.argmax()])
            caps.append((number * words + np.array(i)) * words + j)
    return [np.concatenate(caps) for caps in found]


def _unit(vectors) -> np.ndarray:
    vectors = np.array([np.asarray(v, np.float64) for v in vectors])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow of very long or short vectors
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def block_links(vectors: np.ndarray, lower_caps: list[np.ndarray], sides: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which members of one filter are linked, leaving out pairs that also share a filter of lower number."""
    near = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(near, False)
    if sides[0] != -1:
        near &= sides[:, None] != sides[None, :]
    some = np.flatnonzero(near.any(axis=1))
    if len(some):
        lower = [lower_caps[i] for i in some]
        numbers, column = np.unique(np.concatenate(lower), return_inverse=True)
        held = np.zeros((len(some), len(numbers)), np.float32)
        held[np.repeat(np.arange(len(some)), [len(c) for c in lower]), column] = 1
        near[np.ix_(some, some)] &= held @ held.T == 0
    return near


def _groups(near: np.ndarray) -> np.ndarray:
    """Lowest position that each member reaches over the links."""
    label = np.arange(len(near))
    while True:
        lowest = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def cap_links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between distinct vectors, gathered per filter.

    ``classes``: class, node (smallest id), n (equal vectors), v (the vector).
    Returns rows of class, node, root (a linked node or the node itself) and
    links, the number of vectors linked there; each pair counts in one filter only.
    """
    words = max(LEAST_WORDS, int(np.ceil(np.sqrt(classes.count() * FILTERS_PER_CODE / VECTORS_PER_FILTER))))

    # every copy of a vector carries filter numbers, so they are kept as short as they can be
    number, kind = (np.int32, "int") if CODES * words ** 2 < 2 ** 31 else (np.int64, "long")

    def decode(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                caps = [c.astype(number) for c in caps_of(_unit(part["v"]), words)]
                yield part.assign(caps=caps, size=size)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in each_block(rows, ["node", "class"]):
            near = block_links(_unit(block["v"]), list(block["lower"]), block["_side"].to_numpy(), min_cosine)
            linked = near.any(axis=1)
            if linked.any():
                node = block["node"].to_numpy()
                found.append(pd.DataFrame({"class": block["class"].to_numpy(), "node": node, "root": node[_groups(near)],
                                           "links": near @ block["n"].to_numpy()})[linked])
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("class", "node", "root", "links")})

    decoded = classes.mapInPandas(decode, f"class long, node long, n long, v array<float>, caps array<{kind}>, size int")
    filed = (materialize(decoded, "caps").select("*", F.posexplode("caps").alias("at", "cap"))
             .select("class", "node", "n", "v", F.slice("caps", 1, F.col("at")).alias("lower"), F.xxhash64("size", "cap").alias("key")))
    return (comparison_blocks(filed, "key", "class").drop("key")
            .groupBy("_bundle").applyInPandas(compare, "class long, node long, root long, links long"))


def near_duplicates(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and near-duplicate group of every vector.

    ``rows`` has vec_id and embedding. Returns vec_id, n_links (other vectors at
    or above the cosine), component_id (smallest vec_id reachable) and kept (the
    vector that stands for its group). Null and zero vectors, those with null or
    non-finite components, and rows without an id link with nothing. Vectors of
    different length are not compared. Equal vectors are compared once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = rows.select("vec_id", F.col("embedding").cast("array<float>").alias("v"), usable.alias("usable"))
    classes = materialize(valid.where("usable").groupBy("v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n"))
                          .withColumn("class", F.monotonically_increasing_id()).select("class", "node", "n", "v"), "vector-classes")
    links = materialize(cap_links(classes, min_cosine), "vector-links")
    roots = connected_components(links.select("node", "root"))
    counted = links.groupBy("class").agg(F.sum("links").alias("links"))
    known = materialize(classes.join(counted, "class", "left").join(roots, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")), "vector-groups")
    found = valid.where("usable").join(known, "v").select("vec_id", "n_links", "component_id")
    alone = valid.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicates(read_corpus(spark, base, "embeddings"))
