import tracemalloc

import numpy as np
import pytest

from saleslens.llm import blocks
from saleslens.llm.embeddings import FILTERS_PER_CODE, caps_of, embedding_near_duplicates, largest_sums, near_duplicates, product_code

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def brute_force(vectors):
    """Links and components from all pairs."""
    ids = list(vectors)
    unit = np.array([np.asarray(vectors[i], np.float32).astype(float) for i in ids])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.array(ids)
    while (lower := np.where(near, label[None, :], label.max() + 1).min(axis=1)).tolist() != label.tolist():
        label = lower
    return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}


def clusters(groups, size, spread, seed=3):
    """Groups of vectors around random centres; a larger spread gives cosines about 0.9."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(groups, 1, 48))
    return (centres + spread * chance.normal(size=(groups, size, 48))).reshape(-1, 48)


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_links_and_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(blocks.comparison_blocks, "__defaults__", (block_rows,))
    vectors = dict(enumerate(np.vstack([clusters(60, 12, 0.1), clusters(3, 1, 0).repeat(40, axis=0)]).astype(np.float32)))
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in vectors.items()], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(rows).collect()}
    assert found == brute_force(vectors)


def test_recall_at_the_limit(spark):
    vectors = dict(enumerate(clusters(1500, 2, 0.33)))
    expected = brute_force(vectors)
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in vectors.items()], SCHEMA)
    found = {r.vec_id: r.n_links for r in near_duplicates(rows).collect()}
    true = sum(n for n, _ in expected.values())
    assert true > 500 and all(found[i] <= expected[i][0] for i in found)
    assert sum(found.values()) / true > 0.97


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]),
            (8, []), (None, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (1, [1.0, 0.0]), (10, [1e-30, 1e-32])]
    table = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_duplicates(table).collect()), key=str)
    assert found == sorted([(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (10, 3, 1, False), (0, 0, None, True)]
                           + [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9)], key=str)
    assert near_duplicates(table.limit(0)).count() == 0


def test_query(spark, sf001):
    assert embedding_near_duplicates(spark, sf001).count() == spark.read.parquet(f"{sf001}/embeddings.parquet").count()


def test_memory_of_the_filters_does_not_grow_with_their_number():
    tracemalloc.start()
    product_code.__wrapped__(48, 4000, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4000 ** 2 * 8 / 4  # far less than one number for each filter


@pytest.mark.parametrize("words", [64, 150, 700])
def test_vectors_lie_in_as_many_filters_as_planned(words):
    chance = np.random.default_rng(1)
    a, b = chance.normal(size=40), chance.normal(size=40)
    assert np.allclose(np.sort(largest_sums(a, b, 30)), np.sort(np.add.outer(a, b).ravel())[-30:])
    vectors = chance.normal(size=(400, 48))
    caps = caps_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), words)
    assert 0.5 < np.mean([len(c) for c in caps]) / (8 * FILTERS_PER_CODE) < 2
