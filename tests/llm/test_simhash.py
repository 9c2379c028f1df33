import random

import pytest
from xxhash import xxh64

from saleslens.llm import blocks
from saleslens.llm.components import connected_components
from saleslens.llm.simhash import BKTree, drop_near_duplicates, near_links, simhash, simhash_components
from tests.llm.rows import documents, prose


def plain_fingerprint(text):
    """The fingerprint bit by bit, without numpy."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """Smallest reachable id of every id, by comparing all pairs."""
    root = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if (values[i] ^ values[j]).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_matches_brute_force(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    found = {r.doc_id: r for r in simhash_components(spark, sf0001).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints)


def test_odd_texts():
    for text in (None, "", " \n", "One", "one TWO", "Ünï code a b c", "a b c " * 30_000):
        assert simhash(text) == plain_fingerprint(text[:600] if text and len(text) > 1000 else text)


def test_tree_finds_what_a_scan_finds():
    pick = random.Random(5)
    values = [pick.getrandbits(12) for _ in range(400)]
    tree = BKTree()
    for i, value in enumerate(values):
        tree.add(value, i)
    for value in values[:50]:
        assert sorted(tree.within(value, 2)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= 2]


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_hot_bands_lose_no_link(spark, monkeypatch, block_rows):
    monkeypatch.setattr(blocks.comparison_blocks, "__defaults__", (block_rows,))
    pick = random.Random(7)
    values = {i: v for i, v in enumerate({pick.getrandbits(9) << pick.choice([0, 40]) for _ in range(300)})}
    classes = spark.createDataFrame([(v, i) for i, v in values.items()], "fp long, node long")
    roots = {r.node: r.root for r in connected_components(near_links(classes)).collect()}
    assert {i: roots.get(i, i) for i in values} == plain_components(values)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, 901: 900}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, prose(1, 40), "en"), (1, prose(1, 40), "en"), (1, prose(1, 40), "en"), (7, prose(2, 40), "en"),
            (None, prose(3, 40), "en"), (None, prose(3, 40), "en"), (None, prose(2, 40), "en"), (8, None, None), (9, "", None)]
    docs = documents(spark, rows, extra=True)
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, prose(1, 40)), (7, prose(2, 40)), (0, prose(3, 40)), (8, "")])
    assert drop_near_duplicates(spark, docs.limit(0)).count() == 0


def test_unlike_texts_that_share_an_id_all_stay(spark):
    rows = [(1, prose(1, 40), None), (1, prose(2, 40), None), (2, prose(2, 40), None), (None, prose(3, 40), None), (None, prose(4, 40), None)]
    kept = drop_near_duplicates(spark, documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t, _ in rows if i != 2)
