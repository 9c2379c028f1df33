"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Fingerprints within a few bits of each other agree on at least half of
their four 16-bit bands, so each one is filed under its six pairs of bands.
Within such a file a BK-tree (children keyed by their distance to the parent)
answers which fingerprints lie within the radius.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saleslens.llm.blocks import comparison_blocks, each_block
from saleslens.llm.components import LocalGroups, connected_components
from saleslens.llm.corpus import ascii_words, read_corpus, spare_name
from saleslens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_HASHES_AT_ONCE = 1 << 16
_BAND_PAIRS = tuple(combinations(range(4), 2))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text; zero for a text without words.

    Letters A-Z are lower-cased. Shingles count as often as they occur; a text
    of fewer words is one shingle. A bit is set when over half the hashes have it.
    """
    words = [w.lower() for w in ascii_words(text)]
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    total = len(words) - shingle_words + 1
    bits = np.zeros(64, np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        part = words[start:start + _HASHES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        spread = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += spread.sum(axis=0, dtype=np.int32)
    return int(np.packbits(bits * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return fingerprint(text)


class BKTree:
    """Integers under Hamming distance; each child hangs on its distance to the parent."""

    def __init__(self):
        self.nodes: list[tuple[int, int, dict]] = []

    def add(self, value: int, item: int) -> None:
        leaf = (value, item, {})
        if self.nodes:
            node = self.nodes[0]
            while (following := node[2].get(d := (node[0] ^ value).bit_count())) is not None:
                node = following
            node[2][d] = leaf
        self.nodes.append(leaf)

    def within(self, value: int, radius: int):
        """Items at most ``radius`` bits from ``value``, following only edges that can hold one."""
        waiting = self.nodes[:1]
        while waiting:
            other, item, children = waiting.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                yield item
            waiting.extend(c for d, c in children.items() if distance - radius <= d <= distance + radius)


def block_links(values: list[int], sides: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that join the near values of one block: (member, first member of its group)."""
    tree, groups = BKTree(), LocalGroups(len(values))
    for i, value in enumerate(values):
        if sides[i] != 1:
            if sides[i] == -1:
                for j in tree.within(value, max_bits):
                    groups.join(i, j)
            tree.add(value, i)
    for i, value in enumerate(values):
        if sides[i] == 1:
            for j in tree.within(value, max_bits):
                groups.join(i, j)
    return [(i, r) for i in range(len(values)) if (r := groups.root(i)) != i]


def near_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between fingerprints of at most ``max_bits`` differing bits (up to 2 are found whole).

    ``classes`` has one row per distinct fingerprint: fp, node. A group of many
    near fingerprints yields the links that hold it together, not all its pairs.
    """
    if max_bits > 2:
        raise ValueError("two of four bands need not agree beyond two differing bits")
    bands = [F.shiftright("fp", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)]
    keys = F.array(*[F.lit(i << 32) + bands[a] * 65536 + bands[b] for i, (a, b) in enumerate(_BAND_PAIRS)])
    filed = classes.select("node", "fp", F.explode(keys).alias("band"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in each_block(rows, ["node"]):
            nodes = block["node"].tolist()
            values = block["fp"].to_numpy(np.int64).view(np.uint64).tolist()
            found += [(nodes[i], nodes[j]) for i, j in block_links(values, block["_side"].tolist(), max_bits)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks = comparison_blocks(filed, "band", "fp")
    return blocks.select("node", "fp", "_block", "_side", "_bundle").groupBy("_bundle").applyInPandas(search, "a long, b long")


def near_duplicate_classes(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of every distinct fingerprint: columns fp, component_id.

    ``rows`` has doc_id and fp. The component is the smallest doc_id reachable
    over links; fingerprints that only rows without an id carry have none.
    """
    classes = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprints")
    roots = connected_components(near_links(classes, max_bits))
    return materialize(classes.join(roots, "node", "left")
                       .select("fp", F.coalesce("root", "node").alias("component_id")), "fingerprint-classes")


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Columns doc_id, fingerprint (16 hex digits), component_id (smallest doc_id
    of the group). One row per input row. Texts without words share fingerprint
    zero. A null doc_id takes its fingerprint's group, or null where no row of
    the fingerprint has an id.
    """
    docs = read_corpus(spark, base, "documents")
    rows = materialize(docs.select("doc_id", fingerprint_column(F.col("text")).alias("fp")), "document-fingerprints")
    return (rows.join(near_duplicate_classes(rows), "fp", "left")
                .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.

    Texts alone decide what is a group: unlike rows that share an id, or have
    none, all stay. Of repeated rows with the smallest id one stays. Columns stay
    as they are.
    """
    row, fp = spare_name(docs, "row_number"), spare_name(docs, "fingerprint")
    marked = materialize(docs.withColumn(row, F.monotonically_increasing_id())
                             .withColumn(fp, fingerprint_column(F.col("text"))), "fingerprinted")
    rows = marked.select(F.col(row).alias("_row"), "doc_id", F.col(fp).alias("fp"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row"))
    leaders = materialize(rows.groupBy("fp").agg(first.alias("first")), "leaders")
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "fp"))
    kept = leaders.join(classes, "fp").groupBy("component_id").agg(F.min("first").alias("first")).select("first._row")
    dropped = materialize(rows.select("_row").join(kept, "_row", "left_anti"), "dropped-rows")
    return marked.join(dropped, F.col(row) == F.col("_row"), "left_anti").drop(row, fp)
