"""Spelling variants: rare words one letter away from a much more frequent one.

Each word has a vector: how many letters of each group it holds. One inserted, deleted
or replaced letter raises at most one of the counts by one and lowers at most one by
one. A trie arranges the words by these counts, group after group; a depth-first search
follows the branches that spend no more than a surplus and a deficit of one, and the
words at the leaves it reaches are compared letter by letter. The upper levels of the
trie are its shelves: every word is sent to those it may have neighbours on, and each
shelf is searched by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.blocks import comparison_blocks, each_block
from saleslens.llm.corpus import read_corpus
from saleslens.session import materialize

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is at least so many times as frequent as its variant.
TIMES = 5
# One in so many occurrences of a word loses a letter, so that variants of known origin can be found again.
MISSPELT = 199
# Letters of the trie's levels; the last level has all others.
GROUPS = ("e", "n", "i", "a", "r", "s", "t", "o", "l", "ud", "cm", "hgp")
# Counts above this share a shelf.
_MOST = 3
_SHELF_WORDS = 20_000
_SHELF_ROWS = 1 << 17
# Longer words are compared one by one.
_WIDTH = 40
_PAIRS_AT_ONCE = 1 << 17


def word_counts(docs: DataFrame, misspelt: int = MISSPELT) -> DataFrame:
    """Distinct words of the texts with their occurrences: word, n.

    Words are runs of Latin letters with A-Z lower-cased. An occurrence loses a
    letter where ``misspelt`` divides the checksum of document and word; which one,
    the checksum tells too.
    """
    run, length = F.col("run"), F.char_length("run")
    plain = F.when(F.octet_length(run) == length, F.lower(run)).otherwise(F.translate(run, UPPER, LOWER))
    code = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    lost = F.col("code") % length
    word = F.when(F.col("code") % misspelt == 0, F.concat(F.substring(run, F.lit(1), lost), F.substring(run, lost + 2, length))).otherwise(run)
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
                .where(length >= MIN_LENGTH).select("doc_id", plain.alias("run")).select("run", code.alias("code"))
                .groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")))


def letter_counts(words: list[str]) -> np.ndarray:
    """The vector of each word: its letters of each group."""
    group = np.full(256, len(GROUPS))
    for k, letters in enumerate(GROUPS):
        group[[ord(c) for c in letters]] = k
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    cells = np.repeat(np.arange(len(words)), lengths) * (len(GROUPS) + 1) + group[letters]
    return np.bincount(cells, minlength=len(words) * (len(GROUPS) + 1)).reshape(len(words), -1)


def differ_by_one(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    low, high = 0, len(a)
    while low < high:  # the length of the common beginning
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)):] == b[low + 1:]


def search(trie: np.ndarray, sought: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Depth-first search for all vectors at once: which of ``sought`` reach the leaf with rows from-to of ``trie``.

    ``trie`` holds sorted vectors; a node is a range of rows that agree in the levels above.
    """
    budget = np.ones(len(sought), np.int64)
    stack = [(0, len(trie), 0, np.arange(len(sought)), budget, budget)]
    while stack:
        start, end, level, who, surplus, deficit = stack.pop()
        if (trie[start] == trie[end - 1]).all():  # one leaf left: follow the way down to it at once
            gap = trie[start, level:] - sought[who, level:]
            fits = (np.maximum(gap, 0).sum(axis=1) <= surplus) & (np.maximum(-gap, 0).sum(axis=1) <= deficit)
            if fits.any():
                yield who[fits], start, end
            continue
        own = trie[start:end, level]
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), end - start]
        counts = sought[who, level]
        for low, high in zip(cuts, cuts[1:]):
            gap = own[low] - counts
            more, less = surplus - np.maximum(gap, 0), deficit - np.maximum(-gap, 0)
            fits = np.flatnonzero((more >= 0) & (less >= 0))
            if len(fits):
                stack.append((start + low, start + high, level + 1, who[fits], more[fits], less[fits]))


def _letters(words: list[str]) -> np.ndarray:
    """Words as rows of letter codes, followed by zeros; too long ones are cut off."""
    return np.array([w[:_WIDTH] for w in words], f"U{_WIDTH + 1}").view(np.uint32).reshape(len(words), -1).astype(np.uint8)


class Shelf:
    """Some words in a trie, and how often each occurs."""

    def __init__(self, words: pd.DataFrame):
        vectors = letter_counts(list(words["word"]))
        order = np.lexsort(vectors.T[::-1])
        self.vectors, self.times = vectors[order], words["n"].to_numpy()[order]
        self.words = words["word"].to_numpy()[order]
        self.letters, self.lengths = _letters(list(self.words)), np.fromiter(map(len, self.words), np.int64, len(order))
        # The most frequent word first, of equals the first in order.
        self.ranked = np.array(sorted(range(len(order)), key=lambda k: (-self.times[k], self.words[k])), np.int64)

    def _verified(self, names: np.ndarray, letters: np.ndarray, lengths: np.ndarray,
                  i: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Which of the pairs (sought word ``i``, own word ``k``) are one letter apart."""
        near = np.zeros(len(i), bool)
        long = np.maximum(lengths[i], self.lengths[k]) > _WIDTH
        near[long] = [differ_by_one(names[a], self.words[b]) for a, b in zip(i[long], k[long])]
        gap = self.lengths[k] - lengths[i]
        equal = np.flatnonzero((gap == 0) & ~long)
        near[equal] = (letters[i[equal]] != self.letters[k[equal]]).sum(axis=1) == 1
        for sign, longer, shorter in ((1, (self.letters, k), (letters, i)), (-1, (letters, i), (self.letters, k))):
            own = np.flatnonzero((gap == sign) & ~long)
            x, y = longer[0][longer[1][own]], shorter[0][shorter[1][own]]
            first = (x != y).argmax(axis=1)  # the extra letter
            near[own] = ~((x[:, 1:] != y[:, :-1]) & (np.arange(_WIDTH) >= first[:, None])).any(axis=1)
        return near

    def near(self, sought: pd.DataFrame) -> pd.DataFrame:
        """Sought words with near ones here: word, n_near, and n and name of the first in rank."""
        names = sought["word"].to_numpy()
        letters, lengths = _letters(list(names)), np.fromiter(map(len, names), np.int64, len(names))
        number, best = np.zeros(len(names), np.int64), np.full(len(names), len(self.words))
        rank = np.empty_like(self.ranked)
        rank[self.ranked] = np.arange(len(rank))

        def verify(pairs):
            i, k = (np.concatenate(side) for side in zip(*pairs))
            near = self._verified(names, letters, lengths, i, k)
            np.add.at(number, i[near], 1)
            np.minimum.at(best, i[near], rank[k[near]])

        waiting, size = [], 0
        for who, start, end in search(self.vectors, letter_counts(list(names))):
            step = max(_PAIRS_AT_ONCE // (end - start), 1)
            for at in range(0, len(who), step):
                part = who[at:at + step]
                waiting.append((np.repeat(part, end - start), np.tile(np.arange(start, end), len(part))))
                size += len(part) * (end - start)
                if size >= _PAIRS_AT_ONCE:
                    verify(waiting)
                    waiting, size = [], 0
        if waiting:
            verify(waiting)
        found = np.flatnonzero(number)
        first = self.ranked[best[found]]
        return pd.DataFrame({"word": names[found], "n_near": number[found], "form_n": self.times[first], "form": self.words[first]})


def near_words(words: DataFrame) -> DataFrame:
    """Words with near ones: word, n_near, form_n, form (the most frequent near word, the first of equals).

    ``words`` (word, n) has distinct words of Latin letters.
    """
    levels = min(max(math.ceil(math.log(max(words.count(), 1) / _SHELF_WORDS, 2.5)), 2), len(GROUPS))

    def place(batches):
        """Each word on its own shelf, and on those where one count more, one less or both lead."""
        steps = 4 ** np.arange(levels)
        for batch in batches:
            counts = np.minimum(letter_counts(list(batch["word"]))[:, :levels], _MOST)
            own = counts @ steps
            more, less = counts < _MOST, counts > 0
            ways = [(np.arange(len(own)), 0)]
            ways += [(np.flatnonzero(more[:, i]), steps[i]) for i in range(levels)]
            ways += [(np.flatnonzero(less[:, i]), -steps[i]) for i in range(levels)]
            ways += [(np.flatnonzero(more[:, i] & less[:, j]), steps[i] - steps[j]) for i in range(levels) for j in range(levels) if i != j]
            for k, (who, step) in enumerate(ways):
                yield batch.iloc[who].assign(shelf=own[who] + step, at_home=k == 0)

    placed = materialize(words.mapInPandas(place, "word string, n long, shelf long, at_home boolean"), "shelves")
    placed = placed.join(placed.where("at_home").select("shelf").distinct(), "shelf", "left_semi")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})]
        for block in each_block(rows, ["word"]):
            for side in block["_side"].unique():  # words of one side against those of the other, or all against all
                own, others = block[block["at_home"] & (block["_side"] == side)], block[(block["_side"] != side) | (side == -1)]
                if len(own) and len(others):
                    found.append(Shelf(own).near(others))
        return pd.concat(found)

    blocks = comparison_blocks(placed, "shelf", "word", _SHELF_ROWS).select("_bundle", "_block", "_side", "word", "n", "at_home")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (blocks.groupBy("_bundle").applyInPandas(compare, "word string, n_near long, form_n long, form string")
                  .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                  .select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word of ``forms`` (word, form): word, root.

    Each pass doubles the steps taken. Forms grow more frequent at every step, so
    the chains are short and end.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")


def group_variants(docs: DataFrame, misspelt: int = MISSPELT) -> DataFrame:
    """Words of the texts with the form each is a variant of: word, form, root, n, n_near, form_n.

    Words have at least 6 letters and 5 occurrences. A word's form is the most
    frequent word one letter away, if that is at least five times as frequent; the
    root is where the forms lead. Null texts have no words, a null ``doc_id`` counts
    as empty, and repeated rows count as further documents.
    """
    long_enough = (F.char_length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)
    words = materialize(word_counts(docs, misspelt).where(long_enough), "words")
    is_form = F.col("form_n") >= TIMES * F.col("n")
    named = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Spelling variants among all words of the corpus."""
    return group_variants(read_corpus(spark, base, "documents"))
