"""Removing repeated passages with hashed word windows, partitioned by prefix.

Every word of a document starts a suffix, and the first words of a suffix are its
window. Suffixes are partitioned by prefixes of variable length: one word where few
suffixes start with it, more words where many do, so that each group fits in memory.
Within a group, windows are known by 64-bit codes; sorting the codes brings equal
windows together and gives the smallest document that holds each. No suffix tree is
built: repeats are asked for at one length only, the window's.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saleslens.llm.corpus import read_corpus, shuffle_partitions
from saleslens.llm.packed import NO_ID, mixed, pack_documents, unpacked
from saleslens.session import materialize

WINDOW_WORDS = 13
# Suffixes of one group: 8 bytes each, and some copies while they are sorted.
GROUP_SUFFIXES = 2_000_000
_STEPS = np.random.default_rng(13).integers(0, 2 ** 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)


def path_codes(words: list[bytes], depths: tuple[int, ...]) -> list[np.ndarray]:
    """Codes of the first 1, 2, ... words of each suffix that is as long as the last depth."""
    codes = mixed(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
    n = max(len(words) - depths[-1] + 1, 0)
    path, found = np.zeros(n, np.uint64), []
    for k in range(depths[-1] if n else 0):
        path += codes[k:k + n] * _STEPS[k % len(_STEPS)]
        if k + 1 in depths:
            found.append(mixed(path))
    return found or [path] * len(depths)


@dataclass(frozen=True)
class PrefixPlan:
    """Which group a suffix belongs to: the first depth whose entry for its prefix is not -1."""

    depths: tuple[int, ...]
    slots: int
    group: np.ndarray  # depth x slot

    def groups_of(self, paths: list[np.ndarray]) -> np.ndarray:
        found = np.full(len(paths[0]), -1, np.int32)
        for row, path in zip(self.group, paths):
            open_ones = found < 0
            found[open_ones] = row[path[open_ones] % np.uint64(self.slots)]
        return found


def plan_prefixes(packed: DataFrame, window: int, group_suffixes: int = GROUP_SUFFIXES) -> PrefixPlan:
    """Count the suffixes under every prefix and cut them into groups of about equal size.

    Prefixes are counted in hashed slots, more of them for a larger corpus. A
    prefix with too many suffixes is left to the next depth; at the full depth of
    a window all suffixes with an equal window stay together.
    """
    depths = tuple(sorted({min(d, window) for d in (1, 2, 4)} | {window}))
    total = packed.agg(F.sum(F.octet_length("texts"))).first()[0] or 0
    slots = 1 << int(np.clip(np.ceil(np.log2(max(total / group_suffixes, 1))) + 4, 12, 22))

    def count(batches):
        seen = np.zeros((len(depths), slots), np.int64)
        for batch in batches:
            for row in batch.itertuples():
                for _, words in unpacked(row.ids, row.sizes, row.texts):
                    for k, path in enumerate(path_codes(words, depths)):
                        seen[k] += np.bincount((path % np.uint64(slots)).astype(np.int64), minlength=slots)
        depth, slot = np.nonzero(seen)
        yield pd.DataFrame({"depth": depth, "slot": slot, "n": seen[depth, slot]})

    counted = (packed.select("ids", "sizes", "texts").mapInPandas(count, "depth int, slot int, n long")
                     .groupBy("depth", "slot").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros((len(depths), slots), np.int64)
    seen[counted["depth"], counted["slot"]] = counted["n"]
    size = max(1, min(group_suffixes, int(seen[-1].sum()) // (4 * shuffle_partitions(packed.sparkSession)) + 1))
    closed = seen <= size
    closed[-1] = True
    filled = np.cumsum(np.where(closed, seen, 0)).reshape(seen.shape)
    return PrefixPlan(depths, slots, np.where(closed, filled // size, -1).astype(np.int32))


@dataclass(frozen=True)
class BatchWindows:
    """The distinct windows of a batch, by group and then by the smallest document that holds them."""

    codes: np.ndarray
    groups: np.ndarray
    docs: np.ndarray  # smallest doc_id of the batch with the window
    place: np.ndarray  # window of each suffix of the batch, document after document
    sizes: list[int]  # suffixes of each document


def batch_windows(row, plan: PrefixPlan) -> BatchWindows:
    """However often a batch repeats a window, it is listed once. The order depends on the batch alone."""
    ids, codes, groups = [], [], []
    for doc_id, words in unpacked(row.ids, row.sizes, row.texts):
        paths = path_codes(words, plan.depths)
        ids.append(doc_id)
        codes.append(paths[-1])
        groups.append(plan.groups_of(paths))
    sizes = [len(c) for c in codes]
    codes, groups = np.concatenate(codes), np.concatenate(groups)
    if not len(codes):
        return BatchWindows(codes, groups, np.zeros(0, np.int64), np.zeros(0, np.int64), sizes)
    known, rank = np.unique(np.array(ids, np.int64), return_inverse=True)
    order = np.argsort(codes)
    codes = codes[order]
    new = np.concatenate(([True], codes[1:] != codes[:-1]))
    first = np.flatnonzero(new)
    smallest = np.minimum.reduceat(np.repeat(rank, sizes)[order], first)
    group = np.minimum.reduceat(groups[order], first)
    listed = np.argsort(group.astype(np.int64) * len(known) + smallest, kind="stable")
    position = np.empty(len(listed), np.int64)
    position[listed] = np.arange(len(listed))
    place = np.empty(len(codes), np.int64)
    place[order] = position[np.cumsum(new) - 1]
    return BatchWindows(codes[first][listed], group[listed], known[smallest[listed]], place, sizes)


def _repeated(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Entries whose code also occurs with a smaller document."""
    if not len(codes):
        return np.zeros(0, bool)
    order = np.argsort(codes)
    codes, docs = codes[order], docs[order]
    node = np.concatenate(([True], codes[1:] != codes[:-1]))
    smallest = np.minimum.reduceat(docs, np.flatnonzero(node))[np.cumsum(node) - 1]
    found = np.empty(len(codes), bool)
    found[order] = docs > smallest
    return found


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, with_text: bool = False) -> DataFrame:
    """Drop every word in a run of ``window`` words that also starts in a document of smaller id.

    Columns doc_id, n_words, n_removed, kept_sha256 and, if asked for, the kept
    text (words joined by one space). One row per input row. A null text has no
    words; a null doc_id counts as larger than all others. Rows of equal id never
    remove words from each other.
    """
    packed = pack_documents(docs)
    plan = plan_prefixes(packed, window)
    shared = packed.sparkSession.sparkContext.broadcast(plan)

    def send(batches):
        for batch in batches:
            for row in batch.itertuples():
                windows = batch_windows(row, shared.value)
                cuts = np.flatnonzero(np.diff(windows.groups, prepend=-1))
                for start, end in zip(cuts, [*cuts[1:], len(windows.codes)]):
                    ids, counts = np.unique(windows.docs[start:end], return_counts=True)
                    yield pd.DataFrame({"part": [int(windows.groups[start])], "batch": [row.batch], "codes": [windows.codes[start:end].tobytes()],
                                        "ids": [ids.tobytes()], "counts": [counts.astype(np.int32).tobytes()]})

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        codes = [np.frombuffer(c, np.uint64) for c in rows["codes"]]
        docs = [np.repeat(np.frombuffer(i, np.int64), np.frombuffer(n, np.int32)) for i, n in zip(rows["ids"], rows["counts"])]
        found = np.split(_repeated(np.concatenate(codes), np.concatenate(docs)), np.cumsum([len(c) for c in codes])[:-1])
        return pd.DataFrame({"part": rows["part"], "batch": rows["batch"], "flags": [np.packbits(f).tobytes() for f in found]})

    flags = materialize(packed.mapInPandas(send, "part int, batch long, codes binary, ids binary, counts binary")
                              .groupBy("part").applyInPandas(judge, "part int, batch long, flags binary"), "repeated-suffixes")
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["text"] * with_text

    def cut(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(batch.itertuples())
        windows = batch_windows(row, shared.value)
        flags = dict(zip(answers["part"], answers["flags"]))
        parts, counts = np.unique(windows.groups, return_counts=True)
        elsewhere = np.concatenate([np.unpackbits(np.frombuffer(flags[part], np.uint8), count=n)
                                    for part, n in zip(parts.tolist(), counts.tolist())] or [np.zeros(0)]).astype(bool)
        at, rows = 0, []
        for (doc_id, words), n in zip(unpacked(row.ids, row.sizes, row.texts), windows.sizes):
            held = windows.place[at:at + n]
            at += n
            starts = elsewhere[held] | (windows.docs[held] < doc_id)
            cover = np.zeros(len(words) + 1, np.int32)
            first = np.flatnonzero(starts)
            cover[first] += 1
            np.subtract.at(cover, first + window, 1)
            removed = np.cumsum(cover)[:len(words)] > 0
            kept = b" ".join([w for w, gone in zip(words, removed.tolist()) if not gone]) if len(first) else b" ".join(words)
            rows.append((None if doc_id == NO_ID else doc_id, len(words), int(removed.sum()),
                         hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace"))[:len(columns)])
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return packed.groupBy("batch").cogroup(flags.groupBy("batch")).applyInPandas(cut, schema)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document once passages of 13 or more repeated words are gone."""
    return remove_repeats(read_corpus(spark, base, "documents"))
