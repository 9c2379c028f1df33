"""Packing tokenized documents into full training sequences by vector best-fit.

Documents end with a separator id; only those longer than a sequence are cut.
Which pieces share a sequence depends on their lengths alone, so the plan is made
on the histogram of lengths (at most one entry per token of a sequence, however
many documents there are). Each sequence has capacities for tokens, documents
and attention cost; the next length goes to the open kind of sequence that fits
it best under every capacity. Pieces then take their places by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence as Normalizers
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from saleslens.llm.corpus import ascii_words, read_corpus, shuffle_partitions
from saleslens.session import materialize

VOCABULARY = "word_bpe_49k.json"
SEPARATOR = 1
MAX_TOKENS = 4096
_KEPT_WORDS = 100_000
_KEPT_STEMS = 200_000
_WORDS_AT_ONCE = 256
_TAILS = ".,"


class RecentlyUsed:
    """Values of the keys used last: at most ``size`` of them, in two generations."""

    def __init__(self, size: int):
        self.half, self.young, self.old = size // 2, {}, {}

    def find(self, keys) -> tuple[dict, list]:
        """Values of the known keys, and the keys that are not known."""
        found, missing = {}, []
        young, old = self.young, self.old
        for key in keys:
            value = young.get(key)
            if value is None:
                value = old.get(key)
                if value is None:
                    missing.append(key)
                    continue
                young[key] = value
            found[key] = value
        return found, missing

    def add(self, values: dict) -> None:
        self.young.update(values)
        if len(self.young) > self.half:
            self.old, self.young = self.young, {}


class WordEncoder:
    """Token ids of texts, equal to encoding them whole, with frequent words encoded once.

    The vocabulary never joins characters across blanks, nor letters with the
    punctuation after them, so ids of words and of their trailing points and
    commas can be kept and put together. Plain words skip the tokenizer's own
    normalizing, which lower-casing has then done already.
    """

    def __init__(self, vocabulary: bytes):
        self.whole = Tokenizer.from_buffer(vocabulary)
        self.plain = Tokenizer.from_buffer(vocabulary)
        self.plain.normalizer = Normalizers([])
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.forget()
        self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True

    def forget(self) -> None:
        """Let go of the kept words, so that a worker waiting for its next task holds little memory."""
        self.words, self.stems = RecentlyUsed(_KEPT_WORDS), RecentlyUsed(_KEPT_STEMS)

    @staticmethod
    def _plain_parts(word: str) -> tuple[str, str] | None:
        """Normalized letters and the points and commas after them; none for any other word."""
        stem = word.rstrip(_TAILS)
        low = stem.lower() if stem.isascii() else unicodedata.normalize("NFC", stem).lower()
        if low.isalpha() and "Σ" not in stem:  # how lower() treats a capital sigma depends on its neighbours
            return low, word[len(stem):]
        return None

    def _encode_stems(self, stems: set[str]) -> dict[str, bytes]:
        found, missing = self.stems.find(stems)
        groups = [missing[i:i + _WORDS_AT_ONCE] for i in range(0, len(missing), _WORDS_AT_ONCE)]
        encoded = {}
        for group, result in zip(groups, self.plain.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(result.ids, "<u4")
            data, at = ids.tobytes(), 0
            for stem, end in zip(group, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), strict=True):
                encoded[stem] = data[at:end]
                at = end
        self.stems.add(encoded)
        return found | encoded

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(r.ids, "<u4").tobytes() for r in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        plain, other = {}, {}
        for word in words:
            text = word.decode("utf-8", "surrogatepass")
            if parts := self._plain_parts(text):
                plain[word] = parts
            else:
                other[word] = text
        stems = self._encode_stems({stem for stem, _ in plain.values()})
        tails = list({tail for _, tail in plain.values()})
        tails = dict(zip(tails, self._encode_whole(tails)))
        return ({word: stems[stem] + tails[tail] for word, (stem, tail) in plain.items()}
                | dict(zip(other, self._encode_whole(list(other.values())))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [ascii_words(t) for t in texts]
        found, missing = self.words.find(set().union(*split))
        encoded = self._encode_words(missing)
        self.words.add(encoded)
        found |= encoded
        return [b"".join(map(found.__getitem__, words)) for words in split]


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of a vocabulary file's content, made once per worker process."""
    key = zlib.crc32(vocabulary)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[key] = WordEncoder(vocabulary)
    return _ENCODERS[key]


def token_pieces(docs: DataFrame, vocabulary_path: str, max_tokens: int = MAX_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with the separator id and cut those over ``max_tokens``.

    Columns doc_id, piece, start, length, ids_crc32 and, if asked for, ids
    (little-endian unsigned 32-bit integers). A null text counts as empty: its
    only id is the separator.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([SEPARATOR], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches):
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first:first + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode(list(part["text"]))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[at:at + 4 * max_tokens]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own)[:len(columns)])
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        encoder.forget()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold, and how much each limit counts when the best fit is chosen."""

    tokens: int = MAX_TOKENS
    documents: int = MAX_TOKENS
    attention: int = MAX_TOKENS ** 2  # sum of squared piece lengths
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def plan_sequences(histogram: dict[int, int], capacities: Capacities = Capacities(), by: str = "norm") -> pd.DataFrame:
    """Vector best-fit decreasing over a histogram of piece lengths.

    Sequences filled alike are handled together. Every row of the plan places
    ``n`` pieces of ``length``, those with ranks from ``rank``, at ``offset`` of
    the sequences from ``sequence`` on. ``by`` chooses among the sequences with
    room under every capacity: ``norm`` takes the smallest weighted norm of what
    stays free, ``dot`` the largest weighted dot product of piece and free room.
    A piece that no empty sequence can hold is an error.
    """
    full = np.array([capacities.tokens, capacities.documents, capacities.attention], float)
    weights = np.array(capacities.weights)
    free, counts, firsts = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        need, left, rank = np.array([length, 1, length * length], float), histogram[length], 0
        if (need > full).any():
            raise ValueError(f"no sequence can hold a piece of {length} tokens")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                room, piece = free[fits] / full, need / full
                score = ((room * piece * weights).sum(axis=1) if by == "dot"
                         else -(((room - piece) ** 2) * weights).sum(axis=1))
                best = fits[score.argmax()]
            else:
                number = -(-left // int((full // need).min()))
                free = np.vstack([free, full])
                counts, firsts = np.append(counts, number), np.append(firsts, opened)
                opened, best = opened + number, len(counts) - 1
            placed = min(left, counts[best])
            plan.append((length, rank, placed, firsts[best], int(full[0] - free[best][0])))
            if placed < counts[best]:  # the others of this kind stay as they are
                free = np.vstack([free, free[best]])
                counts, firsts = np.append(counts, counts[best] - placed), np.append(firsts, firsts[best] + placed)
                counts[best] = placed
            free[best] = free[best] - need
            left, rank = left - placed, rank + placed
        open_kinds = (free[:, 0] > 0) & (free[:, 1] > 0)
        free, counts, firsts = free[open_kinds], counts[open_kinds], firsts[open_kinds]
    return pd.DataFrame(plan, columns=["length", "rank", "n", "sequence", "offset"], dtype="int64")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a frequent length in one task."""
    shares = shuffle_partitions(pieces.sparkSession)
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(dealt.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_n"))
                          .select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")), "ranks")
    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "ids_crc32"))
    return (dealt.withColumn("_own", own).join(offsets, ["length", "_share"])
                 .withColumn("_rank", F.col("_own") + F.col("_before") - 1).drop("_share", "_own", "_before"))


def pack(docs: DataFrame, vocabulary_path: str, capacities: Capacities = Capacities(), by: str = "norm",
         with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence: adds sequence_id and offset.

    One row per piece; the pieces of a sequence follow each other without gaps
    from offset 0. Repeated rows are packed as often as they occur.
    """
    pieces = materialize(token_pieces(docs, vocabulary_path, capacities.tokens, with_ids), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacities, by).sort_values(["length", "rank"])
    # length and rank in one number, so that a binary search finds the row of the plan
    keys = plan["length"].to_numpy(object) * (1 << 48) + plan["rank"].to_numpy(object)
    shared = docs.sparkSession.sparkContext.broadcast(
        (keys.astype(np.int64), *(plan[c].to_numpy() for c in ("rank", "sequence", "offset"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = shared.value
        row = np.searchsorted(keys, lengths.to_numpy() * (1 << 48) + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + ranks.to_numpy() - first[row], "offset": offset[row]})

    placed = _ranked(pieces).withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces packed into sequences of at most 4096 tokens.

    Columns doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack(read_corpus(spark, base, "documents"), default_vocabulary())
