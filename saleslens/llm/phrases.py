"""Collocations: phrases whose words occur together far more often than by chance.

A phrase of ``a`` occurrences is cut after each of its words; with ``l`` and ``r``
occurrences of the two parts and ``n`` words in the language, the cut scores
1000 * a * n / (l * r), and the lowest cut counts. As no phrase is more frequent than
a part of it, none can score above 1000 * n / f, where f counts its first word, or its
last. The search is best-first by that bound: it grows phrases from the rarest words,
then from as many more as could still reach the score of the last place found, and
ends when no phrase left out could.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saleslens.llm.corpus import read_corpus
from saleslens.session import materialize

TOP = 2000
MIN_COUNT = 100
LONGEST = 5
# The search starts from so many of a language's rarest words for each place of the ranking.
FIRST_WORDS = 10
EVERY_WORD = (1 << 63) - 1
_MARKS = 27  # a set of marks has 2 ** 27 bits (16 MB), however many words or pairs it marks
_SLICE = 4 << 20
# Characters of a language that a worker numbers at once, unless one text is longer.
_TEXT_AT_ONCE = 8_000_000
_ROWS_AT_ONCE = 100_000
# Texts of one Arrow batch; a batch is held by the executor and by its worker at the same time.
_TEXTS_IN_BATCH = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ENDS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A-Z and makes every end of a piece a point.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"." * len(_ENDS) + b" ")


def _mark(lang: Column, *words: Column) -> Column:
    """Number of the bit that marks a word or a pair of neighbours of a language."""
    code = F.shiftrightunsigned(F.xxhash64(lang), 13)
    for word, shift in zip(words, (0, 7)):
        code = code.bitwiseXOR(F.shiftrightunsigned(F.xxhash64(word), shift))
    return code.bitwiseAND(F.lit((1 << _MARKS) - 1))


def _marks(marked: DataFrame) -> np.ndarray:
    """Bits of column ``mark`` as bytes; the tasks build them in parts of 4 kB.

    A bit may be set for several words. That only makes the search count phrases
    it need not count.
    """
    part = F.shiftright("mark", 15).cast("int")
    rows = marked.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(F.col("mark").bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros((1 << (_MARKS - 15), 4096), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _is_marked(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes & np.uint64((1 << _MARKS) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _numbered(texts: list[str], numbers: defaultdict) -> np.ndarray:
    """Word numbers of the texts one after another, with 0 wherever a piece ends."""
    found = []
    for text in texts:
        data, at = text.encode("utf-8", "surrogatepass").translate(_PLAIN), 0
        while at < len(data):
            end = data.find(b" ", at + _SLICE)
            words = data[at:end if end >= 0 else len(data)].replace(b".", b" . ").split()
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            at = end if end >= 0 else len(data)
        found.append(np.zeros(1, np.int64))
    return np.concatenate(found)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each distinct key, the number of every key among them, and how often each occurs."""
    _, first, same, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first, same, times


def _phrases(ids: np.ndarray, code: np.ndarray, lang: int, longer: bool,
             marks: tuple[np.ndarray, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and counts of the distinct phrases to be counted: pairs, or those of three words and more.

    Their words are frequent, and so are their pairs for longer ones; the first or
    the last word belongs to the words that the search has reached.
    """
    frequent, reached = (_is_marked(m, code ^ np.uint64(lang >> 13)) for m in marks[:2])
    frequent[0] = False  # the end of a piece
    at = np.flatnonzero(frequent[ids[:-1]] & frequent[ids[1:]])
    if not longer:
        at = at[reached[ids[at]] | reached[ids[at + 1]]]
        first, _, times = _repeats(ids[at] * len(code) + ids[at + 1])
        yield 2, at[first], times
        return
    at = at[_is_marked(marks[2], code[ids[at]] ^ (code[ids[at + 1]] >> np.uint64(7)) ^ np.uint64(lang >> 13))]
    starts_pair = np.zeros(len(ids) + 1, bool)
    starts_pair[at] = True
    same = _repeats(ids[at] * len(code) + ids[at + 1])[1]
    for length in range(3, LONGEST + 1):
        goes_on = starts_pair[at + length - 2]
        at, same = at[goes_on], same[goes_on]
        first, same, times = _repeats(same * len(code) + ids[at + length - 1])
        wanted = reached[ids[at[first]]] | reached[ids[at[first] + length - 1]]
        yield length, at[first][wanted], times[wanted]


def _counted(docs: DataFrame, longer: bool | None = None, marks: tuple[np.ndarray, ...] = ()) -> DataFrame:
    """Occurrences of phrases per language: lang, phrase, words, a. Single words unless ``marks`` are given."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def counts_of(lang: str, own: list[str]):
        numbers = defaultdict(count(1).__next__, {b".": 0})
        ids = _numbered(own, numbers)
        names = np.empty(len(numbers), object)
        names[:] = list(numbers)
        if longer is None:
            found = [(1, names[1:], np.bincount(ids, minlength=len(names))[1:])]
        else:
            code = np.fromiter((xxh64_intdigest(w, 42) for w in numbers), np.uint64, len(numbers))
            lang_code = xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), 42)
            found = _phrases(ids, code, lang_code, longer, shared.value)
        for length, at, times in found:
            for start in range(0, len(at), _ROWS_AT_ONCE):
                part = at[start:start + _ROWS_AT_ONCE]
                phrase = part if longer is None else names[ids[part]]
                for k in range(1, length):
                    phrase = phrase + b" " + names[ids[part + k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array(phrase, pa.binary()),
                     pa.array(np.full(len(part), length, np.int32)), pa.array(times[start:start + _ROWS_AT_ONCE].astype(np.int64))],
                    names=["lang", "phrase", "words", "a"])

    def add_up(batches):
        for batch in batches:
            texts, sizes = defaultdict(list), defaultdict(int)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang].append(text.as_py())
                sizes[lang] += len(texts[lang][-1])
                if sizes[lang] > _TEXT_AT_ONCE:
                    yield from counts_of(lang, texts.pop(lang))
                    sizes[lang] = 0
            for lang, own in texts.items():
                yield from counts_of(lang, own)

    rows = docs.mapInArrow(add_up, "lang string, phrase binary, words int, a long")
    return rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("a").alias("a"))


def write_counts(counts: DataFrame, label: str) -> DataFrame:
    """Write what the workers counted and read it back; the texts reach them in small batches."""
    conf = counts.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, str(_TEXTS_IN_BATCH))
    try:
        return materialize(counts, label)
    finally:
        conf.set(_BATCH_SETTING, before)


def _scored(phrases: DataFrame, languages: DataFrame) -> DataFrame:
    """Phrases that no longer one makes redundant, with their lowest cut.

    Only those whose first and last words the search has reached: all their parts
    and all phrases one word longer have then been counted.
    """
    word = F.split("phrase", " ")
    joined = lambda first, length: F.array_join(F.slice(word, first, length), " ")
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cuts = (phrases.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
                   .select("lang", "phrase", "words", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                           joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
                   .join(part.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
                   .join(part.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"])
                   .join(F.broadcast(languages), "lang"))
    score = F.expr("(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    lowest = (cuts.groupBy("lang", "phrase", "a", "n", "words", "reach")
                  .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("cuts"),
                       F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"),
                       F.max(F.when(F.col("k") == F.col("words") - 1, F.col("r"))).alias("last"))
                  .where("cuts = words - 1 AND greatest(first, last) <= reach"))
    inner = (phrases.where("words > 2")
                    .select("lang", "a", F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1))).alias("phrase"))
                    .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (lowest.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have two to five words within a piece of text (between ends of
    sentences or clauses) and at least ``min_count`` occurrences. One that a longer
    phrase contains as often is left out. Equal scores rank by occurrences, then by
    the phrase. A null text has no words; a null language is ``und``. Repeated rows
    count as further documents. Totals of the languages, one row each, are held by
    the calling process.
    """
    docs = docs.where("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = write_counts(_counted(docs), "words")
    frequent = words.where(F.col("a") >= min_count)
    rarest = F.row_number().over(Window.partitionBy("lang").orderBy("a", "phrase"))
    starts = (frequent.withColumn("place", rarest).where(F.col("place") <= FIRST_WORDS * top).groupBy("lang")
                      .agg(F.when(F.count(F.lit(1)) == FIRST_WORDS * top, F.max("a")).otherwise(F.lit(EVERY_WORD)).alias("reach")))
    spark, finished = docs.sparkSession, []
    open_languages = [tuple(r) for r in words.groupBy("lang").agg(F.sum("a").alias("n")).join(starts, "lang").collect()]
    schema = "lang string, n long, reach long"
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    while open_languages:
        languages = spark.createDataFrame(open_languages, schema)
        own = docs.join(F.broadcast(languages.select("lang")), "lang", "left_semi").select("lang", "text")
        known = frequent.join(F.broadcast(languages), "lang").withColumn("mark", _mark(F.col("lang"), F.col("phrase")))
        marks = _marks(known), _marks(known.where("a <= reach"))
        pairs = write_counts(_counted(own, False, marks).where(F.col("a") >= min_count), "pairs")
        pair = F.split("phrase", " ")
        marks += _marks(pairs.select(_mark(F.col("lang"), pair[0], pair[1]).alias("mark"))),
        longer = write_counts(_counted(own, True, marks).where(F.col("a") >= min_count), "longer-phrases")
        phrases = frequent.join(F.broadcast(languages.select("lang")), "lang", "left_semi").select(pairs.columns).union(pairs).union(longer)
        best = materialize(_scored(phrases, languages).withColumn("rank", place.cast("long")).where(F.col("rank") <= top), "best-phrases")
        last = {r["lang"]: r["score"] for r in best.where(F.col("rank") == top).collect()}
        # A phrase with a word beyond the reach scores at most 1000 * n / (reach + 1).
        unsettled = [(lang, n, reach) for lang, n, reach in open_languages
                     if reach != EVERY_WORD and last.get(lang, 0) <= 1000 * n // (reach + 1)]
        finished.append(best.where(~F.col("lang").isin([lang for lang, _, _ in unsettled])))
        open_languages = [(lang, n, 1000 * n // last[lang] if last.get(lang) else EVERY_WORD) for lang, n, _ in unsettled]
    empty = spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    for best in finished:
        empty = empty.unionByName(best)
    return empty


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the corpus."""
    return collocations(read_corpus(spark, base, "documents"))
