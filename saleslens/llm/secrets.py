"""Secrets in texts: patterns, and character Markov models of random strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Two Markov models of adjacent characters, one of random strings and one
of ordinary identifiers, then judge the other long strings: where the random model
explains a string far better, it is added. All of it is made of DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.llm.corpus import drawn, read_corpus
from saleslens.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}"
# Strings of each label that training reads at most (in expectation).
TRAINING_STRINGS = 50_000
# Least logarithm of how much likelier a string is under the model of random ones.
MIN_LOG_RATIO = 10.0
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = len(ALPHABET) + 1  # zero for any other character
_RANDOM = len(KINDS) - 1


def _matches(docs: DataFrame) -> DataFrame:
    """Strings found in each text: row, doc_id and, per search, the strings and the code points before each.

    Searches run only over texts that can hold a match. The row number tells
    repeated documents apart.
    """
    text, lowered = F.coalesce("text", F.lit("")), F.coalesce(F.lower("text"), F.lit(""))
    assigns = reduce(or_, [F.contains(lowered, F.lit(word)) for word in ASSIGN_WORDS])
    searches = [(ASSIGN, assigns), (ACCESS, F.contains(text, F.lit("AKIA"))),
                (HEX, text.rlike(HEX)), (LONG_STRING, text.rlike(LONG_STRING))]
    found = [F.when(may_hold, F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"))).alias(name)
        for name, (pattern, may_hold) in zip(KINDS, searches)]
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *found), "found-strings")


def find_strings(docs: DataFrame) -> DataFrame:
    """Pattern spans (base) and other long strings (others) of every whole text, ordered by start.

    Columns doc_id, base, others; spans are structs (start, kind, end, value) in code
    points. A null text counts as empty. Running sums over the matches of a text give
    their places, so the work grows with its length alone.
    """
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(name).alias("found")) for k, name in enumerate(KINDS)]))
    each = (_matches(docs).select("row", "doc_id", kinds.alias("of"))
                          .select("row", "doc_id", "of.kind", F.posexplode_outer("of.found").alias("place", "match"))
                          .select("row", "doc_id", "kind", "place", "match.value", "match.gap")
                          .where("value IS NOT NULL OR kind = 0"))  # at least one row for every document
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.char_length("value")).over(so_far).cast("int")
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("value"))
    is_base = F.when(F.col("kind") == 0, F.char_length(F.regexp_extract("value", ASSIGN, 2)) >= 8).otherwise(F.col("kind") < _RANDOM)
    spans = spans.withColumn("is_base", F.coalesce(is_base, F.lit(False)))
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    base_before = F.max(F.when(F.col("is_base"), F.col("end"))).over(before)
    base_after = F.min(F.when(F.col("is_base"), F.col("start"))).over(after)
    overlaps = (F.coalesce(base_before, F.lit(0)) > F.col("start")) | (F.coalesce(base_after, F.col("end")) < F.col("end"))
    span = F.struct("start", "kind", "end", "value")
    return (spans.withColumn("overlaps", overlaps).groupBy("row", "doc_id")
                 .agg(F.array_sort(F.collect_list(F.when(F.col("is_base"), span))).alias("base"),
                      F.array_sort(F.collect_list(F.when((F.col("kind") == _RANDOM) & ~F.col("overlaps"), span))).alias("others"))
                 .drop("row"))


def _pairs(value: Column) -> Column:
    """Numbers of a string's adjacent character pairs."""
    letters, pairs = F.split(value, ""), F.greatest(F.char_length(value) - 1, F.lit(0))
    code = lambda letter: F.instr(F.lit(ALPHABET), letter)
    return F.zip_with(F.slice(letters, F.lit(1), pairs), F.slice(letters, F.lit(2), pairs), lambda a, b: code(a) * _CODES + code(b))


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of adjacent characters.

    What the patterns have found teaches the model of random strings; long strings
    without a digit teach that of ordinary identifiers. Each string counts once.
    Without examples of both no pair speaks for either side.
    """
    value = F.when(F.col("s.kind") == 0, F.regexp_extract("s.value", ASSIGN, 2)).otherwise(F.col("s.value"))
    random = strings.select(F.explode("base").alias("s")).select(value.alias("value"), F.lit(1).alias("random"))
    ordinary = (strings.select(F.explode("others").alias("s")).where(~F.col("s.value").rlike("[0-9]"))
                       .select("s.value", F.lit(0).alias("random")))
    examples = materialize(random.union(ordinary).where(F.char_length("value") > 1).distinct(), "labelled-strings")
    counts = [[0.0] * _CODES ** 2 for _ in range(2)]
    for row in (drawn(examples, "value", TRAINING_STRINGS).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
                .groupBy("random", "pair").count().collect()):
        counts[row["random"]][row["pair"]] = float(row["count"])
    if not all(map(any, counts)):
        return [0.0] * _CODES ** 2
    chances = []
    for seen in counts:
        first = [sum(seen[a * _CODES:(a + 1) * _CODES]) for a in range(_CODES)]
        chances.append([math.log((n + 0.2) / (first[k // _CODES] + 0.2 * _CODES)) for k, n in enumerate(seen)])
    return [random - ordinary for ordinary, random in zip(*chances)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is as a random one, as a logarithm."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every document, one row per input row.

    Columns doc_id, n_assign, n_access, n_hex (spans found by patterns),
    base_sha256 (digest of those) and spans (those and the ones that the Markov
    models add, of kind random).
    """
    strings = materialize(find_strings(docs), "long-strings")
    ratios = train(strings)
    added = F.filter("others", lambda s: log_ratio(s["value"], ratios) >= MIN_LOG_RATIO)
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return strings.select("doc_id", *map(number, range(3)), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                          listed(F.array_sort(F.concat("base", added))).alias("spans"))


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return scan(read_corpus(spark, base, "documents"))
