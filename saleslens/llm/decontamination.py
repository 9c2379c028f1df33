"""Benchmark decontamination: items that documents contain, by MinHash containment search.

Both sides are sets of five-word shingles. An item counts as leaked into a
document that holds at least 80 % of its shingles, however long the document is.
The shingles with the smallest hashes of an item are its sketch. Items are
partitioned by size: one with m shingles, of which it may miss 20 %, gets one
sketch entry more than it may miss, so every document that contains it holds at
least one entry. Documents that do are then compared shingle by shingle.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.corpus import read_corpus, spare_name
from saleslens.operators.joins import bounded_broadcast
from saleslens.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Rows of sketches or of item shingles that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(make, n: int) -> Column:
    """One value per run of ``n`` of the row's words, made from them by ``make``; none in a shorter text."""
    at = F.when(F.size("_words") >= n, F.sequence(F.lit(1), F.size("_words") - (n - 1)))
    return F.transform(F.coalesce(at, F.array().cast("array<int>")), lambda i: make(*[F.get(F.col("_words"), i + (k - 1)) for k in range(n)]))


def _joined(*run: Column) -> Column:
    return F.concat_ws(" ", *run)


def shingle_length() -> Column:
    """Words of an item's shingles: five, or all that a shorter item has."""
    return F.least(F.size("_words"), F.lit(SHINGLE_WORDS))


def item_shingles(make, lengths: list[int]) -> Column:
    """An item's shingles, all of one length."""
    return F.coalesce(*[F.when(shingle_length() == n, _runs(make, n)) for n in lengths])


def document_shingles(make, lengths: list[int]) -> Column:
    """A document's shingles of every length that an item has."""
    return F.concat(*[_runs(make, n) for n in lengths])


def item_sketches(items: DataFrame, lengths: list[int], min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Sketch entries (hash, item_id): the smallest hashes of each item, as many as its size asks for."""
    hashes = items.select("item_id", F.array_sort(F.array_distinct(item_shingles(F.xxhash64, lengths))).alias("h"))
    entries = F.floor((1 - min_containment) * F.size("h") + 1e-9).cast("int") + 1
    return hashes.select("item_id", F.explode(F.slice("h", F.lit(1), entries)).alias("hash"))


def find_leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of document and contained item: doc_id, item_id, n_shared, n_item, containment.

    An item of fewer than five words is one shingle of its own length; null and
    empty texts match nothing. Rows with an equal doc_id count as one document, those with
    an equal item_id as one item; rows without an id are left out.
    """
    items = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("_words"))
    docs = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("_words"))
    items = items.where(F.size("_words") > 0)
    lengths = [r[0] for r in items.select(shingle_length()).distinct().collect()] or [SHINGLE_WORDS]
    sketches = bounded_broadcast(materialize(item_sketches(items, lengths, min_containment), "item-sketches"), BROADCAST_ROWS)
    hashed = docs.select("doc_id", F.explode(document_shingles(F.xxhash64, lengths)).alias("hash"))
    pairs = materialize(hashed.join(sketches, "hash").select("doc_id", "item_id").distinct(), "candidate-leaks")

    wanted = items.select("item_id", F.explode(item_shingles(_joined, lengths)).alias("shingle")).distinct()
    wanted = materialize(wanted, "item-shingles")
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_item"))
    suspects = docs.join(materialize(pairs.select("doc_id").distinct(), "suspects"), "doc_id", "left_semi")
    held = suspects.select("doc_id", F.explode(F.array_distinct(document_shingles(_joined, lengths))).alias("shingle"))
    shared = (held.join(bounded_broadcast(wanted, BROADCAST_ROWS), "shingle")
                  .groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n_shared")))
    return (shared.join(sizes, "item_id")
                  .withColumn("containment", F.col("n_shared") / F.col("n_item"))
                  .where(F.col("n_shared") >= min_containment * F.col("n_item") - 1e-9)
                  .select("doc_id", "item_id", "n_shared", "n_item", "containment"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items contained in documents, one row per pair."""
    return find_leaks(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item. Each row is judged by its own text, whatever its id."""
    row = spare_name(docs, "row_number")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    leaks = find_leaks(numbered.select(F.col(row).alias("doc_id"), "text"), items)
    leaked = materialize(leaks.select(F.col("doc_id").alias(row)).distinct(), "contaminated")
    return numbered.join(leaked, row, "left_anti").select(docs.columns)
