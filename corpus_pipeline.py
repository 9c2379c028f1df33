"""Prepare a document corpus for training: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, folder of the source tables) and returns a table
that is written before the next stage reads it. All but the last keep the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslens.llm.corpus import read_corpus
from saleslens.llm.decontamination import drop_contaminated
from saleslens.llm.language import keep_identified
from saleslens.llm.packing import default_vocabulary, pack
from saleslens.llm.pii import mask_personal_data
from saleslens.llm.simhash import drop_near_duplicates
from saleslens.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(spark, docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(spark, docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(spark, docs, read_corpus(spark, folder, "benchmark"))


def mask_pii(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack(docs, default_vocabulary())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
