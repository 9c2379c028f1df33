"""Reading corpus tables and splitting texts, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.session import ensure_settings
from saleslens.sources.tables import table_location


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` (documents, labels, embeddings, benchmark) of the folder ``base``."""
    ensure_settings(spark)
    return spark.read.parquet(table_location(base, name))


def ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII blanks (space, tab to carriage return); none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def drawn(rows: DataFrame, key: str, expected_rows: int, *more: str) -> DataFrame:
    """About ``expected_rows`` rows drawn by the hash of ``key`` and ``more`` columns, all of a smaller table.

    For fitting models: what is drawn does not depend on how the table is stored.
    """
    share = expected_rows / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key, *more, F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
