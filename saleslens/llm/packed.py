"""Documents packed into compressed batches that exchange hashed codes with each other.

Operators that look up every word run of a corpus would need a row per word. Here
a task turns a whole batch of documents into arrays of 64-bit codes, sends each
group of codes as one binary value to the task that owns the group, and gets an
answer back for each code, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.session import materialize

BATCH_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_documents(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Write the documents as batches of some megabytes: batch, ids, sizes, texts.

    A null text is stored as empty and a null doc_id as ``NO_ID``. A longer
    document is a batch of its own.
    """
    def pack(batches):
        press = zstandard.ZstdCompressor(level=1)
        ids, texts, size = [], [], 0

        def batch():
            return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "texts": [press.compress(b"".join(texts))],
                                 "sizes": [np.array([len(t) for t in texts], np.int64).tobytes()]})

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                text = (text or "").encode("utf-8", "surrogatepass")
                if texts and size + len(text) > batch_bytes:
                    yield batch()
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield batch()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text")
    return materialize(rows.mapInPandas(pack, "ids binary, texts binary, sizes binary")
                           .withColumn("batch", F.monotonically_increasing_id()), "packed-documents")


def unpacked(ids: bytes, sizes: bytes, texts: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """Each document's id and words."""
    data, at = zstandard.ZstdDecompressor().decompress(texts), 0
    for doc_id, size in zip(np.frombuffer(ids, np.int64).tolist(), np.frombuffer(sizes, np.int64).tolist()):
        yield doc_id, data[at:at + size].split()
        at += size


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a finalizer of multiplications and shifts)."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    codes = (codes ^ (codes >> np.uint64(29))) * _MIX
    return codes ^ (codes >> np.uint64(32))


def pressed(values: np.ndarray) -> bytes:
    """Mostly small numbers, compressed with their bytes of equal weight side by side."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpressed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Tables written inside free their shuffle files at once: the written files replace them."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
