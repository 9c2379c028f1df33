"""Comparing the rows that share a key without ever gathering a hot key in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.corpus import shuffle_partitions
from saleslens.operators.joins import bounded_broadcast
from saleslens.session import materialize

# Rows of one key that are compared as one block.
BLOCK_ROWS = 1_024


def comparison_blocks(rows: DataFrame, key: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows with an equal ``key`` into blocks in which each pair meets once.

    A key with up to ``block_rows`` rows is one block. A larger one is cut into
    shards by the hash of ``member`` (unique within the key), and each pair of
    shards is a block of its own, so work on a hot key spreads over many tasks.
    Adds columns _block (equal within a block), _side (0 or 1: rows of different
    sides are to be compared; -1: all rows with each other) and _bundle, the
    group of blocks that one task handles.
    """
    hot = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block_rows)
                          .select(F.col(key).alias("_key"), F.ceil(F.col("_rows") / block_rows).cast("int").alias("_hot_shards")), "hot-keys")
    bundles = max(4 * shuffle_partitions(rows.sparkSession), -(-rows.count() // (8 * block_rows)))
    cut = rows.join(bounded_broadcast(hot), F.col(key) == F.col("_key"), "left").withColumn("_shards", F.coalesce("_hot_shards", F.lit(1)))
    shard = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_shards")).cast("int")
    dealt = cut.withColumn("_shard", shard).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)))
    block = F.xxhash64(key, F.least("_shard", "_other"), F.greatest("_shard", "_other"))
    side = F.when(F.col("_shard") == F.col("_other"), -1).otherwise((F.col("_shard") > F.col("_other")).cast("int"))
    return (dealt.withColumn("_block", block).withColumn("_side", side)
                 .withColumn("_bundle", F.pmod(F.col("_block"), F.lit(bundles)))
                 .drop("_key", "_hot_shards", "_shards", "_shard", "_other"))


def each_block(rows: pd.DataFrame, order: list[str]):
    """The blocks of a bundle that have anything to compare, their rows in the given order."""
    rows = rows[rows.duplicated("_block", keep=False)].sort_values(["_block", *order], ignore_index=True)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(rows["_block"].to_numpy()) != 0))) if len(rows) else []
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.iloc[start:end]
