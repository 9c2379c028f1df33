"""What a stream keeps between its micro-batches: one folder per batch, folded into a base now and then.

A batch that runs again after a stop replaces its own folder. The base numbered n
holds everything from the batches below n, so readers take the newest base and the
batches from its number on. Only folders that were written whole are read; a stop
during a write or a fold therefore loses nothing. Folded folders stay until the shared
folder is cleared.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FOLD_EVERY = 50


def _whole_folders(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(kind, number) of every finished folder below ``path``, from one listing."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(found)
    return [(kind, int(number)) for kind, number in re.findall(r"/(base|batch)=(\d+)/_SUCCESS", listing)]


def stored_parts(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """The newest base and the rows of all later batches, each None where there is none.

    ``before`` leaves out that batch and later ones, as a batch that runs again must see it.
    """
    found = [(kind, n) for kind, n in _whole_folders(spark, path)
             if before is None or n < before or (kind == "base" and n == before)]
    base = max((n for kind, n in found if kind == "base"), default=None)
    later = sorted(n for kind, n in found if kind == "batch" and n >= (base or 0))
    return (None if base is None else spark.read.parquet(f"{path}/base={base}"),
            spark.read.parquet(*[f"{path}/batch={n}" for n in later]) if later else None)


def stored_rows(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows of the newest base and of later batches together; None before the first batch."""
    parts = [part for part in stored_parts(spark, path, before) if part is not None]
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def write_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store one batch in a folder of its own and read it back."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/batch={batch_id}")


def fold_before(spark: SparkSession, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
                every: int = FOLD_EVERY) -> None:
    """At each ``every``-th batch, write what ``fold`` makes of all earlier ones as the new base.

    Called at the start of a batch, when all earlier ones are final.
    """
    if batch_id and batch_id % every == 0 and ("base", batch_id) not in _whole_folders(spark, path):
        rows = stored_rows(spark, path, batch_id)
        if rows is not None:
            fold(rows).write.mode("overwrite").parquet(f"{path}/base={batch_id}")
