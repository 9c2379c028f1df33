"""Current lines: the newest version of every order line, typed.

The feed delivers some lines twice (identical copies) and some again later
with a newer ``ingested_at`` (corrections). A line is identified by
``row_index``; its current version is the copy with the greatest
``ingested_at``. Every enrichment and analysis starts from these lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.functions import parsing
from saleslens.operators.joins import flag_marked_code
from saleslens.sources.tables import read_order_lines

CURRENT_LINE_COLUMNS = [
    "row_index", "order_id", "sale_date", "status", "fulfilment", "sales_channel",
    "service_level", "style", "sku", "asin", "category", "size", "qty", "amount",
    "ship_city", "ship_state", "ship_postal_code", "ship_country", "promotion_ids", "is_b2b",
    "courier_status", "courier_partner", "return_reason", "est_distance_km", "ingested_at",
]


# Target size of one partition of a line-level shuffle.
PARTITION_BYTES = 128 * 1024 * 1024
# Feeds of at least this size are not shuffled as a whole to find the newest versions.
LARGE_FEED_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``, if it has one."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def partitions_for(df: DataFrame) -> int:
    """Partitions for a shuffle of ``df``: about 128 MB each by the optimizer's size
    estimate, and at least the default parallelism."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallel = spark.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size is None:  # no estimate: keep the configured count
        return configured
    wanted = -(-size // PARTITION_BYTES)
    return max(wanted, min(parallel, configured))


def latest_versions(raw: DataFrame) -> DataFrame:
    """Keep one row per ``row_index``: the one with the greatest ``ingested_at``.

    A line delivered once is its own newest version. In a large feed only the lines
    whose id may have come again are shuffled; the others stay where they were read.
    A small feed is shuffled as a whole, which also spreads it over the tasks of
    every later pass.
    """
    if (estimated_bytes(raw) or 0) < LARGE_FEED_BYTES:
        return _newest(raw, partitions_for(raw))
    code = F.coalesce(F.col("row_index"), F.lit(0))
    repeated = raw.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    flagged = flag_marked_code(raw, code, repeated, "_again")
    again = _newest(flagged.where("_again").drop("_again"), partitions_for(raw))
    return flagged.where("NOT _again").drop("_again").unionByName(again)


def _newest(raw: DataFrame, partitions: int) -> DataFrame:
    """The newest row per ``row_index``, by one shuffle and one sort inside each partition.

    Copies of one version are identical, so the pick among them does not matter. The
    number of partitions is explicit: adaptive coalescing would fold a small feed into
    one task and leave every later line-level pass single-threaded.
    """
    newest_first = Window.partitionBy("row_index").orderBy(F.col("ingested_at").desc())
    return (raw.repartition(partitions, "row_index")
               .withColumn("_version_rank", F.row_number().over(newest_first))
               .where(F.col("_version_rank") == 1)
               .drop("_version_rank"))


def type_lines(raw: DataFrame) -> DataFrame:
    """Typed columns of the current-lines table from raw feed rows."""
    return raw.select(
        "row_index", "order_id",
        parsing.sale_date(F.col("order_date")).alias("sale_date"),
        "status", "fulfilment", "sales_channel",
        F.col("ship_service_level").alias("service_level"),
        "style", "sku", "asin", "category", "size",
        F.coalesce(F.col("qty"), F.lit(1)).cast("int").alias("qty"),
        parsing.amount_value(F.col("amount")).alias("amount"),
        "ship_city", "ship_state", "ship_postal_code", "promotion_ids",
        parsing.is_true_text(F.col("b2b")).alias("is_b2b"),
        "courier_status", "courier_partner", "return_reason", "est_distance_km", "ingested_at",
        "ship_country",
        parsing.amount_is_readable(F.col("amount")).alias("amount_readable"),
    )


def current_lines(raw: DataFrame) -> DataFrame:
    """Typed current lines from raw feed rows."""
    return type_lines(latest_versions(raw))


def load_current_lines(spark: SparkSession, base: str) -> DataFrame:
    """Read the feed with its declared schema and return the typed current lines.

    ``amount_readable`` rides along and records whether the amount text was a number before
    the 0.00 default (for the staging checks).
    """
    return current_lines(read_order_lines(spark, base))


def published_current_lines(lines: DataFrame) -> DataFrame:
    """The current-lines table as published."""
    return lines.select(*CURRENT_LINE_COLUMNS)


def write_current_lines(lines: DataFrame, path: str) -> None:
    """Write the typed current-lines table as Parquet."""
    lines.write.mode("overwrite").parquet(path)
