"""Keep the current-lines table up to date from the order-line feed read as a stream.

Each micro-batch is reduced to the newest version per ``row_index`` and stored in a
folder of its own, and every fifty batches are folded into a new base. Readers take the
newest version of every line over the base and later batches, so lines arriving months
late are applied and each line counts once. A batch replayed after a stop replaces its own folder. The
stream's checkpoint folder records which input files were done, so a restart resumes
without loss or double apply. Daily sales totals are sums over the same current lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.sources.current_lines import CURRENT_LINE_COLUMNS, type_lines
from saleslens.sources.tables import ORDER_LINES_SCHEMA
from saleslens.streaming.store import FOLD_EVERY, fold_before, stored_parts, write_batch

STREAM_COLUMNS = ["row_index", "order_id", "sale_date", "status", "qty", "amount", "courier_status",
                  "return_reason", "ingested_at"]


def feed_stream(spark: SparkSession, folder: str, name: str = "order_lines",
                files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream: every Parquet file of ``folder`` whose name starts
    with ``name`` (the table file itself, or files delivered as name-*.parquet).
    New files are picked up as they arrive, in modification order."""
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def newest_per_line(rows: DataFrame) -> DataFrame:
    """One row per row_index: the greatest ingested_at (copies are identical)."""
    newest = Window.partitionBy("row_index").orderBy(F.col("ingested_at").desc())
    return rows.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1).drop("_v")


def append_batch(batch: DataFrame, table_path: str, batch_id: int, fold_every: int = FOLD_EVERY) -> None:
    """Store the newest version of each line of one micro-batch in a folder of its own.

    Nothing stored earlier is touched, so the work follows the size of the batch. A
    batch that is run again after a stop replaces its own folder, whole or not.
    """
    fold_before(batch.sparkSession, table_path, batch_id, newest_per_line, fold_every)
    write_batch(newest_per_line(type_lines(batch)).select(*CURRENT_LINE_COLUMNS), table_path, batch_id)


def daily_totals(current: DataFrame) -> DataFrame:
    """Per sale date: lines, units, revenue, cancelled and returned lines."""
    cancelled = F.coalesce(F.col("status").startswith("Cancelled"), F.lit(False))
    returned = F.coalesce(F.col("status").contains("Return"), F.lit(False))
    return current.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled_lines"),
        F.count(F.when(returned, F.lit(1))).alias("returned_lines"))


def run_current_lines_stream(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True):
    """Start the stream; with ``available_now`` it stops after the data present.

    The table and the checkpoint belong together: batch numbers go on from the checkpoint.
    """
    writer = (source.writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, table_path, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of every line.

    Base lines that no later batch touches are current as they are; only the others
    are shuffled to be compared with the versions that came later.
    """
    base, later = stored_parts(spark, table_path)
    if later is None:
        return base.select(*CURRENT_LINE_COLUMNS)
    if base is None:
        return newest_per_line(later).select(*CURRENT_LINE_COLUMNS)
    changed = later.select(F.col("row_index").alias("_changed")).distinct()
    same_line = base["row_index"].eqNullSafe(changed["_changed"])
    compared = newest_per_line(base.join(changed, same_line, "left_semi").unionByName(later))
    return base.join(changed, same_line, "left_anti").unionByName(compared).select(*CURRENT_LINE_COLUMNS)


# ---- the final tables as plain SQL over the view ``current_lines`` (used to check the streams) ----

STREAM_CURRENT_LINES_SQL = """
SELECT row_index, order_id, sale_date, status, qty, amount, courier_status, return_reason, ingested_at
FROM current_lines
"""

DAILY_SALES_SQL = """
SELECT sale_date, count(*) AS lines, sum(qty)::BIGINT AS units, sum(amount)::DECIMAL(22,2) AS revenue,
       count(*) FILTER (WHERE coalesce(starts_with(status, 'Cancelled'), false)) AS cancelled_lines,
       count(*) FILTER (WHERE coalesce(contains(status, 'Return'), false)) AS returned_lines
FROM current_lines WHERE sale_date IS NOT NULL GROUP BY sale_date
"""
