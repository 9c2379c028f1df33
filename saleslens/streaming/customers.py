"""Customer profiles that follow the order-line feed while it streams in.

Every micro-batch is compared with the stored versions of its own lines. A newer
version adds its figures to its customer and takes back those of the version before,
also when the line moves to another customer. What changed is kept as sums per
customer and sale date, so a delivery costs work for the lines it brings, and the latest sale
can be told after a line was taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.operators.customer import lifetime_value, segment, with_customer_key
from saleslens.sources.current_lines import type_lines
from saleslens.streaming.current_lines import newest_per_line
from saleslens.streaming.store import FOLD_EVERY, fold_before, stored_rows, write_batch

VERSION_COLUMNS = ["row_index", "ingested_at", "customer_id", "sale_date", "amount"]


def new_versions(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """Lines of ``batch`` that are new or newer than their ``known`` version, with that version as ``old``."""
    arrived = newest_per_line(with_customer_key(type_lines(batch)).select(*VERSION_COLUMNS))
    old = F.struct("customer_id", "sale_date", "amount", "ingested_at")
    if known is None:
        return arrived.withColumn("old", F.when(F.lit(False), old))
    touched = known.select(*VERSION_COLUMNS).join(arrived.select("row_index"), "row_index", "left_semi")
    stored = newest_per_line(touched).select("row_index", old.alias("old"))
    return arrived.join(stored, "row_index", "left").where("old IS NULL OR ingested_at > old.ingested_at")


def summed(changes: DataFrame) -> DataFrame:
    """Changes added up per customer and sale date; those that cancel out disappear."""
    return (changes.groupBy("customer_id", "sale_date")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .where("lines <> 0 OR revenue <> 0"))


def changes_of(versions: DataFrame) -> DataFrame:
    """What new versions of lines add to and take from each customer and sale date."""
    added = versions.select("customer_id", "sale_date", F.lit(1).cast("long").alias("lines"), F.col("amount").alias("revenue"))
    taken = versions.where("old IS NOT NULL").select("old.customer_id", "old.sale_date", F.lit(-1).cast("long").alias("lines"),
                                                     (-F.col("old.amount")).alias("revenue"))
    return summed(added.unionByName(taken))


def apply_batch(batch: DataFrame, state: str, batch_id: int, fold_every: int = FOLD_EVERY) -> None:
    """Bring the stored line versions and customer sums under ``state`` up to date with one micro-batch."""
    spark = batch.sparkSession
    lines, sums = f"{state}/lines", f"{state}/sums"
    fold_before(spark, lines, batch_id, newest_per_line, fold_every)
    fold_before(spark, sums, batch_id, summed, fold_every)
    versions = write_batch(new_versions(batch, stored_rows(spark, lines, batch_id)), lines, batch_id)
    write_batch(changes_of(versions), sums, batch_id)


def run_profile_stream(source: DataFrame, state: str, checkpoint: str, available_now: bool = True,
                       fold_every: int = FOLD_EVERY):
    """Start the stream; ``state`` and ``checkpoint`` belong together."""
    writer = (source.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, state, batch_id, fold_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_profiles(spark: SparkSession, state: str) -> DataFrame:
    """One row per customer with lines: lines, revenue, segment, lifetime value and latest sale."""
    totals = summed(stored_rows(spark, f"{state}/sums")).groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.max(F.when(F.col("lines") > 0, F.col("sale_date"))).alias("last_sale"))
    return (totals.where("lines > 0").withColumn("customer_segment", segment(F.col("lines")))
            .select("customer_id", "lines", "revenue", "customer_segment",
                    lifetime_value(F.col("revenue"), F.col("customer_segment")).cast("double").alias("estimated_clv"), "last_sale"))


# ---- the final table as plain SQL over the view ``enriched`` (used to check the stream) ----

CUSTOMER_PROFILES_SQL = """
SELECT customer_id, count(*) AS lines, sum(amount)::DECIMAL(22,2) AS revenue,
       any_value(customer_segment) AS customer_segment, any_value(estimated_clv) AS estimated_clv,
       max(sale_date) AS last_sale
FROM enriched GROUP BY customer_id
"""
