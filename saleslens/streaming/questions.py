"""Daily counts of assistant questions per intent and status, from the question log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.functions import keywords as kw
from saleslens.sources.tables import COPILOT_LOG_SCHEMA


def log_stream(spark: SparkSession, folder: str, name: str = "copilot_log",
               files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COPILOT_LOG_SCHEMA).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def intent_counts(log: DataFrame) -> DataFrame:
    """Per (day, intent, status): questions, median latency and blocked statements.

    Works on a stream (state per group in the state store) and on a table.
    """
    sql = F.col("generated_sql")
    blocked = sql.isNotNull() & (~kw.is_read_only(sql) | kw.blocked_keyword(sql).isNotNull())
    return log.groupBy(F.to_date("asked_at").alias("day"), kw.intent(F.col("question")).alias("intent"),
                       "status").agg(
        F.count(F.lit(1)).alias("questions"),
        F.percentile(F.col("latency_ms").cast("double"), 0.5).alias("p50_latency_ms"),
        F.count(F.when(blocked, F.lit(1))).alias("blocked_sql"))


def run_intent_stream(source: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep the complete per-group result; each batch rewrites the small result table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (intent_counts(source).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
