"""Schemas of the source tables and readers that never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("fulfilment", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("ship_service_level", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("ship_city", T.StringType()),
    T.StructField("ship_state", T.StringType()),
    T.StructField("ship_postal_code", T.StringType()),
    T.StructField("ship_country", T.StringType()),
    T.StructField("promotion_ids", T.StringType()),
    T.StructField("b2b", T.StringType()),
    T.StructField("courier_status", T.StringType()),
    T.StructField("courier_partner", T.StringType()),
    T.StructField("return_reason", T.StringType()),
    T.StructField("est_distance_km", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CATEGORY_RATES_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("commission", T.DoubleType()),
    T.StructField("return_rate", T.DoubleType()),
    T.StructField("packaging_per_unit", T.DoubleType()),
])

STATE_TIERS_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("tier", T.StringType()),
])

COPILOT_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("generated_sql", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_returned", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "category_rates": CATEGORY_RATES_SCHEMA,
    "state_tiers": STATE_TIERS_SCHEMA,
    "copilot_log": COPILOT_LOG_SCHEMA,
}


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def require_columns(df: DataFrame, required, what: str) -> DataFrame:
    """Fail with the list of absent columns, else return ``df`` unchanged."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{what}: missing columns {missing}")
    return df


def table_location(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    The file's own schema is checked first: reading with an explicit schema
    alone would turn an absent column into silent nulls.
    """
    from saleslens.session import ensure_settings
    ensure_settings(spark)
    schema = SCHEMAS[name]
    path = table_location(base, name)
    present = spark.read.parquet(path).columns
    missing = sorted(set(schema.fieldNames()) - set(present))
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def read_category_rates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_rates")


def read_state_tiers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "state_tiers")


def read_copilot_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "copilot_log")
