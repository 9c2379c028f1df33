"""The shop's CSV export: header cleanup, explicit schema, and conversion to Parquet.

The export names columns with blanks, hyphens and capitals ("Order ID",
"Sales Channel " with a trailing blank, "ship-postal-code") and may carry an
unnamed index column. Text is read as text (postal codes keep their leading
zeros); typing happens in the current-lines step, as for the Parquet feed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.sources.tables import ORDER_LINES_SCHEMA, MissingColumnsError

# Export header (after trimming) -> feed column.
EXPORT_COLUMNS = {
    "index": "row_index", "Order ID": "order_id", "Date": "order_date", "Status": "status",
    "Fulfilment": "fulfilment", "Sales Channel": "sales_channel", "ship-service-level": "ship_service_level",
    "Style": "style", "SKU": "sku", "ASIN": "asin", "Category": "category", "Size": "size", "Qty": "qty",
    "currency": "currency", "Amount": "amount", "ship-city": "ship_city", "ship-state": "ship_state",
    "ship-postal-code": "ship_postal_code", "ship-country": "ship_country", "promotion-ids": "promotion_ids",
    "B2B": "b2b", "courier-status": "courier_status", "courier-partner": "courier_partner",
    "return-reason": "return_reason", "est-distance-km": "est_distance_km", "ingested-at": "ingested_at",
}


def clean_name(name: str) -> str:
    """Trimmed header mapped to its feed name, else snake case of the header."""
    trimmed = name.strip()
    if trimmed in EXPORT_COLUMNS:
        return EXPORT_COLUMNS[trimmed]
    return re.sub(r"[^0-9a-z]+", "_", trimmed.lower()).strip("_")


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export as the feed: every column as text first (no inference),
    headers cleaned, unnamed columns dropped, then cast to the feed schema with
    numbers that fail to read becoming null."""
    raw = (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    renamed = raw.toDF(*[clean_name(c) for c in raw.columns])
    kept = [c for c in renamed.columns if not c.startswith("unnamed") and c != "_c0"]
    missing = sorted(set(ORDER_LINES_SCHEMA.fieldNames()) - set(kept))
    if missing:
        raise MissingColumnsError(f"export: missing columns {missing}")
    cols = []
    for f in ORDER_LINES_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.try_to_timestamp(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return renamed.select(*cols)


def export_to_parquet(spark: SparkSession, csv_path: str, out_path: str) -> None:
    """Stage the CSV export as the Parquet feed table."""
    read_export_csv(spark, csv_path).write.mode("overwrite").parquet(out_path)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report table as CSV (with header) or Parquet."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        # keep surrounding blanks of text as they are
        writer.option("header", True).option("ignoreLeadingWhiteSpace", False) \
              .option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        writer.format(fmt).save(path)
