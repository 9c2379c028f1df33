"""The line summary: one small table that the additive business reports are rolled up from.

Every line is counted once under each reporting dimension, by month. The table holds
sums and counts, never averages, so its rows can be added up further. Its size depends
on how many months and dimension values there are, not on the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["category", "customer_segment", "acquisition_channel", "repeat_customer_flag", "warehouse_zone",
              "campaign_name", "velocity_class", "courier_partner", "status", "return_reason"]
# Money columns, summed in whole cents so that totals are exact in any order.
AMOUNTS = ["amount", "cogs", "gross_profit", "net_profit", "platform_commission", "shipping_cost", "refund_amount",
           "discount_cost", "warehouse_handling_cost", "inventory_holding_cost", "campaign_cost", "reverse_logistics_cost",
           "attributed_revenue", "marketing_attribution_cost", "refurbishment_cost", "disposal_cost", "refund_processing_cost"]
# Columns that reports average: their non-null values are counted too.
AVERAGED = ["amount", "shipping_cost", "estimated_clv", "estimated_cac", "loyalty_score", "return_probability",
            "contribution_margin", "profit_margin_pct", "inventory_turnover", "stockout_probability", "dead_stock_flag",
            "delay_probability", "campaign_roi"]


def summarize_lines(enriched: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Sums and counts per month, refunded or not, and value of each dimension, in one scan.

    ``dimension`` names the dimension that a row belongs to; its value stands in the
    column of that name and the other dimensions are null. Lines without a date have a
    null month.
    """
    dimensions = dimensions or DIMENSIONS
    shared = ["month", "refunded"]
    cents = [F.round(F.col(c).cast("double") * 100).cast("bigint").alias(c) for c in AMOUNTS]
    rates = [F.col(c).cast("double").alias(c) for c in AVERAGED if c not in AMOUNTS]
    lines = enriched.select(F.date_format("sale_date", "yyyy-MM").alias("month"),
                            F.coalesce(F.col("refund_amount") > 0, F.lit(False)).alias("refunded"),
                            "sale_date", *dimensions, *cents, *rates)
    belongs = F.coalesce(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    return lines.groupingSets([[F.col(c) for c in (*shared, d)] for d in dimensions], *shared, *dimensions).agg(
        belongs.alias("dimension"), F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in dict.fromkeys(AMOUNTS + AVERAGED)],
        *[F.count(c).alias(f"{c}_n") for c in AVERAGED])


def rows_by(summary: DataFrame, dimension: str) -> DataFrame:
    """The rows of one dimension; together they cover every line once."""
    return summary.where(F.col("dimension") == dimension)


def line_count() -> Column:
    """Number of lines behind the grouped summary rows."""
    return F.sum("lines")


def total(column: str) -> Column:
    """Exact total of a money column over the lines behind the grouped summary rows."""
    return F.sum(column) / F.lit(100.0)


def mean(column: str) -> Column:
    """Average of a column over the lines behind the grouped summary rows, nulls left out."""
    summed = total(column) if column in AMOUNTS else F.sum(column)
    return F.try_divide(summed, F.sum(f"{column}_n"))
