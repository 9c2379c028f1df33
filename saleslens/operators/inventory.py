"""Inventory step: SKU demand statistics, stock policy, running stock, age, turnover,
dead stock and stockout risk.

All SKU figures come from one aggregation per SKU (partial sums before the
shuffle, so a SKU holding a tenth of the lines costs no more than any other)
and one join back. Running stock is summed per (SKU, sale date) first, so its
window sorts at most one row per SKU and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens import config
from saleslens.config import DEFAULT_RULES, Rules
from saleslens.functions.numeric import clip, dec, normal_survival

INVENTORY_COLUMNS = ["safety_stock", "reorder_point", "reorder_quantity", "inventory_available",
                     "inventory_age_days", "inventory_turnover", "dead_stock_flag",
                     "stockout_probability"]

SKU_DEMAND_COLUMNS = ["sku", "total_sold", "order_count", "avg_qty", "std_qty", "daily_demand",
                      "demand_std_daily", "first_valid_sale"]


def valid_demand(status: Column) -> Column:
    """Lines that count as demand: not cancelled and not returned (null status counts)."""
    cancelled = F.coalesce(status.startswith("Cancelled"), F.lit(False))
    returned = F.coalesce(status.contains("Return"), F.lit(False))
    return ~cancelled & ~returned


def sku_days(lines: DataFrame) -> DataFrame:
    """Per (SKU, sale date): quantity of all lines and count, quantity, squared
    quantity and revenue of valid-demand lines. Undated lines form their own
    row per SKU. Every per-SKU figure below is derived from this table, so the
    lines are scanned once (with partial sums before the shuffle)."""
    valid = valid_demand(F.col("status"))
    q = F.col("qty").cast("bigint")
    return lines.groupBy("sku", "sale_date").agg(
        F.coalesce(F.sum(q), F.lit(0)).alias("_day_qty"),
        F.count(F.when(valid, F.lit(1))).alias("_vn"),
        F.coalesce(F.sum(F.when(valid, q)), F.lit(0)).alias("_vq"),
        F.coalesce(F.sum(F.when(valid, q.cast("decimal(38,0)") * q)), F.lit(0)).cast("decimal(38,0)").alias("_vq2"),
        F.sum(F.when(valid, F.col("amount"))).alias("_vrev"),
        F.count(F.lit(1)).alias("_rows"))


def span_values(days_table: DataFrame) -> tuple[int, object]:
    """(days between first and last sale date, at least 1; last sale date)."""
    row = days_table.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).collect()[0]
    if row["lo"] is None:
        return 1, None
    return max((row["hi"] - row["lo"]).days, 1), row["hi"]


def sku_demand(days_table: DataFrame, days: int) -> DataFrame:
    """Per SKU: demand statistics over valid lines, plus line count and valid revenue.

    The sample standard deviation comes from exact integer sums:
    var = (n * sum(q^2) - sum(q)^2) / (n * (n - 1)).
    """
    per = days_table.groupBy("sku").agg(
        F.sum("_vq").cast("bigint").alias("total_sold"),
        F.sum("_vn").cast("bigint").alias("order_count"),
        F.sum("_vq2").cast("decimal(38,0)").alias("_s2"),
        F.min(F.when(F.col("_vn") > 0, F.col("sale_date"))).alias("first_valid_sale"),
        F.sum("_vrev").alias("_valid_revenue"),
        F.sum("_rows").alias("_rows"))
    n = F.col("order_count").cast("decimal(38,0)")
    s1 = F.col("total_sold").cast("decimal(38,0)")
    spread = (n * F.col("_s2") - s1 * s1).cast("double")
    var = spread / (n.cast("double") * (n.cast("double") - F.lit(1.0)))
    return (per.withColumn("avg_qty", F.when(F.col("order_count") > 0,
                                             F.col("total_sold") / F.col("order_count")).otherwise(F.lit(0.0)))
               .withColumn("std_qty", F.when(F.col("order_count") > 1, F.sqrt(var)).otherwise(F.lit(0.0)))
               .withColumn("_days", F.lit(int(days)))
               .withColumn("daily_demand", F.col("total_sold") / F.col("_days"))
               .withColumn("demand_std_daily", F.col("std_qty") / F.sqrt(F.col("_days") + 1))
               .drop("_s2"))


def sku_demand_stats(lines: DataFrame) -> DataFrame:
    """The published per-SKU demand table."""
    days_table = sku_days(lines)
    days, _ = span_values(days_table)
    return sku_demand(days_table, days).select(*SKU_DEMAND_COLUMNS)


def stock_policy(sku: DataFrame) -> DataFrame:
    """Safety stock, reorder point and reorder quantity per SKU (half-up integers)."""
    d = F.col("daily_demand")
    sd = F.col("demand_std_daily")
    lead = config.LEAD_TIME_DAYS
    safety = F.round(F.greatest(F.lit(config.SERVICE_LEVEL_Z) * sd * F.lit(lead ** 0.5), F.lit(1.0)))
    return (sku.withColumn("safety_stock", safety.cast("bigint"))
               .withColumn("reorder_point", F.round(F.lit(float(lead)) * d + F.col("safety_stock")).cast("bigint"))
               .withColumn("reorder_quantity",
                           F.round(F.greatest(F.lit(float(config.REORDER_COVER_DAYS)) * d, F.lit(1.0)))
                           .cast("bigint")))


def cumulative_sold(days_table: DataFrame) -> DataFrame:
    """Per (SKU, sale date): quantity sold on or before that date (any status).

    Undated lines sort after every date, so their value is the SKU total. The
    window sorts at most one row per SKU and day.
    """
    upto = Window.partitionBy("sku").orderBy(F.col("sale_date").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days_table.select("sku", "sale_date", "_rows", F.sum("_day_qty").over(upto).alias("_cum_qty"))


def add_inventory(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Needs the SKU profile (see ``product.sku_profile``) and ``_cum_qty`` joined on the lines."""
    d = F.col("daily_demand")
    sd = F.col("demand_std_daily")
    start = F.lit(config.STARTING_STOCK_REORDERS) * F.col("reorder_quantity")
    available = F.greatest(F.lit(0), start - F.coalesce(F.col("_cum_qty"), F.lit(0))).cast("bigint")
    age_days = F.greatest(F.lit(1), F.datediff(F.col("sale_date"), F.col("first_valid_sale")))
    age_days = F.coalesce(age_days, F.lit(1))
    age = F.round(clip(age_days / (F.lit(5.0) * (d + F.lit(0.01))), 1.0, 365.0)).cast("int")
    turnover = F.round(F.col("total_sold") / F.greatest(F.lit(1.0), F.col("reorder_quantity") / F.lit(2.0))
                       * F.lit(365.0) / F.col("_days"), 2)
    sigma = F.greatest(F.lit(0.01), sd * F.lit(config.LEAD_TIME_DAYS ** 0.5))
    stockout = F.round(normal_survival(F.col("inventory_available").cast("double"),
                                       F.lit(float(config.LEAD_TIME_DAYS)) * d, sigma), 4)
    return (lines.withColumn("inventory_available", available)
                 .withColumn("inventory_age_days", age)
                 .withColumns({
                     "inventory_turnover": turnover,
                     "dead_stock_flag": F.when((F.col("inventory_age_days") > rules.dead_stock_age_days)
                                               & (F.col("total_sold") < dec(rules.dead_stock_daily_units)
                                                  * F.col("_days")), F.lit(1)).otherwise(F.lit(0)),
                     "stockout_probability": stockout,
                 })
                 .drop("_cum_qty"))
