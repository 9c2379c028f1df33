"""Products that customers buy together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.session import materialize


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of SKUs found together in an order that was not cancelled, with its lift.

    Lines become distinct (order, SKU) rows first, so repeated lines cost nothing further,
    and orders with a single product never reach the join.
    """
    kept = lines.where(~F.coalesce(F.col("status").startswith("Cancelled"), F.lit(False)))
    baskets = materialize(kept.select("order_id", "sku").distinct(), "baskets")
    sizes = materialize(baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")), "basket-sizes")
    orders = sizes.count()
    shared = materialize(baskets.join(sizes.where("products > 1"), "order_id").select("order_id", "sku"), "shared-baskets")
    pairs = (shared.withColumnRenamed("sku", "sku_a").join(shared.withColumnRenamed("sku", "sku_b"), "order_id")
             .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together")))
    per_sku = materialize(baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("orders")), "sku-orders")
    lift = (F.col("orders_together").cast("double") * F.lit(float(orders))
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return (pairs.join(per_sku.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
            .join(per_sku.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
            .select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


# The same report as plain SQL over the view ``current_lines`` (used to check the plan).
BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku FROM current_lines WHERE NOT coalesce(starts_with(status, 'Cancelled'), false)),
s AS (SELECT sku, count(*) AS orders FROM b GROUP BY sku)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders_together, any_value(p.orders) AS orders_a,
       any_value(q.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (any_value(p.orders) * any_value(q.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku JOIN s p ON p.sku = x.sku JOIN s q ON q.sku = y.sku
GROUP BY x.sku, y.sku
"""
