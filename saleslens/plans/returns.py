"""Returns reports: reason costs, courier performance, category cost breakdown,
order-status funnel and headline facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.plans.common import small_table, band, msum, one_row, pick
from saleslens.plans.summary import line_count, mean, rows_by, total

# Return cost components: display name and column.
RETURN_COMPONENTS = [
    ("Refund", "refund_amount"),
    ("Refurb", "refurbishment_cost"),
    ("Disposal", "disposal_cost"),
    ("Processing", "refund_processing_cost"),
    ("Rev. Logistics", "reverse_logistics_cost"),
]


def return_reason_costs(summary: DataFrame) -> DataFrame:
    lines = rows_by(summary, "return_reason").where(F.col("refunded") & F.col("return_reason").isNotNull())
    per = lines.groupBy("return_reason").agg(
        line_count().alias("count"), total("refund_amount").alias("total_refund"),
        total("refurbishment_cost").alias("refurb_cost"), total("disposal_cost").alias("disposal_cost"),
        total("refund_processing_cost").alias("processing_cost"),
        total("reverse_logistics_cost").alias("reverse_logistics"))
    every_cost = (F.col("total_refund") + F.col("refurb_cost") + F.col("disposal_cost")
                  + F.col("processing_cost") + F.col("reverse_logistics"))
    # one row per reason: the share of all counted lines is over a small frame
    pct = F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy())
    return (per.withColumn("total_return_cost", every_cost)
               .withColumn("pct_of_returns", pct)
               .withColumn("band", band(F.col("pct_of_returns"), 20, 10)))


def courier_performance(summary: DataFrame) -> DataFrame:
    return (rows_by(summary, "courier_partner").where(F.col("courier_partner").isNotNull()).groupBy("courier_partner")
            .agg(line_count().alias("shipments"), total("shipping_cost").alias("total_shipping_cost"),
                 mean("shipping_cost").alias("avg_shipping_cost"),
                 mean("delay_probability").alias("avg_delay_prob"),
                 mean("return_probability").alias("return_rate"), total("net_profit").alias("net_profit"))
            .withColumn("cost_per_shipment", F.col("total_shipping_cost") / F.col("shipments"))
            .withColumn("delay_band", band(F.col("avg_delay_prob"), 0.10, 0.15, higher_is_worse=False)))


def return_cost_by_category(summary: DataFrame) -> DataFrame:
    per = rows_by(summary, "category").where("refunded").groupBy("category").agg(
        *[total(c).alias(c) for _, c in RETURN_COMPONENTS])
    rows = F.array(*[F.struct(F.lit(n).alias("component"), (F.col(c) / 1_000_000.0).alias("cost_millions"))
                     for n, c in RETURN_COMPONENTS])
    return per.select("category", F.explode(rows).alias("r")).select("category", "r.*")


def order_status_funnel(summary: DataFrame) -> DataFrame:
    per = rows_by(summary, "status").where(F.col("status").isNotNull()).groupBy("status").agg(
        line_count().alias("orders"), total("amount").alias("revenue"),
        total("net_profit").alias("net_profit"))
    return per.withColumn("order_pct", F.lit(100.0) * F.col("orders")
                          / F.sum("orders").over(Window.partitionBy()))


def returns_insights(spark: SparkSession, summary: DataFrame) -> DataFrame:
    reasons = small_table(return_reason_costs(summary))
    order = (F.col("total_return_cost").desc(), F.col("return_reason").asc())
    couriers = small_table(courier_performance(summary))

    def share(status: str):
        return F.lit(100.0) * F.sum(F.when(F.col("status") == status, F.col("lines")).otherwise(0)) / line_count()

    facts = rows_by(summary, "status").agg(total("refund_amount").alias("refund"), share("Cancelled").alias("cancelled"),
                                           share("Shipped - Delivered to Buyer").alias("delivered"))
    f = facts.select(F.struct(*facts.columns).alias("s")).scalar()
    total_cost = reasons.agg(F.sum("total_return_cost")).scalar()
    gap = couriers.agg(F.max("avg_delay_prob") - F.min("avg_delay_prob")).scalar()
    return one_row(spark).select(
        pick(reasons, "return_reason", *order).alias("top_reason"),
        pick(reasons, "pct_of_returns", *order).alias("top_reason_pct"),
        f["refund"].alias("total_refund"),
        total_cost.alias("total_return_cost"),
        (F.lit(0.2) * total_cost).alias("saving_20pct"),
        pick(couriers, "courier_partner", F.col("net_profit").desc(), F.col("courier_partner").asc())
        .alias("best_courier"),
        gap.alias("delay_gap"),
        f["cancelled"].alias("cancelled_pct"), f["delivered"].alias("delivered_pct"))


# ---- the same reports as plain SQL over the view ``enriched`` (used to check the plans) ----

RETURN_REASON_COSTS_SQL = """
WITH per AS (
  SELECT return_reason, count(*) AS count, sum(refund_amount::DECIMAL(18,2))::DOUBLE AS total_refund,
         sum(refurbishment_cost::DECIMAL(18,2))::DOUBLE AS refurb_cost,
         sum(disposal_cost::DECIMAL(18,2))::DOUBLE AS disposal_cost,
         sum(refund_processing_cost::DECIMAL(18,2))::DOUBLE AS processing_cost,
         sum(reverse_logistics_cost::DECIMAL(18,2))::DOUBLE AS reverse_logistics
  FROM enriched WHERE refund_amount > 0 AND return_reason IS NOT NULL GROUP BY return_reason)
SELECT *, total_refund + refurb_cost + disposal_cost + processing_cost + reverse_logistics AS total_return_cost,
       100.0 * count / sum(count) OVER () AS pct_of_returns,
       CASE WHEN 100.0 * count / sum(count) OVER () > 20 THEN 'red'
            WHEN 100.0 * count / sum(count) OVER () > 10 THEN 'orange' ELSE 'green' END AS band
FROM per
"""

COURIER_PERFORMANCE_SQL = """
SELECT courier_partner, count(*) AS shipments, sum(shipping_cost::DECIMAL(18,2))::DOUBLE AS total_shipping_cost,
       avg(shipping_cost) AS avg_shipping_cost, avg(delay_probability) AS avg_delay_prob,
       avg(return_probability) AS return_rate, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       sum(shipping_cost::DECIMAL(18,2))::DOUBLE / count(*) AS cost_per_shipment,
       CASE WHEN avg(delay_probability) < 0.10 THEN 'green' WHEN avg(delay_probability) < 0.15 THEN 'orange'
            ELSE 'red' END AS delay_band
FROM enriched WHERE courier_partner IS NOT NULL GROUP BY courier_partner
"""

RETURN_COST_BY_CATEGORY_SQL = """
WITH per AS (
  SELECT category, sum(refund_amount::DECIMAL(18,2))::DOUBLE AS a, sum(refurbishment_cost::DECIMAL(18,2))::DOUBLE AS b,
         sum(disposal_cost::DECIMAL(18,2))::DOUBLE AS c, sum(refund_processing_cost::DECIMAL(18,2))::DOUBLE AS d,
         sum(reverse_logistics_cost::DECIMAL(18,2))::DOUBLE AS e
  FROM enriched WHERE refund_amount > 0 GROUP BY category)
SELECT category, x.component, x.v / 1000000.0 AS cost_millions
FROM per, unnest([{'component': 'Refund', 'v': a}, {'component': 'Refurb', 'v': b},
                  {'component': 'Disposal', 'v': c}, {'component': 'Processing', 'v': d},
                  {'component': 'Rev. Logistics', 'v': e}]) t(x)
"""

ORDER_STATUS_FUNNEL_SQL = """
SELECT status, count(*) AS orders, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       100.0 * count(*) / sum(count(*)) OVER () AS order_pct
FROM enriched WHERE status IS NOT NULL GROUP BY status
"""


def top_returned_products(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs with the largest refunds on returned lines (the returns report measure)."""
    returned = enriched.where(F.coalesce(F.col("status").contains("Return"), F.lit(False)))
    per = returned.groupBy("sku").agg(F.min("category").alias("category"),
                                      F.count(F.lit(1)).alias("returned_lines"),
                                      msum("refund_amount").alias("total_refund"),
                                      msum("reverse_logistics_cost").alias("reverse_logistics"))
    top = per.orderBy(F.col("total_refund").desc(), F.col("sku").asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_refund").desc(),
                                                                     F.col("sku").asc())).cast("int")) \
              .select("rank", "sku", "category", "returned_lines", "total_refund", "reverse_logistics")


TOP_RETURNED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY total_refund DESC, sku)::INTEGER AS rank, sku, category, returned_lines,
       total_refund, reverse_logistics
FROM (SELECT sku, min(category) AS category, count(*) AS returned_lines,
             sum(refund_amount::DECIMAL(18,2))::DOUBLE AS total_refund,
             sum(reverse_logistics_cost::DECIMAL(18,2))::DOUBLE AS reverse_logistics
      FROM enriched WHERE coalesce(contains(status, 'Return'), false) GROUP BY sku)
QUALIFY rank <= 10
"""

RETURNS_INSIGHTS_SQL = """
WITH r AS (""" + RETURN_REASON_COSTS_SQL + """), c AS (""" + COURIER_PERFORMANCE_SQL + """)
SELECT (SELECT return_reason FROM r ORDER BY total_return_cost DESC, return_reason LIMIT 1) AS top_reason,
       (SELECT pct_of_returns FROM r ORDER BY total_return_cost DESC, return_reason LIMIT 1) AS top_reason_pct,
       sum(refund_amount::DECIMAL(18,2))::DOUBLE AS total_refund,
       (SELECT sum(total_return_cost) FROM r) AS total_return_cost,
       0.2 * (SELECT sum(total_return_cost) FROM r) AS saving_20pct,
       (SELECT courier_partner FROM c ORDER BY net_profit DESC, courier_partner LIMIT 1) AS best_courier,
       (SELECT max(avg_delay_prob) - min(avg_delay_prob) FROM c) AS delay_gap,
       100.0 * avg(CASE WHEN status = 'Cancelled' THEN 1.0 ELSE 0.0 END) AS cancelled_pct,
       100.0 * avg(CASE WHEN status = 'Shipped - Delivered to Buyer' THEN 1.0 ELSE 0.0 END) AS delivered_pct
FROM enriched
"""
