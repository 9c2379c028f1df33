"""Product reports: category performance, ABC and velocity summaries, SKU ranking,
top and bottom products, return rate against contribution, headline facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.operators.ordering import SINGLE_TASK_ROWS, global_positions
from saleslens.plans.common import small_table, band, margin_pct, msum, one_row, pick, pick_last, ranked
from saleslens.plans.summary import line_count, mean, rows_by, total

VELOCITY_ORDER = [("Fast", 1), ("Medium", 2), ("Slow", 3)]


def category_performance(summary: DataFrame) -> DataFrame:
    return (rows_by(summary, "category").groupBy("category")
            .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                 line_count().alias("orders"), mean("return_probability").alias("return_rate"),
                 mean("contribution_margin").alias("contribution_margin"),
                 mean("profit_margin_pct").alias("avg_margin_pct"))
            .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue")))
            .withColumn("return_band", band(F.col("return_rate"), 0.15, 0.10)))


def abc_summary(enriched: DataFrame) -> DataFrame:
    revenue = enriched.agg(msum("amount")).scalar()
    return (enriched.groupBy("abc_class")
            .agg(F.countDistinct("sku").alias("skus"), msum("amount").alias("revenue"),
                 msum("net_profit").alias("net_profit"), F.count(F.lit(1)).alias("orders"))
            .withColumn("revenue_share", F.lit(100.0) * F.col("revenue") / F.nullif(revenue, F.lit(0.0)))
            .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue"))))


def velocity_summary(summary: DataFrame) -> DataFrame:
    """Exactly three rows in the order Fast, Medium, Slow; absent classes have null measures."""
    spark = summary.sparkSession
    classes = spark.createDataFrame(VELOCITY_ORDER, "velocity_class string, class_order int")
    per = (rows_by(summary, "velocity_class").groupBy("velocity_class")
           .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                line_count().alias("orders"), mean("return_probability").alias("return_rate"),
                mean("dead_stock_flag").alias("dead_stock_rate"))
           .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue"))))
    return (classes.join(per, "velocity_class", "left")
                   .select("velocity_class", "class_order", "revenue", "net_profit", "orders",
                           "return_rate", "dead_stock_rate", "net_margin_pct"))


def product_totals(enriched: DataFrame) -> DataFrame:
    """Revenue, net profit, lines and return rate of every (SKU, category)."""
    return (enriched.groupBy("sku", "category")
            .agg(msum("amount").alias("revenue"), msum("net_profit").alias("net_profit"),
                 F.count(F.lit(1)).alias("orders"), F.avg("return_probability").alias("return_rate"))
            .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue"))))


def product_ranking(totals: DataFrame) -> DataFrame:
    """Every (SKU, category) with its net-profit rank (1 = most profitable).

    The rank is computed over value ranges in parallel, not in one task. ``totals``
    is read several times, so it should be a written table.
    """
    placed = global_positions(totals, "net_profit", ["sku", "category"], position_col="profit_rank",
                              single_task_rows=SINGLE_TASK_ROWS)
    return placed.select("sku", "category", "revenue", "net_profit", "orders", "return_rate",
                         "net_margin_pct", F.col("profit_rank").cast("bigint"))


def top_bottom_products(totals: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most and the ``n`` least profitable (SKU, category), by two bounded sorts.

    Position 1 is the best of the top and the worst of the bottom; ties follow the ranking."""
    best = [F.col("net_profit").desc_nulls_last(), F.col("sku").asc_nulls_first(), F.col("category").asc_nulls_first()]
    worst = [F.col("net_profit").asc_nulls_first(), F.col("sku").desc_nulls_last(), F.col("category").desc_nulls_last()]

    def side(name: str, order: list) -> DataFrame:
        return ranked(totals.orderBy(*order).limit(n), *order).select(
            F.lit(name).alias("side"), F.col("_rn").cast("int").alias("position"), "sku", "category", "net_profit")

    return side("top", best).unionByName(side("bottom", worst))


def return_vs_contribution(summary: DataFrame) -> DataFrame:
    per = rows_by(summary, "category").groupBy("category").agg(
        mean("return_probability").alias("return_rate"), mean("contribution_margin").alias("avg_contribution"),
        total("net_profit").alias("net_profit"))
    # one row per category: the means across rows are over a small frame
    everything = Window.partitionBy()
    return (per.withColumn("mean_return_rate", F.avg("return_rate").over(everything))
               .withColumn("mean_contribution", F.avg("avg_contribution").over(everything))
               .withColumn("flagged", (F.col("return_rate") > F.col("mean_return_rate"))
                           & (F.col("avg_contribution") < F.col("mean_contribution"))))


def product_insights(spark: SparkSession, enriched: DataFrame, totals: DataFrame, summary: DataFrame) -> DataFrame:
    cats = small_table(category_performance(summary))
    order = (F.col("net_profit").desc(), F.col("category").asc())
    abc = small_table(abc_summary(enriched))
    velocity = small_table(velocity_summary(summary))
    return one_row(spark).select(
        pick(cats, "category", *order).alias("best_category"),
        pick_last(cats, "category", *order).alias("worst_category"),
        F.abs(pick(cats, "net_margin_pct", *order) - pick_last(cats, "net_margin_pct", *order)).alias("margin_gap"),
        pick(cats, "category", F.col("return_rate").desc(), F.col("category").asc())
        .alias("highest_return_category"),
        abc.where(F.col("abc_class") == "A").select("revenue_share").scalar().alias("a_revenue_share"),
        abc.where(F.col("abc_class") == "A").select("net_profit").scalar().alias("a_net_profit"),
        abc.where(F.col("abc_class") == "C").select("net_profit").scalar().alias("c_net_profit"),
        totals.agg(F.count(F.when(F.col("net_profit") < 0, F.lit(1)))).scalar().alias("loss_making_skus"),
        F.coalesce(velocity.where(F.col("velocity_class") == "Slow").select("net_profit").scalar(),
                   F.lit(0.0)).alias("slow_net_profit"))


# ---- the same reports as plain SQL over the view ``enriched`` (used to check the plans) ----

CATEGORY_PERFORMANCE_SQL = """
SELECT category, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       count(*) AS orders, avg(return_probability) AS return_rate, avg(contribution_margin) AS contribution_margin,
       avg(profit_margin_pct) AS avg_margin_pct,
       100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct,
       CASE WHEN avg(return_probability) > 0.15 THEN 'red' WHEN avg(return_probability) > 0.10 THEN 'orange'
            ELSE 'green' END AS return_band
FROM enriched GROUP BY category
"""

ABC_SUMMARY_SQL = """
SELECT abc_class, count(DISTINCT sku) AS skus, sum(amount)::DOUBLE AS revenue,
       sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit, count(*) AS orders,
       100.0 * sum(amount)::DOUBLE / nullif((SELECT sum(amount)::DOUBLE FROM enriched), 0) AS revenue_share,
       100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct
FROM enriched GROUP BY abc_class
"""

VELOCITY_SUMMARY_SQL = """
WITH classes AS (SELECT * FROM (VALUES ('Fast', 1), ('Medium', 2), ('Slow', 3)) t(velocity_class, class_order)),
per AS (SELECT velocity_class, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
               count(*) AS orders, avg(return_probability) AS return_rate, avg(dead_stock_flag) AS dead_stock_rate,
               100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct
        FROM enriched GROUP BY velocity_class)
SELECT c.velocity_class, c.class_order::INTEGER AS class_order, revenue, net_profit, orders, return_rate,
       dead_stock_rate, net_margin_pct
FROM classes c LEFT JOIN per USING (velocity_class)
"""

PRODUCT_RANKING_SQL = """
SELECT sku, category, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       count(*) AS orders, avg(return_probability) AS return_rate,
       100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct,
       row_number() OVER (ORDER BY sum(net_profit::DECIMAL(18,2)) DESC, sku, category) AS profit_rank
FROM enriched GROUP BY sku, category
"""

TOP_BOTTOM_PRODUCTS_SQL = """
WITH r AS (
  SELECT sku, category, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
         row_number() OVER (ORDER BY sum(net_profit::DECIMAL(18,2)) DESC, sku, category) AS profit_rank,
         count(*) OVER () AS n
  FROM enriched GROUP BY sku, category)
SELECT 'top' AS side, profit_rank::INTEGER AS position, sku, category, net_profit FROM r WHERE profit_rank <= 12
UNION ALL
SELECT 'bottom', (n - profit_rank + 1)::INTEGER, sku, category, net_profit FROM r WHERE profit_rank > n - 12
"""

RETURN_VS_CONTRIBUTION_SQL = """
WITH per AS (SELECT category, avg(return_probability) AS return_rate, avg(contribution_margin) AS avg_contribution,
                    sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit FROM enriched GROUP BY category)
SELECT category, return_rate, avg_contribution, net_profit, avg(return_rate) OVER () AS mean_return_rate,
       avg(avg_contribution) OVER () AS mean_contribution,
       return_rate > avg(return_rate) OVER () AND avg_contribution < avg(avg_contribution) OVER () AS flagged
FROM per
"""

PRODUCT_INSIGHTS_SQL = """
WITH c AS (""" + CATEGORY_PERFORMANCE_SQL + """), a AS (""" + ABC_SUMMARY_SQL + """),
v AS (""" + VELOCITY_SUMMARY_SQL + """),
p AS (SELECT sku, category, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit FROM enriched GROUP BY sku, category)
SELECT (SELECT category FROM c ORDER BY net_profit DESC, category LIMIT 1) AS best_category,
       (SELECT category FROM c ORDER BY net_profit ASC, category DESC LIMIT 1) AS worst_category,
       abs((SELECT net_margin_pct FROM c ORDER BY net_profit DESC, category LIMIT 1)
           - (SELECT net_margin_pct FROM c ORDER BY net_profit ASC, category DESC LIMIT 1)) AS margin_gap,
       (SELECT category FROM c ORDER BY return_rate DESC, category LIMIT 1) AS highest_return_category,
       (SELECT revenue_share FROM a WHERE abc_class = 'A') AS a_revenue_share,
       (SELECT net_profit FROM a WHERE abc_class = 'A') AS a_net_profit,
       (SELECT net_profit FROM a WHERE abc_class = 'C') AS c_net_profit,
       (SELECT count(*) FROM p WHERE net_profit < 0) AS loss_making_skus,
       coalesce((SELECT net_profit FROM v WHERE velocity_class = 'Slow'), 0.0) AS slow_net_profit
"""
