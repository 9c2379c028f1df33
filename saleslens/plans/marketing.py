"""Marketing reports: campaign performance, channel summary and headline facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.plans.common import small_table, margin_pct, one_row, pick, pick_last
from saleslens.plans.summary import line_count, mean, rows_by, total


def campaign_performance(summary: DataFrame) -> DataFrame:
    """Per campaign. ``total_marketing_spend`` adds the discount to the campaign
    cost that already contains it, as the shop has always reported it;
    ``total_spend_net`` is the spend counted once."""
    per = (rows_by(summary, "campaign_name").groupBy("campaign_name")
           .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                line_count().alias("orders"), total("campaign_cost").alias("total_campaign_cost"),
                total("discount_cost").alias("total_discount_cost"),
                total("attributed_revenue").alias("attributed_revenue"),
                total("marketing_attribution_cost").alias("attribution_cost"),
                mean("campaign_roi").alias("avg_roi")))
    spend = F.col("total_campaign_cost") + F.col("total_discount_cost")
    return (per.withColumn("total_marketing_spend", spend)
               .withColumn("total_spend_net", F.col("total_campaign_cost"))
               .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue")))
               .withColumn("revenue_per_inr_spent", F.col("revenue") / F.nullif(spend, F.lit(0.0)))
               .withColumn("roi_band", F.when(F.col("avg_roi") >= 1.5, F.lit("good"))
                                        .when(F.col("avg_roi") >= 1.0, F.lit("below_target"))
                                        .otherwise(F.lit("destroys_profit"))))


def channel_marketing(summary: DataFrame) -> DataFrame:
    return (rows_by(summary, "acquisition_channel").groupBy("acquisition_channel")
            .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                 line_count().alias("orders"), mean("estimated_cac").alias("avg_cac"))
            .withColumn("revenue_per_order", F.col("revenue") / F.col("orders"))
            .withColumn("profit_per_order", F.col("net_profit") / F.col("orders")))


def promotion_attribution(enriched: DataFrame) -> DataFrame:
    """What each promotion brings in and costs; a line with several promotions is shared equally among them.

    Lines without a promotion, organic ones included, keep their figures whole in the row without a name.
    """
    names = F.array_distinct(F.filter(F.transform(F.split("promotion_ids", ","), lambda p: F.upper(F.trim(p))), lambda p: p != ""))
    carried = F.when(F.coalesce(F.col("campaign_type") != "Organic", F.lit(True)), names)
    figures = {"revenue": "amount", "attributed_revenue": "attributed_revenue", "campaign_cost": "campaign_cost",
               "net_profit": "net_profit"}
    shares = (enriched.withColumn("_names", carried)
              .select(F.explode_outer("_names").alias("promotion"), F.greatest(F.size("_names"), F.lit(1)).alias("_n"),
                      *[F.col(column).cast("double").alias(name) for name, column in figures.items()]))
    return (shares.groupBy("promotion")
            .agg(F.count(F.lit(1)).alias("lines"), *[F.sum(F.col(name) / F.col("_n")).alias(name) for name in figures])
            .withColumn("roi", F.when(F.col("campaign_cost") == 0, F.lit(1.0))
                        .otherwise(F.col("attributed_revenue") / F.nullif("campaign_cost", F.lit(0.0)))))


def marketing_insights(spark: SparkSession, summary: DataFrame) -> DataFrame:
    camp = small_table(campaign_performance(summary))
    order = (F.col("avg_roi").desc(), F.col("campaign_name").asc())
    chan = small_table(channel_marketing(summary))
    chan_order = (F.col("net_profit").desc(), F.col("acquisition_channel").asc())
    facts = camp.agg(
        F.sum("revenue").alias("rev"), F.sum("total_marketing_spend").alias("spend"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("avg_roi") < 1.5, F.col("campaign_name")))), ", ")
         .alias("under"),
        F.coalesce(F.sum(F.when(F.col("avg_roi") < 1.0, F.col("total_marketing_spend"))), F.lit(0.0))
         .alias("wasted"))
    f = facts.select(F.struct(*facts.columns).alias("s")).scalar()
    return one_row(spark).select(
        pick(camp, "campaign_name", *order).alias("best_campaign"),
        pick_last(camp, "campaign_name", *order).alias("worst_campaign"),
        (pick(camp, "avg_roi", *order) - pick_last(camp, "avg_roi", *order)).alias("roi_gap"),
        F.when(f["spend"] > 0, f["rev"] / f["spend"]).otherwise(F.lit(0.0)).alias("portfolio_roi"),
        pick(chan, "acquisition_channel", *chan_order).alias("best_channel"),
        pick_last(chan, "acquisition_channel", *chan_order).alias("worst_channel"),
        F.coalesce(f["under"], F.lit("")).alias("underperforming"),
        f["wasted"].alias("wasted_spend"))


# ---- the same reports as plain SQL over the view ``enriched`` (used to check the plans) ----

PROMOTION_ATTRIBUTION_SQL = """
WITH p AS (SELECT *, CASE WHEN campaign_type = 'Organic' THEN [] ELSE coalesce(list_distinct(list_filter(
               list_transform(string_split(promotion_ids, ','), lambda x: upper(trim(x))), lambda x: x <> '')), []) END AS names FROM enriched),
s AS (SELECT unnest(CASE WHEN len(names) = 0 THEN [NULL] ELSE names END) AS promotion, greatest(len(names), 1) AS n,
             amount, attributed_revenue, campaign_cost, net_profit FROM p)
SELECT promotion, count(*) AS lines, sum(amount::DOUBLE / n) AS revenue, sum(attributed_revenue::DOUBLE / n) AS attributed_revenue,
       sum(campaign_cost::DOUBLE / n) AS campaign_cost, sum(net_profit::DOUBLE / n) AS net_profit,
       CASE WHEN sum(campaign_cost::DOUBLE / n) = 0 THEN 1.0
            ELSE sum(attributed_revenue::DOUBLE / n) / sum(campaign_cost::DOUBLE / n) END AS roi
FROM s GROUP BY promotion
"""

CAMPAIGN_PERFORMANCE_SQL = """
WITH per AS (
  SELECT campaign_name, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
         count(*) AS orders, sum(campaign_cost::DECIMAL(18,2))::DOUBLE AS total_campaign_cost,
         sum(discount_cost::DECIMAL(18,2))::DOUBLE AS total_discount_cost,
         sum(attributed_revenue::DECIMAL(18,2))::DOUBLE AS attributed_revenue,
         sum(marketing_attribution_cost::DECIMAL(18,2))::DOUBLE AS attribution_cost, avg(campaign_roi) AS avg_roi
  FROM enriched GROUP BY campaign_name)
SELECT *, total_campaign_cost + total_discount_cost AS total_marketing_spend, total_campaign_cost AS total_spend_net,
       100.0 * net_profit / nullif(revenue, 0) AS net_margin_pct,
       revenue / nullif(total_campaign_cost + total_discount_cost, 0) AS revenue_per_inr_spent,
       CASE WHEN avg_roi >= 1.5 THEN 'good' WHEN avg_roi >= 1.0 THEN 'below_target' ELSE 'destroys_profit' END
         AS roi_band
FROM per
"""

CHANNEL_MARKETING_SQL = """
SELECT acquisition_channel, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       count(*) AS orders, avg(estimated_cac) AS avg_cac, sum(amount)::DOUBLE / count(*) AS revenue_per_order,
       sum(net_profit::DECIMAL(18,2))::DOUBLE / count(*) AS profit_per_order
FROM enriched GROUP BY acquisition_channel
"""

MARKETING_INSIGHTS_SQL = """
WITH c AS (""" + CAMPAIGN_PERFORMANCE_SQL + """), ch AS (""" + CHANNEL_MARKETING_SQL + """)
SELECT (SELECT campaign_name FROM c ORDER BY avg_roi DESC, campaign_name LIMIT 1) AS best_campaign,
       (SELECT campaign_name FROM c ORDER BY avg_roi ASC, campaign_name DESC LIMIT 1) AS worst_campaign,
       (SELECT avg_roi FROM c ORDER BY avg_roi DESC, campaign_name LIMIT 1)
         - (SELECT avg_roi FROM c ORDER BY avg_roi ASC, campaign_name DESC LIMIT 1) AS roi_gap,
       (SELECT CASE WHEN sum(total_marketing_spend) > 0 THEN sum(revenue) / sum(total_marketing_spend) ELSE 0.0 END
        FROM c) AS portfolio_roi,
       (SELECT acquisition_channel FROM ch ORDER BY net_profit DESC, acquisition_channel LIMIT 1) AS best_channel,
       (SELECT acquisition_channel FROM ch ORDER BY net_profit ASC, acquisition_channel DESC LIMIT 1) AS worst_channel,
       coalesce((SELECT string_agg(campaign_name, ', ' ORDER BY campaign_name) FROM c WHERE avg_roi < 1.5), '')
         AS underperforming,
       coalesce((SELECT sum(total_marketing_spend) FROM c WHERE avg_roi < 1.0), 0.0) AS wasted_spend
"""
