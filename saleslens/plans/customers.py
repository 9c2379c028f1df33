"""Customer reports: segment and channel profitability, repeat against new, CLV box
plot, monthly segment mix and headline facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.operators.joins import bounded_broadcast
from saleslens.operators.ordering import exact_quantiles
from saleslens.plans.common import small_table, complete_months, margin_pct, one_row, pick, pick_last
from saleslens.plans.summary import line_count, mean, rows_by, total

SEGMENTS = ["Champion", "Loyal", "Potential_Loyal", "At_Risk"]


def segment_profitability(summary: DataFrame) -> DataFrame:
    return (rows_by(summary, "customer_segment").groupBy("customer_segment")
            .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                 line_count().alias("orders"), mean("estimated_clv").alias("avg_clv"),
                 mean("estimated_cac").alias("avg_cac"), mean("loyalty_score").alias("avg_loyalty"))
            .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue")))
            .withColumn("clv_cac_ratio", F.col("avg_clv") / F.col("avg_cac")))


def channel_profitability(summary: DataFrame) -> DataFrame:
    return (rows_by(summary, "acquisition_channel").groupBy("acquisition_channel")
            .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                 line_count().alias("orders"), mean("estimated_cac").alias("avg_cac"))
            .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue")))
            .withColumn("revenue_per_order", F.col("revenue") / F.col("orders")))


def repeat_vs_new(summary: DataFrame) -> DataFrame:
    kind = F.when(F.col("repeat_customer_flag") == 1, F.lit("Repeat")) \
            .when(F.col("repeat_customer_flag") == 0, F.lit("New"))
    return (rows_by(summary, "repeat_customer_flag").where(kind.isNotNull()).groupBy(kind.alias("customer_type"))
            .agg(total("amount").alias("revenue"), total("net_profit").alias("net_profit"),
                 line_count().alias("orders"), mean("amount").alias("avg_order_value"),
                 mean("estimated_clv").alias("avg_clv"), mean("return_probability").alias("return_prob"))
            .withColumn("net_margin_pct", margin_pct(F.col("net_profit"), F.col("revenue"))))


def box_plot(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, whisker ends (1.5 IQR fences) and outlier counts per group."""
    data = df.select(group, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    quart = small_table(exact_quantiles(data, "_x", [0.25, 0.5, 0.75], [group], ["q1", "median", "q3"]))
    # one row per group: broadcast after a size check, so a hot group stays spread out
    fenced = (data.join(bounded_broadcast(quart), group)
                  .withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
                  .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    stats = fenced.groupBy(group).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("whisker_high"),
        F.count(F.when(~inside, F.lit(1))).alias("outliers"),
        F.count(F.lit(1)).alias("n"))
    return (quart.join(stats, group)
                 .select(group, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers", "n"))


def clv_box_by_segment(enriched: DataFrame) -> DataFrame:
    """Box-plot figures of lifetime value (thousands) per segment, over lines."""
    data = enriched.select("customer_segment", (F.col("estimated_clv") / 1000.0).alias("clv_k"))
    return box_plot(data, "customer_segment", "clv_k")


def month_segment_orders(summary: DataFrame) -> DataFrame:
    """Lines per complete month and segment, one column per segment, zeros filled."""
    months = complete_months(rows_by(summary, "customer_segment"), "first_date", "last_date")
    return months.groupBy("month").agg(
        *[F.sum(F.when(F.col("customer_segment") == s, F.col("lines")).otherwise(0)).alias(s) for s in SEGMENTS])


def customer_retention(lines: DataFrame) -> DataFrame:
    """Weekly cohorts by first purchase: how many customers buy again in each later week
    up to the latest sale, and their revenue. Weeks without purchases are kept.

    ``lines`` carry ``customer_id``. They are summed per customer and week first, so
    the window sees at most one row per week of a customer, however active.
    """
    monday = F.trunc("sale_date", "week")
    weekly = (lines.where(F.col("sale_date").isNotNull()).groupBy("customer_id", monday.alias("week"))
                   .agg(F.sum("amount").alias("revenue")))
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # one row per pair of weeks
    found = small_table(weekly.withColumn("cohort_week", first_week).withColumn("weeks_since", weeks_since)
                        .groupBy("cohort_week", "weeks_since")
                        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")))
    latest = found.agg(F.max(F.date_add("cohort_week", F.col("weeks_since") * 7))).scalar()
    cohorts = found.where(F.col("weeks_since") == 0).select(
        "cohort_week", F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), (F.datediff(latest, "cohort_week") / 7).cast("int"))).alias("weeks_since"))
    active = F.coalesce("active_customers", F.lit(0))
    return cohorts.join(found, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", active.alias("active_customers"),
        (F.lit(100.0) * active / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def customer_insights(spark: SparkSession, summary: DataFrame) -> DataFrame:
    seg = small_table(segment_profitability(summary))
    chan = small_table(channel_profitability(summary))
    seg_order = (F.col("net_profit").desc(), F.col("customer_segment").asc())
    chan_order = (F.col("net_profit").desc(), F.col("acquisition_channel").asc())
    repeat = rows_by(summary, "repeat_customer_flag").where(F.col("repeat_customer_flag") == 1).agg(total("amount")).scalar()
    facts = seg.agg(
        F.sum("revenue").alias("rev"), F.sum("orders").alias("n"),
        F.coalesce(F.sum(F.when(F.col("customer_segment") == "At_Risk", F.col("orders"))), F.lit(0)).alias("n_risk"),
        F.max(F.when(F.col("customer_segment") == "Champion", F.col("avg_clv"))).alias("clv_champion"),
        F.max(F.when(F.col("customer_segment") == "At_Risk", F.col("avg_clv"))).alias("clv_risk"))
    f = facts.select(F.struct(*facts.columns).alias("s")).scalar()
    return one_row(spark).select(
        pick(seg, "customer_segment", *seg_order).alias("best_segment"),
        pick_last(seg, "customer_segment", *seg_order).alias("worst_segment"),
        (pick(seg, "net_profit", *seg_order) - pick_last(seg, "net_profit", *seg_order)).alias("segment_gap"),
        pick(chan, "acquisition_channel", *chan_order).alias("best_channel"),
        pick_last(chan, "acquisition_channel", *chan_order).alias("worst_channel"),
        (F.lit(100.0) * F.coalesce(repeat, F.lit(0.0)) / F.nullif(f["rev"], F.lit(0.0)))
        .alias("repeat_revenue_pct"),
        (F.lit(100.0) * f["n_risk"] / F.nullif(f["n"], F.lit(0))).alias("at_risk_pct"),
        (F.lit(100.0) * (f["clv_champion"] - f["clv_risk"]) / F.greatest(f["clv_risk"], F.lit(1.0)))
        .alias("clv_gap_pct"))


# ---- the same reports as plain SQL over the view ``enriched`` (used to check the plans) ----

SEGMENT_PROFITABILITY_SQL = """
SELECT customer_segment, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       count(*) AS orders, avg(estimated_clv) AS avg_clv, avg(estimated_cac) AS avg_cac,
       avg(loyalty_score) AS avg_loyalty,
       100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct,
       avg(estimated_clv) / avg(estimated_cac) AS clv_cac_ratio
FROM enriched GROUP BY customer_segment
"""

CHANNEL_PROFITABILITY_SQL = """
SELECT acquisition_channel, sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit,
       count(*) AS orders, avg(estimated_cac) AS avg_cac,
       100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct,
       sum(amount)::DOUBLE / count(*) AS revenue_per_order
FROM enriched GROUP BY acquisition_channel
"""

REPEAT_VS_NEW_SQL = """
SELECT CASE repeat_customer_flag WHEN 1 THEN 'Repeat' ELSE 'New' END AS customer_type,
       sum(amount)::DOUBLE AS revenue, sum(net_profit::DECIMAL(18,2))::DOUBLE AS net_profit, count(*) AS orders,
       avg(amount)::DOUBLE AS avg_order_value, avg(estimated_clv) AS avg_clv, avg(return_probability) AS return_prob,
       100.0 * sum(net_profit::DECIMAL(18,2))::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS net_margin_pct
FROM enriched WHERE repeat_customer_flag IN (0, 1) GROUP BY 1
"""

CLV_BOX_BY_SEGMENT_SQL = """
WITH v AS (SELECT customer_segment, estimated_clv / 1000.0 AS x FROM enriched WHERE estimated_clv IS NOT NULL),
q AS (SELECT customer_segment, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY customer_segment)
SELECT q.customer_segment, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers,
       count(*) AS n
FROM v JOIN q USING (customer_segment) GROUP BY q.customer_segment, q1, median, q3
"""

MONTH_SEGMENT_ORDERS_SQL = """
WITH span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM enriched),
months AS (
  SELECT e.*, strftime(sale_date, '%Y-%m') AS month FROM enriched e, span
  WHERE sale_date IS NOT NULL
    AND NOT (strftime(sale_date, '%Y-%m') = strftime(span.lo, '%Y-%m') AND span.lo <> date_trunc('month', span.lo))
    AND NOT (strftime(sale_date, '%Y-%m') = strftime(span.hi, '%Y-%m') AND span.hi <> last_day(span.hi))
)
SELECT month, count(*) FILTER (WHERE customer_segment = 'Champion') AS Champion,
       count(*) FILTER (WHERE customer_segment = 'Loyal') AS Loyal,
       count(*) FILTER (WHERE customer_segment = 'Potential_Loyal') AS Potential_Loyal,
       count(*) FILTER (WHERE customer_segment = 'At_Risk') AS At_Risk
FROM months GROUP BY month
"""

CUSTOMER_INSIGHTS_SQL = """
WITH s AS (""" + SEGMENT_PROFITABILITY_SQL + """), ch AS (""" + CHANNEL_PROFITABILITY_SQL + """)
SELECT (SELECT customer_segment FROM s ORDER BY net_profit DESC, customer_segment LIMIT 1) AS best_segment,
       (SELECT customer_segment FROM s ORDER BY net_profit ASC, customer_segment DESC LIMIT 1) AS worst_segment,
       (SELECT net_profit FROM s ORDER BY net_profit DESC, customer_segment LIMIT 1)
         - (SELECT net_profit FROM s ORDER BY net_profit ASC, customer_segment DESC LIMIT 1) AS segment_gap,
       (SELECT acquisition_channel FROM ch ORDER BY net_profit DESC, acquisition_channel LIMIT 1) AS best_channel,
       (SELECT acquisition_channel FROM ch ORDER BY net_profit ASC, acquisition_channel DESC LIMIT 1) AS worst_channel,
       100.0 * coalesce(sum(amount) FILTER (WHERE repeat_customer_flag = 1), 0)::DOUBLE
         / nullif(sum(amount)::DOUBLE, 0) AS repeat_revenue_pct,
       100.0 * count(*) FILTER (WHERE customer_segment = 'At_Risk') / nullif(count(*), 0) AS at_risk_pct,
       100.0 * (avg(estimated_clv) FILTER (WHERE customer_segment = 'Champion')
                - avg(estimated_clv) FILTER (WHERE customer_segment = 'At_Risk'))
         / greatest(avg(estimated_clv) FILTER (WHERE customer_segment = 'At_Risk'), 1.0) AS clv_gap_pct
FROM enriched
"""

CUSTOMER_RETENTION_SQL = """
WITH l AS (SELECT customer_id, date_trunc('week', sale_date)::DATE AS week, amount FROM enriched
           WHERE sale_date IS NOT NULL),
c AS (SELECT customer_id, min(week) AS cohort_week FROM l GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_week, cohort_size,
                unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM l)) // 7 + 1))::INTEGER AS weeks_since
         FROM size),
act AS (SELECT cohort_week, (date_diff('day', cohort_week, week) // 7)::INTEGER AS weeks_since,
               count(DISTINCT customer_id) AS n, sum(amount) AS revenue
        FROM l JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_since, cohort_size, coalesce(n, 0) AS active_customers,
       100.0 * coalesce(n, 0) / cohort_size AS retention_pct, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue
FROM grid LEFT JOIN act USING (cohort_week, weeks_since)
"""
