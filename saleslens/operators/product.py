"""Product step: lifecycle, velocity, ABC and XYZ classes, contribution margin, scores.

The SKU profile built here (demand statistics, stock policy and the four
labels) is computed once per SKU and joined to the lines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.config import DEFAULT_RULES, Rules
from saleslens.functions.numeric import clip, dec
from saleslens.operators.inventory import sku_demand, stock_policy
from saleslens.operators.ordering import SINGLE_TASK_ROWS, global_positions
from saleslens.session import materialize

PRODUCT_COLUMNS = ["lifecycle_stage", "velocity_class", "abc_class", "xyz_class",
                   "contribution_margin", "product_profitability_score", "dead_stock_score"]


def abc_classes(sku: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """ABC class per SKU by cumulative share of valid revenue (descending, ties by SKU).

    The running sum uses range-partitioned ordering, never one global task.
    SKUs without valid lines are C.
    """
    sold = sku.where(F.col("order_count") > 0).select("sku", "_valid_revenue")
    ranked = global_positions(sold, "_valid_revenue", ["sku"], descending=True,
                              sum_col="_valid_revenue", single_task_rows=SINGLE_TASK_ROWS)
    total = sold.agg(F.sum("_valid_revenue")).collect()[0][0]
    ranked = ranked.withColumn("_total_revenue", F.lit(total).cast("decimal(38,2)"))
    # cumulative share <= threshold, compared exactly in decimals
    running, total = F.col("_running"), F.col("_total_revenue")
    label = (F.when(running <= dec(rules.abc_a_share) * total, F.lit("A"))
              .when(running <= dec(rules.abc_b_share) * total, F.lit("B"))
              .otherwise(F.lit("C")))
    return ranked.select("sku", label.alias("abc_class"))


def xyz_classes(days_table: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """XYZ class per SKU from the variation of weekly (Monday weeks) valid quantity.

    Reads the per-(SKU, date) table; weeks without a valid line do not count.
    """
    weekly = (days_table.where((F.col("_vn") > 0) & F.col("sale_date").isNotNull())
                        .groupBy("sku", F.date_trunc("week", F.col("sale_date")).alias("_week"))
                        .agg(F.sum("_vq").alias("_week_qty")))
    # Weekly sums are whole units, so cv <= t is decided exactly:
    # n * (n * sum(x^2) - sum(x)^2) <= t^2 * (n - 1) * sum(x)^2.
    x = F.col("_week_qty").cast("decimal(38,0)")
    per_sku = weekly.groupBy("sku").agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"),
                                        F.sum(x).alias("_s1"), F.sum(x * x).alias("_s2"))
    n, s1, s2 = F.col("_n"), F.col("_s1"), F.col("_s2")
    spread = n * (n * s2 - s1 * s1)
    scale = (n - 1) * s1 * s1

    def within(t):
        return spread <= dec(t * t) * scale

    label = (F.when(s1 <= 0, F.lit("X"))
              .when(n < 2, F.lit("Z"))
              .when(within(rules.xyz_x_cv), F.lit("X"))
              .when(within(rules.xyz_y_cv), F.lit("Y"))
              .otherwise(F.lit("Z")))
    return per_sku.select("sku", label.alias("xyz_class"))


def sku_profile(days_table: DataFrame, days: int, last_sale, rules: Rules = DEFAULT_RULES,
                freeze=None) -> DataFrame:
    """One row per SKU with demand statistics, stock policy and product labels,
    from the per-(SKU, date) table (see ``inventory.sku_days``).

    ``days`` and ``last_sale`` are the span and the last sale date of the table.
    ``freeze`` materializes the per-SKU demand before the ABC ranking reads it
    several times.
    """
    freeze = freeze or materialize
    demand = freeze(stock_policy(sku_demand(days_table, days)))
    # merge joins: written figures compress so well that Spark would take tables of many SKUs
    # for small ones and build them whole on the driver to broadcast them
    last = F.lit(last_sale).cast("date")
    age = F.coalesce(F.datediff(last, F.col("first_valid_sale")), F.lit(0))
    # daily demand = sold / days; thresholds are compared without division
    sold, days = F.col("total_sold"), F.col("_days")
    profile = (demand
               .join(abc_classes(demand, rules).hint("merge"), "sku", "left")
               .join(xyz_classes(days_table, rules).hint("merge"), "sku", "left")
               .withColumns({
                   "abc_class": F.coalesce(F.col("abc_class"), F.lit("C")),
                   "xyz_class": F.coalesce(F.col("xyz_class"), F.lit("Z")),
                   "lifecycle_stage": F.when(age <= rules.introduction_days, F.lit("Introduction"))
                                       .when(age <= rules.growth_days, F.lit("Growth"))
                                       .when(age <= rules.maturity_days, F.lit("Maturity"))
                                       .otherwise(F.lit("Decline")),
                   "velocity_class": F.when(sold >= dec(rules.fast_daily_units) * days, F.lit("Fast"))
                                      .when(sold >= dec(rules.medium_daily_units) * days, F.lit("Medium"))
                                      .otherwise(F.lit("Slow")),
               }))
    return profile.drop("_valid_revenue")


def contribution_margin(lines: DataFrame) -> DataFrame:
    """amount * margin - packaging per unit * qty (unclipped) - shipping cost, to cents."""
    return lines.withColumn(
        "contribution_margin",
        F.round(F.col("amount") * F.col("_rate_margin")
                - F.col("_rate_packaging_per_unit") * F.col("qty").cast("decimal(10,0)")
                - F.col("shipping_cost"), 2))


def _points(col, table: dict):
    out = F.lit(0)
    for label, pts in table.items():
        out = F.when(col == label, F.lit(pts)).otherwise(out)
    return out


def add_product(lines: DataFrame, best_cm) -> DataFrame:
    """Needs the SKU profile labels and ``contribution_margin`` on the lines;
    ``best_cm`` is the largest non-negative contribution margin of the table."""
    out = lines
    cm_pos = F.greatest(F.col("contribution_margin").cast("double"), F.lit(0.0))
    score = (F.lit(40.0) * cm_pos / F.lit(max(float(best_cm or 0.0), 1.0))
             + _points(F.col("abc_class"), config.ABC_PROFIT_POINTS)
             + _points(F.col("velocity_class"), config.VELOCITY_PROFIT_POINTS)
             + _points(F.col("lifecycle_stage"), config.LIFECYCLE_PROFIT_POINTS))
    dead = (_points(F.col("velocity_class"), config.VELOCITY_DEAD_POINTS)
            + _points(F.col("abc_class"), config.ABC_DEAD_POINTS)
            + _points(F.col("lifecycle_stage"), config.LIFECYCLE_DEAD_POINTS))
    return (out.withColumns({
        "product_profitability_score": F.round(clip(score, 0.0, 100.0), 1),
        "dead_stock_score": dead.cast("double"),
    }))
