"""The enrichment pipeline: current lines in, one enriched row per line out.

Steps run in dependency order: logistics, customer, inventory, returns,
marketing, product, finance. Two keyed statistics feed the line-level pass:
per customer key, and per (SKU, sale date) the cumulative quantity together
with the SKU's demand, stock policy and labels. Each comes from one
aggregation with partial sums before its shuffle, is materialized once, and
is joined back with hot keys spread over several tasks. Global figures (largest amount, date span, best
contribution margin, largest customer frequency) are one-row aggregates whose
values are planted into the plan as literals. Rate and tier lookups are
broadcast hash joins of tables with a checked size. The line-level pass is
then a single pipeline of joins and projections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.config import DEFAULT_RULES, Rules
from saleslens.operators.customer import CUSTOMER_COLUMNS, add_customer, customer_stats, with_customer_key
from saleslens.operators.finance import FINANCE_COLUMNS, add_finance
from saleslens.operators.inventory import INVENTORY_COLUMNS, add_inventory, cumulative_sold, sku_days, span_values
from saleslens.operators.joins import STATS_BROADCAST_BYTES, attach_all_key_stats
from saleslens.operators.logistics import LOGISTICS_COLUMNS, add_logistics
from saleslens.operators.marketing import MARKETING_COLUMNS, add_marketing
from saleslens.operators.product import PRODUCT_COLUMNS, add_product, contribution_margin, sku_profile
from saleslens.operators.rates import with_rates, with_zone
from saleslens.operators.returns import RETURNS_COLUMNS, add_returns
from saleslens.session import materialize
from saleslens.sources.tables import require_columns

INPUT_COLUMNS = ["row_index", "order_id", "sale_date", "status", "fulfilment", "sales_channel",
                 "service_level", "style", "sku", "asin", "category", "size", "qty", "amount",
                 "ship_city", "ship_state", "ship_postal_code", "promotion_ids", "is_b2b",
                 "courier_status", "courier_partner", "return_reason", "est_distance_km",
                 "ingested_at"]

STEP_COLUMNS = {
    "logistics": LOGISTICS_COLUMNS,
    "customer": CUSTOMER_COLUMNS,
    "inventory": INVENTORY_COLUMNS,
    "returns": RETURNS_COLUMNS,
    "marketing": MARKETING_COLUMNS,
    "product": PRODUCT_COLUMNS,
    "finance": FINANCE_COLUMNS,
}

# Money columns are computed as exact decimals and published as doubles.
DOUBLE_OUTPUTS = ["shipping_cost", "fuel_surcharge", "shipping_insurance", "delay_probability",
                  "estimated_clv", "estimated_cac", "return_probability", "refund_amount",
                  "refurbishment_cost", "disposal_cost", "refund_processing_cost", "discount_cost",
                  "attributed_revenue", "marketing_attribution_cost", "campaign_cost",
                  "contribution_margin", "cogs", "gross_profit", "packaging_cost",
                  "warehouse_handling_cost", "inventory_holding_cost", "platform_commission",
                  "payment_gateway_fee", "reverse_logistics_cost", "cancellation_cost",
                  "net_profit", "profit_leakage"]

# SKU-level columns that travel with the lines for later reports.
SKU_CARRIED = ["total_sold", "daily_demand", "demand_std_daily", "first_valid_sale"]

ENRICHED_COLUMNS = INPUT_COLUMNS + ["ship_country"] + [c for cols in STEP_COLUMNS.values()
                                                        for c in cols if c != "return_reason"] \
    + SKU_CARRIED


def enrich(lines: DataFrame, rates: DataFrame, tiers: DataFrame, rules: Rules = DEFAULT_RULES,
           freeze: Callable[[DataFrame], DataFrame] | None = None,
           snapshot: Callable[[str, DataFrame], DataFrame] | None = None,
           stats_broadcast_bytes: int = STATS_BROADCAST_BYTES) -> DataFrame:
    """Apply the seven steps to typed current lines.

    ``snapshot(step, frame)``, when given, is called after each step and its
    return value continues the pipeline (it may write the frame and read it
    back, leaving one table per step for inspection).

    ``freeze`` materializes the keyed statistics (default: written to the
    session's shared work folder). Keyed statistics estimated at most
    ``stats_broadcast_bytes`` are broadcast; larger ones are joined by a
    shuffle with hot keys salted, which moves whole lines once. The result has every input line exactly
    once with all generated columns.
    """
    require_columns(lines, INPUT_COLUMNS, "enrichment input")
    if "ship_country" not in lines.columns:
        lines = lines.withColumn("ship_country", F.lit(None).cast("string"))
    freeze = freeze or materialize
    snap = snapshot or (lambda step, frame: frame)

    def from_lookups(frame: DataFrame) -> DataFrame:
        """Logistics and everything else that needs only the line and its lookups."""
        return contribution_margin(add_logistics(with_zone(with_rates(frame, rates), tiers), rules))

    keyed = with_customer_key(lines)
    customers = freeze(customer_stats(from_lookups(keyed)))
    top = customers.agg(F.max("_cust_freq").alias("freq"), F.max("_max_amount").alias("amount"),
                        F.max("_best_cm").alias("cm")).collect()[0]
    days_table = freeze(sku_days(lines))
    days, last_sale = span_values(days_table)
    profile = sku_profile(days_table, days, last_sale, rules, freeze).drop("_rows")
    # SKU figures ride on the (SKU, day) rows, so the lines need one keyed join for both
    daily = freeze(cumulative_sold(days_table).join(profile.hint("merge"), "sku"))

    # the lines are derived from after the joins, so that a shuffle carries their input columns only
    df = attach_all_key_stats(keyed, [(customers, ["customer_id"]), (daily, ["sku", "sale_date"])],
                              broadcast_bytes=stats_broadcast_bytes)

    df = snap("logistics", from_lookups(df))
    df = snap("customer", add_customer(df, top["freq"], top["amount"], rules))
    df = snap("inventory", add_inventory(df, rules))
    df = snap("returns", add_returns(df, rules))
    df = snap("marketing", add_marketing(df, rules))
    df = snap("product", add_product(df, top["cm"]))
    df = add_finance(df)
    df = df.withColumns({c: F.col(c).cast("double") for c in DOUBLE_OUTPUTS})
    return snap("finance", df.select(*ENRICHED_COLUMNS))


def check_enriched(df: DataFrame) -> DataFrame:
    """Fail when a generated column is missing from the enriched table."""
    return require_columns(df, ENRICHED_COLUMNS, "enriched lines")


def run_summary(enriched: DataFrame) -> DataFrame:
    """One summary row over the enriched table."""
    check_enriched(enriched)
    return enriched.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("net_profit").alias("total_net_profit"),
        F.avg("profit_margin_pct").alias("avg_profit_margin_pct"),
        F.avg("return_probability").alias("avg_return_probability"),
        F.sum("profit_leakage").alias("total_profit_leakage"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.count(F.when(F.col("customer_segment") == "Champion", F.lit(1))).alias("champion_lines"),
        F.coalesce(F.sum("dead_stock_flag"), F.lit(0)).cast("bigint").alias("dead_stock_lines"),
    )


def step_view(enriched: DataFrame, step: str) -> DataFrame:
    """The columns one step publishes, keyed by ``row_index``."""
    return enriched.select("row_index", *STEP_COLUMNS[step])

