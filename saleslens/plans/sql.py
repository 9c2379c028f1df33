"""Plain SQL statements of the reports, used to check the Spark plans.

Each statement runs on DuckDB over the source tables registered as views
under their own names. ``over_enriched`` prefixes the typed current lines and
the enriched lines as common table expressions.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _read(*parts: str) -> str:
    with open(os.path.join(_HERE, *parts), encoding="utf-8") as fh:
        return fh.read()


CURRENT_LINES_SQL = _read("sources", "current_lines.sql")
ENRICHED_LINES_SQL = _read("operators", "enriched_lines.sql")


def over_current(statement: str) -> str:
    """Prefix the current lines (view ``current_lines``) to a statement."""
    head = f"WITH current_lines AS ({CURRENT_LINES_SQL})"
    body = statement.strip()
    if body.upper().startswith("WITH "):
        return f"{head}, {body[5:]}"
    return f"{head} {body}"


def over_enriched(statement: str) -> str:
    """Prefix current and enriched lines (views ``current_lines``, ``enriched``)."""
    head = f"WITH current_lines AS ({CURRENT_LINES_SQL}), enriched AS ({ENRICHED_LINES_SQL})"
    body = statement.strip()
    if body.upper().startswith("WITH "):
        return f"{head}, {body[5:]}"
    return f"{head} {body}"


def _enriched_columns(columns: list[str]) -> str:
    return over_enriched(f"SELECT row_index, {', '.join(columns)} FROM enriched")


SKU_DEMAND_STATS_SQL = """
WITH span AS (SELECT greatest(date_diff('day', min(sale_date), max(sale_date)), 1) AS days FROM current_lines),
v AS (SELECT *, (NOT coalesce(starts_with(status, 'Cancelled'), false))
                AND (NOT coalesce(contains(status, 'Return'), false)) AS valid FROM current_lines)
SELECT sku, coalesce(sum(qty) FILTER (WHERE valid), 0)::BIGINT AS total_sold,
       count(*) FILTER (WHERE valid) AS order_count, coalesce(avg(qty) FILTER (WHERE valid), 0) AS avg_qty,
       coalesce(stddev_samp(qty) FILTER (WHERE valid), 0) AS std_qty,
       coalesce(sum(qty) FILTER (WHERE valid), 0) / max(span.days) AS daily_demand,
       coalesce(stddev_samp(qty) FILTER (WHERE valid), 0) / sqrt(max(span.days) + 1) AS demand_std_daily,
       min(sale_date) FILTER (WHERE valid) AS first_valid_sale
FROM v, span GROUP BY sku
"""

CUSTOMER_KEY_SQL = """
SELECT row_index, 'C' || upper(substr(sha1(coalesce(upper(ship_city), 'NAN') || '|' || coalesce(upper(ship_state), 'NAN')
       || '|' || upper(substr(style, 1, 3)) || '|' || CASE WHEN is_b2b THEN 'B2B' ELSE 'B2C' END), 1, 9)) AS customer_id
FROM current_lines
"""

STAGING_CHECKS_SQL = """
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(raw_amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false))
         AS null_amounts,
       count(*) AS total_rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (WHERE sale_date IS NULL) AS null_dates, min(sale_date) AS min_date, max(sale_date) AS max_date
FROM (SELECT c.*, o.raw_amount FROM current_lines c
      JOIN (SELECT row_index, ingested_at, any_value(amount) AS raw_amount FROM order_lines GROUP BY 1, 2) o
      USING (row_index, ingested_at))
"""

GRAIN_REPORT_SQL = """
WITH per AS (SELECT order_id, count(*) AS k FROM current_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT k::INTEGER AS lines_per_order, count(*) AS orders, (k * count(*))::BIGINT AS lines,
       (SELECT sum(k) FROM per)::BIGINT AS total_lines, (SELECT count(*) FROM per) AS distinct_orders,
       ((SELECT sum(k) FROM per) - (SELECT count(*) FROM per))::BIGINT AS extra_lines
FROM per GROUP BY k
"""

APPROX_EXACT_COUNTS_SQL = """
SELECT upper(trim(ship_state)) AS state, count(*) AS lines FROM current_lines GROUP BY 1
"""

DIM_DATE_SQL = """
SELECT row_number() OVER (ORDER BY full_date)::INTEGER AS date_id, full_date, day(full_date) AS day,
       month(full_date) AS month, monthname(full_date) AS month_name, quarter(full_date) AS quarter,
       year(full_date) AS year, dayname(full_date) AS day_name, weekofyear(full_date) AS week_of_year,
       isodow(full_date) >= 6 AS is_weekend
FROM (SELECT DISTINCT sale_date AS full_date FROM enriched WHERE sale_date IS NOT NULL)
"""

DIM_PRODUCT_SQL = """
SELECT row_number() OVER (ORDER BY sku)::BIGINT AS product_id, sku, arg_min(style, row_index) AS style,
       arg_min(asin, row_index) AS asin, arg_min(category, row_index) AS category, arg_min(size, row_index) AS size
FROM enriched GROUP BY sku
"""

DIM_RETURNS_SQL = """
SELECT row_number() OVER (ORDER BY return_reason NULLS FIRST, courier_status NULLS FIRST)::BIGINT AS return_id,
       return_reason, courier_status
FROM (SELECT DISTINCT return_reason, courier_status FROM enriched)
"""

DIM_INVENTORY_SQL = """
SELECT row_number() OVER (ORDER BY fulfilment NULLS FIRST, warehouse_zone NULLS FIRST,
                          courier_partner NULLS FIRST)::BIGINT AS inventory_id, fulfilment, warehouse_zone, courier_partner
FROM (SELECT DISTINCT fulfilment, warehouse_zone, courier_partner FROM enriched)
"""

DIM_LOCATION_SQL = """
SELECT row_number() OVER (ORDER BY ship_city NULLS FIRST, ship_state NULLS FIRST, ship_postal_code NULLS FIRST,
                          ship_country NULLS FIRST, warehouse_zone NULLS FIRST)::BIGINT AS location_id,
       ship_city, ship_state, ship_postal_code, ship_country, warehouse_zone
FROM (SELECT DISTINCT ship_city, ship_state, ship_postal_code, ship_country, warehouse_zone FROM enriched)
"""

DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY customer_code)::BIGINT AS customer_id, customer_code, customer_segment,
       repeat_customer_flag, estimated_clv, loyalty_score
FROM (SELECT customer_id AS customer_code, arg_max(customer_segment, loyalty_score) AS customer_segment,
             arg_max(repeat_customer_flag, loyalty_score) AS repeat_customer_flag,
             arg_max(estimated_clv, loyalty_score) AS estimated_clv, max(loyalty_score) AS loyalty_score
      FROM enriched GROUP BY customer_id)
"""

QUARTERLY_REVENUE_PROFIT_SQL = """
SELECT year(sale_date) AS year, quarter(sale_date) AS quarter, sum(amount)::DECIMAL(25,2) AS revenue,
       sum(net_profit::DECIMAL(15,2))::DECIMAL(25,2) AS net_profit, count(*) AS lines
FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY_STAR_SQL = """
SELECT category, sum(amount)::DECIMAL(25,2) AS revenue FROM enriched WHERE sale_date IS NOT NULL GROUP BY category
"""


def _route_sql() -> str:
    from saleslens.functions.keywords import intent_case_sql
    return (f"SELECT intent, count(*) AS questions, count(DISTINCT user_id) AS users FROM "
            f"(SELECT user_id, {intent_case_sql()} AS intent FROM copilot_log) GROUP BY intent")


def _intents_sql() -> str:
    from saleslens.functions.keywords import intent_case_sql
    return f"SELECT log_id, {intent_case_sql()} AS intent FROM copilot_log"


def statements() -> dict[str, str]:
    """Query name to a DuckDB statement over the source tables that states its result."""
    from saleslens.operators import enrich as enrich_ops
    from saleslens.plans import approximate, customers, inventory, management, marketing, products, profit, reports, returns
    from saleslens.functions import keywords
    from saleslens.plans import feed, quality
    from saleslens.plans import stats as stat_plans
    from saleslens.plans import warehouse
    from saleslens.plans import baskets
    from saleslens.streaming import current_lines as stream_lines
    from saleslens.streaming import customers as stream_customers
    out = {
        "kpi_tiles": over_enriched(reports.KPI_TILES_SQL),
        "monthly_revenue_first12": over_enriched(reports.MONTHLY_REVENUE_FIRST12_SQL),
        "profit_by_month_name": over_enriched(reports.PROFIT_BY_MONTH_NAME_SQL),
        "top_products_by_revenue": over_enriched(reports.TOP_PRODUCTS_BY_REVENUE_SQL),
        "top_customers_by_revenue": over_enriched(reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
        "rfm_per_customer": over_enriched(reports.RFM_PER_CUSTOMER_SQL),
        "pnl_bridge": over_enriched(profit.PNL_BRIDGE_SQL),
        "latest_vs_prior_month": over_enriched(profit.LATEST_VS_PRIOR_MONTH_SQL),
        "fact_sales": over_enriched(warehouse.FACT_SALES_SQL),
        "reporting_view": over_enriched(warehouse.REPORTING_VIEW_SQL),
        "dim_marketing": over_enriched(warehouse.DIM_MARKETING_SQL),
        "build_star_schema": over_enriched(warehouse.STAR_TABLE_COUNTS_SQL),
        "key_checks": warehouse.KEY_CHECKS_SQL,
        "layer_reconciliation": over_enriched(warehouse.LAYER_RECONCILIATION_SQL),
        "descriptive_stats": over_enriched(stat_plans.DESCRIPTIVE_STATS_SQL),
        "correlation_matrix": over_enriched(stat_plans.CORRELATION_MATRIX_SQL),
        "profit_density_histogram": over_enriched(stat_plans.PROFIT_DENSITY_HISTOGRAM_SQL),
        "stream_current_lines": over_current(stream_lines.STREAM_CURRENT_LINES_SQL),
        "daily_sales_stream": over_current(stream_lines.DAILY_SALES_SQL),
        "heavy_hitter_skus": over_current(approximate.HEAVY_HITTER_SKUS_SQL),
        "outlier_report": over_enriched(quality.OUTLIER_REPORT_SQL),
        "profit_insights": over_enriched(profit.PROFIT_INSIGHTS_SQL),
        "customer_insights": over_enriched(customers.CUSTOMER_INSIGHTS_SQL),
        "product_insights": over_enriched(products.PRODUCT_INSIGHTS_SQL),
        "inventory_insights": over_enriched(inventory.INVENTORY_INSIGHTS_SQL),
        "marketing_insights": over_enriched(marketing.MARKETING_INSIGHTS_SQL),
        "returns_insights": over_enriched(returns.RETURNS_INSIGHTS_SQL),
        "duplicate_report": quality.DUPLICATE_REPORT_SQL,
        "business_rule_report": over_enriched(quality.BUSINESS_RULE_REPORT_SQL),
        "missing_values_report": quality.MISSING_VALUES_REPORT_SQL,
        "quarantine_feed_lines": over_current(feed.QUARANTINE_FEED_LINES_SQL),
        "customer_retention": over_enriched(customers.CUSTOMER_RETENTION_SQL),
        "reorder_alerts": over_enriched(inventory.REORDER_ALERTS_SQL),
        "long_result_excerpt": over_current(reports.LONG_RESULT_EXCERPT_SQL),
        "kpi_drill_through": over_enriched(management.KPI_DRILL_THROUGH_SQL),
        "executive_reports": over_enriched(management.EXECUTIVE_REPORTS_SQL),
        "late_arrival_report": feed.LATE_ARRIVAL_REPORT_SQL,
        "audit_generated_sql": keywords.AUDIT_GENERATED_SQL_SQL,
        "copilot_intent_stream": keywords.COPILOT_INTENT_STREAM_SQL,
        "load_current_lines": over_current("SELECT * FROM current_lines"),
        "customer_key": over_current(CUSTOMER_KEY_SQL),
        "sku_demand_stats": over_current(SKU_DEMAND_STATS_SQL),
        "running_stock": _enriched_columns(["sku", "inventory_available"]),
        "enriched_lines": over_enriched("SELECT * FROM enriched"),
        "question_intents": _intents_sql(),
        "staging_checks": over_current(STAGING_CHECKS_SQL),
        "grain_report": over_current(GRAIN_REPORT_SQL),
        "route_copilot_questions": _route_sql(),
        "dim_date": over_enriched(DIM_DATE_SQL),
        "dim_product": over_enriched(DIM_PRODUCT_SQL),
        "dim_returns": over_enriched(DIM_RETURNS_SQL),
        "dim_inventory": over_enriched(DIM_INVENTORY_SQL),
        "dim_location": over_enriched(DIM_LOCATION_SQL),
        "dim_customer": over_enriched(DIM_CUSTOMER_SQL),
        "quarterly_revenue_profit": over_enriched(QUARTERLY_REVENUE_PROFIT_SQL),
        "revenue_by_category_star": over_enriched(REVENUE_BY_CATEGORY_STAR_SQL),
        "pnl_decomposition": over_enriched(profit.PNL_DECOMPOSITION_SQL),
        "category_profit": over_enriched(profit.CATEGORY_PROFIT_SQL),
        "category_pareto": over_enriched(profit.CATEGORY_PARETO_SQL),
        "monthly_trend": over_enriched(profit.MONTHLY_TREND_SQL),
        "leakage_by_driver": over_enriched(profit.LEAKAGE_BY_DRIVER_SQL),
        "top_loss_skus": over_enriched(profit.TOP_LOSS_SKUS_SQL),
        "segment_profitability": over_enriched(customers.SEGMENT_PROFITABILITY_SQL),
        "channel_profitability": over_enriched(customers.CHANNEL_PROFITABILITY_SQL),
        "repeat_vs_new": over_enriched(customers.REPEAT_VS_NEW_SQL),
        "clv_box_by_segment": over_enriched(customers.CLV_BOX_BY_SEGMENT_SQL),
        "month_segment_orders": over_enriched(customers.MONTH_SEGMENT_ORDERS_SQL),
        "category_performance": over_enriched(products.CATEGORY_PERFORMANCE_SQL),
        "abc_summary": over_enriched(products.ABC_SUMMARY_SQL),
        "velocity_summary": over_enriched(products.VELOCITY_SUMMARY_SQL),
        "product_ranking": over_enriched(products.PRODUCT_RANKING_SQL),
        "top_bottom_products": over_enriched(products.TOP_BOTTOM_PRODUCTS_SQL),
        "return_vs_contribution": over_enriched(products.RETURN_VS_CONTRIBUTION_SQL),
        "warehouse_performance": over_enriched(inventory.WAREHOUSE_PERFORMANCE_SQL),
        "dead_stock_by_category": over_enriched(inventory.DEAD_STOCK_BY_CATEGORY_SQL),
        "inventory_age_histogram": over_enriched(inventory.INVENTORY_AGE_HISTOGRAM_SQL),
        "stockout_risk_by_category": over_enriched(inventory.STOCKOUT_RISK_BY_CATEGORY_SQL),
        "campaign_performance": over_enriched(marketing.CAMPAIGN_PERFORMANCE_SQL),
        "channel_marketing": over_enriched(marketing.CHANNEL_MARKETING_SQL),
        "return_reason_costs": over_enriched(returns.RETURN_REASON_COSTS_SQL),
        "courier_performance": over_enriched(returns.COURIER_PERFORMANCE_SQL),
        "return_cost_by_category": over_enriched(returns.RETURN_COST_BY_CATEGORY_SQL),
        "order_status_funnel": over_enriched(returns.ORDER_STATUS_FUNNEL_SQL),
        "top_returned_products": over_enriched(returns.TOP_RETURNED_PRODUCTS_SQL),
        "promotion_attribution": over_enriched(marketing.PROMOTION_ATTRIBUTION_SQL),
        "bought_together": over_current(baskets.BOUGHT_TOGETHER_SQL),
        "live_customer_profiles": over_enriched(stream_customers.CUSTOMER_PROFILES_SQL),
    }
    for step, cols in enrich_ops.STEP_COLUMNS.items():
        out[f"enrich_{step}"] = _enriched_columns(cols)
    return out


# Key columns of each checked result, for row matching.
KEYS = {
    "load_current_lines": ["row_index"], "customer_key": ["row_index"], "sku_demand_stats": ["sku"],
    "running_stock": ["row_index"], "enriched_lines": ["row_index"], "question_intents": ["log_id"], "staging_checks": [], "grain_report": ["lines_per_order"],
    "route_copilot_questions": ["intent"], "dim_date": ["full_date"], "dim_product": ["sku"],
    "dim_returns": ["return_id"], "dim_inventory": ["inventory_id"], "dim_location": ["location_id"],
    "dim_customer": ["customer_code"], "quarterly_revenue_profit": ["year", "quarter"],
    "revenue_by_category_star": ["category"], "pnl_decomposition": [], "category_profit": ["category"],
    "category_pareto": ["category"], "monthly_trend": ["month"], "leakage_by_driver": ["cost_driver"],
    "top_loss_skus": ["rank"], "segment_profitability": ["customer_segment"],
    "channel_profitability": ["acquisition_channel"], "repeat_vs_new": ["customer_type"],
    "clv_box_by_segment": ["customer_segment"], "month_segment_orders": ["month"],
    "category_performance": ["category"], "abc_summary": ["abc_class"], "velocity_summary": ["velocity_class"],
    "product_ranking": ["sku", "category"], "top_bottom_products": ["side", "position"],
    "return_vs_contribution": ["category"], "warehouse_performance": ["warehouse_zone"],
    "dead_stock_by_category": ["category"], "inventory_age_histogram": ["bin"],
    "stockout_risk_by_category": ["category"], "campaign_performance": ["campaign_name"],
    "channel_marketing": ["acquisition_channel"], "return_reason_costs": ["return_reason"],
    "courier_performance": ["courier_partner"], "return_cost_by_category": ["category", "component"],
    "order_status_funnel": ["status"], "top_returned_products": ["rank"],
    "kpi_tiles": ["kpi"], "monthly_revenue_first12": ["month_start"], "profit_by_month_name": ["month_no"],
    "top_products_by_revenue": ["rank"], "top_customers_by_revenue": ["rank"], "rfm_per_customer": ["customer_id"],
    "pnl_bridge": ["step_no"], "latest_vs_prior_month": ["month"], "fact_sales": ["row_index"],
    "reporting_view": ["sales_id"], "dim_marketing": ["marketing_id"], "build_star_schema": ["table_name"],
    "key_checks": ["check", "table_name", "key_column"], "layer_reconciliation": ["layer"],
    "descriptive_stats": ["metric"], "correlation_matrix": ["metric_a", "metric_b"],
    "profit_density_histogram": ["bin"], "stream_current_lines": ["row_index"], "daily_sales_stream": ["sale_date"],
    "heavy_hitter_skus": ["sku"], "outlier_report": ["column_name", "method"],
    "profit_insights": [], "customer_insights": [], "product_insights": [], "inventory_insights": [],
    "marketing_insights": [], "returns_insights": [],
    "duplicate_report": ["duplicate_type"], "business_rule_report": ["rule_no"],
    "missing_values_report": ["column_name"], "late_arrival_report": ["week_start", "band", "kind"],
    "quarantine_feed_lines": ["row_index", "failed_check"], "customer_retention": ["cohort_week", "weeks_since"],
    "promotion_attribution": ["promotion"], "bought_together": ["sku_a", "sku_b"], "live_customer_profiles": ["customer_id"],
    "reorder_alerts": ["sku"], "long_result_excerpt": ["position"],
    "kpi_drill_through": ["level", "month", "warehouse_zone", "category", "customer_segment"],
    "executive_reports": ["report", "measure", "item"],
    "audit_generated_sql": ["log_id"], "copilot_intent_stream": ["day", "intent", "status"],
    **{f"enrich_{s}": ["row_index"] for s in ["logistics", "customer", "inventory", "returns", "marketing",
                                              "product", "finance"]},
}
