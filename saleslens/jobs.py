"""Runnable jobs: each takes a session and the folder holding the source tables
and returns the result DataFrame.

Shared intermediate tables (current lines, enriched lines, the star schema)
are written once per application under the checkpoint folder and read back,
so every report starts from a short plan over Parquet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.operators import enrich as enrich_ops
from saleslens.operators.customer import with_customer_key
from saleslens.operators import inventory as inventory_ops
from saleslens.plans import approximate as approx_plans
from saleslens.plans import baskets as basket_plans
from saleslens.plans import copilot as copilot_plans
from saleslens.plans import customers as cust_plans
from saleslens.plans import demand as demand_plans
from saleslens.plans import feed as feed_plans
from saleslens.plans import inventory as inv_plans
from saleslens.plans import management as management_plans
from saleslens.plans import marketing as mkt_plans
from saleslens.plans import models as model_plans
from saleslens.plans import products as prod_plans
from saleslens.plans import quality as dq
from saleslens.plans import profit as profit_plans
from saleslens.plans import reports as report_plans
from saleslens.plans import returns as ret_plans
from saleslens.plans import scenarios as scenario_plans
from saleslens.plans import stats as stat_plans
from saleslens.plans import stock as stock_plans
from saleslens.plans import summary as summary_plans
from saleslens.plans import warehouse as wh
from saleslens.session import ensure_settings, input_version, kept_result, table_path, written_table
from saleslens.streaming import current_lines as stream_lines
from saleslens.streaming import customers as stream_customers
from saleslens.streaming import questions as stream_questions
from saleslens.sources import current_lines as cl
from saleslens.sources.tables import read_category_rates, read_copilot_log, read_order_lines, read_state_tiers


def current_lines_table(spark: SparkSession, base: str, version: str | None = None) -> DataFrame:
    """Typed current lines, written once and re-read."""
    return written_table(spark, base, "current_lines", lambda: cl.load_current_lines(spark, base), version)


def enriched_table(spark: SparkSession, base: str, version: str | None = None) -> DataFrame:
    """Enriched lines, written once and re-read."""
    version = version or input_version(spark, base)

    def build():
        lines = current_lines_table(spark, base, version)
        return enrich_ops.enrich(lines, read_category_rates(spark, base), read_state_tiers(spark, base))
    return enrich_ops.check_enriched(written_table(spark, base, "enriched_lines", build, version))


def line_summary_table(spark: SparkSession, base: str) -> DataFrame:
    """Sums per month and reporting dimension, written once: the additive reports read these, not the lines."""
    version = input_version(spark, base)
    return written_table(spark, base, "line_summary",
                         lambda: summary_plans.summarize_lines(enriched_table(spark, base, version)), version)


def product_totals_table(spark: SparkSession, base: str) -> DataFrame:
    """Totals per (SKU, category), written once."""
    version = input_version(spark, base)
    return written_table(spark, base, "product_totals",
                         lambda: prod_plans.product_totals(enriched_table(spark, base, version)), version)


def load_current_lines(spark: SparkSession, base: str) -> DataFrame:
    return cl.published_current_lines(current_lines_table(spark, base))


def enrich_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.run_summary(enriched_table(spark, base))


def enrich_logistics(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "logistics")


def enrich_customer(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "customer")


def enrich_inventory(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "inventory")


def enrich_returns(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "returns")


def enrich_marketing(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "marketing")


def enrich_product(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "product")


def enrich_finance(spark: SparkSession, base: str) -> DataFrame:
    return enrich_ops.step_view(enriched_table(spark, base), "finance")


def enriched_lines(spark: SparkSession, base: str) -> DataFrame:
    """The enriched line table: current lines with every generated column."""
    carried = set(enrich_ops.SKU_CARRIED)
    return enriched_table(spark, base).select(*[c for c in enrich_ops.ENRICHED_COLUMNS if c not in carried])


def sku_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per SKU: demand statistics, stock policy and the four product labels."""
    from saleslens.operators import inventory as inv_ops
    from saleslens.operators import product as prod_ops
    lines = current_lines_table(spark, base)
    days_table = inv_ops.sku_days(lines)
    days, last_sale = inv_ops.span_values(days_table)
    profile = prod_ops.sku_profile(days_table, days, last_sale)
    return profile.select(*inv_ops.SKU_DEMAND_COLUMNS, "safety_stock", "reorder_point", "reorder_quantity",
                          "lifecycle_stage", "velocity_class", "abc_class", "xyz_class")


def question_intents(spark: SparkSession, base: str) -> DataFrame:
    """Per logged question: its intent label."""
    return copilot_plans.question_intents(read_copilot_log(spark, base))


def customer_key(spark: SparkSession, base: str) -> DataFrame:
    return with_customer_key(current_lines_table(spark, base)).select("row_index", "customer_id")


def sku_demand_stats(spark: SparkSession, base: str) -> DataFrame:
    return inventory_ops.sku_demand_stats(current_lines_table(spark, base))


def running_stock(spark: SparkSession, base: str) -> DataFrame:
    return enriched_table(spark, base).select("row_index", "sku", "inventory_available")



# ---- profit reports over the enriched lines ------------------------------------------------------

def pnl_decomposition(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.pnl_decomposition(line_summary_table(spark, base))

def pnl_bridge(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.pnl_bridge(pnl_decomposition(spark, base))

def leakage_by_driver(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.leakage_by_driver(line_summary_table(spark, base))

def category_profit(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.category_profit(line_summary_table(spark, base))

def category_pareto(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.category_pareto(category_profit(spark, base))

def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.monthly_trend(line_summary_table(spark, base))

def top_loss_skus(spark: SparkSession, base: str) -> DataFrame:
    e = enriched_table(spark, base)
    return profit_plans.top_loss_skus(e)

def profit_insights(spark: SparkSession, base: str) -> DataFrame:
    return profit_plans.profit_insights(spark, line_summary_table(spark, base))

# ---- customer reports over the enriched lines ----------------------------------------------------

def segment_profitability(spark: SparkSession, base: str) -> DataFrame:
    return cust_plans.segment_profitability(line_summary_table(spark, base))

def channel_profitability(spark: SparkSession, base: str) -> DataFrame:
    return cust_plans.channel_profitability(line_summary_table(spark, base))

def repeat_vs_new(spark: SparkSession, base: str) -> DataFrame:
    return cust_plans.repeat_vs_new(line_summary_table(spark, base))

def clv_box_by_segment(spark: SparkSession, base: str) -> DataFrame:
    e = enriched_table(spark, base)
    return cust_plans.clv_box_by_segment(e)

def month_segment_orders(spark: SparkSession, base: str) -> DataFrame:
    return cust_plans.month_segment_orders(line_summary_table(spark, base))

def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    return cust_plans.customer_retention(with_customer_key(current_lines_table(spark, base)))

def customer_insights(spark: SparkSession, base: str) -> DataFrame:
    return cust_plans.customer_insights(spark, line_summary_table(spark, base))

# ---- product reports over the enriched lines -----------------------------------------------------

def category_performance(spark: SparkSession, base: str) -> DataFrame:
    return prod_plans.category_performance(line_summary_table(spark, base))

def abc_summary(spark: SparkSession, base: str) -> DataFrame:
    e = enriched_table(spark, base)
    return prod_plans.abc_summary(e)

def velocity_summary(spark: SparkSession, base: str) -> DataFrame:
    return prod_plans.velocity_summary(line_summary_table(spark, base))

def product_ranking(spark: SparkSession, base: str) -> DataFrame:
    return prod_plans.product_ranking(product_totals_table(spark, base))

def top_bottom_products(spark: SparkSession, base: str) -> DataFrame:
    return prod_plans.top_bottom_products(product_totals_table(spark, base))

def return_vs_contribution(spark: SparkSession, base: str) -> DataFrame:
    return prod_plans.return_vs_contribution(line_summary_table(spark, base))

def product_insights(spark: SparkSession, base: str) -> DataFrame:
    return prod_plans.product_insights(spark, enriched_table(spark, base), product_totals_table(spark, base),
                                       line_summary_table(spark, base))

# ---- inventory reports over the enriched lines ---------------------------------------------------

def warehouse_performance(spark: SparkSession, base: str) -> DataFrame:
    return inv_plans.warehouse_performance(line_summary_table(spark, base))

def dead_stock_by_category(spark: SparkSession, base: str) -> DataFrame:
    e = enriched_table(spark, base)
    return inv_plans.dead_stock_by_category(e)

def inventory_age_histogram(spark: SparkSession, base: str) -> DataFrame:
    e = enriched_table(spark, base)
    return inv_plans.inventory_age_histogram(e)

def stockout_risk_by_category(spark: SparkSession, base: str) -> DataFrame:
    return inv_plans.stockout_risk_by_category(line_summary_table(spark, base))

def reorder_alerts(spark: SparkSession, base: str) -> DataFrame:
    return inv_plans.reorder_alerts(enriched_table(spark, base))

def inventory_insights(spark: SparkSession, base: str) -> DataFrame:
    return inv_plans.inventory_insights(spark, enriched_table(spark, base), line_summary_table(spark, base))

# ---- marketing reports over the enriched lines ---------------------------------------------------

def campaign_performance(spark: SparkSession, base: str) -> DataFrame:
    return mkt_plans.campaign_performance(line_summary_table(spark, base))

def channel_marketing(spark: SparkSession, base: str) -> DataFrame:
    return mkt_plans.channel_marketing(line_summary_table(spark, base))

def marketing_insights(spark: SparkSession, base: str) -> DataFrame:
    return mkt_plans.marketing_insights(spark, line_summary_table(spark, base))

# ---- returns reports over the enriched lines -----------------------------------------------------

def return_reason_costs(spark: SparkSession, base: str) -> DataFrame:
    return ret_plans.return_reason_costs(line_summary_table(spark, base))

def courier_performance(spark: SparkSession, base: str) -> DataFrame:
    return ret_plans.courier_performance(line_summary_table(spark, base))

def return_cost_by_category(spark: SparkSession, base: str) -> DataFrame:
    return ret_plans.return_cost_by_category(line_summary_table(spark, base))

def top_returned_products(spark: SparkSession, base: str) -> DataFrame:
    e = enriched_table(spark, base)
    return ret_plans.top_returned_products(e)


def order_status_funnel(spark: SparkSession, base: str) -> DataFrame:
    return ret_plans.order_status_funnel(line_summary_table(spark, base))

def returns_insights(spark: SparkSession, base: str) -> DataFrame:
    return ret_plans.returns_insights(spark, line_summary_table(spark, base))


# ---- star schema ---------------------------------------------------------------------------

def star_tables(spark: SparkSession, base: str, internal: bool = False) -> dict[str, DataFrame]:
    """The seven dimensions and the fact, each written once and re-read.

    With ``internal`` the dimensions keep their per-key line counts (used to
    spread hot keys when the fact is linked); published tables drop them.
    """
    version = input_version(spark, base)
    tables = wh.star_schema(enriched_table(spark, base, version),
                            lambda name, build: written_table(spark, base, name, build, version))
    return tables if internal else {name: wh.published(table) for name, table in tables.items()}


def staging_checks(spark: SparkSession, base: str) -> DataFrame:
    return wh.staging_checks(current_lines_table(spark, base))


def build_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Staging checks, the eight tables, key checks (must pass), the reporting view."""
    staging_checks(spark, base).collect()
    tables = star_tables(spark, base)
    failed = wh.key_checks(star_tables(spark, base, internal=True)).where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"star schema key checks failed: {[r.asDict() for r in failed]}")
    wh.reporting_view(star_tables(spark, base, internal=True), register=True)
    return wh.table_counts(tables)


def refresh_star_schema(spark: SparkSession, base: str, cut: str = "2024-03-01 00:00:00") -> DataFrame:
    """Build the star schema from the lines that arrived before ``cut`` (UTC), then refresh it with the rest.

    Surrogate keys given out before the refresh stay the same; key checks must pass
    after it. One row per table: rows before and after, keys added and removed.
    """
    version = input_version(spark, base)
    delivery = "".join(c for c in cut if c.isdigit())

    def stored(state: str):
        return lambda name, build: written_table(spark, base, f"{name}_{state}_{delivery}", build, version)

    def enriched_before():
        lines = cl.current_lines(read_order_lines(spark, base).where(F.col("ingested_at") < F.lit(cut).cast("timestamp")))
        return enrich_ops.enrich(stored("before")("current_lines", lambda: lines),
                                 read_category_rates(spark, base), read_state_tiers(spark, base))

    before = wh.star_schema(stored("before")("enriched_lines", enriched_before), stored("before"))
    after = wh.star_schema(enriched_table(spark, base, version), stored("after"), before)
    failed = wh.key_checks(after).where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"star schema key checks failed: {[r.asDict() for r in failed]}")
    return wh.refresh_summary(before, after)


def _star(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return star_tables(spark, base)[name]
    job.__name__ = name
    job.__doc__ = f"The {name} table of the star schema."
    return job


dim_date = _star("dim_date")
dim_customer = _star("dim_customer")
dim_product = _star("dim_product")
dim_location = _star("dim_location")
dim_marketing = _star("dim_marketing")
dim_inventory = _star("dim_inventory")
dim_returns = _star("dim_returns")
fact_sales = _star("fact_sales")


def key_checks(spark: SparkSession, base: str) -> DataFrame:
    return wh.key_checks(star_tables(spark, base, internal=True))


def reporting_view(spark: SparkSession, base: str) -> DataFrame:
    return wh.reporting_view(star_tables(spark, base, internal=True), register=True)


def catalog_profile(spark: SparkSession, base: str) -> DataFrame:
    return wh.catalog_profile(spark, star_tables(spark, base))


def grain_report(spark: SparkSession, base: str) -> DataFrame:
    return wh.grain_report(current_lines_table(spark, base))


def layer_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    raw_typed = cl.type_lines(read_order_lines(spark, base))
    return wh.layer_reconciliation(raw_typed, current_lines_table(spark, base), enriched_table(spark, base),
                                   star_tables(spark, base)["fact_sales"])


# ---- dashboard and report measures over the star schema ------------------------------------

def kpi_tiles(spark: SparkSession, base: str) -> DataFrame:
    return report_plans.kpi_tiles(star_tables(spark, base)["fact_sales"])


def monthly_revenue_first12(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.monthly_revenue_first12(t["fact_sales"], t["dim_date"])


def revenue_by_category_star(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.revenue_by_category_star(t["fact_sales"], t["dim_product"])


def profit_by_month_name(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.profit_by_month_name(t["fact_sales"], t["dim_date"])


def rfm_per_customer(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.rfm_per_customer(t["fact_sales"], t["dim_date"])


def quarterly_revenue_profit(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.quarterly_revenue_profit(t["fact_sales"], t["dim_date"])


def top_products_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.top_products_by_revenue(t["fact_sales"], t["dim_product"])


def top_customers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = star_tables(spark, base)
    return report_plans.top_customers_by_revenue(t["fact_sales"], t["dim_customer"])


def latest_vs_prior_month(spark: SparkSession, base: str) -> DataFrame:
    return report_plans.latest_vs_prior_month(monthly_trend(spark, base))


def long_result_excerpt(spark: SparkSession, base: str) -> DataFrame:
    """First 20 and last 10 of all current lines by date, category, quantity and amount."""
    lines = current_lines_table(spark, base).select("sale_date", "category", "qty", "amount")
    return report_plans.excerpt(lines, lines.columns)


# ---- management reports --------------------------------------------------------------------

def kpi_drill_through(spark: SparkSession, base: str) -> DataFrame:
    return management_plans.kpi_drill_through(enriched_table(spark, base))


def executive_reports(spark: SparkSession, base: str) -> DataFrame:
    """The seven standing reports, each written as a table of its own, in one frame."""
    reports = management_plans.executive_reports(enriched_table(spark, base))
    written = [written_table(spark, base, name.lower().replace(" ", "_"), lambda r=report: r)
               .select(F.lit(name).alias("report"), "measure", "item", "value") for name, report in reports.items()]
    return reduce(DataFrame.unionByName, written)


# Reports with a headline; the column that orders the monthly series.
HEADLINED = {"category_profit": None, "segment_profitability": None, "channel_profitability": None,
             "campaign_performance": None, "warehouse_performance": None, "courier_performance": None,
             "return_reason_costs": None, "order_status_funnel": None, "monthly_trend": "month",
             "profit_by_month_name": "month_no"}


def report_headlines(spark: SparkSession, base: str) -> DataFrame:
    """The best row of each business report, or its latest month against the one before."""
    return reduce(DataFrame.unionByName, [management_plans.headline(name, globals()[name](spark, base), period)
                                          for name, period in HEADLINED.items()])


def profit_forecast(spark: SparkSession, base: str) -> DataFrame:
    return management_plans.profit_forecast(enriched_table(spark, base))


# ---- data quality ------------------------------------------------------------------------

def feed_scan(spark: SparkSession, base: str) -> dq.FeedScan:
    """Counts, keys and repeated rows of the raw feed, from one scan."""
    return kept_result(spark, base, "feed_scan", lambda: dq.scan_feed(read_order_lines(spark, base)))


def missing_values_report(spark: SparkSession, base: str) -> DataFrame:
    return dq.missing_values_report(feed_scan(spark, base))


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    return dq.duplicate_report(feed_scan(spark, base))


def outlier_report(spark: SparkSession, base: str) -> DataFrame:
    return dq.outlier_report(enriched_table(spark, base))


def business_rule_report(spark: SparkSession, base: str) -> DataFrame:
    return dq.business_rule_report(enriched_table(spark, base))


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Score 0-100 with a grade; the four reports are written on the way."""
    feed = feed_scan(spark, base)
    enriched = enriched_table(spark, base)
    missing = written_table(spark, base, "missing_values_report", lambda: dq.missing_values_report(feed))
    written_table(spark, base, "duplicate_report", lambda: dq.duplicate_report(feed))
    outliers = written_table(spark, base, "outlier_report_unrounded",
                             lambda: dq.outlier_report(enriched, unrounded=True))
    written_table(spark, base, "outlier_report",
                  lambda: outliers.withColumn("outlier_pct", F.round(F.col("outlier_pct"), 4)))
    rules = written_table(spark, base, "business_rule_report", lambda: dq.business_rule_report(enriched))
    return dq.quality_score(dq.mean_missing_pct(feed), dq.duplicated_rows(feed), outliers, rules)


# ---- statistics --------------------------------------------------------------------------

def descriptive_stats(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.descriptive_stats(enriched_table(spark, base))


def profit_density_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.profit_density_histogram(enriched_table(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.correlation_matrix(enriched_table(spark, base))


def welch_ttest_repeat_vs_new(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.welch_ttest_repeat_vs_new(enriched_table(spark, base))


def anova_segment_profit(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.anova_segment_profit(enriched_table(spark, base))


def chi_square_category_returns(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.chi_square_category_returns(enriched_table(spark, base))


def monthly_profit_trend(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.monthly_profit_trend(enriched_table(spark, base))


def mean_confidence_interval(spark: SparkSession, base: str) -> DataFrame:
    return stat_plans.mean_confidence_interval(enriched_table(spark, base))


# ---- assistant question log --------------------------------------------------------------

def route_copilot_questions(spark: SparkSession, base: str) -> DataFrame:
    """Counts per intent; the per-question labels are written on the way."""
    log = read_copilot_log(spark, base)
    written_table(spark, base, "question_intents", lambda: copilot_plans.question_intents(log))
    return copilot_plans.route_copilot_questions(log)


def audit_generated_sql(spark: SparkSession, base: str) -> DataFrame:
    return copilot_plans.audit_generated_sql(read_copilot_log(spark, base))


def run_logged_sql(spark: SparkSession, base: str) -> DataFrame:
    """Run the valid statements of the assistant's log over the star schema, in a session
    that knows no other tables or files."""
    warehouse = spark.newSession()
    ensure_settings(warehouse)
    warehouse.conf.set("spark.sql.runSQLOnFiles", "false")
    for name, table in star_tables(warehouse, base).items():
        table.createOrReplaceTempView(name)
    wh.reporting_view(star_tables(warehouse, base, internal=True), register=True)
    outcomes = written_table(spark, base, "logged_sql_outcomes",
                             lambda: copilot_plans.run_logged_sql(read_copilot_log(spark, base), warehouse))
    return outcomes.select("generated_sql", "questions", "outcome", "result_rows")


def query_result_shaping(spark: SparkSession, base: str) -> DataFrame:
    """Daily question counts of the assistant log, shaped for display."""
    return report_plans.shape_for_display(copilot_plans.daily_question_counts(read_copilot_log(spark, base)))


# ---- planning: scenarios, promotions, bundles and stock ------------------------------------

def profit_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Profit per category under changed prices, fees and fulfilment."""
    version = input_version(spark, base)
    return scenario_plans.profit_scenarios(enriched_table(spark, base, version), current_lines_table(spark, base, version),
                                           read_category_rates(spark, base), read_state_tiers(spark, base))


def promotion_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, cost and return of every single promotion."""
    return mkt_plans.promotion_attribution(enriched_table(spark, base))


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products found in the same orders."""
    return basket_plans.bought_together(current_lines_table(spark, base))


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Units that every SKU, category and the shop will sell in the next four weeks."""
    return demand_plans.demand_forecast(current_lines_table(spark, base))


def stock_with_reorders(spark: SparkSession, base: str) -> DataFrame:
    """Each SKU's stock simulated day by day under the reorder rules."""
    return stock_plans.stock_with_reorders(current_lines_table(spark, base))


# ---- approximate dashboards and feed health ----------------------------------------------

def approx_customers_by_state(spark: SparkSession, base: str) -> DataFrame:
    return approx_plans.approx_customers_by_state(current_lines_table(spark, base))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_plans.approx_amount_quantiles(current_lines_table(spark, base))


def heavy_hitter_skus(spark: SparkSession, base: str) -> DataFrame:
    return approx_plans.heavy_hitter_skus(current_lines_table(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return feed_plans.late_arrival_report(read_order_lines(spark, base))


def restated_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """How each month's sales looked at the end of every later month."""
    return feed_plans.restated_monthly_sales(read_order_lines(spark, base))


def quarantine_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per failed check; quarantined and clean lines are written as tables of their own."""
    def checked():
        latest = cl.latest_versions(read_order_lines(spark, base))
        return latest.withColumn("failed_checks", feed_plans.failed_checks(F.col("order_date"), F.col("amount")))
    lines = written_table(spark, base, "checked_feed_lines", checked)
    failed = F.size("failed_checks") > 0
    written_table(spark, base, "clean_feed_lines",
                  lambda: cl.published_current_lines(cl.type_lines(lines.where(~failed))))
    quarantined = written_table(spark, base, "quarantined_feed_lines", lambda: lines.where(failed))
    return quarantined.select("row_index", F.explode("failed_checks").alias("c")).select("row_index", "c.*")


# ---- streams -----------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    root = table_path(spark, base, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_current_lines(spark: SparkSession, base: str) -> DataFrame:
    """Run the upsert stream over the feed until caught up; return the current table."""
    table, checkpoint = _stream_paths(spark, base, "stream_current_lines")
    query = stream_lines.run_current_lines_stream(spark, stream_lines.feed_stream(spark, base), table, checkpoint)
    query.awaitTermination()
    return stream_lines.read_current_table(spark, table).select(*stream_lines.STREAM_COLUMNS)


def daily_sales_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream that keeps the current lines; return their daily totals."""
    table, checkpoint = _stream_paths(spark, base, "daily_sales_stream")
    query = stream_lines.run_current_lines_stream(spark, stream_lines.feed_stream(spark, base), table, checkpoint)
    query.awaitTermination()
    return stream_lines.daily_totals(stream_lines.read_current_table(spark, table))


def live_customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream that keeps customer profiles until caught up; return the profiles."""
    state, checkpoint = _stream_paths(spark, base, "live_customer_profiles")
    stream_customers.run_profile_stream(stream_lines.feed_stream(spark, base), state, checkpoint).awaitTermination()
    return stream_customers.read_profiles(spark, state)


def copilot_intent_stream(spark: SparkSession, base: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, base, "copilot_intent_stream")
    query = stream_questions.run_intent_stream(stream_questions.log_stream(spark, base), table, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(table)


# ---- profit models -----------------------------------------------------------------------

_TRAINED: dict[tuple[str, str], tuple[str, str]] = {}


def _trained_model(spark: SparkSession, base: str):
    """Train once per application and input folder; the best pipeline, the baseline
    row, feature importances and residuals are written under the work folder."""
    version = input_version(spark, base)
    key = (spark.sparkContext.applicationId, f"{base}::{version}")
    root = f"{table_path(spark, base, 'profit_model')}-{version}"
    if key not in _TRAINED:
        enriched = enriched_table(spark, base)
        result = model_plans.train_and_compare(enriched)
        result.best_model.write().overwrite().save(f"{root}/pipeline")
        result.comparison.write.mode("overwrite").parquet(f"{root}/comparison")
        model_plans.baseline_row(model_plans.split(enriched)[0]).write.mode("overwrite").parquet(f"{root}/baseline")
        model_plans.feature_importance(result.best_model, model_plans.model_input(enriched)) \
            .write.mode("overwrite").parquet(f"{root}/feature_importance")
        model_plans.comparison_by_category(result.predictions, result.comparison, enriched) \
            .write.mode("overwrite").parquet(f"{root}/comparison_by_category")
        predictions = result.test_predictions.select("row_index", model_plans.TARGET, "prediction")
        predictions.withColumn("residual", F.col(model_plans.TARGET) - F.col("prediction")) \
            .write.mode("overwrite").parquet(f"{root}/residuals")
        model_plans.residual_histogram(predictions).write.mode("overwrite").parquet(f"{root}/residual_histogram")
        _TRAINED[key] = (root, result.best_name)
    return _TRAINED[key][0]


def train_profit_models(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{_trained_model(spark, base)}/comparison")


def profit_model_comparison_by_category(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{_trained_model(spark, base)}/comparison_by_category")


def model_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{_trained_model(spark, base)}/feature_importance")


def model_residuals(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{_trained_model(spark, base)}/residual_histogram")


def score_profit_what_if(spark: SparkSession, base: str) -> DataFrame:
    root = _trained_model(spark, base)
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(f"{root}/pipeline")
    return model_plans.what_if_scenarios(model, spark.read.parquet(f"{root}/baseline"))
