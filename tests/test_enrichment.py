"""Current lines and every enrichment column against plain SQL over the same files."""

import os

import pytest

from saleslens import jobs
from saleslens.operators import enrich as enrich_ops
from tests.helpers import duck_frame, mismatches

HERE = os.path.join(os.path.dirname(__file__), "..", "saleslens")
CURRENT_SQL = open(os.path.join(HERE, "sources", "current_lines.sql")).read()
ENRICHED_SQL = open(os.path.join(HERE, "operators", "enriched_lines.sql")).read()


def enriched_sql(select: str) -> str:
    return f"WITH current_lines AS ({CURRENT_SQL}), enriched AS ({ENRICHED_SQL}) {select}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_lines_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    actual = jobs.load_current_lines(spark, base).toPandas()
    expected = duck_frame(base, f"WITH current_lines AS ({CURRENT_SQL}) SELECT * FROM current_lines")
    assert len(actual) == len(expected)
    assert mismatches(actual, expected, "row_index", columns=list(actual.columns[1:])) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_lines_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    actual = jobs.enriched_table(spark, base).toPandas()
    expected = duck_frame(base, enriched_sql("SELECT * FROM enriched"))
    assert len(actual) == len(expected)
    assert mismatches(actual, expected, "row_index", tol=1e-9) == {}


def test_enrichment_keeps_every_line_once(spark, sf001):
    current = jobs.current_lines_table(spark, sf001)
    enriched = jobs.enriched_table(spark, sf001)
    assert enriched.count() == current.count() == enriched.select("row_index").distinct().count()


def test_run_summary_matches_sql(spark, sf001):
    actual = jobs.enrich_order_lines(spark, sf001).toPandas()
    expected = duck_frame(sf001, enriched_sql(
        "SELECT count(*) AS lines, sum(amount) AS total_revenue, sum(net_profit) AS total_net_profit, "
        "avg(profit_margin_pct) AS avg_profit_margin_pct, avg(return_probability) AS avg_return_probability, "
        "sum(profit_leakage) AS total_profit_leakage, count(DISTINCT customer_id) AS unique_customers, "
        "count(*) FILTER (WHERE customer_segment = 'Champion') AS champion_lines, "
        "sum(dead_stock_flag) AS dead_stock_lines FROM enriched"))
    actual["k"] = 1
    expected["k"] = 1
    assert mismatches(actual, expected, "k", tol=1e-9) == {}


def test_missing_generated_column_fails(spark, sf001):
    enriched = jobs.enriched_table(spark, sf001).drop("net_profit")
    with pytest.raises(ValueError):
        enrich_ops.run_summary(enriched)


def test_sku_profile_agrees_with_enriched_lines(spark, sf001):
    profile = jobs.sku_profile(spark, sf001).toPandas().set_index("sku")
    lines = jobs.enriched_table(spark, sf001).select(
        "sku", "safety_stock", "reorder_point", "reorder_quantity", "lifecycle_stage", "velocity_class", "abc_class",
        "xyz_class", "total_sold").distinct().toPandas()
    assert lines["sku"].is_unique  # every line of a SKU carries the same SKU figures
    lines = lines.set_index("sku")
    assert set(lines.index) == set(profile.index)
    for c in ["safety_stock", "reorder_point", "reorder_quantity", "lifecycle_stage", "velocity_class", "abc_class",
              "xyz_class", "total_sold"]:
        assert (profile.loc[lines.index, c] == lines[c]).all(), c


def test_salted_shuffle_joins_give_the_same_lines(spark, sf001):
    """The path a large table takes (keyed statistics too big to broadcast, hot keys
    salted) gives the same enriched lines as the plain-SQL version."""
    from saleslens.sources.tables import read_category_rates, read_state_tiers
    lines = jobs.current_lines_table(spark, sf001)
    out = enrich_ops.enrich(lines, read_category_rates(spark, sf001), read_state_tiers(spark, sf001),
                            stats_broadcast_bytes=0)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" in plan.lower() or "generate" in plan.lower()
    actual = out.toPandas()
    expected = duck_frame(sf001, enriched_sql("SELECT * FROM enriched"))
    assert len(actual) == len(expected)
    assert mismatches(actual, expected, "row_index", tol=1e-9) == {}
