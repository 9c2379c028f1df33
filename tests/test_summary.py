"""The line summary that the additive reports are rolled up from."""

import datetime as dt

import pytest

from saleslens import jobs
from saleslens.plans import summary as s
from saleslens.plans.returns import return_reason_costs

SCHEMA = ", ".join(["sale_date date", *[f"{c} {'int' if c == 'repeat_customer_flag' else 'string'}" for c in s.DIMENSIONS],
                    *[f"{c} double" for c in dict.fromkeys(s.AMOUNTS + s.AVERAGED)]])
ROLLED_UP = ["pnl_decomposition", "pnl_bridge", "leakage_by_driver", "category_profit", "category_pareto", "monthly_trend",
             "segment_profitability", "channel_profitability", "repeat_vs_new", "month_segment_orders", "category_performance",
             "return_vs_contribution", "warehouse_performance", "stockout_risk_by_category", "campaign_performance",
             "channel_marketing", "return_reason_costs", "courier_performance", "return_cost_by_category", "order_status_funnel"]


def lines(spark, rows):
    """Enriched lines with the given columns; all others are null."""
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMA)


@pytest.mark.parametrize("name", ROLLED_UP)
def test_reports_do_not_read_the_lines(spark, sf0001, name):
    files = getattr(jobs, name)(spark, sf0001).inputFiles()
    assert files and all("line_summary" in f for f in files)
