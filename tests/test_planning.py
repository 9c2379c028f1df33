"""Scenarios, stock simulation and restated months against plain recomputations."""

import datetime
import os

import numpy as np
import pytest

from saleslens import jobs
from saleslens.plans import sql
from saleslens.plans.stock import simulate
from tests.helpers import duck_connection, mismatches

# What each scenario changes, as replacements in the current lines and in the rates.
CHANGES = {
    "base": ("", ""),
    "price_up_5": ("REPLACE (round(amount * 1.05, 2)::DECIMAL(12,2) AS amount)", ""),
    "platform_fulfilment": ("REPLACE ('Platform' AS fulfilment)", ""),
    "no_promotions": ("REPLACE (NULL::VARCHAR AS promotion_ids)", ""),
    "commission_up_2": ("", "REPLACE (round(commission + 0.02, 6) AS commission)"),
    "returns_down_20": ("", "REPLACE (round(return_rate * 0.8, 6) AS return_rate)"),
}


def test_scenarios_match_the_enrichment_of_changed_inputs(spark, sf0001):
    found = jobs.profit_scenarios(spark, sf0001).toPandas()
    assert set(found["scenario"]) == set(CHANGES)
    assert (found.loc[found["scenario"] == "base", "delta"] == 0).all()
    for name, (lines, rates) in CHANGES.items():
        con = duck_connection(sf0001)
        con.execute(f"CREATE TABLE changed AS SELECT * {rates} FROM category_rates")
        con.execute("CREATE OR REPLACE VIEW category_rates AS SELECT * FROM changed")
        expected = con.execute(
            f"WITH current_lines AS (SELECT * {lines} FROM ({sql.CURRENT_LINES_SQL})), enriched AS ({sql.ENRICHED_LINES_SQL}) "
            "SELECT category, sum(amount)::DOUBLE AS revenue, sum(net_profit)::DOUBLE AS net_profit FROM enriched GROUP BY 1").fetchdf()
        assert mismatches(found[found["scenario"] == name], expected, "category", tol=1e-6) == {}, name


def test_simulated_days_by_hand():
    # opens with 6, is empty from day 2 to day 7; orders of days 1 and 2 arrive on days 8 and 9, that of day 8 too late
    demand = np.array([[0, 3, 5, 0, 0, 0, 0, 0, 1, 0, 0]])
    found = {k: int(v[0]) for k, v in simulate(demand, np.array([3]), np.array([2])).items()}
    assert found == {"reorders": 3, "units_sold": 7, "units_lost": 2, "stockout_days": 6, "closing_stock": 3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_matches_one_sku_at_a_time(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = jobs.current_lines_table(spark, base).toPandas()
    policy = jobs.sku_profile(spark, base).toPandas().set_index("sku")
    dates = [d for d in lines["sale_date"] if d is not None]
    status = lines["status"].fillna("")
    valid = lines[~status.str.startswith("Cancelled") & ~status.str.contains("Return", regex=False)]
    demand = {key: max(int(units), 0) for key, units in valid.groupby(["sku", "sale_date"])["qty"].sum().items()}
    found = jobs.stock_with_reorders(spark, base).toPandas().set_index("sku")
    assert sorted(found.index) == sorted(lines["sku"].unique())
    for sku, row in found.iterrows():
        point, quantity = int(policy.loc[sku, "reorder_point"]), int(policy.loc[sku, "reorder_quantity"])
        stock, orders, sold, lost, empty = 3 * quantity, [], 0, 0, 0
        day = min(dates)
        while day <= max(dates):
            stock += quantity * sum(o + datetime.timedelta(days=7) == day for o in orders)
            wanted = demand.get((sku, day), 0)
            served = min(stock, wanted)
            stock, sold, lost = stock - served, sold + served, lost + wanted - served
            if stock + quantity * sum(o + datetime.timedelta(days=7) > day for o in orders) <= point:
                orders.append(day)
            empty += stock == 0
            day += datetime.timedelta(days=1)
        assert row.tolist() == [len(orders), sold, lost, empty, stock], sku


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_months_match_the_feed_cut_at_each_month_end(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = jobs.restated_monthly_sales(spark, base).toPandas()
    con = duck_connection(base)
    con.execute("CREATE TABLE feed AS SELECT * FROM order_lines")
    months = con.execute("SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH)) "
                         "FROM feed").fetchall()
    before, expected = {}, []
    for (month,) in months:
        con.execute(f"CREATE OR REPLACE VIEW order_lines AS SELECT * FROM feed WHERE date_trunc('month', ingested_at) <= '{month}'")
        rows = con.execute(sql.over_current(
            "SELECT strftime(sale_date, '%Y-%m'), count(*), sum(amount), coalesce(sum(amount) FILTER (WHERE NOT coalesce("
            "starts_with(status, 'Cancelled') OR contains(status, 'Return'), false)), 0) FROM current_lines "
            "WHERE sale_date IS NOT NULL GROUP BY 1")).fetchall()
        expected += [(f"{month:%Y-%m}", sale, n, revenue, kept, kept - before.get(sale, 0)) for sale, n, revenue, kept in rows]
        before = {row[0]: row[3] for row in rows}
    assert sorted(found.itertuples(index=False, name=None)) == sorted(expected)


def test_demand_forecast_adds_up_and_is_as_good_as_the_average(spark, sf001):
    found = jobs.demand_forecast(spark, sf001).toPandas()
    assert (found.groupby(["category", "sku"], dropna=False)["week"].apply(sorted).map(tuple) == tuple(range(-3, 5))).all()
    assert ((found["low"] <= found["forecast"]) & (found["forecast"] <= found["high"])).all()
    skus, shop = found[found["sku"].notna()], found[found["category"].isna()].set_index("week")
    categories = found[found["sku"].isna() & found["category"].notna()].set_index(["category", "week"])
    assert np.allclose(skus.groupby(["category", "week"])["forecast"].sum().sort_index(), categories["forecast"].sort_index())
    assert np.allclose(categories.groupby("week")["forecast"].sum(), shop["forecast"].sort_index())
    lines = jobs.current_lines_table(spark, sf001).toPandas()
    status = lines["status"].fillna("")
    sold = lines[~status.str.startswith("Cancelled") & ~status.str.contains("Return", regex=False) & lines["sale_date"].notna()]
    start = shop["week_start"][-3]
    assert max(sold["sale_date"]) - start == datetime.timedelta(days=27)
    assert shop["actual"][[-3, -2, -1, 0]].sum() == sold.loc[sold["sale_date"] >= start, "qty"].sum()
    before = sold[sold["sale_date"] < start]
    weeks = ((start - min(before["sale_date"])).days) / 7
    average = (before.groupby(["category", "sku"])["qty"].sum() / weeks).rename("average").reset_index()
    tested = skus[skus["week"] <= 0].merge(average, on=["category", "sku"], how="left").fillna({"average": 0.0})
    ours, plain = ((tested["actual"] - tested[c]).abs().sum() for c in ("forecast", "average"))
    assert ours <= 1.1 * plain


def test_demand_forecast_without_history(spark, sf0001):
    lines = jobs.current_lines_table(spark, sf0001)
    assert jobs.demand_plans.demand_forecast(lines.limit(0)).count() == 0
    one = jobs.demand_plans.demand_forecast(lines.where("status LIKE 'Shipped' AND sale_date IS NOT NULL").limit(1)).collect()
    assert len(one) == 24 and all(r.forecast == 0 for r in one)
