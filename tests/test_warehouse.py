"""Star schema laws, dashboard labels, approximate dashboards and feed lateness."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.plans import reports
from saleslens.plans import warehouse as wh
from saleslens.sources.tables import read_order_lines
from tests.helpers import mismatches


def test_star_schema_keys_and_counts(spark, sf001):
    counts = jobs.build_star_schema(spark, sf001).toPandas().set_index("table_name")["row_count"]
    enriched = jobs.enriched_table(spark, sf001)
    assert counts["fact_sales"] == enriched.where(F.col("sale_date").isNotNull()).count()
    assert counts["dim_product"] == enriched.select("sku").distinct().count()
    checks = jobs.key_checks(spark, sf001).toPandas()
    assert len(checks) == 15 and checks["passed"].all()
    assert jobs.reporting_view(spark, sf001).count() == counts["fact_sales"]


def test_fact_measures_are_the_lines_rounded(spark, sf001):
    fact = jobs.fact_sales(spark, sf001).toPandas().set_index("row_index")
    lines = jobs.enriched_table(spark, sf001).where(F.col("sale_date").isNotNull()).toPandas().set_index("row_index")
    assert (fact["revenue"].astype(float) == lines.loc[fact.index, "amount"].astype(float)).all()
    assert np.allclose(fact["delay_probability"].astype(float),
                       lines.loc[fact.index, "delay_probability"].round(2), atol=0.0051)


def test_key_checks_find_orphans_and_duplicates(spark):
    fact = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "sales_id long, date_id int")
    tables = {n: spark.createDataFrame([(1,), (1,), (2,)], f"{wh.PRIMARY_KEYS[n]} long") for n in wh.DIMENSIONS}
    for n in wh.DIMENSIONS:
        if n != "dim_date":
            fact = fact.withColumn(wh.PRIMARY_KEYS[n], F.lit(2).cast("long"))
    tables["fact_sales"] = fact
    out = wh.key_checks(tables).toPandas().set_index(["check", "table_name", "key_column"])
    assert out.loc[("pk", "dim_date", "date_id"), "bad_rows"] == 2
    assert out.loc[("fk", "fact_sales", "date_id"), "bad_rows"] == 2
    assert out.loc[("fk", "fact_sales", "product_id"), "bad_rows"] == 0


def test_layer_reconciliation_laws(spark, sf001):
    out = jobs.layer_reconciliation(spark, sf001).toPandas().set_index("layer")
    assert out.loc["current", "rows"] == out.loc["enriched", "rows"]
    assert out.loc["fact", "rows"] == jobs.enriched_table(spark, sf001).where(F.col("sale_date").isNotNull()).count()


@pytest.mark.parametrize("value,label", [
    (78598985.21, "₹7.86 Cr"), (10000000.00, "₹100.00 Lakh"), (150000.0, "₹1.50 Lakh"), (100000.0, "₹100.0K"),
    (1234.56, "₹1.2K"), (999.5, "1,000"), (1000.0, "1,000"), (-2158539.66, "-2,158,540"), (0.0, "0"),
])
def test_kpi_labels(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double").select(F.col("v").cast("decimal(25,2)").alias("v"))
    assert df.select(reports.kpi_label(F.col("v"))).collect()[0][0] == label


def test_approximate_dashboards_within_bounds(spark, sf001):
    lines = jobs.current_lines_table(spark, sf001)
    from saleslens.operators.customer import with_customer_key
    exact = with_customer_key(lines).withColumn("state", F.upper(F.trim("ship_state"))).groupBy("state").agg(
        F.countDistinct("customer_id").alias("c"), F.countDistinct("order_id").alias("o")).toPandas()
    est = jobs.approx_customers_by_state(spark, sf001).toPandas()
    m = est.merge(exact, on="state", how="outer")
    assert len(m) == len(est) == len(exact)
    assert ((m["customers_est"] - m["c"]).abs() <= 0.05 * m["c"]).all()
    assert ((m["orders_est"] - m["o"]).abs() <= 0.05 * m["o"]).all()
    q = jobs.approx_amount_quantiles(spark, sf001).toPandas().set_index("category")
    pdf = lines.where(F.col("amount") > 0).select("category", F.col("amount").cast("double")).toPandas()
    for cat, g in pdf.groupby("category"):
        x = np.sort(g["amount"].values)
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = np.searchsorted(x, q.loc[cat, col], side="left")
            hi = np.searchsorted(x, q.loc[cat, col], side="right")
            target = p * len(x)
            assert lo - 0.01 * len(x) - 1 <= target <= hi + 0.01 * len(x) + 1
        assert q.loc[cat, "lines"] == len(x)


def test_heavy_hitters(spark, sf001):
    out = jobs.heavy_hitter_skus(spark, sf001).toPandas()
    cur = jobs.current_lines_table(spark, sf001).toPandas()
    valid = cur[~cur["status"].fillna("").str.startswith("Cancelled") & ~cur["status"].fillna("").str.contains("Return")]
    units = valid.groupby("sku")["qty"].sum()
    total = units.sum()
    assert len(out) <= 20
    assert set(units[units >= 0.01 * total].index) <= set(out["sku"])
    assert (out["units_est"] >= 0.005 * total).all()


def test_late_arrival_report_matches_pandas(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = read_order_lines(spark, base)
    out = jobs.late_arrival_report(spark, base).toPandas()
    pdf = raw.withColumn("_sale", F.try_to_date(F.col("order_date"), "MM-dd-yy")).toPandas()
    pdf["ingested_at"] = pd.to_datetime(pdf["ingested_at"]).dt.tz_localize(None)
    first = pdf.groupby("row_index")["ingested_at"].transform("min")
    dated = pdf[pdf["_sale"].notna()].copy()
    first = first[dated.index]
    key_cols = [c for c in raw.columns]
    dup = dated.astype(str).duplicated(subset=key_cols, keep="first")
    sale = pd.to_datetime(dated["_sale"])
    delay = ((dated["ingested_at"] - sale).dt.total_seconds() // 86400).astype(int)
    band = np.select([delay <= 1, delay <= 7, delay <= 30], ["0-1", "2-7", "8-30"], "31+")
    kind = np.where(dup, "copy", np.where(dated["ingested_at"] > first, "correction", "first"))
    week = (sale - pd.to_timedelta(sale.dt.weekday, unit="D")).dt.date
    expected = pd.DataFrame({"week_start": week, "band": band, "kind": kind}).groupby(
        ["week_start", "band", "kind"]).size().rename("rows").reset_index()
    assert mismatches(out, expected, ["week_start", "band", "kind"]) == {}


def test_catalog_profile_laws(spark, sf001):
    out = jobs.catalog_profile(spark, sf001).toPandas()
    tables = jobs.star_tables(spark, sf001)
    assert len(out) == sum(len(t.columns) for t in tables.values())
    assert (out.groupby("table_name")["is_primary_key"].sum() == 1).all()
    assert out.loc[out["is_foreign_key"], "table_name"].eq("fact_sales").all()
    assert out["is_foreign_key"].sum() == 7
    counts = out.groupby("table_name")["row_count"].first()
    assert counts["fact_sales"] == tables["fact_sales"].count()
    types = out.set_index(["table_name", "column_name"])["data_type"]
    assert types[("fact_sales", "revenue")] == "decimal(15,2)" and types[("dim_date", "date_id")] == "int"
