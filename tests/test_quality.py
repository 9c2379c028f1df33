"""Data-quality reports on hand-made rows and against brute force in pandas."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.plans import quality as dq
from saleslens.sources.tables import read_order_lines

# made-up enriched-line values for the test
CLEAN = dict(qty=1, amount=100.0, shipping_cost=5.0, cogs=50.0, profit_margin_pct=10.0, return_probability=0.1,
             inventory_available=10, customer_id="C1", gross_profit=50.0, net_profit=10.0, delay_probability=0.1,
             stockout_probability=0.1, loyalty_score=50.0, campaign_roi=1.0, order_id="O1")
# one change per rule, each breaking only that rule
BREAKS = {1: dict(qty=0), 2: dict(amount=-1.0, cogs=-2.0, gross_profit=1.0, net_profit=0.0),
          3: dict(shipping_cost=-1.0), 4: dict(cogs=150.0, gross_profit=-50.0, net_profit=-60.0),
          5: dict(profit_margin_pct=150.0), 6: dict(return_probability=1.5), 7: dict(inventory_available=-1),
          8: dict(customer_id=None), 9: dict(gross_profit=60.0), 10: dict(net_profit=60.0),
          11: dict(delay_probability=1.2), 12: dict(stockout_probability=-0.1), 13: dict(loyalty_score=101.0),
          14: dict(campaign_roi=-101.0), 15: dict(order_id=None)}
SCHEMA = ("qty int, amount double, shipping_cost double, cogs double, profit_margin_pct double, "
          "return_probability double, inventory_available bigint, customer_id string, gross_profit double, "
          "net_profit double, delay_probability double, stockout_probability double, loyalty_score double, "
          "campaign_roi double, order_id string")


def test_each_rule_broken_once(spark):
    rows = [dict(CLEAN)] + [{**CLEAN, **b} for b in BREAKS.values()]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    out = dq.business_rule_report(df).toPandas().set_index("rule_no")
    assert list(out["status"]) == ["FAIL"] * 15
    assert list(out["failed_rows"]) == [1] * 15
    assert out.loc[1, "sample_values"] == "0"
    assert out.loc[8, "sample_values"] == "None"
    assert out.loc[13, "sample_values"] == "101.0"


def test_missing_column_skips_its_rule(spark):
    df = spark.createDataFrame([tuple(CLEAN.values())], SCHEMA).drop("campaign_roi")
    out = dq.business_rule_report(df).toPandas().set_index("rule_no")
    assert out.loc[14, "status"] == "SKIP"
    assert out.loc[14, "sample_values"] == "None"
    assert (out.drop(index=14)["status"] == "PASS").all()


def test_missing_values_match_pandas(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = read_order_lines(spark, base)
    out = dq.missing_values_report(dq.scan_feed(raw)).toPandas().set_index("column_name")
    pdf = raw.toPandas()
    for c in pdf.columns:
        assert out.loc[c, "missing_count"] == pdf[c].isna().sum()
        assert out.loc[c, "missing_pct"] == pytest.approx(round(100 * pdf[c].isna().mean(), 4))
    assert out.loc["row_index", "data_type"] == "Numeric"
    assert out.loc["ingested_at", "data_type"] == "DateTime"
    assert out.loc["order_date", "data_type"] == "Categorical"  # junk text among the dates


def test_text_dates_are_labelled_datetime(spark):
    df = spark.createDataFrame([("2024-01-05", "x"), ("01-06-24", "y"), (None, None)], "d string, s string")
    out = dq.missing_values_report(dq.scan_feed(df)).toPandas().set_index("column_name")
    assert out.loc["d", "data_type"] == "DateTime"
    assert out.loc["s", "data_type"] == "Categorical"
    assert out.loc["s", "recommendation"] == "Keep"


def test_duplicate_report_matches_pandas(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = read_order_lines(spark, base)
    out = dq.duplicate_report(dq.scan_feed(raw)).toPandas().set_index("duplicate_type")
    pdf = raw.toPandas()
    ids = pdf["order_id"].dropna()
    rep = ids[ids.duplicated(keep=False)]
    assert out.loc["Duplicate Order IDs", "count"] == len(rep)
    assert out.loc["Duplicate Order IDs", "sample_values"] == " | ".join(sorted(rep.unique())[:5])
    dup_rows = pdf[pdf.astype(str).duplicated(keep=False)]
    assert out.loc["Duplicate Rows (All Columns)", "count"] == len(dup_rows)
    assert out.loc["Duplicate Rows (All Columns)", "sample_values"] == \
        " | ".join(str(v) for v in sorted(dup_rows["row_index"].unique())[:5])
    skus = pdf["sku"].value_counts()
    assert out.loc["Duplicate SKUs", "count"] == (skus > 1).sum()


@pytest.mark.parametrize("code", [None, "row_index % 3", "1"])
def test_repeated_rows_are_compared_whole(spark, data_root, code):
    """Codes that unlike rows share change nothing."""
    raw = read_order_lines(spark, os.path.join(data_root, "odd"))
    scan = dq.scan_feed(raw, code and F.expr(code).cast("long"))
    expected = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    assert sorted(map(str, scan.repeated.collect())) == sorted(map(str, expected.collect())) != []
    assert set(scan.keys.columns) == {"code", "order_id", "sku", "customer_key"}


def test_swapped_nulls_are_no_copies(spark):
    rows = [("a", None), (None, "a"), ("b", None), ("b", None), (None, None)]
    scan = dq.scan_feed(spark.createDataFrame(rows, "x string, y string"))
    assert [tuple(r) for r in scan.repeated.collect()] == [("b", None, 2)]


def test_outlier_report_matches_pandas(spark, sf001):
    enriched = jobs.enriched_table(spark, sf001)
    out = dq.outlier_report(enriched).toPandas().set_index(["column_name", "method"])
    pdf = enriched.select(*dq.OUTLIER_COLUMNS).toPandas().astype(float)
    n = len(pdf)
    for c in dq.OUTLIER_COLUMNS:
        x = pdf[c].dropna()
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        iqr = ((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum()
        sd = x.std(ddof=0)
        z = ((x - x.mean()).abs() / sd > 3).sum() if sd > 0 else 0
        assert out.loc[(c, "IQR"), "outlier_count"] == iqr
        assert out.loc[(c, "Z-Score"), "outlier_count"] == z
        assert out.loc[(c, "IQR"), "outlier_pct"] == pytest.approx(round(100 * iqr / n, 4))


def test_absent_column_gives_zero_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "amount double")
    out = dq.outlier_report(df).toPandas().set_index(["column_name", "method"])
    assert out.loc[("cogs", "IQR"), "outlier_count"] == 0
    assert out.loc[("cogs", "Z-Score"), "outlier_pct"] == 0.0


def test_score_components_and_grade(spark, sf001):
    out = jobs.data_quality_report(spark, sf001).toPandas().iloc[0]
    parts = ["missing_score", "duplicate_score", "outlier_score", "validation_score"]
    assert all(0 <= out[p] <= 25 for p in parts)
    assert out["total_score"] == pytest.approx(sum(out[p] for p in parts))
    grade = "Excellent" if out["total_score"] >= 90 else "Good" if out["total_score"] >= 75 else \
        "Fair" if out["total_score"] >= 50 else "Poor"
    assert out["grade"] == grade
    raw = read_order_lines(spark, sf001).toPandas()
    d = raw.astype(str).duplicated(keep=False).sum()
    assert out["duplicate_score"] == pytest.approx(round(25 * (1 - min(d / len(raw), 1)), 4))
    m = np.mean([100 * raw[c].isna().mean() for c in raw.columns])
    assert out["missing_score"] == pytest.approx(round(25 * (1 - min(m / 100, 1)), 4))
