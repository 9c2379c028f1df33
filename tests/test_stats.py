"""Statistical reports against direct computations in numpy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from saleslens import jobs
from saleslens.functions import distributions as dist
from saleslens.plans import stats


def test_distribution_functions_known_values():
    assert dist.t_two_sided(2.0, 10) == pytest.approx(0.0733880348, abs=1e-9)
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.2281388520, abs=1e-8)
    assert dist.chi2_sf(3.841458821, 1) == pytest.approx(0.05, abs=1e-8)
    assert dist.f_sf(3.098391212, 3, 20) == pytest.approx(0.05, abs=1e-8)


def test_descriptive_stats_match_pandas(spark, sf001):
    enriched = jobs.enriched_table(spark, sf001)
    out = stats.descriptive_stats(enriched).toPandas().set_index("metric")
    pdf = enriched.select(*stats.DESCRIBED_METRICS).toPandas().astype(float)
    for m in stats.DESCRIBED_METRICS:
        x = pdf[m].dropna()
        row = out.loc[m]
        assert row["count"] == len(x)
        for name, want in [("mean", x.mean()), ("std", x.std()), ("p25", x.quantile(0.25)),
                           ("p50", x.median()), ("p75", x.quantile(0.75)), ("skew", x.skew()),
                           ("kurtosis", x.kurt()), ("cv", 100 * x.std() / x.mean())]:
            assert row[name] == pytest.approx(round(want, 3), abs=1.1e-3), (m, name)


def test_welch_and_anova_match_direct_formulas(spark, sf001):
    enriched = jobs.enriched_table(spark, sf001)
    pdf = enriched.select("net_profit", "repeat_customer_flag", "customer_segment").toPandas()
    a = pdf.loc[pdf.repeat_customer_flag == 1, "net_profit"]
    b = pdf.loc[pdf.repeat_customer_flag == 0, "net_profit"]
    t = (a.mean() - b.mean()) / math.sqrt(a.var() / len(a) + b.var() / len(b))
    w = stats.welch_ttest_repeat_vs_new(enriched).toPandas().iloc[0]
    assert w["t_stat"] == pytest.approx(round(t, 4), abs=1e-4)
    assert w["significant"] == (w["p_value"] < 0.05)
    groups = [g["net_profit"].values for _, g in pdf.groupby("customer_segment")]
    grand = pdf["net_profit"].mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(pdf)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    out = stats.anova_segment_profit(enriched).toPandas().iloc[0]
    assert out["f_stat"] == pytest.approx(round(f, 4), abs=1e-4)
    means = pdf.groupby("customer_segment")["net_profit"].mean()
    assert out["best_segment"] == means.idxmax() and out["worst_segment"] == means.idxmin()


def _chi2_brute(table: pd.DataFrame, yates: bool) -> float:
    obs = table.values.astype(float)
    exp = np.outer(obs.sum(1), obs.sum(0)) / obs.sum()
    d = np.abs(obs - exp)
    if yates:
        d = np.maximum(d - 0.5, 0)
    return float((d ** 2 / exp).sum())


# made-up contingency tables for the test
@pytest.mark.parametrize("cells,yates", [
    ({("A", "r1"): 10, ("A", "r2"): 20, ("B", "r1"): 30, ("B", "r2"): 5}, True),
    ({("A", "r1"): 12, ("A", "r2"): 3, ("B", "r1"): 7, ("B", "r3"): 9, ("C", "r2"): 4, ("C", "r3"): 11}, False),
])
def test_chi_square_matches_brute_force(spark, cells, yates):
    rows = [(cat, reason, 10.0) for (cat, reason), n in cells.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "category string, return_reason string, refund_amount double")
    out = stats.chi_square_category_returns(df).toPandas().iloc[0]
    table = pd.Series(cells).unstack(fill_value=0)
    assert out["chi2_stat"] == pytest.approx(round(_chi2_brute(table, yates), 4), abs=1e-4)
    assert out["degrees_of_freedom"] == (table.shape[0] - 1) * (table.shape[1] - 1)


def test_monthly_trend_and_intervals(spark, sf001):
    enriched = jobs.enriched_table(spark, sf001)
    trend = stats.monthly_profit_trend(enriched).toPandas().sort_values("month_num")
    slope, intercept = np.polyfit(trend["month_num"], trend["net_profit"], 1)
    assert trend["slope"].iloc[0] == pytest.approx(round(slope, 2), abs=0.011)
    assert np.allclose(trend["fitted"], intercept + slope * trend["month_num"])
    ci = stats.mean_confidence_interval(enriched).toPandas().set_index("group_name")
    x = enriched.select("net_profit").toPandas()["net_profit"]
    half = dist.t_quantile(0.975, len(x) - 1) * x.std() / math.sqrt(len(x))
    assert ci.loc["all", "lower"] == pytest.approx(round(x.mean() - half, 2), abs=0.011)
    assert ci.loc["all", "upper"] == pytest.approx(round(x.mean() + half, 2), abs=0.011)


def test_correlation_is_symmetric_with_unit_diagonal(spark, sf001):
    out = stats.correlation_matrix(jobs.enriched_table(spark, sf001)).toPandas()
    assert len(out) == 81
    m = out.pivot(index="metric_a", columns="metric_b", values="r")
    assert np.allclose(m.values, m.values.T, equal_nan=True)
    assert all(v == 1.0 or pd.isna(v) for v in np.diag(m.values))


def test_density_histogram_integrates_to_one(spark, sf001):
    out = stats.profit_density_histogram(jobs.enriched_table(spark, sf001)).toPandas()
    assert len(out) == 60
    assert (out["density"] * (out["bin_high"] - out["bin_low"])).sum() == pytest.approx(1.0)
