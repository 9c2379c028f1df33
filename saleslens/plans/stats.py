"""Statistical reports: descriptive statistics, density histogram, correlations,
Welch t-test, one-way ANOVA, chi-square independence, monthly trend and
confidence intervals.

Spark reduces the lines to sums per group; the few resulting numbers go
through the distribution functions in a pandas UDF on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.functions import distributions as dist
from saleslens.functions.numeric import normal_pdf
from saleslens.operators.ordering import column_quantiles
from saleslens.plans.common import complete_months, msum
from saleslens.plans.inventory import equal_width_histogram

DESCRIBED_METRICS = ["amount", "net_profit", "profit_margin_pct", "estimated_clv", "campaign_roi",
                     "return_probability", "inventory_turnover", "shipping_cost"]
CORRELATED_METRICS = ["amount", "net_profit", "estimated_clv", "campaign_roi", "shipping_cost",
                      "return_probability", "inventory_turnover", "platform_commission", "discount_cost"]
ALPHA = 0.05


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small result frame from values computed on a few aggregated rows."""
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def _r(x, places):
    return None if x is None else round(float(x), places)


def descriptive_stats(enriched: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, quartiles, extremes, bias-corrected skewness and
    excess kurtosis, and coefficient of variation per metric (rounded to 3 places)."""
    metrics = metrics or DESCRIBED_METRICS
    out = column_quantiles(enriched, metrics, [0.25, 0.5, 0.75], ["p25", "p50", "p75"], "metric", measures={
        "n": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max, "g1": F.skewness, "g2": F.kurtosis})
    n = F.col("n").cast("double")
    skew = F.when(n > 2, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * F.col("g2") + 6))

    def r3(c):
        return F.round(c, 3)

    return out.select("metric", F.col("n").alias("count"), r3(F.col("mean")).alias("mean"),
                      r3(F.col("std")).alias("std"), r3(F.col("min")).alias("min"), r3(F.col("p25")).alias("p25"),
                      r3(F.col("p50")).alias("p50"), r3(F.col("p75")).alias("p75"), r3(F.col("max")).alias("max"),
                      r3(skew).alias("skew"), r3(kurt).alias("kurtosis"),
                      r3(F.lit(100.0) * F.col("std") / F.nullif(F.col("mean"), F.lit(0.0))).alias("cv"))


def profit_density_histogram(enriched: DataFrame, bins: int = 60) -> DataFrame:
    """Density of line net profit in equal bins with the fitted normal density at each centre."""
    hist = equal_width_histogram(enriched, "net_profit", bins)
    fit = enriched.agg(F.count("net_profit").alias("n"), F.avg("net_profit").alias("mu"),
                       F.stddev_samp("net_profit").alias("sd"))
    f = fit.select(F.struct("n", "mu", "sd").alias("s")).scalar()
    width = F.col("bin_high") - F.col("bin_low")
    centre = (F.col("bin_low") + F.col("bin_high")) / 2
    return hist.select("bin", "bin_low", "bin_high", "lines",
                       (F.col("lines") / (f["n"] * width)).alias("density"),
                       normal_pdf(centre, f["mu"], f["sd"]).alias("normal_density"))


def correlation_matrix(enriched: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair over lines where both values are present."""
    metrics = metrics or CORRELATED_METRICS
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i:]]
    row = enriched.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}")
                         for a, b in pairs])
    cells = []
    for a, b in pairs:
        r = F.round(F.col(f"{a}__{b}"), 3)
        r = F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)
        cells.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), r.alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("metric_a"), F.lit(a).alias("metric_b"), r.alias("r")))
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def welch_ttest_repeat_vs_new(enriched: DataFrame) -> DataFrame:
    """Welch t-test of line net profit, repeat against new customers."""
    data = enriched.where(F.col("net_profit").isNotNull())
    rep, new = F.col("repeat_customer_flag") == 1, F.col("repeat_customer_flag") == 0
    g = data.agg(
        F.count(F.when(rep, F.lit(1))).alias("n1"), F.avg(F.when(rep, F.col("net_profit"))).alias("m1"),
        F.var_samp(F.when(rep, F.col("net_profit"))).alias("v1"),
        F.count(F.when(new, F.lit(1))).alias("n2"), F.avg(F.when(new, F.col("net_profit"))).alias("m2"),
        F.var_samp(F.when(new, F.col("net_profit"))).alias("v2")).collect()[0]
    t = p = None
    if g["n1"] >= 2 and g["n2"] >= 2:
        se1, se2 = g["v1"] / g["n1"], g["v2"] / g["n2"]
        if se1 + se2 > 0:
            t = (g["m1"] - g["m2"]) / (se1 + se2) ** 0.5
            df = (se1 + se2) ** 2 / (se1 ** 2 / (g["n1"] - 1) + se2 ** 2 / (g["n2"] - 1))
            p = dist.t_two_sided(t, df)
    gap = None if g["m1"] is None or g["m2"] is None else g["m1"] - g["m2"]
    row = {"repeat_mean": g["m1"], "new_mean": g["m2"], "profit_gap": gap, "t_stat": _r(t, 4),
           "p_value": _r(p, 6), "significant": None if p is None else round(p, 6) < ALPHA}
    return _rows(enriched.sparkSession, [row], "repeat_mean double, new_mean double, profit_gap double, "
                 "t_stat double, p_value double, significant boolean")


def anova_segment_profit(enriched: DataFrame) -> DataFrame:
    """One-way ANOVA of line net profit across customer segments."""
    data = enriched.where(F.col("net_profit").isNotNull() & F.col("customer_segment").isNotNull())
    # one row per segment: a handful of rows
    groups = data.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("net_profit").alias("m"),
        F.coalesce(F.var_samp("net_profit"), F.lit(0.0)).alias("v")).collect()
    k = len(groups)
    n = sum(g["n"] for g in groups)
    f = p = None
    best = worst = gap = None
    means = {g["customer_segment"]: g["m"] for g in groups}
    if k >= 2:
        grand = sum(g["n"] * g["m"] for g in groups) / n
        ssb = sum(g["n"] * (g["m"] - grand) ** 2 for g in groups)
        ssw = sum((g["n"] - 1) * g["v"] for g in groups)
        if n > k and ssw > 0:
            f = (ssb / (k - 1)) / (ssw / (n - k))
            p = dist.f_sf(f, k - 1, n - k)
        ordered = sorted(groups, key=lambda g: (-g["m"], g["customer_segment"]))
        best = ordered[0]["customer_segment"]
        worst = sorted(groups, key=lambda g: (g["m"], g["customer_segment"]))[0]["customer_segment"]
        gap = means[best] - means[worst]
    row = {"f_stat": _r(f, 4), "p_value": _r(p, 6), "significant": None if p is None else round(p, 6) < ALPHA,
           "best_segment": best, "worst_segment": worst, "segment_gap": gap, "segment_means": means}
    return _rows(enriched.sparkSession, [row], "f_stat double, p_value double, significant boolean, "
                 "best_segment string, worst_segment string, segment_gap double, "
                 "segment_means map<string,double>")


def chi_square_category_returns(enriched: DataFrame) -> DataFrame:
    """Chi-square test of category against return reason (Yates correction on 2x2)."""
    data = enriched.where((F.col("refund_amount") > 0) & F.col("category").isNotNull()
                          & F.col("return_reason").isNotNull())
    cells = data.groupBy("category", "return_reason").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("category").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("return_reason").agg(F.sum("o").alias("c"))
    shape = rows.agg(F.count(F.lit(1)).alias("nr"), F.sum(1.0 / F.col("r")).alias("inv_r"),
                     F.sum("r").alias("n")).collect()[0]
    shape_c = cols.agg(F.count(F.lit(1)).alias("nc"), F.sum(1.0 / F.col("c")).alias("inv_c")).collect()[0]
    dof = (shape["nr"] - 1) * (shape_c["nc"] - 1) if shape["nr"] else 0
    chi2 = p = None
    if dof > 0:
        n = float(shape["n"])
        # one row per category and per reason: small broadcast sides
        observed = cells.join(F.broadcast(rows), "category").join(F.broadcast(cols), "return_reason") \
            .withColumn("e", F.col("r") * F.col("c") / F.lit(n))
        s = observed.agg(F.sum((F.col("o") - F.col("e")) ** 2 / F.col("e")).alias("a"), F.sum("e").alias("se"),
                         F.max(F.abs(F.col("o") - F.col("e"))).alias("d")).collect()[0]
        if dof == 1:
            # in a 2x2 table |O - E| is the same in every cell, present or not
            chi2 = max(s["d"] - 0.5, 0.0) ** 2 * n * shape["inv_r"] * shape_c["inv_c"]
        else:
            # cells that never occur contribute their expected count
            chi2 = s["a"] + (n - s["se"])
        p = dist.chi2_sf(chi2, dof)
    row = {"chi2_stat": _r(chi2, 4), "degrees_of_freedom": int(dof), "p_value": _r(p, 6),
           "significant": None if p is None else round(p, 6) < ALPHA}
    return _rows(enriched.sparkSession, [row], "chi2_stat double, degrees_of_freedom int, p_value double, "
                 "significant boolean")


def monthly_profit_trend(enriched: DataFrame) -> DataFrame:
    """Least-squares line through monthly net profit over complete months."""
    months = complete_months(enriched).groupBy("month").agg(msum("net_profit").alias("net_profit"))
    # one row per month: a small frame
    indexed = months.withColumn("month_num", (F.row_number().over(Window.orderBy("month")) - 1).cast("int"))
    fit = indexed.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("net_profit", "month_num").alias("slope"),
                      F.regr_intercept("net_profit", "month_num").alias("intercept"),
                      F.corr("net_profit", "month_num").alias("r")).collect()[0]
    n, r = fit["n"], fit["r"]
    slope = fit["slope"] if n >= 2 else None
    r2 = p = None
    if n >= 3 and r is not None:
        r2 = r * r
        p = 0.0 if r2 >= 1.0 else dist.t_two_sided(r * ((n - 2) / (1.0 - r2)) ** 0.5, n - 2)
    intercept = fit["intercept"] if slope is not None else None
    fitted = F.lit(intercept) + F.lit(slope) * F.col("month_num") if slope is not None else F.lit(None)
    direction = "IMPROVING" if slope is not None and slope > 0 else "DECLINING"
    return indexed.select("month", "month_num", "net_profit", fitted.cast("double").alias("fitted"),
                          F.lit(_r(slope, 2)).cast("double").alias("slope"),
                          F.lit(_r(r2, 4)).cast("double").alias("r_squared"),
                          F.lit(_r(p, 6)).cast("double").alias("p_value"), F.lit(direction).alias("direction"))


def mean_confidence_interval(enriched: DataFrame, level: float = 0.95) -> DataFrame:
    """t interval of mean line net profit, overall and per segment."""
    data = enriched.where(F.col("net_profit").isNotNull())
    overall = data.agg(F.lit("all").alias("group_name"), F.count(F.lit(1)).alias("n"),
                       F.avg("net_profit").alias("mean"), F.stddev_samp("net_profit").alias("s"))
    per = data.where(F.col("customer_segment").isNotNull()).groupBy(F.col("customer_segment").alias("group_name")) \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("net_profit").alias("mean"), F.stddev_samp("net_profit").alias("s"))
    out = []
    # one row overall and one per segment
    for g in overall.unionByName(per).collect():
        lo = hi = None
        if g["n"] >= 2 and g["s"] is not None:
            half = dist.t_quantile(0.5 + level / 2, g["n"] - 1) * g["s"] / g["n"] ** 0.5
            lo, hi = round(g["mean"] - half, 2), round(g["mean"] + half, 2)
        out.append({"group_name": g["group_name"], "n": g["n"], "mean": g["mean"], "lower": lo, "upper": hi})
    return _rows(enriched.sparkSession, out, "group_name string, n bigint, mean double, lower double, upper double")


# ---- statistics plain SQL can state, over the view ``enriched`` (used to check the plans) ----

DESCRIPTIVE_STATS_SQL = """
WITH long AS (
  SELECT unnest([{'m': 'amount', 'x': amount::DOUBLE}, {'m': 'net_profit', 'x': net_profit},
                 {'m': 'profit_margin_pct', 'x': profit_margin_pct}, {'m': 'estimated_clv', 'x': estimated_clv},
                 {'m': 'campaign_roi', 'x': campaign_roi}, {'m': 'return_probability', 'x': return_probability},
                 {'m': 'inventory_turnover', 'x': inventory_turnover}, {'m': 'shipping_cost', 'x': shipping_cost}]) AS r
  FROM enriched)
SELECT r.m AS metric, count(r.x) AS count, round(avg(r.x), 3) AS mean, round(stddev_samp(r.x), 3) AS std,
       round(min(r.x), 3) AS min, round(quantile_cont(r.x, 0.25), 3) AS p25, round(quantile_cont(r.x, 0.5), 3) AS p50,
       round(quantile_cont(r.x, 0.75), 3) AS p75, round(max(r.x), 3) AS max, round(skewness(r.x), 3) AS skew,
       round(kurtosis(r.x), 3) AS kurtosis, round(100 * stddev_samp(r.x) / nullif(avg(r.x), 0), 3) AS cv
FROM long WHERE r.x IS NOT NULL GROUP BY r.m
"""

def _correlation_sql(metrics: list[str]) -> str:
    cells = ", ".join(f"{{'a': '{a}', 'b': '{b}', 'r': corr({a}::DOUBLE, {b}::DOUBLE)}}"
                      for a in metrics for b in metrics)
    return (f"SELECT x.a AS metric_a, x.b AS metric_b, CASE WHEN isnan(x.r) THEN NULL ELSE round(x.r, 3) END AS r "
            f"FROM (SELECT unnest([{cells}]) AS x FROM enriched)")


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATED_METRICS)

PROFIT_DENSITY_HISTOGRAM_SQL = """
WITH v AS (SELECT net_profit AS x FROM enriched WHERE net_profit IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             count(*) AS n, avg(x) AS mu, stddev_samp(x) AS sd FROM v),
b AS (SELECT least(floor(60.0 * (x - lo) / (hi - lo)) + 1, 60)::INTEGER AS bin, count(*) AS lines FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / 60.0 AS bin_low, lo + g.bin * (hi - lo) / 60.0 AS bin_high,
       coalesce(b.lines, 0) AS lines, coalesce(b.lines, 0) / (n * ((hi - lo) / 60.0)) AS density,
       exp(-0.5 * pow(((lo + (g.bin - 0.5) * (hi - lo) / 60.0) - mu) / sd, 2)) / (sd * sqrt(2 * pi())) AS normal_density
FROM range(1, 61) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
"""
