"""Unit forecasts for purchasing: the next four weeks of every SKU, category and the whole shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.operators.inventory import valid_demand
from saleslens.session import materialize

WEEKS = 4
# Each week back counts this much of the week after it.
WEEK_WEIGHT = 0.95
Z_95 = 1.96


def _expected(first_age: int, history: int) -> tuple[Column, Column]:
    """Weighted mean and variance of the ``history`` full weeks that start ``first_age`` weeks back.

    Weeks without sales have no row and count as zero. Without a full week of history both are 0.
    """
    total = sum(WEEK_WEIGHT ** k for k in range(history))
    if not total:
        return F.lit(0.0), F.lit(0.0)
    age = F.col("age") - first_age
    weight = F.when((age >= 0) & (age < history), F.pow(F.lit(WEEK_WEIGHT), age)).otherwise(F.lit(0.0))
    units = F.col("units").cast("double")
    mean = F.sum(weight * units) / total
    return mean, F.sum(weight * units * units) / total - mean * mean


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Actual and expected units per series and week, the last four weeks as a back-test.

    The forecast is a weighted mean of a series' past weeks with the same weights for all
    series, so SKUs add up to categories and these to the shop. The back-test sees only what was
    sold before its first week. Bounds follow the spread of past weeks, at least that of
    chance sales (a Poisson count).
    """
    sold = lines.where(valid_demand(F.col("status")) & F.col("sale_date").isNotNull())
    daily = materialize(sold.groupBy("category", "sku", "sale_date").agg(F.sum(F.col("qty").cast("bigint")).alias("units")), "daily-units")
    first, last = daily.agg(F.min("sale_date"), F.max("sale_date")).collect()[0]
    days = (last - first).days + 1 if first else 0
    age = F.floor(F.datediff(F.lit(last).cast("date"), "sale_date") / 7).cast("int")
    weekly = daily.withColumn("age", age).groupBy("category", "sku", "age").agg(F.sum("units").alias("units"))
    levels = F.array(F.struct("category", "sku"), F.struct("category", F.lit(None).cast("string").alias("sku")),
                     F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("sku")))
    series = weekly.select(F.explode(levels).alias("s"), "age", "units").groupBy("s.category", "s.sku", "age").agg(F.sum("units").alias("units"))
    tested, ahead = _expected(WEEKS, max(days - 7 * WEEKS, 0) // 7), _expected(0, days // 7)
    figures = series.groupBy("category", "sku").agg(
        tested[0].alias("tested"), tested[1].alias("tested_spread"), ahead[0].alias("ahead"), ahead[1].alias("ahead_spread"),
        *[F.coalesce(F.sum(F.when(F.col("age") == a, F.col("units"))), F.lit(0)).alias(f"sold_{a}") for a in range(WEEKS)])
    points = F.array(*[F.struct(F.lit(-a).alias("week"), F.col(f"sold_{a}").alias("actual"), F.col("tested").alias("forecast"),
                                F.col("tested_spread").alias("spread")) for a in reversed(range(WEEKS))],
                     *[F.struct(F.lit(w).alias("week"), F.lit(None).cast("bigint").alias("actual"), F.col("ahead").alias("forecast"),
                                F.col("ahead_spread").alias("spread")) for w in range(1, WEEKS + 1)])
    margin = F.lit(Z_95) * F.sqrt(F.greatest("spread", "forecast", F.lit(0.0)))
    return figures.select("category", "sku", F.explode(points).alias("p")).select("category", "sku", "p.*").select(
        "category", "sku", "week", F.date_add(F.lit(last).cast("date"), F.col("week") * 7 - 6).alias("week_start"), "actual", "forecast",
        F.least("forecast", F.greatest(F.col("forecast") - margin, F.lit(0.0))).alias("low"), (F.col("forecast") + margin).alias("high"))
