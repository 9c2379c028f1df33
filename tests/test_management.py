"""Retention, alerts, quarantine, drill levels, headlines, forecast and logged SQL: results worked
out by hand on small invented rows, and laws on the sample tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.plans import customers, feed, reports


def test_retention_counts_customers_per_week(spark):
    # c1 buys in weeks 0 and 2, c2 in week 0 only (twice), c3 starts in week 1
    rows = [("c1", "2024-01-01", 10), ("c1", "2024-01-21", 5), ("c2", "2024-01-07", 1), ("c2", "2024-01-07", 2),
            ("c3", "2024-01-08", 7), ("c4", None, 99)]
    lines = spark.createDataFrame(rows, "customer_id string, d string, amount int").select(
        "customer_id", F.to_date("d").alias("sale_date"), F.col("amount").cast("decimal(12,2)").alias("amount"))
    found = {(r.cohort_week.isoformat(), r.weeks_since): (r.cohort_size, r.active_customers, r.retention_pct, r.revenue)
             for r in customers.customer_retention(lines).collect()}
    assert found == {
        ("2024-01-01", 0): (2, 2, 100.0, Decimal("13.00")), ("2024-01-01", 1): (2, 0, 0.0, Decimal("0.00")),
        ("2024-01-01", 2): (2, 1, 50.0, Decimal("5.00")), ("2024-01-08", 0): (1, 1, 100.0, Decimal("7.00")),
        ("2024-01-08", 1): (1, 0, 0.0, Decimal("0.00"))}


def test_failed_checks_of_feed_text(spark):
    # deliberately damaged text, made up for the test
    rows = [(1, "04-30-22", "10"), (2, None, None), (3, "  ", ""), (4, "02-30-22", "N/A"), (5, "2022-04-30", "1,049.00"),
            (6, "04-30-22", "-0.001"), (7, "04-30-22", " -0.00 "), (8, "04-30-22", " -5 ")]
    df = spark.createDataFrame(rows, "id int, d string, a string")
    found = df.select("id", F.explode(feed.failed_checks(F.col("d"), F.col("a"))).alias("c")).select("id", "c.*")
    assert {(r.id, r.failed_check, r.raw_value) for r in found.collect()} == {
        (2, "date_missing", None), (3, "date_missing", "  "), (4, "date_unreadable", "02-30-22"),
        (4, "amount_unreadable", "N/A"), (5, "date_unreadable", "2022-04-30"), (5, "amount_unreadable", "1,049.00"),
        (6, "amount_negative", "-0.001"), (8, "amount_negative", " -5 ")}


def test_quarantined_and_clean_lines_are_all_lines(spark, sf0001):
    failed = {r.row_index for r in jobs.quarantine_feed_lines(spark, sf0001).collect()}
    clean = {r.row_index for r in jobs.written_table(spark, sf0001, "clean_feed_lines", None).collect()}
    lines = [r.row_index for r in jobs.load_current_lines(spark, sf0001).select("row_index").collect()]
    assert failed and not failed & clean and sorted(failed | clean) == sorted(lines)


def test_excerpt_gives_short_results_whole(spark):
    df = spark.createDataFrame([(i // 2,) for i in range(31)], "n int")
    long = [(r.position, r.n) for r in reports.excerpt(df, ["n"]).orderBy("position").collect()]
    assert long == [(i + 1, i // 2) for i in range(31) if i != 20]
    short = reports.excerpt(df.where("n < 4"), ["n"]).orderBy("position").collect()
    assert [(r.position, r.total_rows, r.n) for r in short] == [(i + 1, 8, i // 2) for i in range(8)]


def test_drill_levels_add_up_to_the_total(spark, sf0001):
    rows = jobs.kpi_drill_through(spark, sf0001).toPandas()
    assert rows["level"].nunique() == 16
    for column in ("lines", "revenue", "net_profit"):
        sums = rows.groupby("level")[column].sum()
        assert (abs(sums - sums["total"]) < 0.01).all()


def test_forecast_covers_future_and_backtest(spark, sf0001):
    rows = jobs.profit_forecast(spark, sf0001).toPandas().sort_values("day").reset_index(drop=True)
    known = rows["actual"].notna()
    assert (~known).sum() == 30 and rows["forecast"].notna().sum() == 44
    given = rows[rows["forecast"].notna()]
    assert ((given["low"] <= given["forecast"]) & (given["forecast"] <= given["high"])).all()
    history = rows[known]
    backtest, week = history.tail(14), history["actual"].iloc[-21:-14].tolist()
    error = (backtest["actual"] - backtest["forecast"]).abs().mean()
    assert error <= 1.25 * (backtest["actual"] - (week + week)).abs().mean()


def test_model_errors_per_category_agree_with_the_whole(spark, sf0001):
    parts = jobs.profit_model_comparison_by_category(spark, sf0001).toPandas()
    whole = jobs.train_profit_models(spark, sf0001).toPandas().set_index("model")
    for model, rows in parts.groupby("model"):
        tested = rows[rows["test_lines"] > 0]
        mean = (tested["mae"] * tested["test_lines"]).sum() / tested["test_lines"].sum()
        assert abs(mean - whole.loc[model, "mae"]) < 1e-6
        assert set(rows["is_best"]) == {whole.loc[model, "is_best"]}
