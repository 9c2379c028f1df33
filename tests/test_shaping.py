"""Display shaping of result tables: column roles, ordering, trimming and summaries."""

import datetime as dt

from pyspark.sql import types as T

from saleslens.plans import reports


def test_display_columns_from_schema():
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("state", T.StringType()),
                           T.StructField("month", T.StringType()), T.StructField("revenue", T.DoubleType())])
    roles = reports.display_columns(schema)
    assert roles == {"label": "state", "metric": "revenue", "date": "month"}


def test_shape_orders_by_metric_drops_empty_columns_and_trims(spark):
    # made-up result rows for the test
    rows = [(f"s{i:02d}", float(i), None) for i in range(40)]
    df = spark.createDataFrame(rows, "state string, revenue double, note string")
    out = reports.shape_for_display(df, max_rows=15).toPandas()
    assert list(out.columns) == ["state", "revenue"]
    assert len(out) == 15 and list(out["revenue"]) == sorted(out["revenue"], reverse=True)
    assert out["revenue"].iloc[0] == 39.0


def test_shape_orders_chronologically(spark):
    rows = [(dt.date(2024, 1, d), "ok", d) for d in (5, 1, 3)]
    df = spark.createDataFrame(rows, "day date, status string, questions int")
    out = reports.shape_for_display(df).toPandas()
    assert list(out["questions"]) == [1, 3, 5]


def test_head_tail_best_and_latest(spark):
    df = spark.createDataFrame([(f"2024-{m:02d}", float(m * 10)) for m in range(1, 13)], "month string, revenue double")
    ht = reports.head_and_tail(df, ["month"], head=3, tail=2).toPandas()
    assert sorted(ht["month"]) == ["2024-01", "2024-02", "2024-03", "2024-11", "2024-12"]
    assert reports.best_row(df, "revenue").collect()[0]["month"] == "2024-12"
    lv = reports.latest_vs_prior(df, "month", "revenue").collect()[0]
    assert (lv["latest_period"], lv["latest_value"], lv["prior_value"], lv["direction"]) == ("2024-12", 120.0, 110.0, "up")
    one = reports.latest_vs_prior(df.limit(1), "month", "revenue").collect()[0]
    assert one["prior_value"] is None and one["direction"] is None


def test_series_keep_every_period_in_order(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i), i) for i in range(40)], "day date, questions int")
    assert [r.questions for r in reports.shape_for_display(days).collect()] == list(range(40))
    months = spark.createDataFrame([("Mar", 3, 1.0), ("Jan", 1, 2.0), ("Feb", 2, 3.0)], "month string, month_no int, profit double")
    assert [r.month for r in reports.shape_for_display(months).collect()] == ["Jan", "Feb", "Mar"]


def test_usual_measures_and_readable_labels_are_preferred():
    schema = T.StructType([T.StructField("sku", T.StringType()), T.StructField("category", T.StringType()),
                           T.StructField("rating", T.DoubleType()), T.StructField("net_profit", T.DoubleType())])
    assert reports.display_columns(schema) == {"label": "category", "metric": "net_profit", "date": None}


def test_head_and_tail_keep_repeated_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "name string, n int")
    assert sorted(reports.head_and_tail(df, ["name"], 2, 2).collect()) == [("a", 1), ("a", 1), ("b", 2)]
    assert sorted(reports.head_and_tail(df, ["name"], 1, 1).collect()) == [("a", 1), ("b", 2)]


def shaped(spark, schema, rows):
    return [tuple(r) for r in reports.shape_for_display(spark.createDataFrame(rows[::-1], schema)).collect()]


def test_all_parts_of_a_date_order_a_series(spark):
    named = [(year, name, k, 1.0 * k) for year in (2023, 2024) for k, name in enumerate(["Jan", "Feb", "Mar", "Apr"], 1)]
    assert shaped(spark, "year int, month string, month_no int, revenue double", named) == named
    unnumbered = [(year, name, 5.0) for year in (2023, 2024) for name in ("January", "February", "August", "December")]
    assert shaped(spark, "year int, month_name string, revenue double", unnumbered) == unnumbered
    quarters = [(year, quarter, float(year % 7)) for year in range(2019, 2025) for quarter in range(1, 5)]
    assert shaped(spark, "year int, quarter int, revenue double", quarters) == quarters
    weeks = [(2024, 9, "a", 3), (2024, 9, "b", 1), (2024, 10, "a", 2)]
    assert shaped(spark, "year int, week_of_year int, state string, orders int", weeks) == weeks
    months = [("2023-12", 1), ("2024-01", 3), ("2024-02", 2)]
    assert shaped(spark, "month string, orders int", months) == months


def test_measures_are_told_from_periods_by_whole_words():
    def metric(*names):
        return reports.metric_column(T.StructType([T.StructField(n, T.DoubleType()) for n in names]))

    assert metric("customer_id", "year", "lifetime_value") == "lifetime_value"
    assert metric("month_no", "recency_days") == "recency_days"
    assert metric("rating", "net_profit") == "net_profit"
    assert metric("week_of_year", "saleYear", "postal_code") is None
