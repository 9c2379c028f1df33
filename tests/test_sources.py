"""Source readers: required columns, the CSV export round trip, snapshots, SQL views."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.operators import enrich as enrich_ops
from saleslens.plans import views
from saleslens.sources import export_csv
from saleslens.sources.tables import MissingColumnsError, read_category_rates, read_order_lines, read_state_tiers
from tests.helpers import mismatches


def test_missing_source_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="missing-col-")
    spark.read.parquet(os.path.join(sf0001, "order_lines.parquet")).drop("amount") \
        .write.parquet(os.path.join(folder, "order_lines.parquet"))
    with pytest.raises(MissingColumnsError):
        read_order_lines(spark, folder)


def test_csv_export_round_trip(spark, sf0001):
    feed = read_order_lines(spark, sf0001)
    inverse = {v: k for k, v in export_csv.EXPORT_COLUMNS.items()}
    headers = [inverse[c] + (" " if c == "sales_channel" else "") for c in feed.columns]
    exported = feed.toDF(*headers).withColumn("Unnamed: 22", F.lit(""))
    folder = tempfile.mkdtemp(prefix="export-")
    exported.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(os.path.join(folder, "export"))
    back = export_csv.read_export_csv(spark, os.path.join(folder, "export"))
    assert back.columns == feed.columns
    a, b = back.toPandas(), feed.toPandas()
    # text round trips exactly, except that CSV cannot tell an empty text from a missing one
    for c in ["amount", "promotion_ids", "order_date", "status"]:
        a[c], b[c] = a[c].fillna(""), b[c].fillna("")
    assert len(a) == len(b)
    key = ["row_index", "ingested_at"]
    assert mismatches(a.drop_duplicates(key), b.drop_duplicates(key), key) == {}


def test_snapshots_after_each_step(spark, sf0001):
    seen = []

    def snap(step, df):
        seen.append(step)
        return df

    lines = jobs.current_lines_table(spark, sf0001)
    out = enrich_ops.enrich(lines, read_category_rates(spark, sf0001), read_state_tiers(spark, sf0001),
                            snapshot=snap)
    assert seen == list(enrich_ops.STEP_COLUMNS)
    assert out.count() == lines.count()


def test_sql_over_registered_views(spark, sf0001):
    names = views.register_views(spark, sf0001)
    assert "vw_sales_reporting" in names and "fact_sales" in names
    total = views.run_scalar(spark, "SELECT count(*) FROM vw_sales_reporting")
    assert total == jobs.fact_sales(spark, sf0001).count()
    fallback = spark.createDataFrame([(0,)], "n int")
    empty = views.run_sql(spark, "SELECT 1 AS n FROM fact_sales WHERE 1 = 0", fallback=fallback)
    assert empty.collect()[0]["n"] == 0
    with pytest.raises(Exception):
        views.run_sql(spark, "SELECT * FROM no_such_table", fallback=fallback)


def test_new_feed_files_are_seen_within_a_session(spark, data_root):
    folder = tempfile.mkdtemp(prefix="growing-feed-")
    for name in ("category_rates", "state_tiers"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), folder)
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    feed = os.path.join(folder, "order_lines.parquet")
    raw.where("row_index % 2 = 0").write.parquet(feed)
    before = jobs.load_current_lines(spark, folder).count(), jobs.category_profit(spark, folder).toPandas()["orders"].sum()
    raw.where("row_index % 2 = 1").write.mode("append").parquet(feed)
    after = jobs.load_current_lines(spark, folder).count(), jobs.category_profit(spark, folder).toPandas()["orders"].sum()
    assert after[0] == raw.select("row_index").distinct().count() > before[0] and after[1] > before[1]
