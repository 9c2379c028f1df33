"""Skew-safe joins, global ordering, exact quantiles and surrogate keys against brute force."""

import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslens.operators import ordering
from saleslens.operators.inventory import sku_days
from saleslens.operators.joins import attach_all_key_stats, attach_key_stats
from saleslens.operators.product import sku_profile
from saleslens.sources import current_lines
from tests.helpers import shuffles_of
from saleslens.operators.ordering import column_quantiles, exact_quantiles, global_positions, ordered_running, surrogate_keys


def _lines(spark, n=3000):
    rng = np.random.default_rng(7)
    # a third of the lines on one key, a few on a null key, the rest spread out
    keys = np.where(rng.random(n) < 0.34, "hot", rng.choice([f"k{i}" for i in range(50)], size=n)).astype(object)
    keys[:5] = None
    return spark.createDataFrame(pd.DataFrame({"row_index": np.arange(n), "k": keys}),
                                 "row_index long, k string")


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20])
def test_attach_key_stats_equals_plain_join(spark, broadcast_bytes):
    lines = _lines(spark)
    stats = lines.groupBy("k").agg(F.count(F.lit(1)).alias("_rows"), F.max("row_index").alias("top"))
    out = attach_key_stats(lines, stats, ["k"], broadcast_bytes=broadcast_bytes).toPandas()
    assert len(out) == 3000 and out["row_index"].is_unique
    expected = lines.toPandas().groupby("k", dropna=False)["row_index"].max()
    got = out.set_index("row_index")
    for _, row in out.iterrows():
        want = expected[row["k"]] if row["k"] is not None else expected[expected.index.isna()].iloc[0]
        assert row["top"] == want
    assert set(got.columns) == {"k", "top"}


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20])
def test_several_key_stats_move_whole_lines_once_at_most(spark, broadcast_bytes):
    lines = _lines(spark).withColumn("day", F.col("row_index") % 7).withColumn("note", F.concat(F.lit("n"), "row_index"))
    by_key = lines.groupBy("k").agg(F.count(F.lit(1)).alias("_rows"), F.max("row_index").alias("top"))
    by_day = lines.groupBy("k", "day").agg(F.count(F.lit(1)).alias("_rows"), F.min("row_index").alias("first"))
    out = attach_all_key_stats(lines, [(by_key, ["k"]), (by_day, ["k", "day"])], broadcast_bytes=broadcast_bytes)
    pdf = lines.toPandas().fillna({"k": "(none)"})
    pdf["top"], pdf["first"] = pdf.groupby("k")["row_index"].transform("max"), pdf.groupby(["k", "day"])["row_index"].transform("min")
    found = out.toPandas().fillna({"k": "(none)"})[list(pdf.columns)].sort_values("row_index", ignore_index=True)
    pd.testing.assert_frame_equal(found, pdf.sort_values("row_index", ignore_index=True))
    assert shuffles_of(out, "note") == (1 if broadcast_bytes == 0 else 0)


def test_tables_of_skus_are_not_gathered_for_a_broadcast(spark, tmp_path):
    # made-up sales: five SKUs on three days
    rows = [(f"s{i % 5}", datetime.date(2024, 1, 1 + i % 3), "Shipped", 1 + i % 2, Decimal(10 + i)) for i in range(60)]
    lines = spark.createDataFrame(rows, "sku string, sale_date date, status string, qty int, amount decimal(12,2)")
    profile = sku_profile(sku_days(lines), 2, datetime.date(2024, 1, 3))
    assert profile.count() == 5
    assert "Broadcast" not in profile._jdf.queryExecution().executedPlan().toString()


def test_lines_delivered_once_are_not_shuffled_in_a_large_feed(spark, monkeypatch, tmp_path):
    # made-up feed: every tenth line comes again with a correction, one of them twice; two lines have no id
    rows = [(i, 1, f"first {i}") for i in range(500)] + [(i, 2, f"second {i}") for i in range(0, 500, 10)]
    rows += [(0, 3, "third 0"), (0, 3, "third 0"), (None, 1, "first"), (None, 2, "second")]
    spark.createDataFrame(rows, "row_index long, ingested_at long, note string").write.parquet(str(tmp_path / "feed"))
    monkeypatch.setattr(current_lines, "LARGE_FEED_BYTES", 0)
    out = current_lines.latest_versions(spark.read.parquet(str(tmp_path / "feed")))
    newest = {i: (at, note) for i, at, note in sorted(rows, key=lambda r: r[1])}
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(i, *v) for i, v in newest.items()], key=str)
    once = [r for part in out.rdd.glom().collect()[:-current_lines.partitions_for(out)] for r in part]
    assert len(once) == 450


def test_ordered_running_matches_sorted_cumsum(spark):
    rng = np.random.default_rng(3)
    v = np.round(rng.normal(0, 50, 5000), 0)
    v[:2000] = 0.0  # a large tie
    pdf = pd.DataFrame({"id": [f"s{i:05d}" for i in range(5000)], "v": v})
    df = spark.createDataFrame(pdf)
    out = ordered_running(df, "v", ["id"], descending=True, sum_col="v", buckets=16).toPandas()
    ref = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    ref["pos"] = np.arange(1, len(ref) + 1)
    ref["cum"] = ref["v"].cumsum()
    merged = out.merge(ref, on="id")
    assert (merged["_position"] == merged["pos"]).all()
    assert np.allclose(merged["_running"], merged["cum"])


@pytest.mark.parametrize("single_task_rows", [None, 10_000])
@pytest.mark.parametrize("descending", [True, False])
def test_global_positions_spread_equal_values(spark, single_task_rows, descending):
    v = np.random.default_rng(3).integers(-50, 50, 3000).astype(object)
    v[:1500], v[1500:1520] = 0, None  # half of all rows tie
    rows = [(f"s{i:05d}", x) for i, x in enumerate(v.tolist())]
    out = global_positions(spark.createDataFrame(rows, "id string, v long"), "v", ["id"], descending, sum_col="v",
                           single_task_rows=single_task_rows)
    ordered = sorted(rows, key=lambda r: (r[1] is None, (-1 if descending else 1) * (r[1] or 0), r[0]))
    sums = np.cumsum([x or 0 for _, x in ordered]).tolist()
    found = sorted((r["_position"], r["id"], r["_running"]) for r in out.collect())
    assert found == [(i, name, total) for i, ((name, _), total) in enumerate(zip(ordered, sums), start=1)]


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(5)
    g = rng.choice(["a", "b", "c"], size=4000, p=[0.7, 0.2, 0.1])
    x = np.round(rng.exponential(100, size=4000), 2)
    x[:1500] = 5.0
    pdf = pd.DataFrame({"g": g, "x": x})
    out = exact_quantiles(spark.createDataFrame(pdf), "x", [0.25, 0.5, 0.9], ["g"]).toPandas().set_index("g")
    ref = pdf.groupby("g")["x"].quantile([0.25, 0.5, 0.9]).unstack()
    assert np.allclose(out[["q25", "q50", "q90"]].values, ref.loc[out.index].values)


@pytest.mark.parametrize("single_task_rows", [0, 1000])
def test_surrogate_keys_follow_byte_order_with_nulls_first(spark, single_task_rows):
    # made-up codes; some differ only in case, one is null
    codes = ["b", "B", "a", None, "ä", "A10", "A9", "c"] + [f"k{i:03d}" for i in range(200)]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    out = surrogate_keys(df, ["code"], "id", partitions=3, single_task_rows=single_task_rows) \
        .toPandas().sort_values("id")
    assert list(out["id"]) == list(range(1, len(codes) + 1))
    expected = [None] + sorted([c for c in codes if c is not None], key=lambda s: s.encode("utf-8"))
    assert list(out["code"]) == expected


@pytest.mark.parametrize(("sketch", "single_task_rows"), [(10_000, 200_000), (50, 200_000), (50, 10)])
def test_column_quantiles_match_numpy(spark, monkeypatch, sketch, single_task_rows):
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", single_task_rows)
    draw = np.random.default_rng(4)
    n = 20_000
    columns = {"normal": draw.normal(size=n), "tied": draw.choice([0.0, 1.0, 5.0], n, p=[0.4, 0.35, 0.25]),
               "steps": np.floor(draw.exponential(30, n)), "one": np.where(np.arange(n) == 3, 7.0, np.nan), "none": np.full(n, np.nan)}
    pdf = pd.DataFrame({"g": np.where(draw.random(n) < 0.8, "hot", "cold"), **columns})
    rows = spark.createDataFrame(pdf).select("g", *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in columns])
    probs, names = [0.01, 0.25, 0.26, 0.5, 0.999], ["a", "b", "c", "d", "e"]
    whole = column_quantiles(rows, list(columns), probs, names, measures={"n": F.count, "mean": F.avg}, sketch=sketch).collect()
    assert {r.column_name for r in whole} == {"normal", "tied", "steps", "one"}
    for r in whole:
        own = pdf[r.column_name].dropna()
        assert [r[name] for name in names] == pytest.approx(np.quantile(own, probs).tolist())
        assert (r.n, r["mean"]) == (len(own), pytest.approx(own.mean()))
    for r in column_quantiles(rows, ["steps", "tied"], probs, names, partition=["g"], sketch=sketch).collect():
        assert [r[name] for name in names] == pytest.approx(np.quantile(pdf[r.column_name][pdf.g == r.g], probs).tolist())
