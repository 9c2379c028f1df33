"""Streams over the feed: restart, replay and late rows give the batch result."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saleslens import jobs
from saleslens.plans.sql import over_enriched
from saleslens.streaming import current_lines as sl
from saleslens.streaming import customers as sc
from saleslens.streaming import questions as sq
from tests.helpers import duck_frame, mismatches


def _deliver(table, folder, start, stop, chunks, name):
    """Write chunks [start, stop) of an arrival-ordered table as separate files."""
    n = table.num_rows
    for i in range(start, stop):
        part = table.slice(i * n // chunks, (i + 1) * n // chunks - i * n // chunks)
        pq.write_table(part, os.path.join(folder, f"{name}-{i:03d}.parquet"))
        time.sleep(0.05)


@pytest.fixture(scope="module")
def feed(data_root):
    table = pq.read_table(os.path.join(data_root, "odd", "order_lines.parquet")).sort_by("ingested_at")
    return table


def test_upsert_stream_survives_restart_and_replay(spark, data_root, feed):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    table, checkpoint = (os.path.join(work, x) for x in ("table", "checkpoint"))

    def run():
        q = sl.run_current_lines_stream(spark, sl.feed_stream(spark, src, files_per_batch=2), table, checkpoint)
        q.awaitTermination()

    _deliver(feed, src, 0, 3, 6, "order_lines")
    run()                       # first run, then a stop
    _deliver(feed, src, 3, 6, 6, "order_lines")
    run()                       # restart from the checkpoint
    run()                       # nothing new: nothing changes
    batch = jobs.load_current_lines(spark, os.path.join(data_root, "odd")).toPandas()
    streamed = sl.read_current_table(spark, table).toPandas()
    assert len(streamed) == len(batch)
    assert mismatches(streamed, batch, "row_index") == {}
    totals = sl.daily_totals(sl.read_current_table(spark, table)).toPandas()
    expected = sl.daily_totals(jobs.current_lines_table(spark, os.path.join(data_root, "odd"))).toPandas()
    assert mismatches(totals, expected, "sale_date") == {}


def test_stopped_batch_is_made_whole_by_its_replay(spark, data_root):
    table = os.path.join(tempfile.mkdtemp(prefix="replay-test-"), "table")
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    early, late = (raw.where(F.col("row_index") % 2 == k) for k in (0, 1))
    sl.append_batch(early, table, 0)
    sl.append_batch(late.limit(50), table, 1)   # as if the job had stopped half-way
    sl.append_batch(late, table, 1)             # the same batch again
    found = sl.read_current_table(spark, table).toPandas()
    expected = jobs.load_current_lines(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert len(found) == len(expected) and mismatches(found, expected, "row_index") == {}


def test_correction_moves_a_line_to_another_day(spark, data_root):
    table = os.path.join(tempfile.mkdtemp(prefix="moved-test-"), "table")
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    line = raw.where("order_date = '01-05-24'").limit(1)
    sl.append_batch(line, table, 0)
    sl.append_batch(line.withColumn("order_date", F.lit("01-09-24"))
                        .withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")), table, 1)
    totals = sl.daily_totals(sl.read_current_table(spark, table)).collect()
    assert [(str(r.sale_date), r.lines) for r in totals] == [("2024-01-09", 1)]


def test_older_arrival_never_replaces_newer(spark, data_root):
    table = os.path.join(tempfile.mkdtemp(prefix="order-test-"), "table")
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    newer = raw.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY")) \
               .withColumn("status", F.lit("Shipped - Delivered to Buyer"))
    sl.append_batch(newer, table, 0)
    sl.append_batch(raw, table, 1)   # late, older copies
    out = sl.read_current_table(spark, table)
    assert out.where(F.col("status") != "Shipped - Delivered to Buyer").count() == 0


def test_question_stream_matches_batch(spark, data_root):
    work = tempfile.mkdtemp(prefix="questions-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    log = pq.read_table(os.path.join(data_root, "sf0.01", "copilot_log.parquet")).sort_by("asked_at")
    _deliver(log, src, 0, 4, 4, "copilot_log")
    out = os.path.join(work, "out")
    q = sq.run_intent_stream(sq.log_stream(spark, src, files_per_batch=1), out, os.path.join(work, "ck"))
    q.awaitTermination()
    streamed = spark.read.parquet(out).toPandas()
    batch = sq.intent_counts(jobs.read_copilot_log(spark, os.path.join(data_root, "sf0.01"))).toPandas()
    assert mismatches(streamed, batch, ["day", "intent", "status"]) == {}
    assert streamed["questions"].sum() == log.num_rows


def test_folded_table_reads_the_base_and_later_batches(spark, data_root, feed):
    work = tempfile.mkdtemp(prefix="fold-test-")
    table, n = os.path.join(work, "table"), 7
    _deliver(feed, work, 0, n, n, "order_lines")
    for i in range(n):
        batch = spark.read.schema(sl.ORDER_LINES_SCHEMA).parquet(os.path.join(work, f"order_lines-{i:03d}.parquet"))
        sl.append_batch(batch, table, i, fold_every=3)
    current = sl.read_current_table(spark, table)
    read = {os.path.basename(os.path.dirname(f)) for f in current.inputFiles()}
    assert read == {"base=6", "batch=6"}
    expected = jobs.load_current_lines(spark, os.path.join(data_root, "odd")).toPandas()
    assert mismatches(current.toPandas(), expected, "row_index") == {}
    os.remove(os.path.join(table, "base=6", "_SUCCESS"))    # as if the job had stopped while folding
    assert mismatches(sl.read_current_table(spark, table).toPandas(), expected, "row_index") == {}


def test_customer_profiles_follow_corrections(spark, data_root, feed):
    work = tempfile.mkdtemp(prefix="profiles-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")

    def run():
        sc.run_profile_stream(sl.feed_stream(spark, src, files_per_batch=1), state, checkpoint, fold_every=2).awaitTermination()

    _deliver(feed, src, 0, 3, 5, "order_lines")
    run()
    _deliver(feed, src, 3, 5, 5, "order_lines")
    run()
    last = spark.read.schema(sl.ORDER_LINES_SCHEMA).parquet(os.path.join(src, "order_lines-004.parquet"))
    sc.apply_batch(last, state, 4, fold_every=2)    # the last batch once more
    sc.apply_batch(last, state, 5, fold_every=2)    # its rows delivered again
    expected = duck_frame(os.path.join(data_root, "odd"), over_enriched(sc.CUSTOMER_PROFILES_SQL))
    assert mismatches(sc.read_profiles(spark, state).toPandas(), expected, "customer_id") == {}


def test_line_that_moves_to_another_customer(spark, data_root, tmp_path):
    line = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet")).where("order_date = '01-05-24'").limit(1)
    moved = line.withColumn("ship_city", F.lit("ELSEWHERE")).withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))
    sc.apply_batch(line, str(tmp_path), 0)
    before = sc.read_profiles(spark, str(tmp_path)).collect()
    sc.apply_batch(moved, str(tmp_path), 1)
    after = sc.read_profiles(spark, str(tmp_path)).collect()
    assert [r.lines for r in before + after] == [1, 1] and before[0].customer_id != after[0].customer_id
