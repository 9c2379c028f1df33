"""Feed health: how late rows arrive, how many are re-deliveries or corrections, which
lines have an unusable date or amount, and how months were restated by late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.parsing import amount_is_readable, sale_date
from saleslens.session import materialize
from saleslens.sources.current_lines import partitions_for, type_lines


def failed_checks(order_date: Column, amount: Column) -> Column:
    """Array of (failed_check, raw_value): what typing would turn into a null date or a
    zero amount, and negative amounts. A null or blank amount is normal for cancelled lines."""
    def check(name: str, value: Column, failed: Column) -> Column:
        return F.when(failed, F.struct(F.lit(name).alias("failed_check"), value.alias("raw_value")))

    no_date = F.coalesce(F.trim(order_date) == "", F.lit(True))
    has_amount = F.coalesce(F.trim(amount) != "", F.lit(False))
    readable = amount_is_readable(amount)
    # judged on the text, so that no rounding hides a small negative amount
    negative = readable & F.trim(amount).rlike("^-.*[1-9]")
    return F.array_compact(F.array(
        check("date_missing", order_date, no_date),
        check("date_unreadable", order_date, ~no_date & sale_date(order_date).isNull()),
        check("amount_unreadable", amount, has_amount & ~readable),
        check("amount_negative", amount, negative)))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows per (sale week, delay band, kind) over every delivered row with a readable date.

    kind: 'copy' for a row identical to one already counted, 'correction' for a
    newer version of a line (an older ingested_at exists for its row_index
    among all delivered rows), else 'first'. The feed promises that rows equal
    in (row_index, ingested_at) are copies, so copies are counted per that
    pair, shuffling three columns rather than whole rows; versions are then
    compared within each row_index.
    """
    groups = raw.groupBy("row_index", "ingested_at").agg(F.count(F.lit(1)).alias("_copies"),
                                                         F.first("order_date").alias("order_date"))
    first_arrival = F.min("ingested_at").over(Window.partitionBy("row_index"))
    versions = (groups.withColumn("_first", first_arrival)
                      .withColumn("_sale", sale_date(F.col("order_date"))).where(F.col("_sale").isNotNull()))
    delay = F.floor((F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.to_timestamp(F.col("_sale"))))
                    / F.lit(86_400_000_000)).cast("bigint")
    band = (F.when(delay <= 1, F.lit("0-1")).when(delay <= 7, F.lit("2-7"))
             .when(delay <= 30, F.lit("8-30")).otherwise(F.lit("31+")))
    week = F.date_trunc("week", F.col("_sale")).cast("date")
    kind = F.when(F.col("ingested_at") > F.col("_first"), F.lit("correction")).otherwise(F.lit("first"))
    labelled = versions.select(week.alias("week_start"), band.alias("band"), kind.alias("kind"), "_copies")
    counted = labelled.select("week_start", "band", "kind", F.lit(1).alias("rows")).unionByName(
        labelled.where(F.col("_copies") > 1).select("week_start", "band", F.lit("copy").alias("kind"),
                                                     (F.col("_copies") - 1).alias("rows")))
    return counted.groupBy("week_start", "band", "kind").agg(F.sum("rows").cast("bigint").alias("rows"))


def restated_monthly_sales(raw: DataFrame) -> DataFrame:
    """Sales of each month as they were known at the end of every calendar month of arrivals.

    A line's last version of an arrival month holds until a later month brings another. So
    each version is added in its month and taken back in that of the next one, and what was
    known is the running sum of these changes: the feed is shuffled once, whatever the number of months.
    """
    arrived = F.trunc("ingested_at", "month")
    typed = type_lines(raw).select("row_index", "ingested_at", arrived.alias("known"), F.trunc("sale_date", "month").alias("sale"),
                                   "status", "amount")
    last = F.row_number().over(Window.partitionBy("row_index", "known").orderBy(F.col("ingested_at").desc()))
    versions = (typed.repartition(partitions_for(typed), "row_index").withColumn("_v", last).where("_v = 1")
                .withColumn("_next", F.lead("known").over(Window.partitionBy("row_index").orderBy("known"))))
    lost = F.coalesce(F.col("status").startswith("Cancelled") | F.col("status").contains("Return"), F.lit(False))
    steps = F.array(F.struct(F.col("known").alias("known"), F.lit(1).alias("sign")),
                    F.struct(F.col("_next").alias("known"), F.lit(-1).alias("sign")))
    changes = versions.select("sale", "amount", lost.alias("lost"), F.explode(steps).alias("s")).where("s.known IS NOT NULL")
    sign = F.col("s.sign")
    per_month = materialize(changes.groupBy("sale", F.col("s.known").alias("known")).agg(
        F.sum(sign).alias("lines"), F.sum(sign * F.col("amount")).alias("revenue"),
        F.sum(F.when(F.col("lost"), F.lit(0)).otherwise(sign * F.col("amount"))).alias("kept")), "restatements")
    # from here on there is at most one row per pair of months
    end = per_month.agg(F.max("known")).scalar()
    months = (per_month.where("sale IS NOT NULL").groupBy("sale").agg(F.min("known").alias("_from"))
              .select("sale", F.explode(F.sequence("_from", end, F.expr("INTERVAL 1 MONTH"))).alias("known")))
    by_month = Window.partitionBy("sale").orderBy("known")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = months.join(per_month, ["sale", "known"], "left").select("sale", "known", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c)
        for c, kind in (("lines", "bigint"), ("revenue", "decimal(22,2)"), ("kept", "decimal(22,2)"))])
    before = F.coalesce(F.lag("kept").over(by_month), F.lit(0))
    return known.withColumn("change", (F.col("kept") - before).cast("decimal(22,2)")).where("lines > 0").select(
        F.date_format("known", "yyyy-MM").alias("known_at"), F.date_format("sale", "yyyy-MM").alias("sale_month"),
        "lines", "revenue", F.col("kept").alias("kept_revenue"), "change")


# The same reports as plain SQL over ``order_lines`` (used to check the plans).
LATE_ARRIVAL_REPORT_SQL = """
WITH g AS (SELECT COLUMNS(*), count(*) AS copies FROM order_lines GROUP BY ALL),
v AS (SELECT *, min(ingested_at) OVER (PARTITION BY row_index) AS first_at,
             CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime('20' || substr(order_date, 7, 2) || '-' || substr(order_date, 1, 2) || '-'
                                    || substr(order_date, 4, 2), '%Y-%m-%d')::DATE END AS sale
      FROM g),
d AS (SELECT date_trunc('week', sale)::DATE AS week_start,
             floor((epoch_us(ingested_at) - epoch_us(sale::TIMESTAMP)) / 86400000000.0) AS delay,
             CASE WHEN ingested_at > first_at THEN 'correction' ELSE 'first' END AS kind, copies
      FROM v WHERE sale IS NOT NULL),
b AS (SELECT week_start, CASE WHEN delay <= 1 THEN '0-1' WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30'
                              ELSE '31+' END AS band, kind, copies FROM d)
SELECT week_start, band, kind, sum(rows)::BIGINT AS rows FROM (
  SELECT week_start, band, kind, 1 AS rows FROM b
  UNION ALL SELECT week_start, band, 'copy', copies - 1 FROM b WHERE copies > 1)
GROUP BY week_start, band, kind
"""

QUARANTINE_FEED_LINES_SQL = """
WITH latest AS (SELECT row_index, arg_max({'d': order_date, 'a': amount}, ingested_at) AS r FROM order_lines GROUP BY 1),
t AS (SELECT row_index, r.d AS d, r.a AS a, coalesce(trim(r.d), '') AS dt, coalesce(trim(r.a), '') AS amt FROM latest),
j AS (SELECT *, regexp_full_match(amt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS readable FROM t)
SELECT row_index, 'date_missing' AS failed_check, d AS raw_value FROM j WHERE dt = ''
UNION ALL SELECT j.row_index, 'date_unreadable', d FROM j JOIN current_lines c USING (row_index)
          WHERE dt <> '' AND c.sale_date IS NULL
UNION ALL SELECT row_index, 'amount_unreadable', a FROM j WHERE amt <> '' AND NOT readable
UNION ALL SELECT row_index, 'amount_negative', a FROM j WHERE readable AND try_cast(amt AS DOUBLE) < 0
"""
