"""Aggregation building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def msum(col: str) -> Column:
    """Exact sum of a cent-valued column, returned as double."""
    return F.sum(F.col(col).cast("decimal(18,2)")).cast("double")


def margin_pct(net: Column, revenue: Column) -> Column:
    """100 * net / revenue, null when revenue is 0."""
    return F.lit(100.0) * net / F.nullif(revenue, F.lit(0.0))


def band(value: Column, red, orange, higher_is_worse: bool = True) -> Column:
    """'red' / 'orange' / 'green' by two strict thresholds."""
    if higher_is_worse:
        return (F.when(value > red, F.lit("red")).when(value > orange, F.lit("orange"))
                 .otherwise(F.lit("green")))
    return (F.when(value < red, F.lit("green")).when(value < orange, F.lit("orange"))
             .otherwise(F.lit("red")))


def one_row(spark: SparkSession) -> DataFrame:
    """A single empty row to hang scalar subqueries on."""
    return spark.range(1).select()


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Row number over a small, already aggregated frame (bounded by its groups)."""
    return df.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))


def small_table(df: DataFrame) -> DataFrame:
    """Write a small aggregated frame once and read it back, so the several
    facts picked from it do not each re-aggregate the lines."""
    from saleslens.session import materialize
    return materialize(df, "small")


def pick(df: DataFrame, col: str, *order: Column) -> Column:
    """Scalar subquery: ``col`` of the first row of ``df`` in the given order."""
    r = ranked(df, *order)
    return r.where(F.col("_rn") == 1).select(F.col(col)).scalar()


def pick_last(df: DataFrame, col: str, *order: Column) -> Column:
    """Scalar subquery: ``col`` of the last row of ``df`` in the given order."""
    r = ranked(df, *order)
    return r.agg(F.max_by(F.col(col), F.col("_rn"))).scalar()


def complete_months(lines: DataFrame, first: str = "sale_date", last: str = "sale_date") -> DataFrame:
    """Dated lines with ``month`` = 'yyyy-MM', the first and last months left
    out when the data do not cover them from their first to their last day.

    Rows that sum up lines of one month name the columns of their ``first`` and ``last`` date."""
    dated = lines.where(F.col(first).isNotNull())
    span = dated.agg(F.min(first).alias("lo"), F.max(last).alias("hi"))
    packed = span.select(F.struct("lo", "hi").alias("s")).scalar()
    lo, hi = packed.getField("lo"), packed.getField("hi")
    month = F.date_format(F.col(first), "yyyy-MM")
    first_partial = lo != F.trunc(lo, "month")
    last_partial = hi != F.last_day(hi)
    keep = ~((month == F.date_format(lo, "yyyy-MM")) & first_partial) & \
        ~((month == F.date_format(hi, "yyyy-MM")) & last_partial)
    return dated.withColumn("month", month).where(keep)
