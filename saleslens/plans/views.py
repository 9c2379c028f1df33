"""SQL access: the source tables, enriched lines and star schema as session views,
and a query helper whose fallback is explicit (errors always surface)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslens.sources.tables import SCHEMAS, read_table


def register_source_views(spark: SparkSession, base: str) -> list[str]:
    """Register every source table of ``base`` as a temporary view of its name."""
    for name in SCHEMAS:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return list(SCHEMAS)


def register_views(spark: SparkSession, base: str) -> list[str]:
    """Source tables, ``enriched_lines`` and the star schema with its reporting view."""
    from saleslens import jobs
    from saleslens.plans import warehouse as wh
    names = register_source_views(spark, base)
    jobs.enriched_table(spark, base).createOrReplaceTempView("enriched_lines")
    tables = jobs.star_tables(spark, base)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    wh.reporting_view(jobs.star_tables(spark, base, internal=True), register=True)
    return names + ["enriched_lines", *tables, wh.REPORTING_VIEW]


def run_sql(spark: SparkSession, statement: str, fallback: DataFrame | None = None) -> DataFrame:
    """Run a statement over the registered views; an empty result gives ``fallback``
    when one is supplied. Failures are raised, never replaced by made-up data."""
    result = spark.sql(statement)
    if fallback is not None and result.isEmpty():
        return fallback
    return result


def run_scalar(spark: SparkSession, statement: str):
    """The single value of a one-row, one-column statement."""
    rows = spark.sql(statement).take(2)
    if len(rows) != 1 or len(rows[0]) != 1:
        raise ValueError("statement must return exactly one value")
    return rows[0][0]
