"""Dashboard and report measures over the star schema, and display shaping of results."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.plans.common import ranked

D25 = "decimal(25,2)"


def kpi_label(v: Column) -> Column:
    """Indian display units: Cr above 1e7, Lakh above 1e5, K above 1e3, else a grouped whole number."""
    # round half up in decimals first; the double only carries the rounded value to the formatter
    cr = F.round(v / F.lit(10_000_000), 2).cast("double")
    lakh = F.round(v / F.lit(100_000), 2).cast("double")
    k = F.round(v / F.lit(1_000), 1).cast("double")
    return (F.when(v > 10_000_000, F.concat(F.lit("₹"), F.format_string("%.2f", cr), F.lit(" Cr")))
             .when(v > 100_000, F.concat(F.lit("₹"), F.format_string("%.2f", lakh), F.lit(" Lakh")))
             .when(v > 1_000, F.concat(F.lit("₹"), F.format_string("%.1f", k), F.lit("K")))
             .otherwise(F.format_string("%,.0f", F.round(v, 0).cast("double"))))


def kpi_tiles(fact: DataFrame) -> DataFrame:
    totals = fact.agg(F.sum("revenue").cast(D25).alias("revenue"), F.sum("net_profit").cast(D25).alias("net_profit"),
                      F.countDistinct("customer_id").cast(D25).alias("customers"),
                      F.count("order_id").cast(D25).alias("orders"))
    rows = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value"))
                     for k in ["revenue", "net_profit", "customers", "orders"]])
    long = totals.select(F.explode(rows).alias("r")).select("r.*")
    return long.withColumn("label", kpi_label(F.col("value")))


def _with_dates(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    # the date dimension has one row per day: a small broadcast side
    return fact.join(F.broadcast(dim_date), "date_id")


def monthly_revenue_first12(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per = (_with_dates(fact, dim_date).groupBy(F.trunc("full_date", "month").alias("month_start"))
           .agg((F.sum("revenue").cast("double") / 1000.0).alias("revenue_k")))
    return per.orderBy("month_start").limit(12)


def revenue_by_category_star(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The fact is summed per product first (partial sums, no hot SKU reaches the
    join), then joined to the product dimension and summed per category."""
    per_product = fact.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    products = dim_product.select("product_id", "category")
    return per_product.join(products, "product_id").groupBy("category").agg(
        F.sum("revenue").cast(D25).alias("revenue"))


def profit_by_month_name(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per = (_with_dates(fact, dim_date).groupBy(F.month("full_date").alias("month_no"))
           .agg(F.first(F.date_format("full_date", "MMM")).alias("month"),
                (F.sum("net_profit").cast("double") / 1000.0).alias("profit_k")))
    return per.orderBy("month_no").limit(6).select("month", F.col("month_no").cast("int"), "profit_k")


def rfm_per_customer(fact: DataFrame, dim_date: DataFrame, as_of=None) -> DataFrame:
    """Recency (days before ``as_of``), frequency and monetary value per customer.

    ``as_of`` defaults to the day after the latest sale date.
    """
    dated = _with_dates(fact, dim_date)
    ref = F.lit(as_of).cast("date") if as_of is not None else \
        F.date_add(dim_date.agg(F.max("full_date")).scalar(), 1)
    return dated.groupBy("customer_id").agg(
        F.datediff(ref, F.max("full_date")).cast("int").alias("recency_days"),
        F.count("order_id").alias("frequency"),
        F.sum("revenue").cast(D25).alias("monetary"))


def quarterly_revenue_profit(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return _with_dates(fact, dim_date).groupBy("year", "quarter").agg(
        F.sum("revenue").cast(D25).alias("revenue"), F.sum("net_profit").cast(D25).alias("net_profit"),
        F.count(F.lit(1)).alias("lines"))


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(
        F.sum("revenue").cast(D25).alias("revenue"), F.sum("net_profit").cast(D25).alias("net_profit"),
        F.sum("quantity").cast("bigint").alias("units"))
    # one row per product on both sides; a SKU is one product
    per = per_product.join(dim_product.select("product_id", "sku", "category"), "product_id") \
        .select("sku", "category", "revenue", "net_profit", "units")
    top = per.orderBy(F.col("revenue").desc(), F.col("sku").asc()).limit(n)
    return ranked(top, F.col("revenue").desc(), F.col("sku").asc()).select(
        F.col("_rn").cast("int").alias("rank"), "sku", "category", "revenue", "net_profit", "units")


def top_customers_by_revenue(fact: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    per = fact.groupBy("customer_id").agg(
        F.sum("revenue").cast(D25).alias("revenue"), F.sum("net_profit").cast(D25).alias("net_profit"),
        F.count(F.lit(1)).alias("lines"))
    named = per.join(dim_customer.select("customer_id", "customer_code", "customer_segment"), "customer_id")
    top = named.orderBy(F.col("revenue").desc(), F.col("customer_code").asc()).limit(n)
    return ranked(top, F.col("revenue").desc(), F.col("customer_code").asc()).select(
        F.col("_rn").cast("int").alias("rank"), "customer_code", "customer_segment", "revenue", "net_profit",
        "lines")


def latest_vs_prior_month(monthly: DataFrame) -> DataFrame:
    """Each month after the first against the month before (months are few)."""
    by_month = Window.orderBy("month")
    out = (monthly.select("month", "revenue")
                  .withColumn("prior_revenue", F.lag("revenue").over(by_month))
                  .withColumn("_last", F.max("month").over(Window.partitionBy()))
                  .where(F.col("prior_revenue").isNotNull()))
    change = F.when(F.col("prior_revenue") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("revenue") - F.col("prior_revenue")) / F.col("prior_revenue"))
    direction = (F.when(F.col("revenue") > F.col("prior_revenue"), F.lit("up"))
                  .when(F.col("revenue") < F.col("prior_revenue"), F.lit("down")).otherwise(F.lit("flat")))
    return out.select("month", "revenue", "prior_revenue", change.alias("change_pct"),
                      direction.alias("direction"), (F.col("month") == F.col("_last")).alias("is_latest"))


# ---- display shaping of any result table --------------------------------------------------

# Parts of column names that mark a measure, and endings that mark an identifier.
MEASURE_WORDS = ["sold", "revenue", "profit", "amount", "count", "qty", "quantity", "sales", "margin", "price",
                 "cost", "spend", "orders", "units", "income", "gross", "net"]
IDENTIFIER_ENDINGS = ("id", "asin", "sku", "code", "key", "num", "no")
# Parts of a date from the longest to the shortest, and words for a date as a whole.
PERIODS = ("year", "quarter", "month", "week", "day")
_DATES = ("date", "time", "period")
# Words that only say how a period is written.
_NUMBERED = {"no", "num", "number", "index", "name", "label", "short"}


def period_of(name: str) -> str | None:
    """The part of a date that a column is named for, by whole words: month for ``month_no``
    and ``sale_month``, week for ``week_of_year``, none for ``recency_days`` or ``lifetime_value``."""
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1_\2", name).lower())
    if "of" in words:
        words = words[:words.index("of")]
    words = [w for w in words if w not in _NUMBERED]
    return words[-1] if words and words[-1] in (*PERIODS, *_DATES) else None


def metric_column(schema: T.StructType) -> str | None:
    """The first number named like a measure, else the first that is neither an identifier nor part of a date."""
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)
               and not f.name.lower().endswith(IDENTIFIER_ENDINGS) and not period_of(f.name)]
    return next((n for n in numbers if any(w in n.lower() for w in MEASURE_WORDS)), next(iter(numbers), None))


def display_columns(schema: T.StructType) -> dict:
    """Choose the label, metric and date columns of a result from its schema alone.

    Date: the first date or timestamp, else the first text named for a period, else the
    number for the longest period. Label: the first other text that is not an identifier,
    else the first.
    """
    dated = [f.name for f in schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType))]
    dated += [f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and period_of(f.name)]
    date = next(iter(dated + _period_columns(schema)), None)
    labels = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and not period_of(f.name)]
    label = next((c for c in labels if not c.lower().endswith(IDENTIFIER_ENDINGS)), next(iter(labels), None))
    return {"label": label, "metric": metric_column(schema), "date": date}


def _period_columns(schema: T.StructType) -> list[str]:
    """Columns that order a result by time: for each part of a date, longest first, its number
    or else its text; whole dates come last, as they matter only within equal parts."""
    found = []
    for period in (*PERIODS, *_DATES):
        own = [f for f in schema.fields if period_of(f.name) == period]
        numbers = [f.name for f in own if isinstance(f.dataType, T.NumericType)]
        found += numbers[:1] or [f.name for f in own if isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampType))][:1]
    return found


def _in_time(schema: T.StructType, name: str) -> list[Column]:
    """Sort keys of a period column: names of months and weekdays by their place in the calendar."""
    if not isinstance(schema[name].dataType, T.StringType) or period_of(name) not in ("month", "day"):
        return [F.col(name).asc_nulls_last()]
    calendar = "janfebmaraprmayjunjulaugsepoctnovdec" if period_of(name) == "month" else "montuewedthufrisatsun"
    place = F.instr(F.lit(calendar), F.lower(F.substring(F.trim(name), 1, 3)))
    return [F.when(F.col(name).rlike("^ *[A-Za-z]{3}"), place).asc_nulls_last(), F.col(name).asc_nulls_last()]


def shape_for_display(df: DataFrame, max_rows: int = 15) -> DataFrame:
    """Drop all-null columns and order the rows: a series by time, with all its periods;
    any other result by the metric descending, of which the first ``max_rows`` rows stay.

    A date orders a series by itself; otherwise all columns for parts of a date do, from
    year to day. Rows of one period follow their label.
    """
    non_null = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).collect()[0].asDict()
    kept = df.select(*[c for c in df.columns if non_null[c] > 0])
    roles = display_columns(kept.schema)
    if roles["date"]:
        whole = isinstance(kept.schema[roles["date"]].dataType, (T.DateType, T.TimestampType))
        order = [key for name in ([roles["date"]] if whole else _period_columns(kept.schema)) for key in _in_time(kept.schema, name)]
        if roles["label"]:
            order.append(F.col(roles["label"]).asc_nulls_last())
        return kept.orderBy(*order)
    if roles["metric"]:
        order = [F.col(roles["metric"]).desc_nulls_last()]
    else:
        order = [F.col(c).asc_nulls_last() for c in kept.columns]
    return kept.orderBy(*order).limit(max_rows)


# ---- the same measures as plain SQL over the views ``enriched`` and ``dim_*`` (used to check the plans) ----

KPI_TILES_SQL = """
WITH f AS (SELECT * FROM enriched WHERE sale_date IS NOT NULL),
v AS (SELECT unnest([{'kpi': 'revenue', 'value': sum(amount)::DECIMAL(25,2)},
                     {'kpi': 'net_profit', 'value': sum(net_profit::VARCHAR::DECIMAL(15,2))::DECIMAL(25,2)},
                     {'kpi': 'customers', 'value': count(DISTINCT customer_id)::DECIMAL(25,2)},
                     {'kpi': 'orders', 'value': count(order_id)::DECIMAL(25,2)}]) AS r FROM f)
SELECT r.kpi AS kpi, r.value AS value,
       CASE WHEN r.value > 10000000 THEN '₹' || printf('%.2f', round(r.value / 10000000, 2)::DOUBLE) || ' Cr'
            WHEN r.value > 100000 THEN '₹' || printf('%.2f', round(r.value / 100000, 2)::DOUBLE) || ' Lakh'
            WHEN r.value > 1000 THEN '₹' || printf('%.1f', round(r.value / 1000, 1)::DOUBLE) || 'K'
            ELSE format('{:,.0f}', round(r.value, 0)::DOUBLE) END AS label
FROM v
"""

MONTHLY_REVENUE_FIRST12_SQL = """
SELECT date_trunc('month', sale_date)::DATE AS month_start, sum(amount)::DOUBLE / 1000.0 AS revenue_k
FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 12
"""

PROFIT_BY_MONTH_NAME_SQL = """
SELECT strftime(min(sale_date), '%b') AS month, month(sale_date)::INTEGER AS month_no,
       sum(net_profit::VARCHAR::DECIMAL(15,2))::DOUBLE / 1000.0 AS profit_k
FROM enriched WHERE sale_date IS NOT NULL GROUP BY 2 ORDER BY 2 LIMIT 6
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH p AS (SELECT sku, arg_min(category, row_index) AS category FROM enriched GROUP BY sku),
per AS (SELECT sku, sum(amount)::DECIMAL(25,2) AS revenue,
               sum(net_profit::VARCHAR::DECIMAL(15,2))::DECIMAL(25,2) AS net_profit, sum(qty)::BIGINT AS units
        FROM enriched WHERE sale_date IS NOT NULL GROUP BY sku)
SELECT row_number() OVER (ORDER BY revenue DESC, sku)::INTEGER AS rank, sku, p.category, revenue, net_profit, units
FROM per JOIN p USING (sku) QUALIFY rank <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH c AS (SELECT customer_id AS customer_code, arg_max(customer_segment, loyalty_score) AS customer_segment
           FROM enriched GROUP BY customer_id),
per AS (SELECT customer_id AS customer_code, sum(amount)::DECIMAL(25,2) AS revenue,
               sum(net_profit::VARCHAR::DECIMAL(15,2))::DECIMAL(25,2) AS net_profit, count(*) AS lines
        FROM enriched WHERE sale_date IS NOT NULL GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_code)::INTEGER AS rank, customer_code,
       c.customer_segment, revenue, net_profit, lines
FROM per JOIN c USING (customer_code) QUALIFY rank <= 10
"""

RFM_PER_CUSTOMER_SQL = """
WITH dc AS (SELECT row_number() OVER (ORDER BY customer_id)::BIGINT AS key, customer_id
            FROM (SELECT DISTINCT customer_id FROM enriched)),
ref AS (SELECT max(sale_date) + INTERVAL 1 DAY AS d FROM enriched)
SELECT dc.key AS customer_id, date_diff('day', max(e.sale_date), max(ref.d)::DATE)::INTEGER AS recency_days,
       count(e.order_id) AS frequency, sum(e.amount)::DECIMAL(25,2) AS monetary
FROM enriched e JOIN dc USING (customer_id), ref WHERE e.sale_date IS NOT NULL GROUP BY dc.key
"""


LONG_RESULT_EXCERPT_SQL = """
SELECT row_number() OVER (ORDER BY sale_date NULLS FIRST, category NULLS FIRST, qty, amount)::BIGINT AS position,
       count(*) OVER ()::BIGINT AS total_rows, sale_date, category, qty, amount
FROM current_lines QUALIFY position <= 20 OR position > total_rows - 10
"""


def excerpt(df: DataFrame, order: list[str], head: int = 20, tail: int = 10) -> DataFrame:
    """The first ``head`` and last ``tail`` rows of a long result in ascending order (nulls
    first), each with its ``position`` and the ``total_rows`` of the result.

    Each side is a distributed top-k. The other columns order ties, and in a short
    result the tail starts where the head ends, so every row appears as often as it is there.
    """
    columns = [*order, *[c for c in df.columns if c not in order]]
    total = df.count()
    upwards = [F.col(c).asc_nulls_first() for c in columns]
    downwards = [F.col(c).desc_nulls_last() for c in columns]
    first = ranked(df.orderBy(*upwards).limit(head), *upwards).withColumn("position", F.col("_rn").cast("bigint"))
    last = (ranked(df.orderBy(*downwards).limit(min(tail, max(total - head, 0))), *downwards)
            .withColumn("position", F.lit(total + 1).cast("bigint") - F.col("_rn")))
    return first.unionByName(last).select("position", F.lit(total).cast("bigint").alias("total_rows"), *df.columns)


def head_and_tail(df: DataFrame, order: list[str], head: int = 20, tail: int = 10) -> DataFrame:
    """The rows of ``excerpt`` without their positions."""
    return excerpt(df, order, head, tail).select(*df.columns)


def best_row(df: DataFrame, metric: str) -> DataFrame:
    """The row with the largest ``metric`` (a distributed top-1)."""
    return df.orderBy(F.col(metric).desc_nulls_last()).limit(1)


def latest_vs_prior(df: DataFrame, period: str, metric: str) -> DataFrame:
    """One row: the latest period's ``metric`` against the period before, with direction.

    Only the two latest periods are kept (a distributed top-2) before they are compared.
    """
    last_two = df.select(period, metric).orderBy(F.col(period).desc_nulls_last()).limit(2)
    pair = last_two.agg(F.max_by(F.col(metric), F.col(period)).alias("latest"),
                        F.min_by(F.col(metric), F.col(period)).alias("prior"),
                        F.max(period).alias("latest_period"), F.count(F.lit(1)).alias("_n"))
    prior = F.when(F.col("_n") == 2, F.col("prior"))
    return pair.select("latest_period", F.col("latest").alias("latest_value"), prior.alias("prior_value"),
                       F.when(prior.isNull(), F.lit(None).cast("string"))
                        .when(F.col("latest") > prior, F.lit("up"))
                        .when(F.col("latest") < prior, F.lit("down")).otherwise(F.lit("flat")).alias("direction"))
