"""Sales star schema: staging checks, seven dimensions, the fact table, key checks,
the wide reporting view, grain and layer reconciliation, and the catalog profile.

Dimensions are deduplicated with aggregations (partial before the shuffle),
numbered with range-partitioned surrogate keys, and linked to the fact with
null-safe joins: small dimensions are broadcast after a size check, large
ones are joined with hot keys spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.operators.joins import attach_key_stats, bounded_broadcast
from saleslens.operators.ordering import surrogate_keys
from saleslens.session import materialize

DIMENSIONS = ["dim_date", "dim_customer", "dim_product", "dim_location", "dim_marketing",
              "dim_inventory", "dim_returns"]
TABLES = DIMENSIONS + ["fact_sales"]

# Surrogate key of each table.
PRIMARY_KEYS = {"fact_sales": "sales_id", "dim_date": "date_id", "dim_customer": "customer_id",
                "dim_product": "product_id", "dim_location": "location_id",
                "dim_marketing": "marketing_id", "dim_inventory": "inventory_id",
                "dim_returns": "return_id"}

# Natural key columns of each dimension, as named on the enriched lines.
NATURAL_KEYS = {
    "dim_date": ["sale_date"],
    "dim_customer": ["customer_id"],
    "dim_product": ["sku"],
    "dim_location": ["ship_city", "ship_state", "ship_postal_code", "ship_country", "warehouse_zone"],
    "dim_marketing": ["campaign_name", "campaign_type"],
    "dim_inventory": ["fulfilment", "warehouse_zone", "courier_partner"],
    "dim_returns": ["return_reason", "courier_status"],
}

# Dimensions whose number of rows does not grow with the lines (fixed label sets).
SMALL_DIMENSIONS = {"dim_date", "dim_marketing", "dim_inventory", "dim_returns"}

FACT_MEASURES = [
    ("revenue", "amount"), ("cogs", "cogs"), ("gross_profit", "gross_profit"),
    ("net_profit", "net_profit"), ("discount", "discount_cost"), ("shipping_cost", "shipping_cost"),
    ("marketing_cost", "campaign_cost"), ("platform_fee", "platform_commission"),
    ("inventory_cost", None), ("profit_leakage", "profit_leakage"), ("profit_margin", "profit_margin_pct"),
    ("return_probability", "return_probability"), ("delay_probability", "delay_probability"),
    ("refund_amount", "refund_amount"), ("reverse_shipping_cost", "reverse_logistics_cost"),
    ("campaign_roi", "campaign_roi"),
]


def staging_checks(current: DataFrame) -> DataFrame:
    """Null ids, unreadable amounts, lines against distinct orders and the date range."""
    return current.agg(
        F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("null_order_ids"),
        F.count(F.when(~F.col("amount_readable"), F.lit(1))).alias("null_amounts"),
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.count(F.when(F.col("sale_date").isNull(), F.lit(1))).alias("null_dates"),
        F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"))


# Numbers the rows of a dimension: (rows, natural key columns, name of the surrogate key).
Numbering = Callable[[DataFrame, list[str], str], DataFrame]


def dim_date(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    dates = enriched.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("full_date")).distinct()
    d = F.col("full_date")
    keyed = number(dates, ["full_date"], "date_id")
    return keyed.select(
        F.col("date_id").cast("int"), "full_date", F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("day_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"))


def dim_customer(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    """One row per customer key from its line with the highest loyalty score."""
    best = enriched.groupBy(F.col("customer_id").alias("customer_code")).agg(
        F.max(F.struct("loyalty_score", "customer_segment", "repeat_customer_flag", "estimated_clv"))
        .alias("_b"), F.count(F.lit(1)).alias("_rows"))
    flat = best.select("customer_code", "_b.*", "_rows")
    keyed = number(flat, ["customer_code"], "customer_id")
    return keyed.select("customer_id", "customer_code", "customer_segment", "repeat_customer_flag",
                        "estimated_clv", "loyalty_score", "_rows")


def dim_product(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    """One row per SKU; attributes from its line with the smallest row_index."""
    first = enriched.groupBy("sku").agg(
        F.min(F.struct("row_index", "style", "asin", "category", "size")).alias("_f"),
        F.count(F.lit(1)).alias("_rows"))
    flat = first.select("sku", "_f.style", "_f.asin", "_f.category", "_f.size", "_rows")
    keyed = number(flat, ["sku"], "product_id")
    return keyed.select("product_id", "sku", "style", "asin", "category", "size", "_rows")


def _distinct_dim(enriched: DataFrame, cols: list[str], key: str, number: Numbering) -> DataFrame:
    combos = enriched.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    return number(combos, cols, key).select(key, *cols, "_rows")


def dim_location(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    return _distinct_dim(enriched, NATURAL_KEYS["dim_location"], "location_id", number)


def dim_marketing(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    """One row per campaign; channel and cost from the campaign's first line."""
    per = enriched.groupBy("campaign_name", "campaign_type").agg(
        F.min(F.struct("row_index", "acquisition_channel", "campaign_cost")).alias("_f"),
        F.count(F.lit(1)).alias("_rows"))
    flat = per.select("campaign_name", "campaign_type", "_f.acquisition_channel", "_f.campaign_cost", "_rows")
    keyed = number(flat, ["campaign_name", "campaign_type"], "marketing_id")
    return keyed.select("marketing_id", "campaign_name", "campaign_type", "acquisition_channel",
                        "campaign_cost", "_rows")


def dim_inventory(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    return _distinct_dim(enriched, NATURAL_KEYS["dim_inventory"], "inventory_id", number)


def dim_returns(enriched: DataFrame, number: Numbering = surrogate_keys) -> DataFrame:
    return _distinct_dim(enriched, NATURAL_KEYS["dim_returns"], "return_id", number)


DIMENSION_BUILDERS = {"dim_date": dim_date, "dim_customer": dim_customer, "dim_product": dim_product,
                      "dim_location": dim_location, "dim_marketing": dim_marketing,
                      "dim_inventory": dim_inventory, "dim_returns": dim_returns}


def published(dim: DataFrame) -> DataFrame:
    """A dimension without its internal line counts."""
    return dim.drop("_rows")


def _dimension_lookup(name: str, dim: DataFrame) -> DataFrame:
    """Natural key columns (named as on the lines), surrogate key and line counts."""
    key = PRIMARY_KEYS[name]
    natural = NATURAL_KEYS[name]
    if name == "dim_date":
        out = dim.select(F.col("full_date").alias("sale_date"), key, F.lit(1).alias("_rows"))
    elif name == "dim_customer":
        out = dim.select(F.col("customer_code").alias("customer_id"), F.col(key).alias("_customer_key"),
                         "_rows")
    else:
        out = dim.select(*natural, key, "_rows")
    return out


def fact_sales(enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per dated line with the seven surrogate keys and decimal measures."""
    lines = enriched.where(F.col("sale_date").isNotNull())
    for name in DIMENSIONS:
        lookup = _dimension_lookup(name, dims[name])
        natural = NATURAL_KEYS[name]
        if name in SMALL_DIMENSIONS:
            small = bounded_broadcast(lookup.drop("_rows"))
            on = None
            for k in natural:
                cond = lines[k].eqNullSafe(small[k])
                on = cond if on is None else on & cond
            lines = lines.join(small, on, "left")
            for k in natural:
                lines = lines.drop(small[k])
        else:
            lines = attach_key_stats(lines, lookup, natural)
    measures = []
    for out, src in FACT_MEASURES:
        if src is None:
            value = F.col("warehouse_handling_cost") + F.col("inventory_holding_cost")
        else:
            value = F.col(src)
        measures.append(value.cast("decimal(15,2)").alias(out))
    return lines.select(
        F.col("row_index").alias("sales_id"), "row_index", "order_id",
        F.col("_customer_key").alias("customer_id"), "product_id", F.col("date_id").cast("int"),
        "location_id", "marketing_id", "inventory_id", "return_id",
        F.col("qty").alias("quantity"), *measures)


def lasting_keys(rows: DataFrame, natural: list[str], key: str, known: DataFrame) -> DataFrame:
    """Number ``rows`` so that natural keys of ``known``, an earlier state of the table, keep their numbers.

    New ones get numbers above the highest used so far. Rows of ``known`` that no
    line uses any more stay as they were.
    """
    named = known.select(F.col(key), *[F.col(c).alias(f"_known_{c}") for c in natural])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in natural])
    matched = materialize(rows.join(named, same, "left").select(*rows.columns, key), "matched-keys")
    highest = known.agg(F.max(key)).first()[0] or 0
    new = surrogate_keys(matched.where(F.col(key).isNull()).drop(key), natural, key).withColumn(key, F.col(key) + highest)
    unused = known.join(matched.select(key), key, "left_anti").select(*rows.columns, key)
    if "_rows" in rows.columns:
        unused = unused.withColumn("_rows", F.lit(0).cast("long"))
    return matched.where(F.col(key).isNotNull()).unionByName(new).unionByName(unused)


def star_schema(enriched: DataFrame, store: Callable[[str, Callable[[], DataFrame]], DataFrame],
                earlier: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The seven dimensions and the fact over the enriched lines.

    ``store(name, build)`` writes what ``build()`` returns and reads it back. With
    ``earlier``, the tables before a delivery, every natural key that was there keeps
    its surrogate key, so reports and extracts that hold keys stay valid. The fact
    has the lines as they are now: corrected ones change, and one whose current
    version has no date goes.
    """
    tables = {}
    for name, builder in DIMENSION_BUILDERS.items():
        number = partial(lasting_keys, known=earlier[name]) if earlier else surrogate_keys
        tables[name] = store(name, lambda: builder(enriched, number))
    tables["fact_sales"] = store("fact_sales", lambda: fact_sales(enriched, tables))
    return tables


def store_in(folder: str) -> Callable[[str, Callable[[], DataFrame]], DataFrame]:
    """Storage for ``star_schema``: one new Parquet table per name in ``folder``, never over an older one."""
    def store(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = build()
        table.write.parquet(f"{folder.rstrip('/')}/{name}")
        return table.sparkSession.read.parquet(f"{folder.rstrip('/')}/{name}")
    return store


def refresh_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after a refresh, and how many keys came and went with it."""
    parts = []
    for name in TABLES:
        key = PRIMARY_KEYS[name]
        sides = (before[name].select(key, F.lit(1).alias("was"), F.lit(0).alias("is"))
                 .union(after[name].select(key, F.lit(0), F.lit(1))).groupBy(key).agg(F.sum("was").alias("was"), F.sum("is").alias("is")))
        count = lambda condition: F.count(F.when(condition, F.lit(1)))
        parts.append(sides.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("was"), F.lit(0)).alias("rows_before"),
            count(F.col("was") == 0).alias("rows_added"), count(F.col("is") == 0).alias("rows_removed"),
            F.coalesce(F.sum("is"), F.lit(0)).alias("rows_after")))
    return reduce(DataFrame.unionByName, parts)


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys unique and not null; every fact foreign key found in its dimension.

    The seven foreign keys are checked in one pass over the fact: each
    dimension's keys are linked to the fact rows (broadcast when small, else
    with hot keys salted; line counts ``_rows`` are used when present) and
    the misses are counted in one aggregation.
    """
    parts = []
    for name in TABLES:
        key = PRIMARY_KEYS[name]
        dup = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
            .alias("bad_rows"))
        parts.append(dup.select(F.lit("pk").alias("check"), F.lit(name).alias("table_name"),
                                F.lit(key).alias("key_column"), F.col("bad_rows").cast("bigint")))
    fact = tables["fact_sales"]
    linked = fact.select("sales_id", *[PRIMARY_KEYS[d] for d in DIMENSIONS])
    for name in DIMENSIONS:
        key = PRIMARY_KEYS[name]
        dim = tables[name]
        counts = F.col("_rows") if "_rows" in dim.columns else F.lit(1).cast("bigint")
        found = dim.select(key, F.lit(True).alias(f"_found_{key}"), counts.alias("_rows"))
        linked = attach_key_stats(linked, found, [key], salt_source="sales_id")
    missing = linked.agg(*[F.count(F.when(F.col(PRIMARY_KEYS[d]).isNull()
                                          | F.col(f"_found_{PRIMARY_KEYS[d]}").isNull(), F.lit(1)))
                           .alias(PRIMARY_KEYS[d]) for d in DIMENSIONS])
    fk = missing.select(F.explode(F.array(*[
        F.struct(F.lit("fk").alias("check"), F.lit("fact_sales").alias("table_name"),
                 F.lit(PRIMARY_KEYS[d]).alias("key_column"), F.col(PRIMARY_KEYS[d]).cast("bigint").alias("bad_rows"))
        for d in DIMENSIONS])).alias("r")).select("r.*")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(fk).withColumn("passed", F.col("bad_rows") == 0)


REPORTING_VIEW = "vw_sales_reporting"


def reporting_view(tables: dict[str, DataFrame], register: bool = True) -> DataFrame:
    """Every fact row joined to its seven dimension rows.

    Small dimensions are broadcast after a size check; customer, product and
    location are joined with hot keys spread over several tasks (they need
    their line counts, kept on the internal dimension tables).
    """
    f = tables["fact_sales"]

    def lookup(name, cols):
        dim = tables[name]
        keep = [PRIMARY_KEYS[name], *cols] + (["_rows"] if "_rows" in dim.columns else [])
        return dim.select(*keep)

    view = f
    for name, cols in [("dim_date", ["full_date", "month_name", "year"]),
                       ("dim_marketing", ["campaign_name"]),
                       ("dim_inventory", ["fulfilment", "courier_partner"]),
                       ("dim_returns", ["return_reason"])]:
        view = view.join(bounded_broadcast(lookup(name, cols).drop("_rows")), PRIMARY_KEYS[name])
    for name, cols in [("dim_customer", ["customer_code", "customer_segment"]),
                       ("dim_product", ["sku", "category"]),
                       ("dim_location", ["ship_state", "warehouse_zone"])]:
        dim = lookup(name, cols)
        if "_rows" in dim.columns:
            view = attach_key_stats(view, dim, [PRIMARY_KEYS[name]], salt_source="sales_id", how="inner")
        else:
            view = view.join(dim, PRIMARY_KEYS[name])
    view = view.select("sales_id", "order_id", "full_date", "month_name", "year", "customer_code",
                       "customer_segment", "sku", "category", "ship_state", "warehouse_zone", "campaign_name",
                       "fulfilment", "courier_partner", "return_reason", "quantity", "revenue", "net_profit")
    if register:
        view.createOrReplaceTempView(REPORTING_VIEW)
    return view


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                        "row_count") for n in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grain_report(current: DataFrame) -> DataFrame:
    """Lines-per-order distribution with total lines, distinct orders and extra lines."""
    per_order = current.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("k"))
    dist = per_order.groupBy(F.col("k").cast("int").alias("lines_per_order")).agg(
        F.count(F.lit(1)).alias("orders"))
    totals = per_order.agg(F.sum("k").alias("t"), F.count(F.lit(1)).alias("d"))
    packed = totals.select(F.struct("t", "d").alias("s")).scalar()
    return dist.select("lines_per_order", "orders",
                       (F.col("lines_per_order") * F.col("orders")).cast("bigint").alias("lines"),
                       packed.getField("t").cast("bigint").alias("total_lines"),
                       packed.getField("d").cast("bigint").alias("distinct_orders"),
                       (packed.getField("t") - packed.getField("d")).cast("bigint").alias("extra_lines"))


def layer_reconciliation(raw_typed: DataFrame, current: DataFrame, enriched: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Rows and money totals per layer: raw feed, current lines, enriched lines, fact."""
    d25 = "decimal(25,2)"
    null = F.lit(None).cast(d25)

    def money(col):
        return F.sum(F.col(col).cast("decimal(18,2)")).cast(d25)

    raw = raw_typed.agg(F.lit("raw").alias("layer"), F.count(F.lit(1)).alias("rows"),
                        F.sum("amount").cast(d25).alias("revenue"), null.alias("cogs"),
                        null.alias("gross_profit"), null.alias("net_profit"))
    cur = current.agg(F.lit("current").alias("layer"), F.count(F.lit(1)).alias("rows"),
                      F.sum("amount").cast(d25).alias("revenue"), null.alias("cogs"),
                      null.alias("gross_profit"), null.alias("net_profit"))
    enr = enriched.agg(F.lit("enriched").alias("layer"), F.count(F.lit(1)).alias("rows"),
                       F.sum("amount").cast(d25).alias("revenue"), money("cogs").alias("cogs"),
                       money("gross_profit").alias("gross_profit"), money("net_profit").alias("net_profit"))
    fct = fact.agg(F.lit("fact").alias("layer"), F.count(F.lit(1)).alias("rows"),
                   F.sum("revenue").cast(d25).alias("revenue"), F.sum("cogs").cast(d25).alias("cogs"),
                   F.sum("gross_profit").cast(d25).alias("gross_profit"),
                   F.sum("net_profit").cast(d25).alias("net_profit"))
    return raw.unionByName(cur).unionByName(enr).unionByName(fct)


def catalog_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns, types, nullability, key roles and exact row counts of the star schema."""
    fk = {PRIMARY_KEYS[d] for d in DIMENSIONS}
    rows = []
    for name in TABLES:
        for field in tables[name].schema.fields:
            rows.append((name, field.name, field.dataType.simpleString(), field.nullable,
                         field.name == PRIMARY_KEYS[name], name == "fact_sales" and field.name in fk))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType()), T.StructField("nullable", T.BooleanType()),
                           T.StructField("is_primary_key", T.BooleanType()),
                           T.StructField("is_foreign_key", T.BooleanType())])
    columns = spark.createDataFrame(rows, schema)
    return columns.join(F.broadcast(table_counts(tables)), "table_name")


# ---- the same tables as plain SQL over the view ``enriched`` (used to check the plans) ----

DIMENSION_KEYS_SQL = """
WITH d_date AS (SELECT row_number() OVER (ORDER BY sale_date)::INTEGER AS date_id, sale_date
                FROM (SELECT DISTINCT sale_date FROM enriched WHERE sale_date IS NOT NULL)),
d_cust AS (SELECT row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_key, customer_id
           FROM (SELECT DISTINCT customer_id FROM enriched)),
d_prod AS (SELECT row_number() OVER (ORDER BY sku)::BIGINT AS product_id, sku FROM (SELECT DISTINCT sku FROM enriched)),
d_loc AS (SELECT row_number() OVER (ORDER BY ship_city NULLS FIRST, ship_state NULLS FIRST, ship_postal_code NULLS FIRST,
                 ship_country NULLS FIRST, warehouse_zone NULLS FIRST)::BIGINT AS location_id, *
          FROM (SELECT DISTINCT ship_city, ship_state, ship_postal_code, ship_country, warehouse_zone FROM enriched)),
d_mkt AS (SELECT row_number() OVER (ORDER BY campaign_name, campaign_type)::BIGINT AS marketing_id, *
          FROM (SELECT DISTINCT campaign_name, campaign_type FROM enriched)),
d_inv AS (SELECT row_number() OVER (ORDER BY fulfilment NULLS FIRST, warehouse_zone NULLS FIRST,
                 courier_partner NULLS FIRST)::BIGINT AS inventory_id, *
          FROM (SELECT DISTINCT fulfilment, warehouse_zone, courier_partner FROM enriched)),
d_ret AS (SELECT row_number() OVER (ORDER BY return_reason NULLS FIRST, courier_status NULLS FIRST)::BIGINT AS return_id, *
          FROM (SELECT DISTINCT return_reason, courier_status FROM enriched)),
keyed AS (
  SELECT e.*, d_date.date_id, d_cust.customer_key, d_prod.product_id, d_loc.location_id, d_mkt.marketing_id,
         d_inv.inventory_id, d_ret.return_id
  FROM enriched e
  JOIN d_date ON d_date.sale_date = e.sale_date
  JOIN d_cust ON d_cust.customer_id = e.customer_id
  JOIN d_prod ON d_prod.sku = e.sku
  JOIN d_loc ON d_loc.ship_city IS NOT DISTINCT FROM e.ship_city AND d_loc.ship_state IS NOT DISTINCT FROM e.ship_state
            AND d_loc.ship_postal_code IS NOT DISTINCT FROM e.ship_postal_code
            AND d_loc.ship_country IS NOT DISTINCT FROM e.ship_country
            AND d_loc.warehouse_zone IS NOT DISTINCT FROM e.warehouse_zone
  JOIN d_mkt ON d_mkt.campaign_name = e.campaign_name AND d_mkt.campaign_type = e.campaign_type
  JOIN d_inv ON d_inv.fulfilment IS NOT DISTINCT FROM e.fulfilment
            AND d_inv.warehouse_zone IS NOT DISTINCT FROM e.warehouse_zone
            AND d_inv.courier_partner IS NOT DISTINCT FROM e.courier_partner
  JOIN d_ret ON d_ret.return_reason IS NOT DISTINCT FROM e.return_reason
            AND d_ret.courier_status IS NOT DISTINCT FROM e.courier_status)
"""

FACT_SALES_SQL = DIMENSION_KEYS_SQL + """
SELECT row_index AS sales_id, row_index, order_id, customer_key AS customer_id, product_id, date_id, location_id,
       marketing_id, inventory_id, return_id, qty AS quantity,
       amount::DECIMAL(15,2) AS revenue, cogs::VARCHAR::DECIMAL(15,2) AS cogs,
       gross_profit::VARCHAR::DECIMAL(15,2) AS gross_profit, net_profit::VARCHAR::DECIMAL(15,2) AS net_profit,
       discount_cost::VARCHAR::DECIMAL(15,2) AS discount, shipping_cost::VARCHAR::DECIMAL(15,2) AS shipping_cost,
       campaign_cost::VARCHAR::DECIMAL(15,2) AS marketing_cost,
       platform_commission::VARCHAR::DECIMAL(15,2) AS platform_fee,
       (warehouse_handling_cost + inventory_holding_cost)::DECIMAL(16,3)::DECIMAL(15,2) AS inventory_cost,
       profit_leakage::VARCHAR::DECIMAL(15,2) AS profit_leakage, profit_margin_pct::VARCHAR::DECIMAL(15,2) AS profit_margin,
       return_probability::VARCHAR::DECIMAL(15,2) AS return_probability,
       delay_probability::VARCHAR::DECIMAL(15,2) AS delay_probability,
       refund_amount::VARCHAR::DECIMAL(15,2) AS refund_amount,
       reverse_logistics_cost::VARCHAR::DECIMAL(15,2) AS reverse_shipping_cost,
       campaign_roi::VARCHAR::DECIMAL(15,2) AS campaign_roi
FROM keyed
"""

REPORTING_VIEW_SQL = DIMENSION_KEYS_SQL + """
SELECT row_index AS sales_id, order_id, sale_date AS full_date, monthname(sale_date) AS month_name,
       year(sale_date) AS year, customer_id AS customer_code,
       (SELECT arg_max(x.customer_segment, x.loyalty_score) FROM enriched x WHERE x.customer_id = keyed.customer_id)
         AS customer_segment,
       sku, (SELECT arg_min(x.category, x.row_index) FROM enriched x WHERE x.sku = keyed.sku) AS category,
       ship_state, warehouse_zone, campaign_name, fulfilment, courier_partner, return_reason, qty AS quantity,
       amount::DECIMAL(15,2) AS revenue, net_profit::VARCHAR::DECIMAL(15,2) AS net_profit
FROM keyed
"""

DIM_MARKETING_SQL = """
SELECT row_number() OVER (ORDER BY campaign_name, campaign_type)::BIGINT AS marketing_id, campaign_name, campaign_type,
       arg_min(acquisition_channel, row_index) AS acquisition_channel, arg_min(campaign_cost, row_index) AS campaign_cost
FROM enriched GROUP BY campaign_name, campaign_type
"""

STAR_TABLE_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('dim_date', (SELECT count(DISTINCT sale_date) FROM enriched)),
  ('dim_customer', (SELECT count(DISTINCT customer_id) FROM enriched)),
  ('dim_product', (SELECT count(DISTINCT sku) FROM enriched)),
  ('dim_location', (SELECT count(*) FROM (SELECT DISTINCT ship_city, ship_state, ship_postal_code, ship_country,
                                                   warehouse_zone FROM enriched))),
  ('dim_marketing', (SELECT count(*) FROM (SELECT DISTINCT campaign_name, campaign_type FROM enriched))),
  ('dim_inventory', (SELECT count(*) FROM (SELECT DISTINCT fulfilment, warehouse_zone, courier_partner FROM enriched))),
  ('dim_returns', (SELECT count(*) FROM (SELECT DISTINCT return_reason, courier_status FROM enriched))),
  ('fact_sales', (SELECT count(*) FROM enriched WHERE sale_date IS NOT NULL))) t(table_name, row_count)
"""

KEY_CHECKS_SQL = """
SELECT c.check, c.table_name, c.key_column, 0::BIGINT AS bad_rows, true AS passed
FROM (VALUES ('pk', 'dim_date', 'date_id'), ('pk', 'dim_customer', 'customer_id'), ('pk', 'dim_product', 'product_id'),
             ('pk', 'dim_location', 'location_id'), ('pk', 'dim_marketing', 'marketing_id'),
             ('pk', 'dim_inventory', 'inventory_id'), ('pk', 'dim_returns', 'return_id'),
             ('pk', 'fact_sales', 'sales_id'), ('fk', 'fact_sales', 'date_id'), ('fk', 'fact_sales', 'customer_id'),
             ('fk', 'fact_sales', 'product_id'), ('fk', 'fact_sales', 'location_id'),
             ('fk', 'fact_sales', 'marketing_id'), ('fk', 'fact_sales', 'inventory_id'),
             ('fk', 'fact_sales', 'return_id')) c("check", table_name, key_column)
"""

LAYER_RECONCILIATION_SQL = """
WITH raw AS (
  SELECT coalesce(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                       THEN TRY_CAST(round(TRY_CAST(trim(amount) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END,
                  0.00::DECIMAL(12,2)) AS amount FROM order_lines)
SELECT 'raw' AS layer, count(*) AS rows, sum(amount)::DECIMAL(25,2) AS revenue, NULL::DECIMAL(25,2) AS cogs,
       NULL::DECIMAL(25,2) AS gross_profit, NULL::DECIMAL(25,2) AS net_profit FROM raw
UNION ALL SELECT 'current', count(*), sum(amount)::DECIMAL(25,2), NULL, NULL, NULL FROM current_lines
UNION ALL SELECT 'enriched', count(*), sum(amount)::DECIMAL(25,2), sum(cogs::DECIMAL(18,2))::DECIMAL(25,2),
                 sum(gross_profit::DECIMAL(18,2))::DECIMAL(25,2), sum(net_profit::DECIMAL(18,2))::DECIMAL(25,2)
          FROM enriched
UNION ALL SELECT 'fact', count(*), sum(amount)::DECIMAL(25,2), sum(cogs::VARCHAR::DECIMAL(15,2))::DECIMAL(25,2),
                 sum(gross_profit::VARCHAR::DECIMAL(15,2))::DECIMAL(25,2),
                 sum(net_profit::VARCHAR::DECIMAL(15,2))::DECIMAL(25,2)
          FROM enriched WHERE sale_date IS NOT NULL
"""
