"""Data quality of the sales data: missing values, duplicates, outliers, business
rules, and a 0-100 score with a grade.

Each report is one aggregation pass (or two for quantile-based bounds) over
its source; sample values are the few smallest distinct values, taken with a
distributed sort and limit, never by collecting a whole group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.operators.customer import customer_key
from saleslens.operators.joins import with_marked_code
from saleslens.operators.ordering import column_quantiles
from saleslens.functions.parsing import is_true_text
from saleslens.session import materialize

# Date and timestamp layouts tried when deciding whether a text column holds dates.
DATE_LAYOUTS = ["yyyy-MM-dd", "MM-dd-yy", "MM-dd-yyyy", "MM/dd/yy", "MM/dd/yyyy", "dd-MM-yyyy",
                "dd/MM/yyyy", "yyyy/MM/dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]

# Columns whose gaps always need a look, whatever their share.
CRITICAL_COLUMNS = ["order_id", "order_date", "sku", "amount", "qty", "status"]
MEAN_IMPUTED = ["est_distance_km"]

OUTLIER_COLUMNS = ["amount", "shipping_cost", "cogs", "gross_profit", "net_profit", "profit_margin_pct",
                   "inventory_available"]


def _type_label(field: T.StructField) -> str | None:
    t = field.dataType
    if isinstance(t, T.BooleanType):
        return "Boolean"
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                      T.DecimalType)):
        return "Numeric"
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "DateTime"
    return None


# Cheap shape test run before any parse: digits in date order with - or / between them.
DATE_SHAPE = r"^\d{1,4}[-/]\d{1,2}[-/]\d{1,4}([ T]\d{1,2}:\d{2}(:\d{2})?)?$"


def _reads_as_date(col: Column) -> Column:
    """True when the text parses in one of the common layouts. Text that is not
    date-shaped is rejected by a regex first, so failed parses stay rare."""
    parsed = [F.try_to_timestamp(col, F.lit(fmt)) for fmt in DATE_LAYOUTS]
    return F.when(col.rlike(DATE_SHAPE), reduce(lambda a, b: F.coalesce(a, b), parsed).isNotNull()) \
            .otherwise(F.lit(False))


@dataclass(frozen=True)
class FeedScan:
    """What the reports on the raw feed need of it."""

    fields: list[T.StructField]
    totals: DataFrame  # one row: _rows and, per column, m_ (nulls), n_ (values) and bad_ (values that are no date)
    keys: DataFrame  # per raw row its narrow columns: order, SKU, customer key
    repeated: DataFrame  # whole rows that occur more than once, with their number _copies


def row_code(raw: DataFrame) -> Column:
    """A 64-bit code of a whole row; which columns are null counts too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("0")).otherwise(F.lit("1")) for c in raw.columns])
    return F.xxhash64(nulls, *raw.columns)


def scan_feed(raw: DataFrame, code: Column | None = None) -> FeedScan:
    """Read the feed once: its counts are gathered while its narrow columns are written.

    Rows with a ``code`` that no other row has are unique. Only the others are read
    again and compared as whole rows (nulls equal), so equal codes of unlike rows do
    no harm and the feed itself is never shuffled.
    """
    code = row_code(raw) if code is None else code
    fields, spark = raw.schema.fields, raw.sparkSession
    counts = {"_rows": F.count(F.lit(1))}
    for f in fields:
        c = F.col(f.name)
        counts[f"m_{f.name}"] = F.count_if(c.isNull())
        if _type_label(f) is None:
            counts |= {f"n_{f.name}": F.count(c), f"bad_{f.name}": F.count_if(c.isNotNull() & ~_reads_as_date(c))}
    seen = Observation()
    narrow = [c for c in ("order_id", "sku") if c in raw.columns]
    if {"ship_city", "ship_state", "style", "b2b"} <= set(raw.columns):
        narrow.append(customer_key(F.col("ship_city"), F.col("ship_state"), F.col("style"),
                                   is_true_text(F.col("b2b"))).alias("customer_key"))
    keys = materialize(raw.observe(seen, *[value.alias(name) for name, value in counts.items()])
                          .select(code.alias("code"), *narrow), "feed-keys")
    found = seen.get
    totals = spark.createDataFrame([tuple(found[name] for name in counts)], ", ".join(f"`{name}` long" for name in counts))
    several = keys.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = (with_marked_code(raw, code, several).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
                .where("_copies > 1"))
    return FeedScan(fields, totals, keys, materialize(repeated, "repeated-rows"))


def missing_values_report(feed: FeedScan) -> DataFrame:
    """Per column: type label, null count and percent, and a recommendation."""
    rows = []
    for f in feed.fields:
        label = _type_label(f)
        if label is None:
            dtype = F.when((F.col(f"n_{f.name}") > 0) & (F.col(f"bad_{f.name}") == 0), F.lit("DateTime")) \
                     .otherwise(F.lit("Categorical"))
        else:
            dtype = F.lit(label)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), dtype.alias("data_type"),
                             F.col(f"m_{f.name}").alias("missing_count")))
    long = feed.totals.select("_rows", F.explode(F.array(*rows)).alias("r")).select("_rows", "r.*")
    pct = F.round(F.lit(100.0) * F.col("missing_count") / F.col("_rows"), 4)
    rec = (F.when(F.col("missing_pct") == 0, F.lit("Keep"))
            .when(F.col("column_name").isin(CRITICAL_COLUMNS), F.lit("Investigate"))
            .when(F.col("missing_pct") >= 80, F.lit("Remove"))
            .when(F.col("missing_pct") >= 50, F.lit("Investigate"))
            .when((F.col("data_type") == "Numeric") & F.col("column_name").isin(MEAN_IMPUTED), F.lit("Impute Mean"))
            .when(F.col("data_type") == "Numeric", F.lit("Impute Median"))
            .otherwise(F.lit("Keep")))
    return (long.withColumn("missing_pct", pct)
                .withColumn("recommendation", rec)
                .select("column_name", "data_type", "missing_count", "missing_pct", "recommendation"))


def mean_missing_pct(feed: FeedScan) -> DataFrame:
    """One row: mean over all columns of the unrounded percent of nulls."""
    parts = [F.col(f"m_{f.name}") / F.col("_rows") for f in feed.fields]
    return feed.totals.select((F.lit(100.0) * reduce(lambda a, b: a + b, parts) / F.lit(len(parts))).alias("m"))


def smallest_values(values: DataFrame, col: str, n: int = 5) -> Column:
    """Scalar subquery: up to ``n`` smallest distinct values joined by ' | '.

    The distinct values are sorted and cut in a distributed way; only ``n``
    rows reach the final step.
    """
    top = values.select(col).distinct().orderBy(F.col(col).asc_nulls_first()).limit(n)
    text = F.coalesce(F.col(col).cast("string"), F.lit("None"))
    ordered = top.agg(F.array_sort(F.collect_list(F.struct(F.col(col).isNotNull().alias("k"), F.col(col).alias("v"),
                                                           text.alias("t")))).alias("a"))
    return ordered.select(F.array_join(F.transform(F.col("a"), lambda x: x["t"]), " | ")).scalar()


def duplicate_report(feed: FeedScan) -> DataFrame:
    """Repeated order ids, fully repeated rows, repeated SKUs and repeated customer keys."""
    spark = feed.keys.sparkSession

    def repeated(key: str) -> DataFrame:
        return feed.keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)

    rep_orders, skus, custs = repeated("order_id").where("order_id IS NOT NULL"), repeated("sku"), repeated("customer_key")
    rep_rows = feed.repeated.withColumnRenamed("_copies", "_n")

    # the four counts in one job each, then samples only where something repeats
    counts = {
        "Duplicate Order IDs": rep_orders.agg(F.sum("_n")).collect()[0][0] or 0,
        "Duplicate Rows (All Columns)": rep_rows.agg(F.sum("_n")).collect()[0][0] or 0,
        "Duplicate SKUs": skus.count(),
        "Duplicate Customer IDs": custs.count(),
    }
    sources = {"Duplicate Order IDs": (rep_orders, "order_id"), "Duplicate Rows (All Columns)": (rep_rows, "row_index"),
               "Duplicate SKUs": (skus, "sku"), "Duplicate Customer IDs": (custs, "customer_key")}
    rows = []
    for name, count in counts.items():
        frame, col = sources[name]
        sample = smallest_values(frame, col) if count > 0 else F.lit("N/A")
        rows.append(F.struct(F.lit(name).alias("duplicate_type"), F.lit(count).cast("bigint").alias("count"),
                             sample.alias("sample_values")))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicated_rows(feed: FeedScan) -> DataFrame:
    """One row: raw rows that have at least one fully identical other row, and all rows."""
    return feed.repeated.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("d"), feed.totals.select("_rows").scalar().alias("n"))


def outlier_report(enriched: DataFrame, columns: list[str] | None = None, unrounded: bool = False) -> DataFrame:
    """IQR (1.5) and z-score (3, population deviation) outlier counts per column.

    With ``unrounded`` the percent is kept at full precision (for the score).
    """
    spark = enriched.sparkSession
    columns = columns or OUTLIER_COLUMNS
    present = [c for c in columns if c in enriched.columns]
    total = enriched.count()
    if present:
        bounds = {r["column_name"]: r for r in column_quantiles(
            enriched, present, [0.25, 0.75], ["q1", "q3"], measures={"mu": F.avg, "sd": F.stddev_pop}).collect()}
        flags = []
        for c in present:
            x, b = F.col(c).cast("double"), bounds.get(c)
            whisker = 1.5 * (b["q3"] - b["q1"]) if b else 0.0
            out_iqr = (x < b["q1"] - whisker) | (x > b["q3"] + whisker) if b else F.lit(False)
            out_z = F.abs(x - b["mu"]) / b["sd"] > 3 if b and b["sd"] else F.lit(False)
            flags.append(F.struct(F.lit(c).alias("column_name"), F.count_if(out_iqr).alias("iqr"), F.count_if(out_z).alias("z")))
        counts = enriched.agg(F.array(*flags).alias("c")).select(F.explode("c").alias("c")).select("c.*")
    else:
        counts = spark.createDataFrame([], "column_name string, iqr bigint, z bigint")
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    full = names.join(counts, "column_name", "left")
    long_out = full.select("column_name", F.explode(F.array(
        F.struct(F.lit("IQR").alias("method"), F.coalesce(F.col("iqr"), F.lit(0)).alias("outlier_count")),
        F.struct(F.lit("Z-Score").alias("method"), F.coalesce(F.col("z"), F.lit(0)).alias("outlier_count"))))
        .alias("r")).select("column_name", "r.*")
    pct = F.lit(100.0) * F.col("outlier_count") / F.lit(max(total, 1))
    if not unrounded:
        pct = F.round(pct, 4)
    return long_out.withColumn("outlier_count", F.col("outlier_count").cast("bigint")) \
                   .withColumn("outlier_pct", F.when(F.lit(total) > 0, pct).otherwise(F.lit(0.0)))


def business_rules() -> list[tuple[int, list[str], Column]]:
    """The fifteen rules: (number, needed columns with the sampled one first, violation)."""
    c = F.col

    def outside(name, lo, hi):
        return (c(name) < lo) | (c(name) > hi)

    return [
        (1, ["qty"], c("qty") <= 0),
        (2, ["amount"], c("amount") < 0),
        (3, ["shipping_cost"], c("shipping_cost") < 0),
        (4, ["cogs", "amount"], c("cogs") > c("amount")),
        (5, ["profit_margin_pct"], outside("profit_margin_pct", -100, 100)),
        (6, ["return_probability"], outside("return_probability", 0, 1)),
        (7, ["inventory_available"], c("inventory_available") < 0),
        (8, ["customer_id"], c("customer_id").isNull()),
        (9, ["gross_profit", "amount", "cogs"],
         F.abs(c("gross_profit") - (c("amount") - c("cogs"))) > 0.01),
        (10, ["net_profit", "gross_profit"], c("net_profit") > c("gross_profit")),
        (11, ["delay_probability"], outside("delay_probability", 0, 1)),
        (12, ["stockout_probability"], outside("stockout_probability", 0, 1)),
        (13, ["loyalty_score"], outside("loyalty_score", 0, 100)),
        (14, ["campaign_roi"], c("campaign_roi") < -100),
        (15, ["order_id"], c("order_id").isNull()),
    ]


def business_rule_report(enriched: DataFrame) -> DataFrame:
    """PASS / FAIL / SKIP per rule with failed-row counts and the smallest violating values."""
    spark = enriched.sparkSession
    rules = business_rules()
    usable = {n for n, cols, _ in rules if all(x in enriched.columns for x in cols)}
    # all failure counts in one pass over the lines
    counts = enriched.agg(*[F.count(F.when(F.coalesce(v, F.lit(False)), F.lit(1))).alias(f"r{n}")
                            for n, _, v in rules if n in usable]).collect()[0] if usable else {}
    rows = []
    for n, cols, v in rules:
        if n in usable:
            failed = F.lit(counts[f"r{n}"])
            if counts[f"r{n}"] > 0:
                violating = enriched.where(F.coalesce(v, F.lit(False))).select(cols[0])
                sample = smallest_values(violating, cols[0])
            else:
                sample = F.lit("None")
            status = F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
        else:
            failed, sample, status = F.lit(0), F.lit("None"), F.lit("SKIP")
        rows.append(F.struct(F.lit(n).alias("rule_no"), status.alias("status"),
                             failed.cast("bigint").alias("failed_rows"), sample.alias("sample_values")))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quality_score(missing: DataFrame, duplicates: DataFrame, outliers: DataFrame,
                  rules: DataFrame) -> DataFrame:
    """Four component scores of 25 points, their total and a grade."""
    spark = missing.sparkSession
    m = missing.select("m").scalar()
    dup = duplicates.select(F.struct("d", "n").alias("s")).scalar()
    o = outliers.where(F.col("method") == "IQR").agg(F.avg("outlier_pct")).scalar()
    ev = rules.agg(F.count(F.when(F.col("status") != "SKIP", F.lit(1))).alias("e"),
                   F.count(F.when(F.col("status") == "PASS", F.lit(1))).alias("p"))
    evs = ev.select(F.struct("e", "p").alias("s")).scalar()
    scores = spark.range(1).select(
        F.round(F.lit(25.0) * (F.lit(1.0) - F.least(m / 100.0, F.lit(1.0))), 4).alias("missing_score"),
        F.round(F.lit(25.0) * (F.lit(1.0) - F.least(dup["d"] / F.greatest(dup["n"], F.lit(1)), F.lit(1.0))), 4)
        .alias("duplicate_score"),
        F.round(F.lit(25.0) * (F.lit(1.0) - F.least(F.coalesce(o, F.lit(0.0)) / 100.0, F.lit(1.0))), 4)
        .alias("outlier_score"),
        F.round(F.when(evs["e"] > 0, F.lit(25.0) * evs["p"] / evs["e"]).otherwise(F.lit(25.0)), 4)
        .alias("validation_score"))
    total = F.col("missing_score") + F.col("duplicate_score") + F.col("outlier_score") + F.col("validation_score")
    return (scores.withColumn("total_score", total)
                  .withColumn("grade", F.when(F.col("total_score") >= 90, F.lit("Excellent"))
                                        .when(F.col("total_score") >= 75, F.lit("Good"))
                                        .when(F.col("total_score") >= 50, F.lit("Fair"))
                                        .otherwise(F.lit("Poor"))))


# ---- the same reports as plain SQL (used to check the plans) ----

def _rate_sql(count: str, total: str) -> str:
    return f"round((100.0 * {count} / {total})::DECIMAL(38,10), 4)::DOUBLE"


OUTLIER_REPORT_SQL = """
WITH long AS (SELECT unnest([""" + ", ".join(f"{{'c': '{c}', 'x': {c}::DOUBLE}}" for c in OUTLIER_COLUMNS) + """]) AS r
              FROM enriched),
total AS (SELECT count(*) AS n FROM enriched),
b AS (SELECT r.c AS c, quantile_cont(r.x, 0.25) AS q1, quantile_cont(r.x, 0.75) AS q3, avg(r.x) AS mu,
             stddev_pop(r.x) AS sd FROM long WHERE r.x IS NOT NULL GROUP BY r.c),
cnt AS (SELECT b.c, count(*) FILTER (WHERE l.r.x < q1 - 1.5 * (q3 - q1) OR l.r.x > q3 + 1.5 * (q3 - q1)) AS iqr,
               count(*) FILTER (WHERE sd > 0 AND abs(l.r.x - mu) / sd > 3) AS z
        FROM long l JOIN b ON b.c = l.r.c GROUP BY b.c)
SELECT c AS column_name, 'IQR' AS method, iqr AS outlier_count, """ + _rate_sql("iqr", "n") + """ AS outlier_pct
FROM cnt, total
UNION ALL
SELECT c, 'Z-Score', z, """ + _rate_sql("z", "n") + """ FROM cnt, total
"""

_CUSTOMER_KEY_RAW = ("'C' || upper(substr(sha1(coalesce(upper(ship_city), 'NAN') || '|' || coalesce(upper(ship_state), "
                     "'NAN') || '|' || upper(substr(style, 1, 3)) || '|' || CASE WHEN b2b = 'True' THEN 'B2B' ELSE "
                     "'B2C' END), 1, 9))")


def _sample_sql(values: str, col: str) -> str:
    return (f"(SELECT coalesce(string_agg(coalesce({col}::VARCHAR, 'None'), ' | ' ORDER BY {col} NULLS FIRST), 'N/A') "
            f"FROM (SELECT DISTINCT {col} FROM {values} ORDER BY {col} NULLS FIRST LIMIT 5))")


DUPLICATE_REPORT_SQL = """
WITH o AS (SELECT order_id, count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING n > 1),
r AS (SELECT row_index, n FROM (SELECT COLUMNS(*), count(*) AS n FROM order_lines GROUP BY ALL) WHERE n > 1),
s AS (SELECT sku FROM order_lines GROUP BY sku HAVING count(*) > 1),
k AS (SELECT """ + _CUSTOMER_KEY_RAW + """ AS customer_key FROM order_lines),
c AS (SELECT customer_key FROM k GROUP BY customer_key HAVING count(*) > 1)
SELECT 'Duplicate Order IDs' AS duplicate_type, (SELECT coalesce(sum(n), 0) FROM o)::BIGINT AS count,
       """ + _sample_sql("o", "order_id") + """ AS sample_values
UNION ALL SELECT 'Duplicate Rows (All Columns)', (SELECT coalesce(sum(n), 0) FROM r)::BIGINT, """ + \
    _sample_sql("r", "row_index") + """
UNION ALL SELECT 'Duplicate SKUs', (SELECT count(*) FROM s)::BIGINT, """ + _sample_sql("s", "sku") + """
UNION ALL SELECT 'Duplicate Customer IDs', (SELECT count(*) FROM c)::BIGINT, """ + _sample_sql("c", "customer_key") + """
"""

# The fifteen rules as SQL: (number, sampled column, needed columns, violation).
_RULES_SQL = [
    (1, "qty", "qty <= 0"), (2, "amount", "amount < 0"), (3, "shipping_cost", "shipping_cost < 0"),
    (4, "cogs", "cogs > amount"), (5, "profit_margin_pct", "profit_margin_pct < -100 OR profit_margin_pct > 100"),
    (6, "return_probability", "return_probability < 0 OR return_probability > 1"),
    (7, "inventory_available", "inventory_available < 0"), (8, "customer_id", "customer_id IS NULL"),
    (9, "gross_profit", "abs(gross_profit - (amount - cogs)) > 0.01"), (10, "net_profit", "net_profit > gross_profit"),
    (11, "delay_probability", "delay_probability < 0 OR delay_probability > 1"),
    (12, "stockout_probability", "stockout_probability < 0 OR stockout_probability > 1"),
    (13, "loyalty_score", "loyalty_score < 0 OR loyalty_score > 100"), (14, "campaign_roi", "campaign_roi < -100"),
    (15, "order_id", "order_id IS NULL"),
]

BUSINESS_RULE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT {n}::INTEGER AS rule_no, CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END AS status, f AS failed_rows, "
    f"CASE WHEN f = 0 THEN 'None' ELSE s END AS sample_values FROM (SELECT "
    f"(SELECT count(*) FROM enriched WHERE coalesce({cond}, false)) AS f, "
    f"(SELECT string_agg(coalesce(v::VARCHAR, 'None'), ' | ' ORDER BY v NULLS FIRST) FROM "
    f"(SELECT DISTINCT {col} AS v FROM enriched WHERE coalesce({cond}, false) ORDER BY v NULLS FIRST LIMIT 5)) AS s)"
    for n, col, cond in _RULES_SQL)


def _missing_values_sql() -> str:
    from saleslens.sources.tables import ORDER_LINES_SCHEMA
    layouts = ["%Y-%m-%d", "%m-%d-%y", "%m-%d-%Y", "%m/%d/%y", "%m/%d/%Y", "%d-%m-%Y", "%d/%m/%Y", "%Y/%m/%d",
               "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]
    fmt = "[" + ", ".join(f"'{x}'" for x in layouts) + "]"
    shape = r"^\d{1,4}[-/]\d{1,2}[-/]\d{1,4}([ T]\d{1,2}:\d{2}(:\d{2})?)?$"
    parts = []
    for f in ORDER_LINES_SCHEMA.fields:
        c = f.name
        label = {"BooleanType": "'Boolean'", "TimestampType": "'DateTime'", "DateType": "'DateTime'"}.get(
            type(f.dataType).__name__)
        if label is None and type(f.dataType).__name__ in ("IntegerType", "LongType", "DoubleType"):
            label = "'Numeric'"
        if label is None:
            label = (f"CASE WHEN count({c}) > 0 AND count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce("
                     f"regexp_matches({c}, '{shape}') AND try_strptime({c}, {fmt}) IS NOT NULL, false)) = 0 "
                     f"THEN 'DateTime' ELSE 'Categorical' END")
        parts.append(f"{{'c': '{c}', 't': {label}, 'm': count(*) FILTER (WHERE {c} IS NULL)}}")
    return f"""
WITH t AS (SELECT count(*) AS n, unnest([{', '.join(parts)}]) AS r FROM order_lines)
SELECT r.c AS column_name, r.t AS data_type, r.m AS missing_count,
       round((100.0 * r.m / n)::DECIMAL(38,10), 4)::DOUBLE AS missing_pct,
       CASE WHEN r.m = 0 THEN 'Keep'
            WHEN r.c IN ('order_id', 'order_date', 'sku', 'amount', 'qty', 'status') THEN 'Investigate'
            WHEN round((100.0 * r.m / n)::DECIMAL(38,10), 4) >= 80 THEN 'Remove'
            WHEN round((100.0 * r.m / n)::DECIMAL(38,10), 4) >= 50 THEN 'Investigate'
            WHEN r.t = 'Numeric' AND r.c = 'est_distance_km' THEN 'Impute Mean'
            WHEN r.t = 'Numeric' THEN 'Impute Median' ELSE 'Keep' END AS recommendation
FROM t
"""


MISSING_VALUES_REPORT_SQL = _missing_values_sql()
