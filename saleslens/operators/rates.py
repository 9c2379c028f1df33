"""Attach category rates and delivery tiers to lines (lookup with a default row)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.functions.numeric import dec
from saleslens.operators.joins import bounded_broadcast

RATE_COLUMNS = ["margin", "weight_kg", "commission", "return_rate", "packaging_per_unit"]


def with_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``_rate_<name>`` (exact decimals) from the rate row whose category equals
    the line's category, else from the row 'default'.

    The rate table is a small lookup (its size is checked before it is
    broadcast). The default row is read once and planted as literals, so the
    lookup is a single broadcast hash join inside one pipelined stage.
    """
    defaults = rates.where(F.col("category") == "default").limit(2).collect()
    if len(defaults) > 1:
        raise ValueError("category_rates holds more than one 'default' row")
    default = defaults[0].asDict() if defaults else {c: None for c in RATE_COLUMNS}
    exact = bounded_broadcast(rates.select(F.col("category").alias("_rate_category"),
                                     *[F.col(c).cast("decimal(12,6)").alias(f"_x_{c}") for c in RATE_COLUMNS]))
    joined = lines.join(exact, lines["category"] == exact["_rate_category"], "left")
    matched = F.col("_rate_category").isNotNull()

    def fallback(c):
        value = default[c]
        return F.lit(None).cast("decimal(12,6)") if value is None else dec(value).cast("decimal(12,6)")

    return (joined.withColumns({f"_rate_{c}": F.when(matched, F.col(f"_x_{c}")).otherwise(fallback(c))
                                for c in RATE_COLUMNS})
                  .drop("_rate_category", *[f"_x_{c}" for c in RATE_COLUMNS]))


def with_zone(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``warehouse_zone``: tier of upper(trim(ship_state)), else the default tier."""
    lookup = bounded_broadcast(tiers.select(F.col("state").alias("_tier_state"),
                                            F.col("tier").alias("_tier")))
    joined = lines.join(lookup, F.upper(F.trim(lines["ship_state"])) == lookup["_tier_state"], "left")
    return (joined.withColumn("warehouse_zone", F.coalesce(F.col("_tier"), F.lit(config.DEFAULT_TIER)))
                  .drop("_tier_state", "_tier"))
