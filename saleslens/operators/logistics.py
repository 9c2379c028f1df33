"""Logistics step: delivery tier, shipping cost, surcharges, delivery days, delay risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.config import DEFAULT_RULES, Rules
from saleslens.functions.numeric import dec

LOGISTICS_COLUMNS = ["warehouse_zone", "shipping_cost", "fuel_surcharge", "shipping_insurance",
                     "expected_delivery_days", "delay_probability"]


def _by_tier(zone: Column, values: dict, scale: int | None = None) -> Column:
    lit = (lambda v: dec(v, scale)) if scale is not None else F.lit
    return (F.when(zone == "tier1", lit(values["tier1"]))
             .when(zone == "tier2", lit(values["tier2"]))
             .otherwise(lit(values["tier3"])))


def add_logistics(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Needs ``warehouse_zone`` and the rate columns (see ``rates``). Money stays decimal."""
    zone = F.col("warehouse_zone")
    units = F.greatest(F.col("qty"), F.lit(1)).cast("decimal(10,0)")
    rate = (F.when(F.col("fulfilment") == "Platform", dec(config.SHIPPING_RATE_PER_KG["Platform"], 0))
             .when(F.col("fulfilment") == "Merchant", dec(config.SHIPPING_RATE_PER_KG["Merchant"], 0))
             .otherwise(dec(config.SHIPPING_RATE_DEFAULT, 0)))
    surcharge = _by_tier(zone, config.TIER_SURCHARGE, 2)
    shipping = F.round(F.col("_rate_weight_kg") * units * rate * (dec(1, 0) + surcharge), 2)
    days = _by_tier(zone, config.TIER_DELIVERY_DAYS)
    expedited = F.coalesce(F.lower(F.col("service_level")) == "expedited", F.lit(False))
    qty_term = F.least((F.col("qty").cast("decimal(10,0)") - dec(1, 0)) * dec(rules.delay_qty_step),
                       dec(rules.delay_qty_cap))
    courier_term = F.when(F.coalesce(F.col("courier_partner") == config.FIRST_PARTY_COURIER, F.lit(False)),
                          dec(0, 2)).otherwise(dec(rules.delay_non_first_party))
    delay = F.round(F.least(_by_tier(zone, config.TIER_DELAY_BASE, 2) + qty_term + courier_term,
                            dec(rules.delay_cap)), 4)
    return (lines.withColumn("shipping_cost", shipping)
                 .withColumns({
                     "fuel_surcharge": F.round(dec(config.FUEL_SURCHARGE_RATE) * F.col("shipping_cost"), 2),
                     "shipping_insurance": F.round(dec(config.INSURANCE_RATE) * F.col("amount"), 2),
                     "expected_delivery_days": F.when(expedited, F.greatest(days - 1, F.lit(1)))
                                                .otherwise(days).cast("int"),
                     "delay_probability": delay,
                 }))
