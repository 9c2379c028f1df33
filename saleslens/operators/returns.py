"""Returns step: return probability, refund and the costs a return causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.config import DEFAULT_RULES, Rules
from saleslens.functions.numeric import dec
from saleslens.operators.customer import promo_flag

RETURNS_COLUMNS = ["return_probability", "return_reason", "refund_amount", "refurbishment_cost",
                   "disposal_cost", "refund_processing_cost"]


def is_returned(status: Column) -> Column:
    return F.coalesce(status.contains("Return"), F.lit(False))


def is_cancelled(status: Column) -> Column:
    return F.coalesce(status.startswith("Cancelled"), F.lit(False))


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), dec(1, 0)).otherwise(dec(0, 0))


def add_returns(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Needs rates, ``repeat_customer_flag`` and ``dead_stock_flag``."""
    returned = is_returned(F.col("status"))
    cancelled = is_cancelled(F.col("status"))
    promo = promo_flag(F.col("promotion_ids"), rules).cast("decimal(1,0)")
    base = (F.col("_rate_return_rate")
            + dec(config.RETURN_PROMO_UPLIFT) * promo
            - dec(config.RETURN_B2B_REDUCTION) * _flag(F.col("is_b2b"))
            + dec(config.RETURN_HIGH_VALUE_UPLIFT) * _flag(F.col("amount") > config.RETURN_HIGH_VALUE_AMOUNT)
            + dec(config.RETURN_REPEAT_UPLIFT) * F.col("repeat_customer_flag").cast("decimal(1,0)")
            - dec(config.RETURN_OWN_FULFILMENT_REDUCTION) * _flag(F.col("fulfilment") == config.OWN_FULFILMENT))
    clipped = F.least(F.greatest(base, dec(rules.return_probability_floor)), dec(rules.return_probability_cap))
    probability = F.when(returned, dec(1, 4)).otherwise(F.round(clipped, 4))
    refund = (F.when(returned, F.col("amount"))
               .when(cancelled, dec(0, 2))
               .otherwise(F.col("return_probability") * F.col("amount")))
    return (lines.withColumn("return_probability", probability)
                 .withColumn("refund_amount", F.round(refund, 2))
                 .withColumns({
                     "refurbishment_cost": F.when(returned, F.round(dec(config.REFURBISHMENT_RATE)
                                                                    * F.col("refund_amount"), 2))
                                            .otherwise(dec(0, 2)),
                     "disposal_cost": F.when(F.col("dead_stock_flag") == 1,
                                             F.round(dec(config.DISPOSAL_RATE) * F.col("amount")
                                                     * (dec(1, 0) - F.col("_rate_margin")), 2))
                                       .otherwise(dec(0, 2)),
                     "refund_processing_cost": F.round(dec(config.REFUND_PROCESSING_RATE)
                                                       * F.col("refund_amount"), 2),
                 }))
