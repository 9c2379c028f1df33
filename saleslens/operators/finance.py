"""Finance step: COGS, gross profit, operating costs, fees, net profit, leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.functions.numeric import dec, pct_half_up
from saleslens.operators.returns import is_cancelled, is_returned

FINANCE_COLUMNS = ["cogs", "gross_profit", "gross_margin_pct", "packaging_cost",
                   "warehouse_handling_cost", "inventory_holding_cost", "platform_commission",
                   "payment_gateway_fee", "reverse_logistics_cost", "cancellation_cost", "net_profit",
                   "profit_margin_pct", "profit_leakage"]

# Costs subtracted from revenue to reach net profit.
NET_PROFIT_COSTS = ["cogs", "packaging_cost", "shipping_cost", "fuel_surcharge", "shipping_insurance",
                    "platform_commission", "payment_gateway_fee", "marketing_attribution_cost",
                    "refund_amount", "refurbishment_cost", "refund_processing_cost",
                    "reverse_logistics_cost", "warehouse_handling_cost", "inventory_holding_cost",
                    "cancellation_cost"]


def _pct_of_amount(col) -> F.Column:
    return F.when(F.col("amount") == 0, F.lit(0.0)).otherwise(pct_half_up(col, F.col("amount")))


def add_finance(lines: DataFrame) -> DataFrame:
    units = F.greatest(F.col("qty"), F.lit(1)).cast("decimal(10,0)")
    returned = is_returned(F.col("status"))
    cancelled = is_cancelled(F.col("status"))
    out = (lines.withColumn("cogs", F.round(F.col("amount") * (dec(1, 0) - F.col("_rate_margin")), 2))
                .withColumn("gross_profit", F.round(F.col("amount") - F.col("cogs"), 2))
                .withColumns({
                    "packaging_cost": F.round(F.col("_rate_packaging_per_unit") * units, 2),
                    "warehouse_handling_cost": dec(config.HANDLING_PER_UNIT, 0) * units,
                    "inventory_holding_cost": F.round(F.col("cogs") * dec(config.HOLDING_RATE)
                                                      * dec(config.HOLDING_PERIOD_FACTOR), 2),
                    "platform_commission": F.round(F.col("amount") * F.col("_rate_commission"), 2),
                    "payment_gateway_fee": F.round(dec(config.GATEWAY_FEE_RATE) * F.col("amount"), 2),
                    "reverse_logistics_cost": F.when(returned, F.round(dec(config.REVERSE_LOGISTICS_SHARE)
                                                                       * F.col("shipping_cost"), 2))
                                               .otherwise(dec(0, 2)),
                    "cancellation_cost": F.when(cancelled, dec(config.CANCELLATION_COST, 2)).otherwise(dec(0, 2)),
                }))
    net = F.col("amount")
    for c in NET_PROFIT_COSTS:
        net = net - F.col(c)
    return (out.withColumn("net_profit", F.round(net, 2))
               .withColumns({
                   "gross_margin_pct": _pct_of_amount(F.col("gross_profit")),
                   "profit_margin_pct": _pct_of_amount(F.col("net_profit")),
                   "profit_leakage": F.round(F.col("gross_profit") - F.col("net_profit"), 2),
               }))
