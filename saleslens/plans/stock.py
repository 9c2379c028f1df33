"""Day-by-day simulation of every SKU's stock under the shop's reorder rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.operators.inventory import sku_days, sku_demand, stock_policy
from saleslens.session import materialize

DELIVERY_DAYS = 7
# SKUs simulated side by side; a block holds this many times the days of the calendar.
BLOCK_SKUS = 1000
RESULT = "sku string, reorders long, units_sold long, units_lost long, stockout_days long, closing_stock long"


def simulate(demand: np.ndarray, reorder_point: np.ndarray, reorder_quantity: np.ndarray) -> dict[str, np.ndarray]:
    """Run all rows of ``demand`` (SKU by day) through the calendar at once.

    Each day orders placed a week ago arrive, demand is served as far as stock goes, and
    one order is placed when stock and units on order are at or below the reorder point.
    """
    skus, days = demand.shape
    stock = config.STARTING_STOCK_REORDERS * reorder_quantity
    on_order = np.zeros(skus, np.int64)
    placed = np.zeros((days, skus), bool)
    sold, empty_days = np.zeros(skus, np.int64), np.zeros(skus, np.int64)
    for day in range(days):
        if day >= DELIVERY_DAYS:
            arrived = placed[day - DELIVERY_DAYS] * reorder_quantity
            stock, on_order = stock + arrived, on_order - arrived
        served = np.minimum(stock, demand[:, day])
        stock = stock - served
        sold += served
        placed[day] = stock + on_order <= reorder_point
        on_order = on_order + placed[day] * reorder_quantity
        empty_days += stock == 0
    return {"reorders": placed.sum(axis=0), "units_sold": sold, "units_lost": demand.sum(axis=1) - sold,
            "stockout_days": empty_days, "closing_stock": stock}


def stock_with_reorders(lines: DataFrame) -> DataFrame:
    """Reorders, served and lost units, days without stock and closing stock of every SKU.

    The calendar runs from the first to the last sale date of all lines. Lines are summed per
    SKU and day before the SKUs are simulated, so a much-sold SKU weighs no more than any other.
    """
    days_table = materialize(sku_days(lines), "sku-days")
    first, last = days_table.agg(F.min("sale_date"), F.max("sale_date")).collect()[0]
    days = (last - first).days + 1 if first else 0
    policy = stock_policy(sku_demand(days_table, max(days - 1, 1))).select("sku", "reorder_point", "reorder_quantity")
    sales = F.when(F.col("sale_date").isNotNull() & (F.col("_vq") > 0),
                   F.struct(F.datediff("sale_date", F.lit(first).cast("date")).alias("day"), F.col("_vq").alias("units")))
    daily = days_table.groupBy("sku").agg(F.collect_list(sales).alias("sales"))
    rows = daily.join(policy, daily["sku"].eqNullSafe(policy["sku"])).select(
        daily["sku"], F.col("sales.day").alias("day"), F.col("sales.units").alias("units"), "reorder_point", "reorder_quantity")

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SKUS):
                block = batch.iloc[start:start + BLOCK_SKUS]
                demand = np.zeros((len(block), days), np.int64)
                for i, (day, units) in enumerate(zip(block["day"], block["units"])):
                    demand[i, np.asarray(day, np.int64)] = units
                figures = simulate(demand, block["reorder_point"].to_numpy(), block["reorder_quantity"].to_numpy())
                yield pd.DataFrame({"sku": block["sku"].to_numpy(), **figures})

    return rows.mapInPandas(run, RESULT)
