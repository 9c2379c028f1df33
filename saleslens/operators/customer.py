"""Customer step: pseudonymous key, frequency, segment, loyalty, channel, CLV and CAC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.config import DEFAULT_RULES, Rules
from saleslens.functions.numeric import clip, dec

CUSTOMER_COLUMNS = ["customer_id", "repeat_customer_flag", "customer_segment", "loyalty_score",
                    "acquisition_channel", "estimated_clv", "estimated_cac"]


def customer_key(city: Column, state: Column, style: Column, is_b2b: Column) -> Column:
    """'C' + first 9 hex digits (upper case) of SHA-1 over CITY|STATE|STY|B2B-or-B2C.

    City and state are upper-cased (full Unicode rules, no trimming); a null
    is written NAN. STY is the upper-cased first three characters of the style.
    """
    text = F.concat_ws("|",
                       F.coalesce(F.upper(city), F.lit("NAN")),
                       F.coalesce(F.upper(state), F.lit("NAN")),
                       F.upper(F.substring(style, 1, 3)),
                       F.when(is_b2b, F.lit("B2B")).otherwise(F.lit("B2C")))
    return F.concat(F.lit("C"), F.upper(F.substring(F.sha1(text), 1, 9)))


def with_customer_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("customer_id", customer_key(F.col("ship_city"), F.col("ship_state"),
                                                        F.col("style"), F.col("is_b2b")))


def promo_flag(promotion_ids: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """1 when the trimmed promotion text is longer than the threshold, else 0 (null 0)."""
    return F.when(F.coalesce(F.length(F.trim(promotion_ids)) > rules.promo_min_length, F.lit(False)),
                  F.lit(1)).otherwise(F.lit(0))


def segment(freq: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (F.when(freq >= rules.champion_min_lines, F.lit("Champion"))
             .when(freq >= rules.loyal_min_lines, F.lit("Loyal"))
             .when(freq >= rules.potential_loyal_min_lines, F.lit("Potential_Loyal"))
             .otherwise(F.lit("At_Risk")))


def lifetime_value(revenue: Column, segment_name: Column) -> Column:
    """Revenue of a customer times the multiplier of the segment, to cents."""
    multiplier = F.lit(None).cast("decimal(4,2)")
    for name, m in reversed(list(config.SEGMENT_MULTIPLIER.items())):
        multiplier = F.when(segment_name == name, dec(m, 2)).otherwise(multiplier)
    return F.round(revenue * multiplier, 2)


def customer_stats(keyed: DataFrame) -> DataFrame:
    """Lines and amount per customer key (partial sums before the shuffle).

    The largest line amount and non-negative contribution margin of each key
    ride along, so the table-wide maxima need no extra scan of the lines.
    """
    cm = F.greatest(F.col("contribution_margin"), F.lit(0)) if "contribution_margin" in keyed.columns \
        else F.lit(None).cast("decimal(18,2)")
    return (keyed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"),
                                             F.sum("amount").alias("_cust_amount"),
                                             F.max("amount").alias("_max_amount"),
                                             F.max(cm).alias("_best_cm"))
                 .withColumn("_cust_freq", F.col("_rows")))


def add_customer(lines: DataFrame, max_freq: int, max_amount, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Needs ``_cust_freq`` (lines of the customer) and ``_cust_amount`` joined on the lines.

    ``max_freq`` and ``max_amount`` are the largest customer frequency and
    line amount of the whole table.
    """
    freq = F.col("_cust_freq")
    flag = F.when(freq > 1, F.lit(1)).otherwise(F.lit(0))
    promo = promo_flag(F.col("promotion_ids"), rules)
    top_amount = float(max_amount) if max_amount is not None and float(max_amount) > 0 else 1.0
    loyalty = F.round(clip(F.lit(40.0) * flag + F.lit(30.0) * freq / F.lit(float(max_freq or 1))
                           + F.lit(20.0) * F.col("amount").cast("double") / F.lit(top_amount)
                           + F.lit(10.0) * promo, 0.0, 100.0), 1)
    channel = (F.when(F.col("is_b2b"), F.lit("Enterprise_Sales"))
                .when(F.coalesce(F.col("promotion_ids").contains("PLCC"), F.lit(False)),
                      F.lit("Credit_Card_Offer"))
                .when(promo == 1, F.lit("Promotional_Campaign"))
                .when(F.coalesce(F.col("fulfilment") == config.OWN_FULFILMENT, F.lit(False)),
                      F.lit("Organic_Search"))
                .otherwise(F.lit("Social_or_Direct")))
    cac_base = F.when(F.col("is_b2b"), dec(config.CAC_BASE_B2B, 0)).otherwise(dec(config.CAC_BASE_B2C, 0))
    cac = F.round(cac_base * (dec(1, 0) + dec(0.25) * promo.cast("decimal(1,0)")
                              + dec(0.30) * (dec(1, 0) - flag.cast("decimal(1,0)"))), 2)
    return (lines.withColumn("repeat_customer_flag", flag)
                 .withColumn("customer_segment", segment(freq, rules))
                 .withColumns({
                     "loyalty_score": loyalty,
                     "acquisition_channel": channel,
                     "estimated_clv": lifetime_value(F.col("_cust_amount"), F.col("customer_segment")),
                     "estimated_cac": cac,
                 })
                 .drop("_cust_freq", "_cust_amount", "_max_amount", "_best_cm"))
