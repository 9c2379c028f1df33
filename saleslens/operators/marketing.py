"""Marketing step: campaign from the promotion text, discount, attribution, cost, ROI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens import config
from saleslens.config import DEFAULT_RULES, Rules
from saleslens.functions.numeric import dec

MARKETING_COLUMNS = ["campaign_name", "campaign_type", "discount_cost", "attributed_revenue",
                     "marketing_attribution_cost", "campaign_cost", "campaign_roi"]


def campaign(promotion_ids: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Struct (name, type) of the campaign named by the promotion text; first rule wins."""
    p = F.trim(F.coalesce(promotion_ids, F.lit("")))
    up = F.upper(p)

    def pair(labels):
        return F.struct(F.lit(labels[0]).alias("name"), F.lit(labels[1]).alias("type"))

    return (F.when(F.length(p) < rules.organic_max_length, pair(config.CAMPAIGN_ORGANIC))
             .when(p.contains("PLCC"), pair(config.CAMPAIGN_PLCC))
             .when(up.contains("FLASH"), pair(config.CAMPAIGN_FLASH))
             .when(up.contains("LOYAL"), pair(config.CAMPAIGN_LOYALTY))
             .otherwise(pair(config.CAMPAIGN_SEASONAL)))


def add_marketing(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = campaign(F.col("promotion_ids"), rules)
    organic = F.col("campaign_type") == config.CAMPAIGN_ORGANIC[1]
    factor = dec(0, 2)
    for ctype, f in config.ATTRIBUTION_FACTOR.items():
        factor = F.when(F.col("campaign_type") == ctype, dec(f, 2)).otherwise(factor)
    base = F.when(F.col("is_b2b"), dec(config.CAC_BASE_B2B, 0)).otherwise(dec(config.CAC_BASE_B2C, 0))
    return (lines.withColumn("_campaign", c)
                 .withColumns({"campaign_name": F.col("_campaign.name"),
                               "campaign_type": F.col("_campaign.type")})
                 .drop("_campaign")
                 .withColumns({
                     "discount_cost": F.when(organic, dec(0, 2))
                                       .otherwise(F.round(dec(config.DISCOUNT_RATE) * F.col("amount"), 2)),
                     "attributed_revenue": F.when(organic, dec(0, 2))
                                            .otherwise(F.round(dec(config.ATTRIBUTED_REVENUE_RATE)
                                                               * F.col("amount"), 2)),
                     "marketing_attribution_cost": F.round(base * factor, 2),
                 })
                 .withColumn("campaign_cost", F.round(F.col("marketing_attribution_cost")
                                                      + F.col("discount_cost"), 2))
                 .withColumn("campaign_roi",
                             F.when(F.col("campaign_cost") == 0, F.lit(1.0))
                              .otherwise(F.round(F.col("attributed_revenue").cast("double")
                                                 / F.col("campaign_cost").cast("double"), 3))))
