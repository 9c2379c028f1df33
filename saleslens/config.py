"""Business constants of the enrichment rules.

These values define the shop's cost model and labels; the enrichment
results depend on them exactly. Thresholds are fields of ``Rules`` so a
team can run the same jobs with its own cut-offs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Shipping rate per kg by fulfilment type; any other value uses the default.
SHIPPING_RATE_PER_KG = {"Platform": 55, "Merchant": 70}
SHIPPING_RATE_DEFAULT = 60

# Delivery tiers: surcharge on shipping, base delivery days, base delay probability.
TIER_SURCHARGE = {"tier1": 0.0, "tier2": 0.08, "tier3": 0.18}
TIER_DELIVERY_DAYS = {"tier1": 3, "tier2": 5, "tier3": 8}
TIER_DELAY_BASE = {"tier1": 0.05, "tier2": 0.10, "tier3": 0.20}
DEFAULT_TIER = "tier3"
FIRST_PARTY_COURIER = "Platform Logistics"
OWN_FULFILMENT = "Platform"

FUEL_SURCHARGE_RATE = 0.06
INSURANCE_RATE = 0.005

# Customer segments by lines per customer, and the lifetime-value multiplier of each.
SEGMENT_MULTIPLIER = {"Champion": 4.5, "Loyal": 3.0, "Potential_Loyal": 2.0, "At_Risk": 1.2}
CAC_BASE_B2B = 320
CAC_BASE_B2C = 180

# Marketing: (campaign_name, campaign_type) labels and attribution factor per type.
CAMPAIGN_ORGANIC = ("Organic", "Organic")
CAMPAIGN_PLCC = ("Platform_PLCC_Financing", "PLCC_Financing")
CAMPAIGN_FLASH = ("Flash_Sale_Campaign", "Flash_Sale")
CAMPAIGN_LOYALTY = ("Loyalty_Program", "Loyalty")
CAMPAIGN_SEASONAL = ("Seasonal_Promotion", "Seasonal")
ATTRIBUTION_FACTOR = {"PLCC_Financing": 0.40, "Flash_Sale": 0.80, "Seasonal": 0.65,
                      "Loyalty": 0.50, "Organic": 0.0}
DISCOUNT_RATE = 0.06
ATTRIBUTED_REVENUE_RATE = 0.40

# Returns.
RETURN_PROMO_UPLIFT = 0.04
RETURN_B2B_REDUCTION = 0.05
RETURN_HIGH_VALUE_UPLIFT = 0.02
RETURN_HIGH_VALUE_AMOUNT = 1000
RETURN_REPEAT_UPLIFT = 0.03
RETURN_OWN_FULFILMENT_REDUCTION = 0.02
REFURBISHMENT_RATE = 0.12
DISPOSAL_RATE = 0.04
REFUND_PROCESSING_RATE = 0.02

# Inventory.
SERVICE_LEVEL_Z = 1.65
LEAD_TIME_DAYS = 7
REORDER_COVER_DAYS = 30
STARTING_STOCK_REORDERS = 3

# Finance.
HANDLING_PER_UNIT = 22
HOLDING_RATE = 0.015
HOLDING_PERIOD_FACTOR = 1.5
GATEWAY_FEE_RATE = 0.018
REVERSE_LOGISTICS_SHARE = 0.5
CANCELLATION_COST = 15

# Product scores: points per label.
ABC_PROFIT_POINTS = {"A": 30, "B": 20, "C": 10}
VELOCITY_PROFIT_POINTS = {"Fast": 20, "Medium": 13, "Slow": 5}
LIFECYCLE_PROFIT_POINTS = {"Growth": 10, "Maturity": 8, "Introduction": 5, "Decline": 2}
VELOCITY_DEAD_POINTS = {"Slow": 50, "Medium": 20, "Fast": 0}
ABC_DEAD_POINTS = {"C": 30, "B": 15, "A": 0}
LIFECYCLE_DEAD_POINTS = {"Decline": 20, "Maturity": 5, "Growth": 0, "Introduction": 0}


@dataclass(frozen=True)
class Rules:
    """Label thresholds; the defaults are the shop's published rules."""

    champion_min_lines: int = 5
    loyal_min_lines: int = 3
    potential_loyal_min_lines: int = 2
    promo_min_length: int = 5          # promotion text longer than this counts as a promotion
    organic_max_length: int = 5        # campaign text shorter than this is organic
    fast_daily_units: float = 3.0
    medium_daily_units: float = 0.5
    abc_a_share: float = 0.70
    abc_b_share: float = 0.90
    xyz_x_cv: float = 0.30
    xyz_y_cv: float = 0.60
    introduction_days: int = 30
    growth_days: int = 90
    maturity_days: int = 180
    dead_stock_age_days: int = 90
    dead_stock_daily_units: float = 0.5
    return_probability_floor: float = 0.01
    return_probability_cap: float = 0.60
    delay_qty_step: float = 0.02
    delay_qty_cap: float = 0.10
    delay_non_first_party: float = 0.05
    delay_cap: float = 0.60
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = Rules()
