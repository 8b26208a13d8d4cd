"""Business classification labels (CASE chains, evaluated JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pareto classes: core, growth, long tail
ABC_A = "A类-核心品类"
ABC_B = "B类-成长品类"
ABC_C = "C类-长尾品类"

# price tiers by mean unit price: low (<50), middle (50-200), high (>=200)
PRICE_LOW = "低单价(<50)"
PRICE_MID = "中单价(50-200)"
PRICE_HIGH = "高单价(>=200)"

# lifetime value tiers: high, middle, low
LTV_HIGH = "高 LTV"
LTV_MID = "中 LTV"
LTV_LOW = "低 LTV"

# RFM segment names, in rule order, and the default segment
RFM_HIGH_VALUE = "高价值用户"
RFM_WIN_BACK = "重点挽回用户"
RFM_POTENTIAL = "潜力用户"
RFM_CORE = "核心用户"
RFM_CHURN_WARNING = "流失预警用户"
RFM_ONE_TIME_BIG = "一次性高消费用户"
RFM_LOST = "流失用户"
RFM_ORDINARY = "普通用户"

# comparison of a promotion's mean line value with the overall mean: above, not above
ABOVE_OVERALL = "高于整体"
NOT_ABOVE_OVERALL = "低于整体"


def abc_level(cum_share: Column, a_limit: float = 0.80, b_limit: float = 0.95) -> Column:
    return (
        F.when(cum_share <= a_limit, F.lit(ABC_A))
        .when(cum_share <= b_limit, F.lit(ABC_B))
        .otherwise(F.lit(ABC_C))
    )


def price_tier(mean_price: Column) -> Column:
    return (
        F.when(mean_price < 50, F.lit(PRICE_LOW))
        .when(mean_price < 200, F.lit(PRICE_MID))
        .otherwise(F.lit(PRICE_HIGH))
    )


def ltv_tier(ltv: Column) -> Column:
    return (
        F.when(ltv >= 5000, F.lit(LTV_HIGH))
        .when(ltv >= 2000, F.lit(LTV_MID))
        .otherwise(F.lit(LTV_LOW))
    )


def rfm_cell(r: Column, f: Column, m: Column) -> Column:
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule wins; the order of the rules matters."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(RFM_HIGH_VALUE))
        .when((r >= 4) & (f <= 2) & (m >= 3), F.lit(RFM_WIN_BACK))
        .when((r >= 4) & (f >= 4) & (m <= 2), F.lit(RFM_POTENTIAL))
        .when((r >= 3) & (f >= 3) & (m >= 3), F.lit(RFM_CORE))
        .when((r <= 2) & (f >= 4) & (m >= 4), F.lit(RFM_CHURN_WARNING))
        .when((r <= 2) & (f <= 2) & (m >= 3), F.lit(RFM_ONE_TIME_BIG))
        .when((r <= 2) & (f <= 2) & (m <= 2), F.lit(RFM_LOST))
        .otherwise(F.lit(RFM_ORDINARY))
    )
