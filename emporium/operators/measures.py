"""Dashboard measures evaluated under any grouping.

The eight headline measures mix sums, distinct counts and a per-customer
condition (two or more orders). They are computed from one rollup of lines to
(group, customer, order), so lines are shuffled once with map-side combining;
the distinct counts then become plain counts over much smaller inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.numeric import ratio

MEASURE_COLUMNS = [
    "total_gmv",
    "net_revenue",
    "total_orders",
    "total_customers",
    "avg_order_value",
    "repurchase_rate",
    "promo_rate",
    "promotion_roi",
]


def order_rollup(lines: DataFrame, by: list[str]) -> DataFrame:
    """Lines summed to one row per (group, customer, order)."""
    return lines.groupBy(*by, "customer_id", "order_id").agg(
        F.sum("total_amount").alias("_gmv"),
        F.sum("actual_amount").alias("_net"),
        F.sum(F.col("total_amount") * F.col("discount_rate")).alias("_disc"),
        F.max("is_promotion").alias("_promo"),
    )


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def measures_from_orders(per_order: DataFrame, by: list[str]) -> DataFrame:
    """The eight measures per group from an :func:`order_rollup`-shaped input."""
    keys = list(by)
    if not keys:
        per_order = per_order.withColumn("_all", F.lit(0))
        keys = ["_all"]
    sums = per_order.groupBy(*keys).agg(
        F.sum("_gmv").alias("total_gmv"),
        F.sum("_net").alias("net_revenue"),
        F.sum("_disc").alias("_disc"),
    )
    orders = (
        per_order.groupBy(*keys, "order_id")
        .agg(F.max("_promo").alias("_promo"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("_promo").alias("_promo_orders"))
    )
    customers = (
        per_order.filter(F.col("customer_id").isNotNull())
        .groupBy(*keys, "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum((F.col("_n") >= 2).cast("int")).alias("_repeat"),
        )
    )
    # customers may be absent from a group (all its lines lack a customer id)
    renamed = customers.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "total_customers", "_repeat")
    base = _join_on(sums, orders, keys)
    cond = reduce(lambda a, b: a & b, [base[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    j = base.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])
    if not by:  # one row even without any line
        j = per_order.sparkSession.range(1).select(F.lit(0).alias("_all")).join(j, "_all", "left")
    return finish(j, by)


def finish(j: DataFrame, by: list[str]) -> DataFrame:
    """The eight measures per group from its sums and counts."""
    tc = F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint")
    return j.select(
        *by,
        "total_gmv",
        "net_revenue",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        tc.alias("total_customers"),
        ratio(F.col("total_gmv"), F.col("total_orders")).alias("avg_order_value"),
        ratio(F.coalesce(F.col("_repeat"), F.lit(0)), tc).alias("repurchase_rate"),
        ratio(F.col("_promo_orders"), F.col("total_orders")).alias("promo_rate"),
        ratio(F.col("total_gmv"), F.col("_disc")).alias("promotion_roi"),
    )


def evaluate(lines: DataFrame, by: list[str]) -> DataFrame:
    """The eight measures of fact lines, one row per distinct value of ``by``."""
    return measures_from_orders(order_rollup(lines, by), by)


def shifted_total(
    totals: DataFrame, period: Column, value: str, months_back: int, out: str
) -> DataFrame:
    """Attach the value of the calendar month ``months_back`` earlier (NULL if absent)."""
    prev = totals.select((period + F.lit(months_back)).alias("_p"), F.col(value).alias(out))
    return totals.join(prev, period == prev["_p"], "left").drop("_p")
