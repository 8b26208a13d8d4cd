"""Dashboard measures: headline figures under several groupings, period growth,
high-value customers and the registration-cohort repeat share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import dates
from emporium.functions.numeric import ratio
from emporium.operators import measures as m


#: Non-cancelled spend from which a customer is of high value.
HIGH_VALUE_SPEND = 2000


def measures_overall(fact: DataFrame) -> DataFrame:
    return m.evaluate(fact, [])


def measures_by_month(fact: DataFrame) -> DataFrame:
    return m.evaluate(fact, ["order_year", "order_month"])


def measures_by_category(fact: DataFrame) -> DataFrame:
    return m.evaluate(fact, ["category"])


def measures_by_region_segment(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Region and segment are customer attributes, so the customer dimension is
    joined after the order rollup rather than to every line."""
    per_order = m.order_rollup(fact, [])
    cust = dim_cust.select(F.col("customer_id").alias("_cid"), "region", "segment")
    j = per_order.join(cust, per_order["customer_id"] == cust["_cid"], "left").drop("_cid")
    return m.measures_from_orders(j, ["region", "segment"])


def measures_by_promotion_type(fact: DataFrame, dim_promo: DataFrame) -> DataFrame:
    p = dim_promo.select(F.col("promotion_id").alias("_pid"), "promotion_type")
    j = fact.join(p, fact["promotion_id"] == p["_pid"], "left").drop("_pid")
    return m.evaluate(j, ["promotion_type"])


def gmv_period_growth(fact: DataFrame) -> DataFrame:
    """Growth against the calendar month one and twelve months back."""
    g = fact.groupBy("order_year", "order_month").agg(F.sum("total_amount").alias("gmv"))
    g = g.withColumn("_m", F.col("order_year") * 12 + F.col("order_month"))
    g = m.shifted_total(g, F.col("_m"), "gmv", 1, "prev_month_gmv")
    g = m.shifted_total(g, F.col("_m"), "gmv", 12, "prev_year_gmv")

    def growth(prev: str):
        return ratio(F.col("gmv") - F.col(prev), F.col(prev))

    return g.select(
        dates.year_month(F.make_date("order_year", "order_month", F.lit(1))).alias("year_month"),
        "gmv",
        "prev_month_gmv",
        growth("prev_month_gmv").alias("mom_growth"),
        "prev_year_gmv",
        growth("prev_year_gmv").alias("yoy_growth"),
    )


def high_value_customers(fact: DataFrame, behavior: DataFrame, threshold: int = HIGH_VALUE_SPEND) -> DataFrame:
    """Customers with non-cancelled spend of at least ``threshold`` and their share
    of all revenue (every status)."""
    per_customer = fact.groupBy("customer_id").agg(F.sum("total_amount").alias("_gmv"))
    hv = behavior.filter(F.col("monetary") >= threshold).select(F.col("customer_id").alias("_cid"))
    j = hv.join(per_customer, hv["_cid"].eqNullSafe(per_customer["customer_id"]), "left")
    total = fact.agg(F.sum("total_amount")).scalar()
    g = j.agg(F.count(F.lit(1)).alias("high_value_customers"), F.sum("_gmv").alias("_hv"))
    hv_gmv = F.coalesce(F.col("_hv"), F.lit(0)).cast("decimal(22,2)")
    return g.select(
        "high_value_customers",
        hv_gmv.alias("high_value_gmv"),
        total.cast("decimal(22,2)").alias("total_gmv"),
        ratio(hv_gmv, total).alias("high_value_gmv_share"),
    )


def cohort_repeat_share(behavior: DataFrame) -> DataFrame:
    g = behavior.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum((F.col("total_orders") >= 2).cast("int")).cast("bigint").alias("repeat_customers"),
    )
    return g.select("cohort_month", "cohort_size", "repeat_customers",
                    ratio(F.col("repeat_customers"), F.col("cohort_size")).alias("repeat_share"))
