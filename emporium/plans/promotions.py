"""Promotions against the orders that used them: use outside their dates, and
what buyers spend with and without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import ratio
from emporium.plans.warehouse import not_cancelled


def runs_on(day: Column) -> Column:
    """Whether a promotion runs on a day, both ends included: without end if it
    has no end date, never if that comes before its start."""
    end = F.col("end_date")
    return (day >= F.col("start_date")) & (end.isNull() | (day <= end)) & (end.isNull() | (end >= F.col("start_date")))


def running_by_day(days: DataFrame, dim_promo: DataFrame) -> DataFrame:
    """How many promotions run on each ``order_date`` of ``days``.

    A promotion adds one on its first day and takes it back after its last, so
    the counts are a running sum over calendar days, not a join of days with
    periods."""
    valid = dim_promo.where("end_date is null or end_date >= start_date")
    changes = valid.select(F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("more")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("more")),
    ))).where("day is not null")
    asked = days.select(F.col("order_date").alias("day"), F.lit(0).alias("more"), F.lit(1).alias("asked")).distinct()
    per_day = changes.withColumn("asked", F.lit(0)).unionByName(asked).groupBy("day").agg(
        F.sum("more").alias("more"), F.max("asked").alias("asked")
    )
    # one row per calendar day
    running = per_day.withColumn("running_promotions", F.sum("more").over(Window.orderBy("day")))
    return running.where("asked = 1").select(F.col("day").alias("_day"), "running_promotions")


def promotion_window_audit(fact: DataFrame, dim_promo: DataFrame) -> DataFrame:
    """Order lines whose promotion doesn't run on their order date, how far off
    they are, the discount given, and how many promotions do run that day."""
    periods = dim_promo.select(F.col("promotion_id").alias("_id"), "start_date", "end_date")
    used = fact.join(periods, F.col("promotion_id") == F.col("_id"))
    day = F.col("order_date")
    outside = used.where(~runs_on(day))
    days_off = F.when(day < F.col("start_date"), F.datediff(day, "start_date")).otherwise(F.datediff(day, "end_date"))
    return outside.join(running_by_day(fact.select("order_date"), dim_promo), day == F.col("_day")).select(
        "order_id", "line_no", "promotion_id", "order_date", "start_date", "end_date", days_off.alias("days_off"),
        (F.col("total_amount") - F.col("actual_amount")).alias("discount_given"), "running_promotions",
    )


def promotion_uplift_by_segment(fact: DataFrame, dim_cust: DataFrame, dim_promo: DataFrame) -> DataFrame:
    """Revenue per buyer of each customer segment with promotions of each type,
    beside the same segment's revenue per buyer without any."""
    lines = fact.where(not_cancelled(F.col("order_status"))).where("customer_id is not null")
    # one row per customer and promotion meets the dimensions
    per_buyer = lines.groupBy("customer_id", "promotion_id").agg(
        F.sum("total_amount").alias("revenue"), F.sum(F.col("total_amount") - F.col("actual_amount")).alias("discount")
    )
    segments = dim_cust.select(F.col("customer_id").alias("_customer"), "segment")
    types = dim_promo.select(F.col("promotion_id").alias("_promotion"), "promotion_type")
    known = (
        per_buyer.join(segments, F.col("customer_id") == F.col("_customer"), "left")
        .join(types, F.col("promotion_id") == F.col("_promotion"), "left")
        .groupBy("segment", F.col("promotion_id").isNotNull().alias("promoted"), "promotion_type", "customer_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("discount").alias("discount"))
        .groupBy("segment", "promoted", "promotion_type")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"), F.sum("discount").alias("discount"))
    )
    base = known.where("not promoted").select(F.col("segment").alias("_segment"), F.col("buyers").alias("_buyers"), F.col("revenue").alias("_revenue"))
    with_base = known.where("promoted").join(base, F.col("segment").eqNullSafe(F.col("_segment")), "left")
    promo_mean, base_mean = ratio(F.col("revenue"), F.col("buyers")), ratio(F.col("_revenue"), F.col("_buyers"))
    return with_base.select(
        "segment", "promotion_type", F.col("buyers").alias("promo_buyers"), F.col("revenue").cast("decimal(22,2)").alias("promo_revenue"),
        F.col("discount").cast("decimal(23,2)").alias("discount_total"), promo_mean.alias("promo_revenue_per_buyer"),
        F.coalesce("_buyers", F.lit(0)).alias("base_buyers"), F.coalesce("_revenue", F.lit(0)).cast("decimal(22,2)").alias("base_revenue"),
        base_mean.alias("base_revenue_per_buyer"), F.try_divide(promo_mean, base_mean).alias("uplift"),
    )
