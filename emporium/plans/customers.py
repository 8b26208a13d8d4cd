"""Reports that follow single customers: where their orders go, and how their
spending changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import dates
from emporium.plans.warehouse import not_cancelled, order_fact


def _known(region: str):
    """A region without outer spaces; NULL if it is empty."""
    return F.nullif(F.trim(F.col(region)), F.lit(""))


def customer_region_drift(orders_raw: DataFrame, deliveries_raw: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Order lines that go to another region than their customer's registered one,
    per month, customer and region.

    A line's region is the one that its last delivery report names, or the one
    that the shop recorded where no report names any."""
    reports = deliveries_raw.withColumn("region", _known("delivery_region")).where("region is not null")
    last = reports.groupBy(F.col("order_id").alias("_order"), F.col("line_no").alias("_line")).agg(
        F.max(F.struct("etl_time", "region"))["region"].alias("_delivered")
    )
    lines = order_fact(orders_raw, keep=["customer_region"])
    placed = lines.join(last, (F.col("order_id") == F.col("_order")) & (F.col("line_no") == F.col("_line")), "left").withColumns({
        "order_region": F.coalesce("_delivered", _known("customer_region")), "year_month": dates.year_month(F.col("order_date")),
    })
    # one row per order, region and month meets the customers
    per_order = placed.groupBy("year_month", "customer_id", "order_region", "order_id").agg(
        F.count("*").alias("line_cnt"), F.sum("total_amount").alias("gmv")
    )
    homes = dim_cust.select(F.col("customer_id").alias("_customer"), _known("region").alias("registered_region"))
    away = per_order.join(homes, F.col("customer_id") == F.col("_customer")).where("order_region <> registered_region")
    return away.groupBy("year_month", "customer_id", "order_region", "registered_region").agg(
        F.count("*").alias("order_cnt"), F.sum("line_cnt").alias("line_cnt"), F.sum("gmv").cast("decimal(22,2)").alias("gmv")
    )


def customer_revenue_bridge(fact: DataFrame) -> DataFrame:
    """Each month's revenue change by what customers did: ``new``, ``reactivated``,
    ``grown``, ``shrunk``, ``steady`` or ``lapsed``."""
    lines = fact.where(not_cancelled(F.col("order_status"))).where("customer_id is not null")
    spent = lines.groupBy("customer_id", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month")).agg(
        F.sum("total_amount").alias("revenue")
    )
    by_month = Window.partitionBy("customer_id").orderBy("month")
    last_month = spent.agg(F.max("month")).scalar()
    follows = F.lag("month").over(by_month) == F.col("month") - 1
    zero = F.lit(0).cast("decimal(22,2)")
    seen = spent.select(
        "month", "revenue", F.lag("month").over(by_month).isNull().alias("is_first"), F.coalesce(follows, F.lit(False)).alias("follows"),
        F.lag("revenue").over(by_month).alias("before"), F.lead("month").over(by_month).alias("next"),
    )
    change = F.when(F.col("revenue") > F.col("before"), "grown").when(F.col("revenue") < F.col("before"), "shrunk").otherwise("steady")
    movement = F.when(F.col("is_first"), "new").when(~F.col("follows"), "reactivated").otherwise(change)
    is_gap = F.coalesce(F.col("next") > F.col("month") + 1, F.col("month") < last_month)
    moves = seen.select(F.inline(F.array_compact(F.array(
        F.struct("month", movement.alias("movement"), F.when(F.col("follows"), F.col("before")).otherwise(zero).alias("previous"), "revenue"),
        F.when(is_gap, F.struct((F.col("month") + 1).alias("month"), F.lit("lapsed").alias("movement"), F.col("revenue").alias("previous"), zero.alias("revenue"))),
    ))))
    return moves.groupBy("month", "movement").agg(
        F.count("*").alias("customer_cnt"), F.sum("previous").cast("decimal(22,2)").alias("previous_revenue"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"),
        "movement", "customer_cnt", "previous_revenue", "revenue", (F.col("revenue") - F.col("previous_revenue")).alias("change"),
    )
