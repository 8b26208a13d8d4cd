"""Further reports over the warehouse: returns, shipping delay, payment mix,
promotion lift, load latency, top products and a wide customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import dates, labels
from emporium.functions.numeric import ratio, rounded_ratio
from emporium.plans import reports
from emporium.plans.warehouse import is_returned, not_cancelled


def _kept(fact: DataFrame) -> DataFrame:
    return fact.filter(not_cancelled(F.col("order_status")))


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumn("year_month", dates.year_month(F.col("order_date")))


def return_rate_by_category_month(fact: DataFrame) -> DataFrame:
    ret = is_returned(F.col("order_status"))
    g = _ym(_kept(fact)).groupBy("category", "year_month").agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.sum(ret.cast("int")).cast("bigint").alias("return_line_cnt"),
        F.sum(F.when(ret, F.col("total_amount"))).alias("_rr"),
    )
    return g.select(
        "category", "year_month", "line_cnt", "return_line_cnt",
        F.coalesce(F.col("_rr"), F.lit(0)).cast("decimal(22,2)").alias("returned_revenue"),
        rounded_ratio(F.col("return_line_cnt"), F.col("line_cnt"), 4).alias("return_rate"),
    )


def ship_delay_by_month(fact: DataFrame) -> DataFrame:
    """Delay profile per order month. Exact percentiles per month are cheap here:
    delays are whole days, so each month holds few distinct values."""
    s = F.col("ship_interval")
    g = _ym(fact).groupBy("year_month").agg(
        F.count(s).alias("shipped_lines"),
        F.avg(s.cast("double")).alias("mean_days"),
        F.percentile(s, F.array(F.lit(0.5), F.lit(0.95))).alias("_p"),
        F.sum((s < 0).cast("int")).cast("bigint").alias("early_lines"),
        F.sum(s.isNull().cast("int")).cast("bigint").alias("missing_ship_lines"),
    )
    return g.filter(F.col("shipped_lines") > 0).select(
        "year_month", "shipped_lines", "mean_days",
        F.col("_p")[0].alias("median_days"), F.col("_p")[1].alias("p95_days"),
        F.coalesce(F.col("early_lines"), F.lit(0)).alias("early_lines"), "missing_ship_lines",
    )


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    g = _ym(_kept(fact)).groupBy("year_month", "payment_method").agg(
        F.count_distinct("order_id").alias("order_cnt"), F.sum("total_amount").alias("gmv")
    )
    month = F.sum("gmv").over(Window.partitionBy("year_month"))
    return g.select("year_month", "payment_method", "order_cnt", "gmv",
                    rounded_ratio(F.col("gmv"), month, 4, den_scale=2).alias("share_of_month"))


def promo_vs_nonpromo_monthly(fact: DataFrame) -> DataFrame:
    promo = F.col("is_promotion") == 1
    amt = F.col("total_amount")
    g = _ym(_kept(fact)).groupBy("year_month").agg(
        F.sum(F.when(promo, amt)).alias("_pg"),
        F.sum(F.when(~promo, amt)).alias("_ng"),
        F.sum(F.when(promo, amt - F.col("actual_amount"))).alias("_pd"),
        F.avg(F.when(promo, amt.cast("double"))).alias("promo_avg"),
        F.avg(F.when(~promo, amt.cast("double"))).alias("nonpromo_avg"),
    )
    z2 = F.lit(0).cast("decimal(22,2)")
    return g.select(
        "year_month",
        F.coalesce(F.col("_pg"), z2).cast("decimal(22,2)").alias("promo_gmv"),
        F.coalesce(F.col("_ng"), z2).cast("decimal(22,2)").alias("nonpromo_gmv"),
        F.coalesce(F.col("_pd"), z2).cast("decimal(23,2)").alias("promo_discount"),
        "promo_avg", "nonpromo_avg",
        ratio(F.col("promo_avg"), F.col("nonpromo_avg")).alias("avg_lift"),
    )


DELAY_BUCKETS = ["same_or_next_day", "2_7_days", "8_30_days", "over_30_days"]


def late_line_report(fact_with_load_time: DataFrame) -> DataFrame:
    """Lines and revenue per order month by delay between order and load date."""
    delay = F.datediff(dates.utc_date(F.col("etl_time")), F.col("order_date"))
    bucket = (
        F.when(delay <= 1, F.lit(DELAY_BUCKETS[0]))
        .when(delay <= 7, F.lit(DELAY_BUCKETS[1]))
        .when(delay <= 30, F.lit(DELAY_BUCKETS[2]))
        .otherwise(F.lit(DELAY_BUCKETS[3]))
    )
    d = _ym(fact_with_load_time).withColumn("_delay", delay).withColumn("delay_bucket", bucket)
    return d.groupBy("year_month", "delay_bucket").agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.sum("total_amount").alias("gmv"),
        F.max("_delay").alias("max_delay_days"),
    )


def top_products_per_category(dim_product: DataFrame, top: int = 5) -> DataFrame:
    return dim_product.filter(F.col("category_rank") <= top).select(
        "category", "category_rank", "product_name", "sub_category", "total_revenue",
        "total_orders", "avg_unit_price", "price_tier",
    )


def customer_360(fact: DataFrame, behavior: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """One row per mart customer: profile, behaviour, RFM and yearly value."""
    rfm = reports.rfm_segments(behavior).select(
        F.col("customer_id").alias("_rid"), "r_score", "f_score", "m_score", "rfm_segment"
    )
    value = reports.customer_value(fact).select(F.col("customer_id").alias("_vid"), "estimated_ltv")
    prof = dim_cust.select(F.col("customer_id").alias("_pid"), "region", "segment")
    b = behavior.select("customer_id", "cohort_month", "total_orders", "monetary", "recency_days", "top_category")
    j = b.join(prof, b["customer_id"] == prof["_pid"], "left")
    j = j.join(rfm, j["customer_id"].eqNullSafe(rfm["_rid"]), "left")
    j = j.join(value, j["customer_id"].eqNullSafe(value["_vid"]), "left")
    return j.select(
        "customer_id", "region", "segment", "cohort_month", "total_orders", "monetary",
        "recency_days", "top_category", "r_score", "f_score", "m_score", "rfm_segment",
        "estimated_ltv", labels.ltv_tier(F.col("estimated_ltv")).alias("ltv_tier"),
    )


def repurchase_interval(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Days between consecutive non-cancelled orders of a customer, per
    registration cohort.

    Orders of one day are zero days apart, so only a customer's distinct days
    are put in order, however many orders one account places. Intervals are
    whole days, so each cohort holds few distinct values and exact percentiles
    are cheap."""
    orders = _kept(fact).filter("customer_id is not null").groupBy("customer_id", "order_id").agg(F.min("order_date").alias("day"))
    since = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    days = orders.groupBy("customer_id", "day").agg(F.count("*").alias("orders")).withColumn("since", since)
    gaps = days.select("customer_id", F.inline(F.array(
        F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("n")), F.struct(F.col("since").alias("days"), F.lit(1).cast("long").alias("n"))
    ))).filter("days is not null and n > 0")
    cohorts = dim_customer.groupBy("customer_id").agg(F.min("cohort_month").alias("cohort_month"))
    per_customer = gaps.groupBy("customer_id", "days").agg(F.sum("n").alias("n"))
    per_cohort = per_customer.join(cohorts, "customer_id", "left").groupBy("cohort_month")
    shares = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.95)])
    found = per_cohort.agg(
        F.count_distinct("customer_id").alias("repeat_customers"),
        F.sum("n").alias("interval_cnt"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.percentile("days", shares, F.col("n")).alias("p"),
    )
    names = ("p25_days", "median_days", "p75_days", "p95_days")
    return found.select(
        "cohort_month", "repeat_customers", "interval_cnt", "mean_days", *[F.col("p")[i].alias(n) for i, n in enumerate(names)]
    )


def discount_depth_bands(fact: DataFrame) -> DataFrame:
    """Orders, revenue and returns per band of discount rate, 0.05 wide and named by its top."""
    returned = is_returned(F.col("order_status"))
    top = (F.ceil(F.col("discount_rate") * 20) / F.lit(20)).cast("decimal(5,2)")
    g = _kept(fact).groupBy(top.alias("band_top")).agg(
        F.count_distinct("order_id").alias("order_cnt"),
        F.count("*").alias("line_cnt"),
        F.sum("total_amount").cast("decimal(22,2)").alias("gross_revenue"),
        F.sum("actual_amount").cast("decimal(22,2)").alias("net_revenue"),
        F.count_if(returned).alias("return_line_cnt"),
        F.coalesce(F.sum(F.when(~returned, F.col("actual_amount"))), F.lit(0)).cast("decimal(22,2)").alias("kept_revenue"),
    )
    return g.select(
        "band_top", "order_cnt", "line_cnt", "gross_revenue", "net_revenue", "return_line_cnt",
        ratio(F.col("return_line_cnt"), F.col("line_cnt")).alias("return_rate"), "kept_revenue",
    )
