"""The ten business reports over the warehouse (fact, dimensions, marts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import dates, labels
from emporium.functions.numeric import pct_label, rounded_ratio
from emporium.operators import ranking
from emporium.plans.warehouse import is_returned, not_cancelled

_WIDE = "decimal(38,18)"


def _kept(fact: DataFrame) -> DataFrame:
    return fact.filter(not_cancelled(F.col("order_status")))


def _exact_share(part, whole, digits: int = 4):
    """Decimal share rounded half away from zero; stays exact for summing."""
    return F.round(F.try_divide(part.cast(_WIDE), whole.cast("decimal(38,2)")), digits)


def monthly_gmv_mom(fact: DataFrame) -> DataFrame:
    """Monthly trend of non-cancelled lines with growth on the previous month present."""
    g = (
        _kept(fact)
        .withColumn("year_month", dates.year_month(F.col("order_date")))
        .groupBy("year_month")
        .agg(
            F.count_distinct("order_id").alias("order_cnt"),
            F.count_distinct("customer_id").alias("customer_cnt"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum("actual_amount").alias("net_revenue"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    prev = F.lag("gross_revenue").over(Window.orderBy("year_month"))
    growth = F.round(
        F.try_divide(
            ((F.col("gross_revenue") - prev) * F.lit(100)).cast(_WIDE),
            prev.cast("decimal(38,2)"),
        ),
        1,
    ).cast("decimal(38,1)")
    return g.select(
        "year_month",
        "order_cnt",
        "customer_cnt",
        "gross_revenue",
        "net_revenue",
        rounded_ratio(F.col("gross_revenue"), F.col("_lines"), 2).alias("avg_order_value"),
        F.concat(growth.cast("string"), F.lit("%")).alias("mom_growth_pct"),
    )


def pareto_category(fact: DataFrame) -> DataFrame:
    """Category Pareto with 4-decimal shares cumulated over ties together."""
    g = _kept(fact).groupBy("category").agg(F.sum("total_amount").alias("revenue"))
    share = _exact_share(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    g = g.withColumn("_s", share)
    cum = F.sum("_s").over(Window.orderBy(F.col("revenue").desc()))
    rank = F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_first())
    )
    g = g.withColumn("_cum", cum).withColumn("revenue_rank", rank)
    return g.select(
        F.col("revenue_rank").cast("int"),
        "category",
        "revenue",
        pct_label(F.col("_s")).alias("share_pct"),
        pct_label(F.col("_cum")).alias("cum_share_pct"),
        labels.abc_level(F.col("_cum")).alias("abc_level"),
    )


FUNNEL_STAGES = ["1-注册用户", "2-有购买行为", "3-产生订单", "4-完成支付", "5-复购用户"]
ORDER_STATUSES = ["pending", "paid", "shipped", "cancelled", "returned"]
PAID_STATUSES = ["paid", "shipped", "returned"]


def aarrr_funnel(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Five funnel stages from one per-customer rollup of status flags."""
    st = F.col("order_status")
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(st.isin(*ORDER_STATUSES).cast("int")).alias("_any_status"),
            F.max(st.isin(*PAID_STATUSES).cast("int")).alias("_paid"),
            F.count_distinct(F.when(st.isin(*PAID_STATUSES), F.col("order_id"))).alias(
                "_paid_orders"
            ),
        )
    )
    registered = dim_cust.agg(F.count_distinct("customer_id")).scalar()
    counts = per_customer.agg(
        F.count(F.lit(1)).alias("s2"),
        F.sum("_any_status").alias("s3"),
        F.sum("_paid").alias("s4"),
        F.sum((F.col("_paid_orders") >= 2).cast("int")).alias("s5"),
    ).select(
        registered.alias("s1"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("s2", "s3", "s4", "s5")],
    )
    pairs = ", ".join(f"'{name}', s{i + 1}" for i, name in enumerate(FUNNEL_STAGES))
    rows = counts.selectExpr("s1", f"stack(5, {pairs}) as (funnel_stage, user_cnt)")
    return rows.select(
        "funnel_stage",
        F.col("user_cnt").cast("bigint"),
        F.when(F.col("funnel_stage") == FUNNEL_STAGES[0], F.lit(100.0))
        .otherwise(rounded_ratio(F.col("user_cnt"), F.col("s1"), 1, scale=100))
        .alias("overall_rate"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """First-purchase cohorts in long form: active customers per later month."""
    active = (
        _kept(fact)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", dates.year_month(F.col("order_date")).alias("activity_month"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id")
    active = active.withColumn("cohort_month", F.min("activity_month").over(by_customer))
    g = active.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    initial = F.max(
        F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_users"))
    ).over(Window.partitionBy("cohort_month"))
    g = g.withColumn("initial_users", initial)
    return g.select(
        "cohort_month",
        "initial_users",
        "activity_month",
        "active_users",
        (dates.month_index(F.col("activity_month")) - dates.month_index(F.col("cohort_month")))
        .cast("int")
        .alias("period_index"),
        rounded_ratio(F.col("active_users"), F.col("initial_users"), 2, scale=100).alias(
            "retention_pct"
        ),
    )


def rfm_scores(behavior: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Exact quintile scores on recency (desc), frequency and monetary (asc)."""
    base = behavior.select("customer_id", "recency_days", "frequency", "monetary")
    cid = F.col("customer_id").asc_nulls_first()
    s = ranking.ntile(base, [F.col("recency_days").desc_nulls_last(), cid], 5, "r_score", num_partitions)
    s = ranking.ntile(s, [F.col("frequency").asc_nulls_first(), cid], 5, "f_score", num_partitions)
    s = ranking.ntile(s, [F.col("monetary").asc_nulls_first(), cid], 5, "m_score", num_partitions)
    return s


def with_rfm_labels(scored: DataFrame, *keep: str) -> DataFrame:
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        *keep,
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        labels.rfm_cell(r, f, m).alias("rfm_cell"),
        labels.rfm_segment(r, f, m).alias("rfm_segment"),
    )


def rfm_segments(behavior: DataFrame) -> DataFrame:
    """RFM quintile scores, cell and named segment for every mart customer."""
    return with_rfm_labels(rfm_scores(behavior))


def order_category_sets(fact: DataFrame) -> DataFrame:
    """Per non-cancelled order: its sorted set of non-NULL categories."""
    return (
        _kept(fact)
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
    )


def basket_pairs(fact: DataFrame, min_orders: int = 10, top: int = 20) -> DataFrame:
    """Most frequent category pairs bought in one order (at least ``min_orders``)."""
    orders = order_category_sets(fact)
    pairs = orders.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("cats"),
                    lambda x, i: F.transform(
                        F.slice(F.col("cats"), i + 2, F.size(F.col("cats"))),
                        lambda y: F.struct(x.alias("a"), y.alias("b")),
                    ),
                )
            )
        ).alias("p")
    )
    total_orders = _kept(fact).agg(F.count_distinct("order_id")).scalar()
    g = (
        pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
        .agg(F.count(F.lit(1)).alias("co_occurrence_cnt"))
        .filter(F.col("co_occurrence_cnt") >= min_orders)
    )
    return (
        g.select(
            "category_a",
            "category_b",
            "co_occurrence_cnt",
            rounded_ratio(F.col("co_occurrence_cnt"), total_orders, 2, scale=100).alias(
                "co_occurrence_pct"
            ),
        )
        .orderBy(F.col("co_occurrence_cnt").desc(), "category_a", "category_b")
        .limit(top)
    )


def promotion_roi(fact: DataFrame, promo_mart: DataFrame, dim_promo: DataFrame) -> DataFrame:
    """Promotions ranked by revenue per unit of discount, against the overall mean."""
    kept = _kept(fact)
    mean = kept.agg(
        F.try_divide(
            F.sum("total_amount").cast(_WIDE), F.count(F.lit(1)).cast("decimal(38,0)")
        )
    ).scalar()
    p = dim_promo.select(
        F.col("promotion_id").alias("_pid"),
        F.col("promotion_name").alias("_name"),
        F.col("promotion_type").alias("_type"),
        F.col("discount_value").alias("_value"),
    )
    j = promo_mart.join(p, promo_mart["promotion_id"] == p["_pid"], "inner")
    return j.select(
        "promotion_id",
        F.col("_name").alias("promotion_name"),
        F.col("_type").alias("promotion_type"),
        F.col("_value").alias("discount_value"),
        "promo_order_cnt",
        "promo_customer_cnt",
        "gross_revenue",
        "discount_total",
        rounded_ratio(F.col("gross_revenue"), F.col("discount_total"), 2, den_scale=2).alias(
            "promotion_roi"
        ),
        "avg_promo_order_val",
        F.round(mean, 2).cast("double").alias("overall_avg_order_val"),
        F.when(
            F.col("avg_promo_order_val").cast(_WIDE) > mean, F.lit(labels.ABOVE_OVERALL)
        )
        .otherwise(F.lit(labels.NOT_ABOVE_OVERALL))
        .alias("avg_val_vs_overall"),
    )


def regional_sales(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Sales by the registered region of the customer (unregistered buyers drop)."""
    # pre-aggregate lines to (customer, order) before the join
    per_order = (
        _kept(fact)
        .groupBy("customer_id", "order_id")
        .agg(
            F.sum("total_amount").alias("_rev"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("discount_rate").alias("_disc"),
            F.sum("ship_interval").alias("_ship"),
            F.count("ship_interval").alias("_ship_n"),
        )
    )
    regions = dim_cust.select(F.col("customer_id").alias("_cid"), "region")
    j = per_order.join(regions, per_order["customer_id"] == regions["_cid"], "inner")
    g = j.groupBy("region").agg(
        F.count_distinct("order_id").alias("order_cnt"),
        F.count_distinct("customer_id").alias("customer_cnt"),
        F.sum("_rev").alias("total_revenue"),
        F.sum("_lines").alias("_lines"),
        F.sum("_disc").alias("_disc"),
        F.sum("_ship").alias("_ship"),
        F.sum("_ship_n").alias("_ship_n"),
    )
    g = g.withColumn(
        "_s", _exact_share(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy()))
    )
    by_rev = Window.orderBy(F.col("total_revenue").desc())
    return g.select(
        "region",
        "order_cnt",
        "customer_cnt",
        "total_revenue",
        pct_label(F.col("_s")).alias("revenue_share_pct"),
        rounded_ratio(F.col("total_revenue"), F.col("_lines"), 2).alias("avg_order_val"),
        rounded_ratio(F.col("_disc"), F.col("_lines"), 3).alias("avg_discount_rate"),
        rounded_ratio(F.col("_ship"), F.col("_ship_n"), 1).alias("avg_ship_days"),
        F.rank().over(by_rev).cast("int").alias("revenue_rank"),
        F.sum("_s").over(by_rev).cast("double").alias("cum_share"),
    )


def customer_value(fact: DataFrame) -> DataFrame:
    """Per customer: mean monthly revenue over active months and a yearly estimate."""
    monthly = (
        _kept(fact)
        .groupBy("customer_id", dates.year_month(F.col("order_date")).alias("_ym"))
        .agg(F.round(F.sum("total_amount"), 2).alias("_month_rev"))
    )
    g = monthly.groupBy("customer_id").agg(
        F.sum("_month_rev").alias("_sum"), F.count(F.lit(1)).alias("_months")
    )
    mean = F.try_divide(F.col("_sum").cast(_WIDE), F.col("_months").cast("decimal(38,0)"))
    return g.select(
        "customer_id",
        F.round(mean, 2).cast("double").alias("avg_monthly_revenue"),
        F.round(mean * F.lit(12), 2).cast("double").alias("estimated_ltv"),
    )


def customer_ltv(fact: DataFrame, behavior: DataFrame, top: int = 100) -> DataFrame:
    """Top customers by estimated yearly value, with a value tier."""
    v = customer_value(fact)
    b = behavior.select(F.col("customer_id").alias("_cid"), "total_gross", "top_category")
    j = v.join(b, v["customer_id"] == b["_cid"], "inner")
    return (
        j.select(
            "customer_id",
            "total_gross",
            "avg_monthly_revenue",
            "estimated_ltv",
            "top_category",
            labels.ltv_tier(F.col("estimated_ltv")).alias("ltv_tier"),
        )
        .orderBy(F.col("estimated_ltv").desc(), F.col("customer_id").asc())
        .limit(top)
    )


WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Non-cancelled lines per weekday for every month, with the weekend share."""
    wd = F.col("order_weekday")
    g = (
        _kept(fact)
        .groupBy("order_year", "order_month")
        .agg(
            *[
                F.sum(F.when(wd == i, 1).otherwise(0)).cast("bigint").alias(f"{d}_orders")
                for i, d in enumerate(WEEKDAY_COLUMNS)
            ],
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(F.when(F.col("is_weekend") == 1, 1).otherwise(0)).alias("_weekend"),
        )
    )
    return g.select(
        "order_year",
        "order_month",
        *[f"{d}_orders" for d in WEEKDAY_COLUMNS],
        "total_orders",
        rounded_ratio(F.col("_weekend"), F.col("total_orders"), 1, scale=100).alias(
            "weekend_pct"
        ),
    )


__all__ = [
    "monthly_gmv_mom",
    "pareto_category",
    "aarrr_funnel",
    "cohort_retention",
    "rfm_segments",
    "basket_pairs",
    "promotion_roi",
    "regional_sales",
    "customer_ltv",
    "weekday_heatmap",
    "is_returned",
]
