"""Warehouse layer: the cleaned order-line fact, four dimensions, four marts.

All builders are ``DataFrame -> DataFrame`` functions. They hold no state and
write nothing; :mod:`emporium.plans.jobs` decides where results are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import dates, labels
from emporium.functions.numeric import rounded_ratio
from emporium.sources.schemas import FACT_COLUMNS


def not_cancelled(status: Column) -> Column:
    """Status known and not exactly 'cancelled' (a NULL status fails, as in SQL)."""
    return status.isNotNull() & (status != F.lit("cancelled"))


def is_returned(status: Column) -> Column:
    return F.coalesce(status == F.lit("returned"), F.lit(False))


# ---------------------------------------------------------------------------
# order fact
# ---------------------------------------------------------------------------


def _fact_projection(orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    od = dates.parse_date_strict(F.col("order_date"))
    sd = dates.parse_date_strict(F.col("ship_date"))
    actual = (
        F.when(
            F.col("discount_rate").isNotNull(),
            F.round(F.col("total_amount") * (F.lit(1) - F.col("discount_rate")), 2),
        )
        .otherwise(F.col("total_amount"))
        .cast("decimal(12,2)")
    )
    cols = [
        F.col("order_id"),
        F.col("line_no"),
        F.col("customer_id"),
        F.col("product_name"),
        F.col("category"),
        F.col("sub_category"),
        F.col("unit_price"),
        F.col("quantity"),
        F.col("total_amount"),
        actual.alias("actual_amount"),
        F.coalesce(F.col("discount_rate"), F.lit(0).cast("decimal(4,2)")).alias(
            "discount_rate"
        ),
        F.col("payment_method"),
        F.col("order_status"),
        F.col("promotion_id"),
        od.alias("order_date"),
        sd.alias("ship_date"),
        F.datediff(sd, od).alias("ship_interval"),
        F.year(od).alias("order_year"),
        F.month(od).alias("order_month"),
        dates.weekday0(od).alias("order_weekday"),
        F.lit(None).cast("int").alias("order_hour"),
        dates.is_weekend(od).alias("is_weekend"),
        F.when(F.col("promotion_id").isNotNull(), 1).otherwise(0).alias("is_promotion"),
    ]
    return orders.select(*cols, *[F.col(c) for c in (keep or [])])


def fact_filter(orders: DataFrame) -> Column:
    return (
        dates.parse_date_strict(F.col("order_date")).isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("total_amount") > 0)
    )


def order_fact(orders_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned order lines: strict dates, positive quantity and amount.

    Repeated raw lines stay; ``''`` promotion ids stay and count as promotions.
    ``keep`` appends raw columns (e.g. ``etl_time``) after the fact columns.
    """
    return _fact_projection(orders_raw.filter(fact_filter(orders_raw)), keep)


REJECT_BAD_DATE = "bad_order_date"
REJECT_BAD_QUANTITY = "bad_quantity"
REJECT_BAD_AMOUNT = "bad_amount"


def reject_reason() -> Column:
    """First fact rule a raw line fails, NULL when it passes all of them."""
    return (
        F.when(dates.parse_date_strict(F.col("order_date")).isNull(), F.lit(REJECT_BAD_DATE))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit(REJECT_BAD_QUANTITY))
        .when(~F.coalesce(F.col("total_amount") > 0, F.lit(False)), F.lit(REJECT_BAD_AMOUNT))
    )


def rejected_order_lines(orders_raw: DataFrame) -> DataFrame:
    """Raw lines the fact drops, with the first rule each one fails."""
    return (
        orders_raw.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select(
            "order_id",
            "line_no",
            "customer_id",
            "order_date",
            "quantity",
            "total_amount",
            "etl_time",
            "reason",
        )
    )


# ---------------------------------------------------------------------------
# dimensions
# ---------------------------------------------------------------------------


def dim_date(orders_raw: DataFrame) -> DataFrame:
    """Every distinct strictly valid order date of the raw lines, with its parts."""
    d = (
        orders_raw.select(dates.parse_date_strict(F.col("order_date")).alias("date_id"))
        .filter(F.col("date_id").isNotNull())
        .distinct()
    )
    c = F.col("date_id")
    return d.select(
        c,
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        dates.weekday0(c).alias("weekday"),
        dates.day_type(c).alias("day_type"),
        dates.year_month(c).alias("year_month"),
        dates.year_week(c).alias("year_week"),
    )


def dim_customer(customers_raw: DataFrame) -> DataFrame:
    """Customers with a strictly valid registration date and their cohort month."""
    rd = dates.parse_date_strict(F.col("register_date"))
    return (
        customers_raw.withColumn("_rd", rd)
        .filter(F.col("_rd").isNotNull())
        .select(
            "customer_id",
            "segment",
            "city",
            "region",
            F.lit(None).cast("string").alias("province"),
            F.col("_rd").alias("register_date"),
            dates.year_month(F.col("_rd")).alias("cohort_month"),
        )
    )


def _sd_cents_half_up(s: str, sq: str, n: str) -> Column:
    """Population standard deviation rounded half up to whole cents, exactly.

    From integer moments in cents (``n``, sum, sum of squares) the variance
    numerator ``V = n*sq - s*s`` is exact; a double square root proposes the
    rounded value k, and integer comparisons ``4V >= (2k-1)^2 n^2`` correct it,
    so halves are decided exactly and merge order cannot change the result.
    """
    nn = F.col(n).cast("decimal(38,0)")
    v = nn * F.col(sq) - F.col(s) * F.col(s)
    k0 = F.floor(F.sqrt(v.cast("double")) / nn.cast("double") + F.lit(0.5)).cast(
        "decimal(38,0)"
    )
    lhs = v * F.lit(4)
    below = (k0 > 0) & (lhs < (k0 * 2 - 1) * (k0 * 2 - 1) * nn * nn)
    above = lhs >= (k0 * 2 + 1) * (k0 * 2 + 1) * nn * nn
    k = k0 - F.when(below, 1).otherwise(0) + F.when(above, 1).otherwise(0)
    return F.when(nn > 0, k.cast("double") / F.lit(100.0))


def dim_product(orders_raw: DataFrame) -> DataFrame:
    """Per (product, category, sub-category): prices, orders, units, revenue, tier, rank."""
    lines = orders_raw.filter(
        F.col("total_amount").isNotNull() & (F.col("quantity") > 0)
    )
    # hardly any order repeats a product, so summing up before the shuffle would only keep
    # every line of a split in memory; lines are dealt out by product and order instead
    product = ["product_name", "category", "sub_category"]
    g = lines.repartition(*product, "order_id").groupBy(*product).agg(
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
        F.sum(F.col("unit_price") * 100).cast("decimal(38,0)").alias("_cents"),
        F.sum(
            (F.col("unit_price") * 100).cast("decimal(38,0)")
            * (F.col("unit_price") * 100).cast("decimal(38,0)")
        ).alias("_cents_sq"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_sold_qty"),
        F.sum("total_amount").alias("total_revenue"),
    )
    exact_mean = F.try_divide(
        F.col("_price_sum").cast("decimal(38,18)"), F.col("_price_n").cast("decimal(38,0)")
    )
    by_cat = Window.partitionBy("category").orderBy(F.col("total_revenue").desc())
    return g.select(
        "product_name",
        "category",
        "sub_category",
        "min_unit_price",
        "max_unit_price",
        rounded_ratio(F.col("_price_sum"), F.col("_price_n"), 2).alias("avg_unit_price"),
        _sd_cents_half_up("_cents", "_cents_sq", "_price_n").alias("price_volatility"),
        "total_orders",
        F.col("total_sold_qty").cast("bigint").alias("total_sold_qty"),
        "total_revenue",
        labels.price_tier(exact_mean).alias("price_tier"),
        F.rank().over(by_cat).alias("category_rank"),
    )


def dim_promotion(promotions_raw: DataFrame) -> DataFrame:
    """Promotions with a strictly valid start date, typed dates and length in days."""
    sd = dates.parse_date_strict(F.col("start_date"))
    ed = dates.parse_date_strict(F.col("end_date"))
    return (
        promotions_raw.withColumn("_sd", sd)
        .withColumn("_ed", ed)
        .filter(F.col("_sd").isNotNull())
        .select(
            "promotion_id",
            "promotion_name",
            "promotion_type",
            "discount_value",
            F.col("_sd").alias("start_date"),
            F.col("_ed").alias("end_date"),
            F.datediff(F.col("_ed"), F.col("_sd")).alias("duration_days"),
        )
    )


# ---------------------------------------------------------------------------
# marts
# ---------------------------------------------------------------------------


def _flag_count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per order date over all lines: orders, buyers, revenue, discount, rates."""
    g = fact.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_cnt"),
        F.count_distinct("customer_id").alias("customer_cnt"),
        F.sum("total_amount").alias("gross_revenue"),
        F.sum("actual_amount").alias("net_revenue"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").cast("bigint").alias("total_qty_sold"),
        _flag_count(F.col("is_promotion") == 1).alias("promo_order_cnt"),
        _flag_count(is_returned(F.col("order_status"))).alias("return_order_cnt"),
    )
    return daily_sales_from_sums(g)


def daily_sales_from_sums(g: DataFrame) -> DataFrame:
    """Finish the daily mart from per-day sums (shared by batch and incremental builds)."""
    d = F.col("order_date")
    return g.select(
        d,
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        dates.weekday0(d).alias("order_weekday"),
        dates.is_weekend(d).alias("is_weekend"),
        "order_cnt",
        "customer_cnt",
        "gross_revenue",
        "net_revenue",
        (F.col("gross_revenue") - F.col("net_revenue")).alias("discount_loss"),
        rounded_ratio(F.col("gross_revenue"), F.col("_lines"), 2).alias("avg_order_value"),
        "total_qty_sold",
        rounded_ratio(F.col("total_qty_sold"), F.col("_lines"), 1).alias(
            "avg_qty_per_order"
        ),
        "promo_order_cnt",
        rounded_ratio(F.col("promo_order_cnt"), F.col("_lines"), 4).alias(
            "promo_order_rate"
        ),
        "return_order_cnt",
        rounded_ratio(F.col("return_order_cnt"), F.col("_lines"), 4).alias("return_rate"),
    )


def category_monthly(fact: DataFrame) -> DataFrame:
    """Per (category, sub-category, year, month) over non-cancelled lines."""
    keys = ["category", "sub_category", "order_year", "order_month"]
    g = (
        fact.filter(not_cancelled(F.col("order_status")))
        .groupBy(*keys)
        .agg(
            F.count_distinct("order_id").alias("order_cnt"),
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum("actual_amount").alias("net_revenue"),
            F.sum("unit_price").alias("_price_sum"),
            F.count("unit_price").alias("_price_n"),
            F.sum("discount_rate").alias("_disc_sum"),
            F.count("discount_rate").alias("_disc_n"),
        )
    )
    return category_monthly_from_sums(g)


def category_monthly_from_sums(g: DataFrame) -> DataFrame:
    month = Window.partitionBy("order_year", "order_month")
    return g.select(
        "category",
        "sub_category",
        "order_year",
        "order_month",
        F.make_date(F.col("order_year"), F.col("order_month"), F.lit(1)).alias(
            "month_start"
        ),
        "order_cnt",
        "total_qty",
        "gross_revenue",
        "net_revenue",
        rounded_ratio(
            F.col("gross_revenue"),
            F.sum("gross_revenue").over(month),
            4,
            den_scale=2,
        ).alias("revenue_share_pct"),
        rounded_ratio(F.col("_price_sum"), F.col("_price_n"), 2).alias("avg_unit_price"),
        rounded_ratio(F.col("_disc_sum"), F.col("_disc_n"), 2).alias("avg_discount_rate"),
    )


def top_category(lines: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key: category with the largest revenue (ties: lowest, NULL lowest), and
    the number of distinct non-NULL categories."""
    per_cat = lines.groupBy(key, "category").agg(F.sum("total_amount").alias("_rev"))
    order = F.struct(
        (-F.col("_rev")).alias("r"),
        F.col("category").isNotNull().alias("n"),
        F.col("category").alias("c"),
    )
    return per_cat.groupBy(key).agg(
        F.min_by("category", order).alias("top_category"),
        F.count("category").alias("category_cnt"),
    )


def customer_behavior(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Per customer over non-cancelled lines: orders, spend, preferences, RFM inputs."""
    lines = fact.filter(not_cancelled(F.col("order_status")))
    main = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum("total_amount").alias("total_gross"),
        F.sum("actual_amount").alias("total_net"),
        _flag_count(F.col("is_promotion") == 1).alias("_promo_lines"),
        _flag_count(is_returned(F.col("order_status"))).alias("return_order_cnt"),
    )
    return customer_behavior_from_parts(
        main, top_category(lines), fact.agg(F.max("order_date")).scalar(), dim_cust
    )


def customer_behavior_from_parts(
    main: DataFrame, cats: DataFrame, latest_date: Column, dim_cust: DataFrame
) -> DataFrame:
    j = main.join(
        cats.withColumnRenamed("customer_id", "_cid"),
        main["customer_id"].eqNullSafe(F.col("_cid")),
        "left",
    ).drop("_cid")
    cohorts = dim_cust.select(
        F.col("customer_id").alias("_dcid"), F.col("cohort_month")
    )
    j = j.join(cohorts, j["customer_id"] == cohorts["_dcid"], "left").drop("_dcid")
    return j.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_qty",
        "total_gross",
        "total_net",
        rounded_ratio(F.col("total_gross"), F.col("total_orders"), 2).alias(
            "avg_order_value"
        ),
        "top_category",
        F.coalesce(F.col("category_cnt"), F.lit(0)).cast("bigint").alias("category_cnt"),
        rounded_ratio(F.col("_promo_lines"), F.col("total_orders"), 2).alias(
            "promo_order_rate"
        ),
        "return_order_cnt",
        rounded_ratio(F.col("return_order_cnt"), F.col("total_orders"), 3).alias(
            "return_rate"
        ),
        F.datediff(latest_date, F.col("last_order_date")).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_gross").alias("monetary"),
        "cohort_month",
    )


def promotion_effect(fact: DataFrame, dim_promo: DataFrame) -> DataFrame:
    """Per promotion id over all lines that carry one ('' included)."""
    g = (
        fact.filter(F.col("promotion_id").isNotNull())
        .groupBy("promotion_id")
        .agg(
            F.count_distinct("order_id").alias("promo_order_cnt"),
            F.count_distinct("customer_id").alias("promo_customer_cnt"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum("actual_amount").alias("net_revenue"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("discount_rate").alias("_disc_sum"),
            _flag_count(is_returned(F.col("order_status"))).alias("_returned"),
        )
    )
    return promotion_effect_from_sums(g, dim_promo)


def promotion_effect_from_sums(g: DataFrame, dim_promo: DataFrame) -> DataFrame:
    p = dim_promo.select(
        F.col("promotion_id").alias("_pid"),
        "promotion_name",
        "promotion_type",
        "discount_value",
    )
    j = g.join(p, g["promotion_id"] == p["_pid"], "left")
    return j.select(
        "promotion_id",
        "promotion_name",
        "promotion_type",
        "discount_value",
        "promo_order_cnt",
        "promo_customer_cnt",
        "gross_revenue",
        "net_revenue",
        (F.col("gross_revenue") - F.col("net_revenue")).alias("discount_total"),
        rounded_ratio(F.col("gross_revenue"), F.col("_lines"), 2).alias(
            "avg_promo_order_val"
        ),
        rounded_ratio(F.col("_disc_sum"), F.col("_lines"), 3).alias("avg_discount_rate"),
        rounded_ratio(F.col("_returned"), F.col("_lines"), 4).alias("promo_return_rate"),
    )


__all__ = [
    "FACT_COLUMNS",
    "order_fact",
    "rejected_order_lines",
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_promotion",
    "daily_sales",
    "category_monthly",
    "customer_behavior",
    "promotion_effect",
]
