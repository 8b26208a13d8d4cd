"""The analysis path: a second, stricter cleaning of the raw exports and the
profiles, funnel, Pareto and chart data computed from its cleaned tables.

It differs from the warehouse fact on purpose: repeated order-line keys are
dropped, dates are read loosely, blank promotion ids become NULL and only
orders from the analysis start date on are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions import dates, labels
from emporium.functions.numeric import ratio, ratio_or_zero, rounded_ratio
from emporium.operators import ranking
from emporium.operators.histogram import fixed_bins
from emporium.operators.quantiles import exact_quantiles
from emporium.plans.reports import PAID_STATUSES

ANALYSIS_START = "2022-01-01"

STRICT_ORDER_COLUMNS = [
    "order_id", "line_no", "product_name", "category", "sub_category", "unit_price",
    "quantity", "total_amount", "discount_rate", "payment_method", "order_status",
    "customer_id", "customer_region", "order_date", "ship_date", "promotion_id",
    "actual_amount", "ship_interval",
]

#: Texts of an order line that strict cleaning neither reads nor changes.
UNCHANGED_TEXTS = [
    "product_name", "category", "sub_category", "payment_method", "order_status", "customer_id", "customer_region",
]

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "city", "region", "register_date"]


def not_cancelled_keep_null(status: Column) -> Column:
    """Status is not exactly 'cancelled'; a NULL status is kept."""
    return ~status.eqNullSafe(F.lit("cancelled"))


def first_loaded(orders_raw: DataFrame) -> DataFrame:
    """One raw row per (order_id, line_no): the earliest loaded one; of several
    loaded at the same instant, any one.

    A row number instead of an aggregation, so that a query reads only the
    columns it uses. Spark drops later rows of a key before the shuffle, so a
    key repeated on a large share of rows doesn't land in one task."""
    cleaned_by = ["total_amount", "quantity", "order_date"]
    first = F.row_number().over(Window.partitionBy("order_id", "line_no").orderBy("etl_time", *cleaned_by))
    return orders_raw.withColumn("_place", first).where("_place = 1").drop("_place")


def clean_orders_strict(orders_raw: DataFrame, start: str = ANALYSIS_START) -> DataFrame:
    d = first_loaded(orders_raw)
    d = d.withColumn(
        "discount_rate", F.coalesce(F.col("discount_rate"), F.lit(0).cast("decimal(4,2)"))
    ).withColumn("promotion_id", F.nullif(F.col("promotion_id"), F.lit("")))
    d = d.filter((F.col("quantity") > 0) & (F.col("total_amount") > 0))
    d = d.withColumn("order_date", dates.parse_date_loose(F.col("order_date"))).withColumn(
        "ship_date", dates.parse_date_loose(F.col("ship_date"))
    )
    d = d.filter(F.col("order_date") >= F.lit(start).cast("date"))
    d = d.withColumn(
        "actual_amount",
        (F.col("total_amount") * (F.lit(1) - F.col("discount_rate"))).cast("decimal(18,4)"),
    ).withColumn("ship_interval", F.datediff(F.col("ship_date"), F.col("order_date")))
    return d.select(*STRICT_ORDER_COLUMNS)


def clean_customers(customers_raw: DataFrame) -> DataFrame:
    return (
        customers_raw.withColumn("register_date", dates.parse_date_loose(F.col("register_date")))
        .filter(F.col("register_date").isNotNull())
        .select(*CUSTOMER_COLUMNS)
    )


def cleaning_report(
    orders_raw: DataFrame, customers_raw: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rows before and after cleaning and the NULL share of every cleaned column."""

    def one(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
        cols = after.columns
        g = after.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(F.col(c).isNull().cast("int")).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        long = g.selectExpr("_rows", f"stack({len(cols)}, {pairs}) as (column_name, _nulls)")
        n_before = before.agg(F.count(F.lit(1))).scalar()
        return long.select(
            F.lit(table).alias("table_name"),
            "column_name",
            n_before.alias("rows_before"),
            F.col("_rows").alias("rows_after"),
            rounded_ratio(F.col("_nulls"), F.col("_rows"), 4).alias("null_share"),
        )

    return one("orders", orders_raw, orders).unionByName(
        one("customers", customers_raw, customers)
    )


# ---------------------------------------------------------------------------
# profiles
# ---------------------------------------------------------------------------


def profile_overview(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.count_distinct("customer_id").alias("customer_cnt"),
        F.count_distinct("product_name").alias("product_cnt"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("total_amount").alias("gmv"),
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    total = orders.agg(F.count(F.lit(1))).scalar()
    g = (
        orders.filter(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("line_cnt"))
    )
    return g.select("order_status", "line_cnt", ratio(F.col("line_cnt"), total, 100.0).alias("share_pct"))


def _top_by_gmv(orders: DataFrame, key: str, n: int = 5) -> DataFrame:
    g = orders.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("total_amount").alias("gmv"))
    w = Window.orderBy(F.col("gmv").desc(), F.col(key).asc())
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def category_top5(orders: DataFrame) -> DataFrame:
    categorised = orders.filter(F.col("category").isNotNull()).agg(F.sum("total_amount")).scalar()
    t = _top_by_gmv(orders, "category")
    return t.select("rank", "category", "gmv", ratio(F.col("gmv"), categorised, 100.0).alias("share_pct"))


def order_value_stats(orders: DataFrame) -> DataFrame:
    q = exact_quantiles(
        orders, "total_amount", {"median_value": 0.5, "p25_value": 0.25, "p75_value": 0.75, "p95_value": 0.95}
    )
    mean = orders.agg(F.avg(F.col("total_amount").cast("double"))).scalar()
    return q.select(mean.alias("mean_value"), "median_value", "p25_value", "p75_value", "p95_value")


def monthly_trend(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(dates.year_month(F.col("order_date")).alias("year_month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("gmv"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_order"),
        )
    )


TIER_ONE = "单次购买"
TIER_REPEAT = "复购(2-5次)"
TIER_HEAVY = "重度(>5次)"


def customer_tiers(orders: DataFrame) -> DataFrame:
    per = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("_n"))
    )
    n = F.col("_n")
    g = per.agg(
        F.count(F.lit(1)).alias("_all"),
        F.sum((n == 1).cast("int")).alias("_t1"),
        F.sum(((n >= 2) & (n <= 5)).cast("int")).alias("_t2"),
        F.sum((n > 5).cast("int")).alias("_t3"),
    )
    long = g.selectExpr(
        "_all", f"stack(3, '{TIER_ONE}', _t1, '{TIER_REPEAT}', _t2, '{TIER_HEAVY}', _t3) as (tier, _c)"
    )
    return long.select(
        "tier",
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("customer_cnt"),
        ratio(F.coalesce(F.col("_c"), F.lit(0)), F.col("_all"), 100.0).alias("share_pct"),
    )


def _gmv_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer region; customers are joined after a per-customer rollup."""
    per_customer = orders.groupBy("customer_id").agg(F.sum("total_amount").alias("_gmv"))
    regions = customers.select(F.col("customer_id").alias("_cid"), "region")
    j = per_customer.join(regions, per_customer["customer_id"] == regions["_cid"], "left")
    return j.groupBy("region").agg(F.sum("_gmv").alias("gmv"))


def region_top5(orders: DataFrame, customers: DataFrame) -> DataFrame:
    total = orders.agg(F.sum("total_amount")).scalar()
    t = _top_by_gmv(_gmv_by_region(orders, customers).withColumnRenamed("gmv", "total_amount"), "region")
    return t.select("rank", "region", "gmv", ratio(F.col("gmv"), total, 100.0).alias("share_pct"))


# ---------------------------------------------------------------------------
# funnel and Pareto
# ---------------------------------------------------------------------------

STEP_STAGES = ["注册用户", "有购买行为", "完成支付", "复购用户"]


def funnel_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Four stage counts as one row (s1..s4), from one per-customer rollup."""
    paid = F.col("order_status").isin(*PAID_STATUSES)
    per = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(paid.cast("int")).alias("_paid"),
            F.count_distinct(F.when(paid, F.col("order_id"))).alias("_paid_orders"),
        )
    )
    registered = customers.agg(F.count(F.lit(1))).scalar()
    return per.agg(
        F.count(F.lit(1)).alias("s2"),
        F.coalesce(F.sum("_paid"), F.lit(0)).alias("s3"),
        F.coalesce(F.sum((F.col("_paid_orders") >= 2).cast("int")), F.lit(0)).alias("s4"),
    ).select(registered.alias("s1"), "s2", "s3", "s4")


def _stages(counts: DataFrame) -> DataFrame:
    pairs = ", ".join(f"{i + 1}, '{s}', s{i + 1}" for i, s in enumerate(STEP_STAGES))
    long = counts.selectExpr("s1", "s2", "s3", "s4", f"stack(4, {pairs}) as (stage_no, stage, user_cnt)")
    prev = (
        F.when(F.col("stage_no") == 2, F.col("s1"))
        .when(F.col("stage_no") == 3, F.col("s2"))
        .when(F.col("stage_no") == 4, F.col("s3"))
    )
    return long.withColumn("_prev", prev).withColumn(
        "_max", F.greatest("s1", "s2", "s3", "s4")
    ).withColumn("stage_no", F.col("stage_no").cast("int")).withColumn(
        "user_cnt", F.col("user_cnt").cast("bigint")
    )


def aarrr_funnel_steps(orders: DataFrame, customers: DataFrame) -> DataFrame:
    s = _stages(funnel_counts(orders, customers))
    return s.select(
        "stage_no",
        "stage",
        "user_cnt",
        ratio(F.col("user_cnt"), F.col("s1"), 100.0).alias("rate_of_total"),
        F.when(F.col("stage_no") == 1, F.lit(None).cast("double"))
        .otherwise(ratio_or_zero(F.col("user_cnt"), F.col("_prev"), 100.0))
        .alias("step_conversion"),
    )


def chart_funnel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    s = _stages(funnel_counts(orders, customers))
    return s.select(
        "stage_no",
        "stage",
        "user_cnt",
        ratio(F.col("user_cnt"), F.col("_max"), 100.0).alias("scaled"),
        (F.lit(100.0) - ratio(F.col("user_cnt"), F.col("_prev"), 100.0)).alias("loss_pct"),
    )


CHURN_TO_PAY = "加购→支付"
CHURN_TO_REPEAT = "首购→复购"


def churn_nodes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    c = funnel_counts(orders, customers)
    return c.selectExpr(
        f"stack(2, '{CHURN_TO_PAY}', s2 - s3, s2, '{CHURN_TO_REPEAT}', s3 - s4, s3) as (node, _lost, _base)"
    ).select("node", ratio_or_zero(F.col("_lost"), F.col("_base"), 100.0).alias("loss_pct"))


def pareto_category_exact(orders: DataFrame) -> DataFrame:
    g = (
        orders.filter(not_cancelled_keep_null(F.col("order_status")) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("total_amount").alias("gmv"))
    )
    g = g.withColumn("share_pct", ratio(F.col("gmv"), F.sum("gmv").over(Window.partitionBy()), 100.0))
    running = Window.orderBy(F.col("gmv").desc(), F.col("category").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    g = g.withColumn("cum_share", F.sum("share_pct").over(running))
    return g.select(
        "category", "gmv", "share_pct", "cum_share",
        labels.abc_level(F.col("cum_share"), 80.0, 95.0).alias("abc_level"),
    )


def pareto_summary(pareto: DataFrame) -> DataFrame:
    is_a = F.col("abc_level") == F.lit(labels.ABC_A)
    g = pareto.agg(
        F.sum(is_a.cast("int")).alias("_a"),
        F.sum(F.when(is_a, F.col("gmv"))).alias("_agmv"),
        F.sum("gmv").alias("_total"),
    )
    a_gmv = F.coalesce(F.col("_agmv"), F.lit(0).cast("decimal(22,2)"))
    return g.select(
        F.coalesce(F.col("_a"), F.lit(0)).cast("bigint").alias("a_count"),
        a_gmv.cast("decimal(22,2)").alias("a_gmv"),
        ratio(a_gmv, F.col("_total"), 100.0).alias("a_share_pct"),
    )


def product_concentration(orders: DataFrame, top_share: float = 0.2) -> DataFrame:
    kept = orders.filter(not_cancelled_keep_null(F.col("order_status")))
    products = (
        kept.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("total_amount").alias("gmv"))
    )
    n_products = products.agg(F.count(F.lit(1))).scalar()
    top = ranking.top_rows(
        products,
        [F.col("gmv").desc(), F.col("product_name").asc()],
        F.floor(F.col("_total") * F.lit(top_share)),
    )
    top_gmv = top.agg(F.sum("gmv")).scalar()
    total = kept.filter(F.col("category").isNotNull()).agg(F.sum("total_amount")).scalar()
    spark = orders.sparkSession
    tg = F.coalesce(top_gmv, F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
    return spark.range(1).select(
        n_products.alias("total_products"),
        F.floor(n_products * F.lit(top_share)).cast("bigint").alias("top_products"),
        tg.alias("top_gmv"),
        total.cast("decimal(22,2)").alias("total_gmv"),
        ratio(tg, total, 100.0).alias("top_share_pct"),
    )


# ---------------------------------------------------------------------------
# chart data
# ---------------------------------------------------------------------------


def chart_monthly_gmv(orders: DataFrame) -> DataFrame:
    g = orders.groupBy(dates.year_month(F.col("order_date")).alias("year_month")).agg(
        F.sum("total_amount").alias("gmv"), F.count_distinct("order_id").alias("orders")
    )
    return g.select("year_month", "gmv", "orders", (F.col("gmv").cast("double") / 10000.0).alias("gmv_10k"))


def chart_category_gmv(orders: DataFrame) -> DataFrame:
    g = (
        orders.filter(not_cancelled_keep_null(F.col("order_status")) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("total_amount").alias("gmv"))
    )
    return g.select("category", "gmv", (F.col("gmv").cast("double") / 10000.0).alias("gmv_10k"))


def chart_region_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    g = _gmv_by_region(orders, customers).filter(F.col("region").isNotNull())
    return g.select("region", "gmv", ratio(F.col("gmv"), F.sum("gmv").over(Window.partitionBy()), 100.0).alias("share_pct"))


def _median(df: DataFrame, value: str) -> Column:
    return exact_quantiles(df, value, {"m": 0.5}).scalar()


def chart_unit_price_hist(spark: SparkSession, orders: DataFrame, cap: float = 500.0, bins: int = 40) -> DataFrame:
    prices = orders.select(F.col("unit_price").cast("double").alias("p")).filter(F.col("p").isNotNull())
    h = fixed_bins(spark, prices.select(F.least(F.col("p"), F.lit(cap)).alias("x")), "x", bins, "line_cnt")
    return h.select("bin", "bin_lo", "bin_hi", "line_cnt", _median(prices, "p").alias("median_price"))


def chart_order_value_hist(spark: SparkSession, orders: DataFrame, cap: float = 1000.0, bins: int = 50) -> DataFrame:
    per_order = orders.groupBy("order_id").agg(F.sum("total_amount").cast("double").alias("v"))
    h = fixed_bins(spark, per_order.select(F.least(F.col("v"), F.lit(cap)).alias("x")), "x", bins, "order_cnt")
    return h.select("bin", "bin_lo", "bin_hi", "order_cnt", _median(per_order, "v").alias("median_value"))
