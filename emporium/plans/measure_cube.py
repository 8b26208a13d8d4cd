"""All dashboard measures per month for every setting of the slicers.

Category, region and segment can each be set to one value or left open. An
order may hold several categories, and a customer may buy in all of them, so
distinct counts of open slicers can't be added up from set ones. Region and
segment belong to the customer, though: with the category slicer set or open,
lines are summed per order and then per customer, and only one row per customer
is spread over the settings of the other two slicers and added up there. Orders
that name several customers are few; they are counted apart, once per cell.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import ratio
from emporium.operators import measures as m
from emporium.operators.ranking import materialized
from emporium.plans.measures import HIGH_VALUE_SPEND

SLICERS = {"category": "all_categories", "region": "all_regions", "segment": "all_segments"}
_CELL = [*SLICERS.values(), *SLICERS]


def _attach(cells: DataFrame, other: DataFrame) -> DataFrame:
    """The further columns of ``other``, NULL where it lacks the month and cell."""
    keys = ["_month", *_CELL]
    renamed = other.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys])
    return cells.join(renamed, same, "left").drop(*[f"_other_{k}" for k in keys])


def _settings(slicers: list[str]) -> Column:
    """An array with the setting of a row for each way to leave ``slicers`` open."""
    return F.array(*[
        F.struct(
            *[F.lit(int(is_open)).alias(SLICERS[s]) for s, is_open in zip(slicers, left_open)],
            *[(F.lit(None).cast("string") if is_open else F.col(s)).alias(s) for s, is_open in zip(slicers, left_open)],
        )
        for left_open in product((True, False), repeat=len(slicers))
    ])


def _count_if(cond: str) -> Column:
    return F.sum(F.expr(cond).cast("int"))


def _with_growth(cells: DataFrame, months_back: int, out: str) -> DataFrame:
    """Growth of ``total_gmv`` against the same cell ``months_back`` months earlier."""
    before = cells.select((F.col("_month") + months_back).alias("_month"), *_CELL, F.col("total_gmv").alias("_before"))
    growth = ratio(F.col("total_gmv") - F.col("_before"), F.col("_before"))
    return _attach(cells, before).withColumn(out, growth).drop("_before")


def dashboard_measure_cube(fact: DataFrame, dim_cust: DataFrame, behavior: DataFrame) -> DataFrame:
    """One row per month and cell with lines; columns of open slicers are NULL.

    NULL is also a value that a slicer can be set to, for lines without a
    category and customers without a region, a segment or a registration."""
    month = fact.withColumn("_month", F.col("order_year") * 12 + F.col("order_month") - 1)
    # with an order's lines in one place, all sums per order need no further shuffle
    per_order = m.order_rollup(month.repartition("order_id"), ["_month", "category"])
    set_or_open = ["_month", "all_categories", "category"]
    orders = (
        per_order.select("_month", "customer_id", "order_id", "_gmv", "_net", "_disc", "_promo", F.inline(_settings(["category"])))
        .groupBy(*set_or_open, "customer_id", "order_id")
        .agg(*[F.sum(c).alias(c) for c in ("_gmv", "_net", "_disc")], F.max("_promo").alias("_promo"))
        .withColumn("_buyers", F.count(F.lit(1)).over(Window.partitionBy("order_id", *set_or_open)))
    )
    places = dim_cust.select(F.col("customer_id").alias("_id"), "region", "segment")
    high = behavior.where(F.col("monetary") >= HIGH_VALUE_SPEND).where("customer_id is not null").select(F.col("customer_id").alias("_high"))

    def spread(rows: DataFrame) -> DataFrame:
        placed = rows.join(places, F.col("customer_id") == F.col("_id"), "left")
        return placed.select(*rows.columns, F.inline(_settings(["region", "segment"])))

    customers = orders.groupBy(*set_or_open, "customer_id").agg(
        *[F.sum(c).alias(c) for c in ("_gmv", "_net", "_disc")],
        F.count(F.lit(1)).alias("_n"),
        _count_if("_buyers = 1").alias("_own"),
        _count_if("_buyers = 1 and _promo = 1").alias("_own_promo"),
    )
    rated = customers.join(high, F.col("customer_id") == F.col("_high"), "left").withColumn("_is_high", F.col("_high").isNotNull()).drop("_high")
    keys = ["_month", *_CELL]
    sums = spread(rated).groupBy(*keys).agg(
        F.sum("_gmv").alias("total_gmv"),
        F.sum("_net").alias("net_revenue"),
        F.sum("_disc").alias("_disc"),
        F.count("customer_id").alias("total_customers"),
        _count_if("customer_id is not null and _n >= 2").alias("_repeat"),
        F.sum("_own").alias("_own"),
        F.sum("_own_promo").alias("_own_promo"),
        _count_if("_is_high").alias("_high"),
        F.sum(F.when(F.col("_is_high"), F.col("_gmv"))).alias("_high_gmv"),
    )
    shared = spread(orders.where("_buyers > 1").select(*set_or_open, "customer_id", "order_id", "_promo"))
    shared = shared.groupBy(*keys, "order_id").agg(F.max("_promo").alias("_promo")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_shared"), F.sum("_promo").alias("_shared_promo")
    )
    counted = _attach(sums, shared).withColumns({
        "total_orders": F.col("_own") + F.coalesce("_shared", F.lit(0)),
        "_promo_orders": F.col("_own_promo") + F.coalesce("_shared_promo", F.lit(0)),
    })
    cells = materialized(m.finish(counted, [*keys, "_high", "_high_gmv"]))
    cells = _with_growth(_with_growth(cells, 1, "mom_growth"), 12, "yoy_growth")
    return cells.select(
        F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1).alias("year_month"),
        *_CELL,
        F.col("total_gmv").cast("decimal(22,2)").alias("total_gmv"),
        F.col("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        *m.MEASURE_COLUMNS[2:],
        "mom_growth",
        "yoy_growth",
        F.coalesce("_high", F.lit(0)).alias("high_value_customers"),
        ratio(F.coalesce("_high_gmv", F.lit(0)), F.col("total_gmv")).alias("high_value_gmv_share"),
    )
