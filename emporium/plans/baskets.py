"""Frequent category sets of any size, mined with Spark's parallel FP-growth.

The pair report counts pairs only. Here every non-cancelled order becomes the
set of its categories and ``pyspark.ml.fpm.FPGrowth`` mines all sets held by
at least ``min_orders`` orders: items are counted in one distributed pass,
then each order's frequent items are cut into conditional transactions that
are grouped by item and mined in parallel, so no order list is ever brought
to one place.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.numeric import rounded_ratio
from emporium.operators.ranking import materialized
from emporium.plans.reports import order_category_sets

MIN_ORDERS = 10


def frequent_category_sets(
    fact: DataFrame, min_orders: int = MIN_ORDERS, num_partitions: int | None = None
) -> DataFrame:
    """Category sets of two or more held by at least ``min_orders`` orders,
    with their order count and share of all non-cancelled orders."""
    # one row per order, read by the count and by the mining passes
    baskets = materialized(order_category_sets(fact))
    total = baskets.count()
    mined = materialized(baskets.filter(F.size("cats") > 0))
    held = mined.count()
    if held < min_orders:  # no set can reach the threshold
        return baskets.sparkSession.createDataFrame(
            [], "categories array<string>, set_size int, order_cnt bigint, order_pct double"
        )
    # FPGrowth keeps sets whose count reaches ceil(minSupport * orders); half an
    # order below the threshold keeps that exact count clear of rounding
    growth = FPGrowth(
        itemsCol="cats",
        minSupport=(min_orders - 0.5) / held,
        minConfidence=1.0,
        numPartitions=num_partitions or int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    sets = growth.fit(mined).freqItemsets.filter(F.col("freq") >= min_orders)
    return sets.filter(F.size("items") >= 2).select(
        F.array_sort("items").alias("categories"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").cast("bigint").alias("order_cnt"),
        rounded_ratio(F.col("freq"), F.lit(total), 2, scale=100).alias("order_pct"),
    )


def category_cross_sell_lift(fact: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Every frequent category set as rules "orders with the rest also hold this
    category", with confidence and lift over all non-cancelled orders.

    Any part of a frequent set is at least as frequent, so the parts' counts
    are those of the sets and of the single categories."""
    kept = materialized(order_category_sets(fact))
    sets = materialized(frequent_category_sets(fact, min_orders).select("categories", "order_cnt"))
    singles = materialized(kept.select(F.explode("cats").alias("c")).groupBy("c").agg(F.count("*").alias("consequent_order_cnt")))
    parts = sets.union(singles.select(F.array("c"), "consequent_order_cnt")).toDF("antecedent", "antecedent_order_cnt")
    rules = sets.select("categories", "order_cnt", F.explode("categories").alias("consequent")).select(
        F.array_remove("categories", F.col("consequent")).alias("antecedent"), "consequent", "order_cnt"
    )
    confidence = F.col("order_cnt") / F.col("antecedent_order_cnt")
    return rules.join(parts, "antecedent").join(singles.withColumnRenamed("c", "consequent"), "consequent").select(
        "antecedent", "consequent", "order_cnt", "antecedent_order_cnt", "consequent_order_cnt",
        confidence.alias("confidence"),
        (confidence / (F.col("consequent_order_cnt") / F.lit(kept.count()))).alias("lift"),
    )
