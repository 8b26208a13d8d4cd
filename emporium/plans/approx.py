"""Approximate reports for very large fact tables.

Each report trades an exact, shuffle-heavy computation for a mergeable summary
that Spark aggregates map-side first:

* distinct buyers and orders per month from HyperLogLog++ sketches
  (``approx_count_distinct``), whose size does not grow with the data;
* line value percentiles per category from Greenwald-Khanna summaries
  (``percentile_approx``), merged across partitions like any partial
  aggregate, so a category holding a third of all lines costs no more than
  any other;
* the heavy-hitter products from a partially aggregated line count per
  product, filtered at a share of all lines;
* RFM scores from approximate tile boundaries instead of three full sorts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import dates
from emporium.operators.approx_tiles import approx_ntiles
from emporium.plans.reports import with_rfm_labels
from emporium.plans.warehouse import not_cancelled

#: relative standard error asked of the distinct-count sketches
DISTINCT_RSD = 0.01
#: percentile_approx accuracy: rank error at most rows / accuracy
QUANTILE_ACCURACY = 10000
#: the line value percentiles reported per category
LINE_VALUE_PROBS = (0.25, 0.5, 0.75, 0.95)


def approx_monthly_buyers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order month of non-cancelled lines: estimated distinct customers and
    orders (HyperLogLog++, repeated lines change nothing) and the exact revenue."""
    return (
        fact.filter(not_cancelled(F.col("order_status")))
        .groupBy(dates.year_month(F.col("order_date")).alias("year_month"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
            F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("gmv"),
        )
    )


def approx_line_value_quantiles(
    fact: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per category (NULL is a category): exact line count and approximate
    quartiles and 95th percentile of line value, each a value of the group."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), list(LINE_VALUE_PROBS), accuracy)
    g = fact.groupBy("category").agg(F.count(F.lit(1)).alias("line_cnt"), q.alias("_q"))
    return g.select(
        "category",
        "line_cnt",
        *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(LINE_VALUE_PROBS)],
    )


def approx_top_products(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Products (non-NULL names) sold on more than ``support`` of all such lines.

    Line counts per product are partially aggregated on the map side, so what
    crosses the shuffle is one row per product per task whatever the skew; the
    reported counts are exact, well within any error bound asked of them."""
    lines = fact.filter(F.col("product_name").isNotNull())
    per_product = lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("est_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return per_product.filter(F.col("est_lines") > F.lit(total) * F.lit(support))


# recency sorts descending (NULLs last) and frequency and monetary ascending
# (NULLs first); NULLs are mapped to values beyond any real one
_NULL_LAST = 10**9
_NULL_FIRST_COUNT = -(10**18)
_NULL_FIRST_MONEY = Decimal("-99999999999999999999.99")


def approx_rfm_scores(behavior: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM quintile scores, cell and segment from approximate tile boundaries.

    The orders are those of the exact scores: recency descending, frequency
    and monetary ascending, each broken by customer id. A score can be one off
    the exact one only for a customer within rows / accuracy of a boundary."""
    base = behavior.select("customer_id", "recency_days", "frequency", "monetary")
    scored = approx_ntiles(
        base,
        {
            "r_score": F.coalesce(-F.col("recency_days"), F.lit(_NULL_LAST)),
            "f_score": F.coalesce(F.col("frequency"), F.lit(_NULL_FIRST_COUNT)),
            "m_score": F.coalesce(
                F.col("monetary"), F.lit(_NULL_FIRST_MONEY).cast("decimal(22,2)")
            ),
        },
        "customer_id",
        5,
        accuracy,
    )
    return with_rfm_labels(scored)
