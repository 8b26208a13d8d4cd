"""Buying spells: runs of a customer's order dates without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.plans.warehouse import not_cancelled
from emporium.plans.warehouse_sql import FACT_CTE

GAP_DAYS = 14


def orders_by_day(fact: DataFrame) -> DataFrame:
    """Non-cancelled lines of known customers, summed per order and day."""
    lines = fact.where(not_cancelled(F.col("order_status"))).where("customer_id is not null")
    return lines.groupBy("customer_id", "order_id", "order_date").agg(
        F.count("*").alias("line_cnt"), F.sum("total_amount").alias("gross_revenue")
    )


def purchase_sessions(orders: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per session from rows like those of :func:`orders_by_day`.

    A session goes on as long as each order date is at most ``gap_days`` after
    the one before. Sessions are cut on a customer's distinct days, of which
    there are few whatever they buy."""
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    pause = F.datediff("order_date", F.lag("order_date").over(by_day))
    starts = F.when(F.coalesce(pause > gap_days, F.lit(True)), F.col("order_date"))
    days = orders.select("customer_id", "order_date").distinct().withColumn("start", starts)
    placed = days.select(
        F.col("customer_id").alias("_customer"), F.col("order_date").alias("_day"),
        F.last("start", ignorenulls=True).over(by_day).alias("session_start"),
    )
    same = (F.col("customer_id") == F.col("_customer")) & (F.col("order_date") == F.col("_day"))
    per_order = orders.join(placed, same).groupBy("customer_id", "session_start", "order_id").agg(
        F.max("order_date").alias("session_end"), F.sum("line_cnt").alias("line_cnt"), F.sum("gross_revenue").alias("gross_revenue")
    )
    return per_order.groupBy("customer_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.count("*").alias("order_cnt"), F.sum("line_cnt").alias("line_cnt"),
        F.sum("gross_revenue").cast("decimal(22,2)").alias("gross_revenue"),
    )


#: DuckDB SQL for all sessions of the raw lines.
PURCHASE_SESSIONS_SQL = FACT_CTE + f"""
, k AS (SELECT * FROM kept WHERE customer_id IS NOT NULL),
cut AS (SELECT *, CASE WHEN order_date - lag(order_date) OVER w <= {GAP_DAYS} THEN 0 ELSE 1 END AS starts
        FROM (SELECT DISTINCT customer_id, order_date FROM k) WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date) AS nr FROM cut)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(DISTINCT order_id) AS order_cnt,
       count(*) AS line_cnt, CAST(sum(total_amount) AS DECIMAL(22,2)) AS gross_revenue
FROM k JOIN numbered USING (customer_id, order_date) GROUP BY customer_id, nr
"""
