"""Reference SQL (DuckDB dialect) for the checks and further reports."""

from __future__ import annotations

from emporium.plans.analysis_sql import STRICT_CTE
from emporium.plans.warehouse_sql import FACT_CTE, ORDER_FACT_SQL, cents, half_up, strict_date

RETURN_RATE_BY_CATEGORY_MONTH_SQL = FACT_CTE + f"""
, g AS (SELECT category, strftime(order_date, '%Y-%m') AS year_month, count(*) AS line_cnt,
          count(*) FILTER (WHERE order_status = 'returned') AS return_line_cnt,
          CAST(coalesce(sum(total_amount) FILTER (WHERE order_status = 'returned'), 0) AS DECIMAL(22,2)) AS returned_revenue
   FROM kept GROUP BY 1, 2)
SELECT category, year_month, line_cnt, return_line_cnt, returned_revenue,
       {half_up('return_line_cnt', 'line_cnt', 4)} AS return_rate FROM g
"""

SHIP_DELAY_BY_MONTH_SQL = FACT_CTE + """
SELECT strftime(order_date, '%Y-%m') AS year_month, count(ship_interval) AS shipped_lines,
       avg(CAST(ship_interval AS DOUBLE)) AS mean_days,
       quantile_cont(CAST(ship_interval AS DOUBLE), 0.5) AS median_days,
       quantile_cont(CAST(ship_interval AS DOUBLE), 0.95) AS p95_days,
       count(*) FILTER (WHERE ship_interval < 0) AS early_lines,
       count(*) FILTER (WHERE ship_interval IS NULL) AS missing_ship_lines
FROM fact GROUP BY 1 HAVING count(ship_interval) > 0
"""

PAYMENT_MIX_BY_MONTH_SQL = FACT_CTE + f"""
, g AS (SELECT strftime(order_date, '%Y-%m') AS year_month, payment_method,
          count(DISTINCT order_id) AS order_cnt, sum(total_amount) AS gmv FROM kept GROUP BY 1, 2)
SELECT year_month, payment_method, order_cnt, gmv,
       {half_up(cents('gmv'), cents('sum(gmv) OVER (PARTITION BY year_month)'), 4)} AS share_of_month FROM g
"""

PROMO_VS_NONPROMO_MONTHLY_SQL = FACT_CTE + """
, g AS (SELECT strftime(order_date, '%Y-%m') AS year_month,
          CAST(coalesce(sum(total_amount) FILTER (WHERE is_promotion = 1), 0) AS DECIMAL(22,2)) AS promo_gmv,
          CAST(coalesce(sum(total_amount) FILTER (WHERE is_promotion = 0), 0) AS DECIMAL(22,2)) AS nonpromo_gmv,
          CAST(coalesce(sum(total_amount - actual_amount) FILTER (WHERE is_promotion = 1), 0) AS DECIMAL(23,2)) AS promo_discount,
          avg(CAST(total_amount AS DOUBLE)) FILTER (WHERE is_promotion = 1) AS promo_avg,
          avg(CAST(total_amount AS DOUBLE)) FILTER (WHERE is_promotion = 0) AS nonpromo_avg
   FROM kept GROUP BY 1)
SELECT *, promo_avg / nullif(nonpromo_avg, 0) AS avg_lift FROM g
"""

LATE_LINE_REPORT_SQL = f"""
WITH f AS (SELECT *, CAST(CAST(timezone('UTC', _etl) AS DATE) - order_date AS INTEGER) AS d
           FROM ({ORDER_FACT_SQL.replace('SELECT order_id, line_no,', 'SELECT etl_time AS _etl, order_id, line_no,', 1)}) o)
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CASE WHEN d <= 1 THEN 'same_or_next_day' WHEN d <= 7 THEN '2_7_days'
            WHEN d <= 30 THEN '8_30_days' ELSE 'over_30_days' END AS delay_bucket,
       count(*) AS line_cnt, sum(total_amount) AS gmv, max(d) AS max_delay_days
FROM f GROUP BY 1, 2
"""

ORPHAN_REFERENCE_CHECK_SQL = FACT_CTE + f"""
, f AS (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM fact),
ml AS (SELECT year_month, count(*) AS month_lines FROM f GROUP BY 1),
o AS (SELECT 'customer' AS check_name, year_month, count(*) AS orphan_lines, count(DISTINCT customer_id) AS orphan_ids,
             sum(total_amount) AS orphan_gmv
      FROM f WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY 2
      UNION ALL
      SELECT 'promotion', year_month, count(*), count(DISTINCT promotion_id), sum(total_amount)
      FROM f WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT promotion_id FROM dim_promotion) GROUP BY 2)
SELECT o.check_name, o.year_month, o.orphan_lines, o.orphan_ids, o.orphan_gmv, ml.month_lines,
       {half_up('o.orphan_lines', 'ml.month_lines', 4)} AS orphan_line_share
FROM o JOIN ml USING (year_month)
"""

CLEANING_PATH_RECONCILIATION_SQL = f"""
WITH fact AS ({ORDER_FACT_SQL}),
{STRICT_CTE.strip()[len('WITH '):]},
a AS (SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n, sum(total_amount) AS g FROM fact GROUP BY 1),
b AS (SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n, sum(total_amount) AS g FROM orders GROUP BY 1)
SELECT coalesce(a.year_month, b.year_month) AS year_month, coalesce(a.n, 0) AS fact_lines,
       CAST(coalesce(a.g, 0) AS DECIMAL(22,2)) AS fact_gmv, coalesce(b.n, 0) AS strict_lines,
       CAST(coalesce(b.g, 0) AS DECIMAL(22,2)) AS strict_gmv,
       CAST(coalesce(a.g, 0) - coalesce(b.g, 0) AS DECIMAL(23,2)) AS gmv_diff
FROM a FULL JOIN b ON a.year_month = b.year_month
"""

NOT_NULL_CHECK_SQL = FACT_CTE + f"""
SELECT 'ods_orders_raw' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS null_count FROM ods_orders_raw
UNION ALL SELECT 'ods_customers_raw', 'customer_id', count(*), count(*) - count(customer_id) FROM ods_customers_raw
UNION ALL SELECT 'ods_promotions_raw', 'promotion_id', count(*), count(*) - count(promotion_id) FROM ods_promotions_raw
UNION ALL SELECT 'dim_customer', 'customer_id', count(*), count(*) - count(customer_id) FROM dim_customer
UNION ALL SELECT 'dim_promotion', 'promotion_id', count(*), count(*) - count(promotion_id) FROM dim_promotion
UNION ALL SELECT 'order_fact', 'order_id', count(*), count(*) - count(order_id) FROM fact
UNION ALL SELECT 'order_fact', 'customer_id', count(*), count(*) - count(customer_id) FROM fact
UNION ALL SELECT 'order_fact', 'order_date', count(*), count(*) - count(order_date) FROM fact
UNION ALL SELECT 'customer_behavior', 'customer_id', count(*), count(*) - count(customer_id)
  FROM (SELECT customer_id FROM kept GROUP BY customer_id) cb
"""


def _uk(table: str, source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
            f"count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys, "
            f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows "
            f"FROM (SELECT {k}, count(*) AS n FROM {source} GROUP BY {k}) t")


UNIQUE_KEY_CHECK_SQL = FACT_CTE + f"""
, dim_date AS (SELECT DISTINCT {strict_date('order_date')} AS date_id FROM ods_orders_raw WHERE {strict_date('order_date')} IS NOT NULL),
dim_product AS (SELECT product_name FROM ods_orders_raw WHERE total_amount IS NOT NULL AND quantity > 0
                GROUP BY product_name, category, sub_category),
daily AS (SELECT order_date FROM fact GROUP BY order_date),
cb AS (SELECT customer_id FROM kept GROUP BY customer_id),
pe AS (SELECT promotion_id FROM fact WHERE promotion_id IS NOT NULL GROUP BY promotion_id)
{_uk('ods_orders_raw', 'ods_orders_raw', ['order_id', 'line_no'])}
UNION ALL {_uk('ods_customers_raw', 'ods_customers_raw', ['customer_id'])}
UNION ALL {_uk('ods_promotions_raw', 'ods_promotions_raw', ['promotion_id'])}
UNION ALL {_uk('dim_date', 'dim_date', ['date_id'])}
UNION ALL {_uk('dim_customer', 'dim_customer', ['customer_id'])}
UNION ALL {_uk('dim_product', 'dim_product', ['product_name'])}
UNION ALL {_uk('dim_promotion', 'dim_promotion', ['promotion_id'])}
UNION ALL {_uk('order_fact', 'fact', ['order_id', 'line_no'])}
UNION ALL {_uk('daily_sales', 'daily', ['order_date'])}
UNION ALL {_uk('customer_behavior', 'cb', ['customer_id'])}
UNION ALL {_uk('promotion_effect', 'pe', ['promotion_id'])}
"""
