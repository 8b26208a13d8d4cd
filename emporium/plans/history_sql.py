"""Reference SQL (DuckDB dialect) for figures as they looked at earlier times.
Every state is built anew from the raw lines until then."""

from __future__ import annotations

from emporium.plans.warehouse_sql import FACT_CTE, ORDER_FACT_SQL

_FACT_WITH_LOAD = ORDER_FACT_SQL.replace("AS is_promotion\n", "AS is_promotion, etl_time\n")

REVENUE_RESTATEMENT_SQL = f"""
WITH lines AS ({_FACT_WITH_LOAD}),
loads AS (SELECT DISTINCT strftime(etl_time, '%Y-%m') AS as_of FROM ods_orders_raw),
standing AS (SELECT as_of, lines.*, row_number() OVER (PARTITION BY as_of, order_id, line_no
               ORDER BY etl_time DESC, total_amount DESC, order_date DESC, order_status DESC NULLS LAST) AS place
             FROM loads JOIN lines ON strftime(etl_time, '%Y-%m') <= as_of),
g AS (SELECT strftime(order_date, '%Y-%m') AS ym, as_of, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
      FROM standing WHERE place = 1 AND order_status <> 'cancelled' GROUP BY ALL),
firsts AS (SELECT ym, min(as_of) AS first FROM g GROUP BY ym),
grid AS (SELECT f.ym, l.as_of, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
         FROM firsts f JOIN loads l ON l.as_of >= f.first LEFT JOIN g ON g.ym = f.ym AND g.as_of = l.as_of)
SELECT ym AS year_month, as_of AS as_of_month, orders AS order_cnt, CAST(revenue AS DECIMAL(22,2)) AS gross_revenue,
       CAST(revenue - coalesce(lag(revenue) OVER w, 0) AS DECIMAL(23,2)) AS change,
       CAST(revenue AS DOUBLE) / CAST(nullif(last_value(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS DOUBLE) AS share_of_latest
FROM grid WINDOW w AS (PARTITION BY ym ORDER BY as_of)
"""

RFM_SEGMENT_MIGRATION_SQL = FACT_CTE + """
, ends AS (SELECT DISTINCT year(order_date) * 4 + quarter(order_date) - 1 AS q FROM fact),
until AS (SELECT q, f.* FROM ends JOIN fact f ON year(order_date) * 4 + quarter(order_date) - 1 <= q WHERE customer_id IS NOT NULL),
latest AS (SELECT q, max(order_date) AS latest FROM until GROUP BY q),
customers AS (SELECT u.q, customer_id, any_value(latest) - max(order_date) AS recency, count(DISTINCT order_id) AS frequency, sum(total_amount) AS monetary
              FROM until u JOIN latest USING (q) WHERE order_status <> 'cancelled' GROUP BY u.q, customer_id),
scored AS (SELECT *, ntile(5) OVER (PARTITION BY q ORDER BY recency DESC, customer_id) AS r,
                  ntile(5) OVER (PARTITION BY q ORDER BY frequency, customer_id) AS f,
                  ntile(5) OVER (PARTITION BY q ORDER BY monetary, customer_id) AS m FROM customers),
named AS (SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN '高价值用户' WHEN r >= 4 AND f <= 2 AND m >= 3 THEN '重点挽回用户'
                 WHEN r >= 4 AND f >= 4 AND m <= 2 THEN '潜力用户' WHEN r >= 3 AND f >= 3 AND m >= 3 THEN '核心用户'
                 WHEN r <= 2 AND f >= 4 AND m >= 4 THEN '流失预警用户' WHEN r <= 2 AND f <= 2 AND m >= 3 THEN '一次性高消费用户'
                 WHEN r <= 2 AND f <= 2 AND m <= 2 THEN '流失用户' ELSE '普通用户' END AS segment FROM scored),
moves AS (SELECT n.q, p.segment AS from_segment, n.segment AS to_segment, count(*) AS n, sum(n.monetary) AS monetary
          FROM named n LEFT JOIN named p ON p.customer_id = n.customer_id AND p.q = (SELECT max(q) FROM ends WHERE ends.q < n.q) GROUP BY ALL)
SELECT (q // 4) || '-Q' || (q % 4 + 1) AS quarter, from_segment, to_segment, n AS customer_cnt, CAST(monetary AS DECIMAL(22,2)) AS monetary,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY q, from_segment) AS DOUBLE) AS share_of_from
FROM moves
"""
