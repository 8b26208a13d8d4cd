"""Reference SQL (DuckDB dialect) for the reports that follow single customers."""

from __future__ import annotations

from emporium.plans.warehouse_sql import FACT_CTE, ORDER_FACT_SQL

_WITH_REGION = ORDER_FACT_SQL.replace("AS is_promotion\n", "AS is_promotion, customer_region\n")

CUSTOMER_REGION_DRIFT_SQL = FACT_CTE + f"""
, lines AS ({_WITH_REGION}),
reports AS (SELECT order_id, line_no, trim(delivery_region, ' ') AS region, row_number() OVER (
              PARTITION BY order_id, line_no ORDER BY etl_time DESC, trim(delivery_region, ' ') DESC) AS place
            FROM ods_deliveries_raw WHERE trim(delivery_region, ' ') <> ''),
placed AS (SELECT l.*, coalesce(r.region, nullif(trim(customer_region, ' '), '')) AS order_region, nullif(trim(c.region, ' '), '') AS home
           FROM lines l LEFT JOIN reports r ON r.order_id = l.order_id AND r.line_no = l.line_no AND r.place = 1
           JOIN dim_customer c ON c.customer_id = l.customer_id)
SELECT strftime(order_date, '%Y-%m') AS year_month, customer_id, order_region, home AS registered_region,
       count(DISTINCT order_id) AS order_cnt, count(*) AS line_cnt, CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv
FROM placed WHERE order_region <> home GROUP BY ALL
"""

CUSTOMER_REVENUE_BRIDGE_SQL = FACT_CTE + """
, spent AS (SELECT customer_id, order_year * 12 + order_month AS m, sum(total_amount) AS rev FROM kept WHERE customer_id IS NOT NULL GROUP BY ALL),
months AS (SELECT unnest(range((SELECT min(m) FROM spent), (SELECT max(m) FROM spent) + 1)) AS m),
firsts AS (SELECT customer_id, min(m) AS first FROM spent GROUP BY customer_id),
grid AS (SELECT months.m, f.first, n.rev AS now, p.rev AS before FROM months JOIN firsts f ON f.first <= months.m
         LEFT JOIN spent n ON n.customer_id = f.customer_id AND n.m = months.m
         LEFT JOIN spent p ON p.customer_id = f.customer_id AND p.m = months.m - 1 WHERE n.rev IS NOT NULL OR p.rev IS NOT NULL)
SELECT strftime(make_date((m - 1) // 12, (m - 1) % 12 + 1, 1), '%Y-%m') AS year_month,
       CASE WHEN now IS NULL THEN 'lapsed' WHEN first = m THEN 'new' WHEN before IS NULL THEN 'reactivated'
            WHEN now > before THEN 'grown' WHEN now < before THEN 'shrunk' ELSE 'steady' END AS movement,
       count(*) AS customer_cnt, CAST(coalesce(sum(before), 0) AS DECIMAL(22,2)) AS previous_revenue, CAST(coalesce(sum(now), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(now), 0) - coalesce(sum(before), 0) AS DECIMAL(23,2)) AS change
FROM grid GROUP BY ALL
"""
