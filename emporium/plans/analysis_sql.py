"""Reference SQL (DuckDB dialect) for the analysis path's cleaned tables and results."""

from __future__ import annotations

LOOSE = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(\s+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def loose_date(c: str) -> str:
    t = f"trim({c})"
    parts = [f"regexp_extract({t}, '{LOOSE}', {i})" for i in (1, 2, 3)]
    return (
        f"CASE WHEN regexp_matches({t}, '{LOOSE}') THEN CAST(try_strptime("
        f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0'), '%Y-%m-%d') AS DATE) END"
    )


STRICT_CTE = f"""
WITH first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY etl_time, product_name NULLS FIRST,
      category NULLS FIRST, sub_category NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST,
      total_amount NULLS FIRST, discount_rate NULLS FIRST, payment_method NULLS FIRST, order_status NULLS FIRST,
      customer_id NULLS FIRST, customer_region NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST,
      promotion_id NULLS FIRST) AS rn
    FROM ods_orders_raw) x WHERE rn = 1),
typed AS (
  SELECT order_id, line_no, product_name, category, sub_category, unit_price, quantity, total_amount,
         CAST(coalesce(discount_rate, 0) AS DECIMAL(4,2)) AS discount_rate, payment_method, order_status,
         customer_id, customer_region, {loose_date('order_date')} AS order_date,
         {loose_date('ship_date')} AS ship_date, nullif(promotion_id, '') AS promotion_id
  FROM first_rows WHERE quantity > 0 AND total_amount > 0),
orders AS (
  SELECT *, CAST(total_amount * (1 - discount_rate) AS DECIMAL(18,4)) AS actual_amount,
         CAST(ship_date - order_date AS INTEGER) AS ship_interval
  FROM typed WHERE order_date >= DATE '2022-01-01'),
customers AS (
  SELECT customer_id, customer_name, segment, city, region, {loose_date('register_date')} AS register_date
  FROM ods_customers_raw WHERE {loose_date('register_date')} IS NOT NULL),
kept AS (SELECT * FROM orders WHERE order_status IS DISTINCT FROM 'cancelled')
"""

CLEAN_ORDERS_STRICT_SQL = STRICT_CTE + """
SELECT order_id, line_no, product_name, category, sub_category, unit_price, quantity, total_amount,
       discount_rate, payment_method, order_status, customer_id, customer_region, order_date, ship_date,
       promotion_id, actual_amount, ship_interval FROM orders
"""

CLEAN_CUSTOMERS_SQL = STRICT_CTE + "SELECT * FROM customers"

PROFILE_OVERVIEW_SQL = STRICT_CTE + """
SELECT count(*) AS line_cnt, count(DISTINCT customer_id) AS customer_cnt,
       count(DISTINCT product_name) AS product_cnt, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, sum(total_amount) AS gmv FROM orders
"""

STATUS_DISTRIBUTION_SQL = STRICT_CTE + """
SELECT order_status, count(*) AS line_cnt,
       CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM orders) AS DOUBLE) * 100 AS share_pct
FROM orders WHERE order_status IS NOT NULL GROUP BY order_status
"""

CATEGORY_TOP5_SQL = STRICT_CTE + """
, g AS (SELECT category, sum(total_amount) AS gmv FROM orders WHERE category IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gmv DESC, category ASC) AS INTEGER) AS rank, category, gmv,
         CAST(gmv AS DOUBLE) / CAST(sum(gmv) OVER () AS DOUBLE) * 100 AS share_pct FROM g) t
WHERE rank <= 5
"""

ORDER_VALUE_STATS_SQL = STRICT_CTE + """
SELECT avg(CAST(total_amount AS DOUBLE)) AS mean_value,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS median_value,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS p25_value,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS p75_value,
       quantile_cont(CAST(total_amount AS DOUBLE), 0.95) AS p95_value
FROM orders
"""

MONTHLY_TREND_SQL = STRICT_CTE + """
SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS gmv,
       avg(CAST(total_amount AS DOUBLE)) AS avg_order
FROM orders GROUP BY 1
"""

CUSTOMER_TIERS_SQL = STRICT_CTE + """
, per AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM orders WHERE customer_id IS NOT NULL GROUP BY 1),
t AS (SELECT '单次购买' AS tier, 1 AS o UNION ALL SELECT '复购(2-5次)', 2 UNION ALL SELECT '重度(>5次)', 3),
c AS (SELECT CASE WHEN n = 1 THEN 1 WHEN n <= 5 THEN 2 ELSE 3 END AS o, count(*) AS k FROM per GROUP BY 1)
SELECT t.tier, coalesce(c.k, 0) AS customer_cnt,
       CASE WHEN (SELECT count(*) FROM per) = 0 THEN NULL
            ELSE CAST(coalesce(c.k, 0) AS DOUBLE) / CAST((SELECT count(*) FROM per) AS DOUBLE) * 100 END AS share_pct
FROM t LEFT JOIN c ON t.o = c.o
"""

REGION_TOP5_SQL = STRICT_CTE + """
, j AS (SELECT o.total_amount, c.region FROM orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
g AS (SELECT region, sum(total_amount) AS gmv FROM j WHERE region IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gmv DESC, region ASC) AS INTEGER) AS rank, region, gmv,
         CAST(gmv AS DOUBLE) / CAST((SELECT sum(total_amount) FROM j) AS DOUBLE) * 100 AS share_pct FROM g) t
WHERE rank <= 5
"""

_FUNNEL = """
, s AS (SELECT (SELECT count(*) FROM customers) AS s1,
        (SELECT count(DISTINCT customer_id) FROM orders) AS s2,
        (SELECT count(DISTINCT customer_id) FROM orders WHERE order_status IN ('paid','shipped','returned')) AS s3,
        (SELECT count(*) FROM (SELECT customer_id FROM orders WHERE order_status IN ('paid','shipped','returned')
           AND customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT order_id) >= 2) r) AS s4),
st AS (SELECT 1 AS stage_no, '注册用户' AS stage, s1 AS user_cnt, NULL AS prev, s.* FROM s
       UNION ALL SELECT 2, '有购买行为', s2, s1, s.* FROM s
       UNION ALL SELECT 3, '完成支付', s3, s2, s.* FROM s
       UNION ALL SELECT 4, '复购用户', s4, s3, s.* FROM s)
"""

AARRR_FUNNEL_STEPS_SQL = STRICT_CTE + _FUNNEL + """
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, user_cnt,
       CASE WHEN s1 = 0 THEN NULL ELSE CAST(user_cnt AS DOUBLE) / CAST(s1 AS DOUBLE) * 100 END AS rate_of_total,
       CASE WHEN stage_no = 1 THEN NULL WHEN prev = 0 THEN 0.0
            ELSE CAST(user_cnt AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS step_conversion
FROM st
"""

CHART_FUNNEL_SQL = STRICT_CTE + _FUNNEL + """
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, user_cnt,
       CASE WHEN greatest(s1, s2, s3, s4) = 0 THEN NULL
            ELSE CAST(user_cnt AS DOUBLE) / CAST(greatest(s1, s2, s3, s4) AS DOUBLE) * 100 END AS scaled,
       CASE WHEN stage_no = 1 OR prev = 0 THEN NULL
            ELSE 100 - CAST(user_cnt AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS loss_pct
FROM st
"""

CHURN_NODES_SQL = STRICT_CTE + _FUNNEL + """
SELECT '加购→支付' AS node, CASE WHEN s2 = 0 THEN 0.0 ELSE CAST(s2 - s3 AS DOUBLE) / CAST(s2 AS DOUBLE) * 100 END AS loss_pct FROM s
UNION ALL
SELECT '首购→复购', CASE WHEN s3 = 0 THEN 0.0 ELSE CAST(s3 - s4 AS DOUBLE) / CAST(s3 AS DOUBLE) * 100 END FROM s
"""

_PARETO_EXACT = """
, g AS (SELECT category, sum(total_amount) AS gmv FROM kept WHERE category IS NOT NULL GROUP BY 1),
sh AS (SELECT *, CAST(gmv AS DOUBLE) / CAST(sum(gmv) OVER () AS DOUBLE) * 100 AS share_pct FROM g),
pe AS (SELECT category, gmv, share_pct,
        sum(share_pct) OVER (ORDER BY gmv DESC, category ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
       FROM sh),
pareto AS (SELECT *, CASE WHEN cum_share <= 80 THEN 'A类-核心品类' WHEN cum_share <= 95 THEN 'B类-成长品类'
                     ELSE 'C类-长尾品类' END AS abc_level FROM pe)
"""

PARETO_CATEGORY_EXACT_SQL = STRICT_CTE + _PARETO_EXACT + "SELECT * FROM pareto"

PARETO_SUMMARY_SQL = STRICT_CTE + _PARETO_EXACT + """
SELECT count(*) FILTER (WHERE abc_level = 'A类-核心品类') AS a_count,
       CAST(coalesce(sum(gmv) FILTER (WHERE abc_level = 'A类-核心品类'), 0) AS DECIMAL(22,2)) AS a_gmv,
       CASE WHEN sum(gmv) = 0 THEN NULL ELSE
         CAST(coalesce(sum(gmv) FILTER (WHERE abc_level = 'A类-核心品类'), 0) AS DOUBLE) / CAST(sum(gmv) AS DOUBLE) * 100 END AS a_share_pct
FROM pareto
"""

PRODUCT_CONCENTRATION_SQL = STRICT_CTE + """
, p AS (SELECT product_name, sum(total_amount) AS gmv FROM kept WHERE product_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY gmv DESC, product_name ASC) AS rn FROM p),
n AS (SELECT count(*) AS total_products, CAST(floor(count(*) * 0.2) AS BIGINT) AS top_products FROM p),
t AS (SELECT CAST(coalesce(sum(gmv), 0) AS DECIMAL(22,2)) AS top_gmv FROM r, n WHERE rn <= n.top_products),
tot AS (SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_gmv FROM kept WHERE category IS NOT NULL)
SELECT total_products, top_products, top_gmv, total_gmv,
       CASE WHEN total_gmv = 0 THEN NULL ELSE CAST(top_gmv AS DOUBLE) / CAST(total_gmv AS DOUBLE) * 100 END AS top_share_pct
FROM n, t, tot
"""

CHART_MONTHLY_GMV_SQL = STRICT_CTE + """
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(total_amount) AS gmv,
       count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DOUBLE) / 10000.0 AS gmv_10k
FROM orders GROUP BY 1
"""

CHART_CATEGORY_GMV_SQL = STRICT_CTE + """
SELECT category, sum(total_amount) AS gmv, CAST(sum(total_amount) AS DOUBLE) / 10000.0 AS gmv_10k
FROM kept WHERE category IS NOT NULL GROUP BY 1
"""

CHART_REGION_SHARE_SQL = STRICT_CTE + """
, g AS (SELECT c.region, sum(o.total_amount) AS gmv FROM orders o LEFT JOIN customers c
        ON o.customer_id = c.customer_id GROUP BY 1)
SELECT region, gmv, CAST(gmv AS DOUBLE) / CAST(sum(gmv) OVER () AS DOUBLE) * 100 AS share_pct
FROM g WHERE region IS NOT NULL
"""


def _hist(values: str, cap: float, bins: int, count_name: str, median_name: str) -> str:
    return f"""
, v AS ({values}),
x AS (SELECT least(v, {cap}) AS x FROM v),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / {bins}.0)), {bins - 1}) AS INTEGER) AS bin, count(*) AS k
      FROM x, b GROUP BY 1),
r AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT r.bin, lo + r.bin * ((hi - lo) / {bins}.0) AS bin_lo, lo + (r.bin + 1) * ((hi - lo) / {bins}.0) AS bin_hi,
       coalesce(c.k, 0) AS {count_name}, (SELECT quantile_cont(v, 0.5) FROM v) AS {median_name}
FROM r CROSS JOIN b LEFT JOIN c ON r.bin = c.bin
"""


CHART_UNIT_PRICE_HIST_SQL = STRICT_CTE + _hist(
    "SELECT CAST(unit_price AS DOUBLE) AS v FROM orders WHERE unit_price IS NOT NULL", 500.0, 40, "line_cnt", "median_price"
)

CHART_ORDER_VALUE_HIST_SQL = STRICT_CTE + _hist(
    "SELECT CAST(sum(total_amount) AS DOUBLE) AS v FROM orders GROUP BY order_id", 1000.0, 50, "order_cnt", "median_value"
)

CLEANING_REPORT_SQL = STRICT_CTE + """
SELECT 'orders' AS table_name, c AS column_name, (SELECT count(*) FROM ods_orders_raw) AS rows_before,
       (SELECT count(*) FROM orders) AS rows_after,
       CASE WHEN (SELECT count(*) FROM orders) = 0 THEN NULL ELSE
         ((2 * n * 10000 + (SELECT count(*) FROM orders)) // (2 * (SELECT count(*) FROM orders))) / 10000.0 END AS null_share
FROM (UNPIVOT (SELECT count(*) - count(order_id) AS order_id, count(*) - count(line_no) AS line_no,
     count(*) - count(product_name) AS product_name, count(*) - count(category) AS category,
     count(*) - count(sub_category) AS sub_category, count(*) - count(unit_price) AS unit_price,
     count(*) - count(quantity) AS quantity, count(*) - count(total_amount) AS total_amount,
     count(*) - count(discount_rate) AS discount_rate, count(*) - count(payment_method) AS payment_method,
     count(*) - count(order_status) AS order_status, count(*) - count(customer_id) AS customer_id,
     count(*) - count(customer_region) AS customer_region, count(*) - count(order_date) AS order_date,
     count(*) - count(ship_date) AS ship_date, count(*) - count(promotion_id) AS promotion_id,
     count(*) - count(actual_amount) AS actual_amount, count(*) - count(ship_interval) AS ship_interval
     FROM orders) ON COLUMNS(*) INTO NAME c VALUE n)
UNION ALL
SELECT 'customers', c, (SELECT count(*) FROM ods_customers_raw), (SELECT count(*) FROM customers),
       CASE WHEN (SELECT count(*) FROM customers) = 0 THEN NULL ELSE
         ((2 * n * 10000 + (SELECT count(*) FROM customers)) // (2 * (SELECT count(*) FROM customers))) / 10000.0 END
FROM (UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(customer_name) AS customer_name,
     count(*) - count(segment) AS segment, count(*) - count(city) AS city, count(*) - count(region) AS region,
     count(*) - count(register_date) AS register_date FROM customers) ON COLUMNS(*) INTO NAME c VALUE n)
"""
