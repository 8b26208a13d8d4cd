"""Reference SQL (DuckDB dialect) stating what the warehouse tables hold.

Each constant is an independent statement of a table over the raw tables
``ods_orders_raw``, ``ods_customers_raw`` and ``ods_promotions_raw``; the test
suite runs it in DuckDB and compares it with the Spark build.
"""

from __future__ import annotations


def half_up(num: str, den: str, digits: int, scale: int = 1) -> str:
    """Exact half-up rounding of ``num*scale/den`` for non-negative integers."""
    f = 10**digits
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"((2 * CAST({num} AS HUGEINT) * {scale * f} + CAST({den} AS HUGEINT)) "
        f"// (2 * CAST({den} AS HUGEINT))) / {f}.0 END)"
    )


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


STRICT_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)


def strict_date(c: str) -> str:
    return STRICT_DATE.format(c=c)


ORDER_FACT_SQL = f"""
SELECT order_id, line_no, customer_id, product_name, category, sub_category,
       unit_price, quantity, total_amount,
       CASE WHEN discount_rate IS NOT NULL
            THEN CAST(round(total_amount * (1 - discount_rate), 2) AS DECIMAL(12,2))
            ELSE total_amount END AS actual_amount,
       CAST(coalesce(discount_rate, 0) AS DECIMAL(4,2)) AS discount_rate,
       payment_method, order_status, promotion_id,
       od AS order_date, sd AS ship_date,
       CAST(sd - od AS INTEGER) AS ship_interval,
       CAST(year(od) AS INTEGER) AS order_year,
       CAST(month(od) AS INTEGER) AS order_month,
       CAST(isodow(od) - 1 AS INTEGER) AS order_weekday,
       CAST(NULL AS INTEGER) AS order_hour,
       CASE WHEN isodow(od) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN promotion_id IS NOT NULL THEN 1 ELSE 0 END AS is_promotion
FROM (SELECT *, {strict_date('order_date')} AS od, {strict_date('ship_date')} AS sd
      FROM ods_orders_raw) r
WHERE od IS NOT NULL AND quantity > 0 AND total_amount > 0
"""

FACT_CTE = f"WITH fact AS ({ORDER_FACT_SQL}),\n" \
    f"kept AS (SELECT * FROM fact WHERE order_status IS NOT NULL AND order_status <> 'cancelled'),\n" \
    f"dim_customer AS (SELECT customer_id, segment, city, region, CAST(NULL AS VARCHAR) AS province, " \
    f"{strict_date('register_date')} AS register_date, strftime({strict_date('register_date')}, '%Y-%m') AS cohort_month " \
    f"FROM ods_customers_raw WHERE {strict_date('register_date')} IS NOT NULL),\n" \
    f"dim_promotion AS (SELECT promotion_id, promotion_name, promotion_type, discount_value, " \
    f"{strict_date('start_date')} AS start_date, {strict_date('end_date')} AS end_date, " \
    f"CAST({strict_date('end_date')} - {strict_date('start_date')} AS INTEGER) AS duration_days " \
    f"FROM ods_promotions_raw WHERE {strict_date('start_date')} IS NOT NULL)\n"

DIM_DATE_SQL = f"""
SELECT d AS date_id, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
       day(d) AS day, isodow(d) - 1 AS weekday,
       CASE isodow(d) WHEN 6 THEN '周六' WHEN 7 THEN '周日' ELSE '工作日' END AS day_type,
       strftime(d, '%Y-%m') AS year_month,
       strftime(d, '%Y') || '-W' || lpad(CAST(
           CAST(floor((dayofyear(d) - 1 + (isodow(date_trunc('year', d)) - 1)) / 7) AS INTEGER)
           + CASE WHEN isodow(date_trunc('year', d)) - 1 <= 3 THEN 1 ELSE 0 END AS VARCHAR), 2, '0')
           AS year_week
FROM (SELECT DISTINCT {strict_date('order_date')} AS d FROM ods_orders_raw) t
WHERE d IS NOT NULL
"""

DIM_CUSTOMER_SQL = FACT_CTE + "SELECT * FROM dim_customer"

DIM_PROMOTION_SQL = FACT_CTE + "SELECT * FROM dim_promotion"

DIM_PRODUCT_SQL = f"""
WITH g AS (
  SELECT product_name, category, sub_category,
         min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
         sum(unit_price) AS ps, count(unit_price) AS pn,
         sum(CAST(unit_price * 100 AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS sq,
         sum(CAST(unit_price * 100 AS HUGEINT)) AS cents,
         count(DISTINCT order_id) AS total_orders,
         sum(quantity) AS total_sold_qty, sum(total_amount) AS total_revenue
  FROM ods_orders_raw
  WHERE total_amount IS NOT NULL AND quantity > 0
  GROUP BY product_name, category, sub_category)
SELECT product_name, category, sub_category, min_unit_price, max_unit_price,
       {half_up(cents('ps'), 'pn * 100', 2)} AS avg_unit_price,
       floor(sqrt(CAST(pn * sq - cents * cents AS DOUBLE)) / pn + 0.5) / 100 AS price_volatility,
       total_orders, total_sold_qty, total_revenue,
       CASE WHEN pn > 0 AND ps < 50 * pn THEN '低单价(<50)'
            WHEN pn > 0 AND ps < 200 * pn THEN '中单价(50-200)'
            ELSE '高单价(>=200)' END AS price_tier,
       rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS category_rank
FROM g
"""

DAILY_SALES_SQL = FACT_CTE + f"""
, g AS (SELECT order_date, count(DISTINCT order_id) AS order_cnt,
          count(DISTINCT customer_id) AS customer_cnt,
          sum(total_amount) AS gross_revenue, sum(actual_amount) AS net_revenue,
          count(*) AS n, sum(quantity) AS total_qty_sold,
          sum(is_promotion) AS promo_order_cnt,
          sum(CASE WHEN order_status = 'returned' THEN 1 ELSE 0 END) AS return_order_cnt
   FROM fact GROUP BY order_date)
SELECT order_date, year(order_date) AS order_year, month(order_date) AS order_month,
       isodow(order_date) - 1 AS order_weekday,
       CASE WHEN isodow(order_date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       order_cnt, customer_cnt, gross_revenue, net_revenue,
       gross_revenue - net_revenue AS discount_loss,
       {half_up(cents('gross_revenue'), 'n * 100', 2)} AS avg_order_value,
       total_qty_sold,
       {half_up('total_qty_sold', 'n', 1)} AS avg_qty_per_order,
       promo_order_cnt, {half_up('promo_order_cnt', 'n', 4)} AS promo_order_rate,
       return_order_cnt, {half_up('return_order_cnt', 'n', 4)} AS return_rate
FROM g
"""

CATEGORY_MONTHLY_SQL = FACT_CTE + f"""
, g AS (SELECT category, sub_category, order_year, order_month,
          count(DISTINCT order_id) AS order_cnt, sum(quantity) AS total_qty,
          sum(total_amount) AS gross_revenue, sum(actual_amount) AS net_revenue,
          sum(unit_price) AS ps, count(unit_price) AS pn,
          sum(discount_rate) AS ds, count(discount_rate) AS dn
   FROM kept GROUP BY category, sub_category, order_year, order_month)
SELECT category, sub_category, order_year, order_month,
       make_date(order_year, order_month, 1) AS month_start,
       order_cnt, total_qty, gross_revenue, net_revenue,
       {half_up(cents('gross_revenue'), cents('sum(gross_revenue) OVER (PARTITION BY order_year, order_month)'), 4)} AS revenue_share_pct,
       {half_up(cents('ps'), 'pn * 100', 2)} AS avg_unit_price,
       {half_up(cents('ds'), 'dn * 100', 2)} AS avg_discount_rate
FROM g
"""

CUSTOMER_BEHAVIOR_BODY = f"""
, pc AS (SELECT customer_id, category, sum(total_amount) AS rev FROM kept GROUP BY customer_id, category),
tc AS (SELECT customer_id, category AS top_category FROM (
         SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id
                ORDER BY rev DESC, category ASC NULLS FIRST) AS rn FROM pc) x WHERE rn = 1),
cc AS (SELECT customer_id, count(category) AS category_cnt FROM pc GROUP BY customer_id),
g AS (SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_qty,
         sum(total_amount) AS total_gross, sum(actual_amount) AS total_net,
         sum(is_promotion) AS promo_lines,
         sum(CASE WHEN order_status = 'returned' THEN 1 ELSE 0 END) AS return_order_cnt
      FROM kept GROUP BY customer_id),
customer_behavior AS (
SELECT g.customer_id, first_order_date, last_order_date, total_orders, total_qty,
       total_gross, total_net,
       {half_up(cents('total_gross'), 'total_orders * 100', 2)} AS avg_order_value,
       tc.top_category, cc.category_cnt,
       {half_up('promo_lines', 'total_orders', 2)} AS promo_order_rate,
       return_order_cnt, {half_up('return_order_cnt', 'total_orders', 3)} AS return_rate,
       CAST((SELECT max(order_date) FROM fact) - last_order_date AS INTEGER) AS recency_days,
       total_orders AS frequency, total_gross AS monetary, d.cohort_month
FROM g
LEFT JOIN tc ON g.customer_id IS NOT DISTINCT FROM tc.customer_id
LEFT JOIN cc ON g.customer_id IS NOT DISTINCT FROM cc.customer_id
LEFT JOIN dim_customer d ON g.customer_id = d.customer_id)
"""

CUSTOMER_BEHAVIOR_SQL = FACT_CTE + CUSTOMER_BEHAVIOR_BODY + "SELECT * FROM customer_behavior"

PROMOTION_EFFECT_BODY = f"""
, pg AS (SELECT promotion_id, count(DISTINCT order_id) AS promo_order_cnt,
          count(DISTINCT customer_id) AS promo_customer_cnt,
          sum(total_amount) AS gross_revenue, sum(actual_amount) AS net_revenue,
          count(*) AS n, sum(discount_rate) AS ds,
          sum(CASE WHEN order_status = 'returned' THEN 1 ELSE 0 END) AS ret
   FROM fact WHERE promotion_id IS NOT NULL GROUP BY promotion_id),
promotion_effect AS (
SELECT pg.promotion_id, p.promotion_name, p.promotion_type, p.discount_value,
       promo_order_cnt, promo_customer_cnt, gross_revenue, net_revenue,
       gross_revenue - net_revenue AS discount_total,
       {half_up(cents('gross_revenue'), 'n * 100', 2)} AS avg_promo_order_val,
       {half_up(cents('ds'), 'n * 100', 3)} AS avg_discount_rate,
       {half_up('ret', 'n', 4)} AS promo_return_rate
FROM pg LEFT JOIN dim_promotion p ON pg.promotion_id = p.promotion_id)
"""

PROMOTION_EFFECT_SQL = FACT_CTE + PROMOTION_EFFECT_BODY + "SELECT * FROM promotion_effect"
