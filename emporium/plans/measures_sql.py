"""Reference SQL (DuckDB dialect) for the dashboard measures."""

from __future__ import annotations

from emporium.plans.warehouse_sql import CUSTOMER_BEHAVIOR_BODY, FACT_CTE


def _measures(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    sel = (k + ", ") if keys else ""
    grp = f"GROUP BY {k}" if keys else ""
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM {{t}}.{c}" for c in keys) or "TRUE"
    ka = ", ".join(f"a.{c}" for c in keys)
    return f"""
, src AS ({source}),
a AS (SELECT {sel} sum(total_amount) AS total_gmv, sum(actual_amount) AS net_revenue,
        count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
        count(DISTINCT CASE WHEN is_promotion = 1 THEN order_id END) AS promo_orders,
        sum(total_amount * discount_rate) AS disc FROM src {grp}),
pc AS (SELECT {sel} customer_id, count(DISTINCT order_id) AS n FROM src WHERE customer_id IS NOT NULL
       GROUP BY {sel} customer_id),
r AS (SELECT {sel} count(*) FILTER (WHERE n >= 2) AS rep FROM pc {grp})
SELECT {(ka + ", ") if keys else ""} a.total_gmv, a.net_revenue, a.total_orders, a.total_customers,
       CAST(a.total_gmv AS DOUBLE) / CAST(nullif(a.total_orders, 0) AS DOUBLE) AS avg_order_value,
       CAST(coalesce(r.rep, 0) AS DOUBLE) / CAST(nullif(a.total_customers, 0) AS DOUBLE) AS repurchase_rate,
       CAST(a.promo_orders AS DOUBLE) / CAST(nullif(a.total_orders, 0) AS DOUBLE) AS promo_rate,
       CAST(a.total_gmv AS DOUBLE) / CAST(nullif(a.disc, 0) AS DOUBLE) AS promotion_roi
FROM a LEFT JOIN r ON {on.format(t='r')}
"""


MEASURES_OVERALL_SQL = FACT_CTE + _measures("SELECT * FROM fact", [])
MEASURES_BY_MONTH_SQL = FACT_CTE + _measures("SELECT * FROM fact", ["order_year", "order_month"])
MEASURES_BY_CATEGORY_SQL = FACT_CTE + _measures("SELECT * FROM fact", ["category"])
MEASURES_BY_REGION_SEGMENT_SQL = FACT_CTE + _measures(
    "SELECT f.*, c.region, c.segment FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id",
    ["region", "segment"],
)
MEASURES_BY_PROMOTION_TYPE_SQL = FACT_CTE + _measures(
    "SELECT f.*, p.promotion_type FROM fact f LEFT JOIN dim_promotion p ON f.promotion_id = p.promotion_id",
    ["promotion_type"],
)

GMV_PERIOD_GROWTH_SQL = FACT_CTE + """
, g AS (SELECT order_year * 12 + order_month AS m, strftime(make_date(order_year, order_month, 1), '%Y-%m') AS year_month,
               sum(total_amount) AS gmv FROM fact GROUP BY order_year, order_month)
SELECT g.year_month, g.gmv, p.gmv AS prev_month_gmv,
       CAST(g.gmv - p.gmv AS DOUBLE) / CAST(nullif(p.gmv, 0) AS DOUBLE) AS mom_growth,
       y.gmv AS prev_year_gmv,
       CAST(g.gmv - y.gmv AS DOUBLE) / CAST(nullif(y.gmv, 0) AS DOUBLE) AS yoy_growth
FROM g LEFT JOIN g p ON p.m = g.m - 1 LEFT JOIN g y ON y.m = g.m - 12
"""

HIGH_VALUE_CUSTOMERS_SQL = FACT_CTE + CUSTOMER_BEHAVIOR_BODY + """
, hv AS (SELECT customer_id FROM customer_behavior WHERE monetary >= 2000)
SELECT (SELECT count(*) FROM hv) AS high_value_customers,
       CAST(coalesce((SELECT sum(f.total_amount) FROM fact f WHERE EXISTS (SELECT 1 FROM hv WHERE hv.customer_id IS NOT DISTINCT FROM f.customer_id)), 0) AS DECIMAL(22,2)) AS high_value_gmv,
       CAST((SELECT sum(total_amount) FROM fact) AS DECIMAL(22,2)) AS total_gmv,
       CAST(coalesce((SELECT sum(f.total_amount) FROM fact f WHERE EXISTS (SELECT 1 FROM hv WHERE hv.customer_id IS NOT DISTINCT FROM f.customer_id)), 0) AS DOUBLE)
         / CAST(nullif((SELECT sum(total_amount) FROM fact), 0) AS DOUBLE) AS high_value_gmv_share
"""

COHORT_REPEAT_SHARE_SQL = FACT_CTE + CUSTOMER_BEHAVIOR_BODY + """
SELECT cohort_month, count(*) AS cohort_size, count(*) FILTER (WHERE total_orders >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE total_orders >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_share
FROM customer_behavior GROUP BY cohort_month
"""

_CELL = ["all_categories", "all_regions", "all_segments", "category", "region", "segment"]
_CUBED = """GROUPING(category) AS all_categories, GROUPING(region) AS all_regions, GROUPING(segment) AS all_segments,
       category, region, segment"""


def _same_cell(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in _CELL)


DASHBOARD_MEASURE_CUBE_SQL = FACT_CTE + CUSTOMER_BEHAVIOR_BODY + f"""
, src AS (SELECT f.*, order_year * 12 + order_month AS m, c.region, c.segment,
                 f.customer_id IN (SELECT customer_id FROM customer_behavior WHERE monetary >= 2000) AS high
          FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id),
a AS (SELECT m, {_CUBED}, sum(total_amount) AS gmv, sum(actual_amount) AS net, sum(total_amount * discount_rate) AS disc,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
             count(DISTINCT order_id) FILTER (WHERE is_promotion = 1) AS promo_orders,
             count(DISTINCT customer_id) FILTER (WHERE high) AS high, sum(total_amount) FILTER (WHERE high) AS high_gmv
      FROM src GROUP BY m, CUBE (category, region, segment)),
buyers AS (SELECT m, {_CUBED}, customer_id, count(DISTINCT order_id) AS n
       FROM src WHERE customer_id IS NOT NULL GROUP BY m, customer_id, CUBE (category, region, segment)),
r AS (SELECT m, {", ".join(_CELL)}, count(*) FILTER (WHERE n >= 2) AS rep FROM buyers GROUP BY ALL)
SELECT strftime(make_date((a.m - 1) // 12, (a.m - 1) % 12 + 1, 1), '%Y-%m') AS year_month, {", ".join("a." + c for c in _CELL)},
       CAST(a.gmv AS DECIMAL(22,2)) AS total_gmv, CAST(a.net AS DECIMAL(22,2)) AS net_revenue,
       a.orders AS total_orders, a.customers AS total_customers,
       CAST(a.gmv AS DOUBLE) / a.orders AS avg_order_value,
       CAST(coalesce(r.rep, 0) AS DOUBLE) / nullif(a.customers, 0) AS repurchase_rate,
       CAST(a.promo_orders AS DOUBLE) / a.orders AS promo_rate,
       CAST(a.gmv AS DOUBLE) / CAST(nullif(a.disc, 0) AS DOUBLE) AS promotion_roi,
       CAST(a.gmv - p.gmv AS DOUBLE) / CAST(p.gmv AS DOUBLE) AS mom_growth,
       CAST(a.gmv - y.gmv AS DOUBLE) / CAST(y.gmv AS DOUBLE) AS yoy_growth,
       a.high AS high_value_customers, CAST(coalesce(a.high_gmv, 0) AS DOUBLE) / CAST(a.gmv AS DOUBLE) AS high_value_gmv_share
FROM a LEFT JOIN r ON r.m = a.m AND {_same_cell("a", "r")}
LEFT JOIN a p ON p.m = a.m - 1 AND {_same_cell("a", "p")}
LEFT JOIN a y ON y.m = a.m - 12 AND {_same_cell("a", "y")}
"""
