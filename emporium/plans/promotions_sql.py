"""Reference SQL (DuckDB dialect) for the promotion reports."""

from __future__ import annotations

from emporium.plans.warehouse_sql import FACT_CTE

PROMOTION_WINDOW_AUDIT_SQL = FACT_CTE + """
, days AS (SELECT DISTINCT order_date FROM fact),
running AS (SELECT d.order_date, count(p.promotion_id) AS n FROM days d
            LEFT JOIN dim_promotion p ON d.order_date >= p.start_date AND d.order_date <= coalesce(p.end_date, d.order_date)
            GROUP BY d.order_date)
SELECT f.order_id, f.line_no, f.promotion_id, f.order_date, p.start_date, p.end_date,
       CAST(CASE WHEN f.order_date < p.start_date THEN f.order_date - p.start_date ELSE f.order_date - p.end_date END AS INTEGER) AS days_off,
       f.total_amount - f.actual_amount AS discount_given, r.n AS running_promotions
FROM fact f JOIN dim_promotion p ON p.promotion_id = f.promotion_id JOIN running r ON r.order_date = f.order_date
WHERE f.order_date < p.start_date OR f.order_date > p.end_date OR p.end_date < p.start_date
"""

PROMOTION_UPLIFT_BY_SEGMENT_SQL = FACT_CTE + """
, src AS (SELECT k.*, segment, promotion_type FROM kept k LEFT JOIN dim_customer c ON c.customer_id = k.customer_id
          LEFT JOIN dim_promotion p ON p.promotion_id = k.promotion_id WHERE k.customer_id IS NOT NULL),
promo AS (SELECT segment, promotion_type, count(DISTINCT customer_id) AS n, sum(total_amount) AS rev, sum(total_amount - actual_amount) AS disc
          FROM src WHERE is_promotion = 1 GROUP BY ALL),
base AS (SELECT segment, count(DISTINCT customer_id) AS n, sum(total_amount) AS rev FROM src WHERE is_promotion = 0 GROUP BY ALL)
SELECT promo.segment, promotion_type, promo.n AS promo_buyers, CAST(promo.rev AS DECIMAL(22,2)) AS promo_revenue, CAST(disc AS DECIMAL(23,2)) AS discount_total,
       CAST(promo.rev AS DOUBLE) / promo.n AS promo_revenue_per_buyer, coalesce(base.n, 0) AS base_buyers,
       CAST(coalesce(base.rev, 0) AS DECIMAL(22,2)) AS base_revenue, CAST(base.rev AS DOUBLE) / base.n AS base_revenue_per_buyer,
       CAST(promo.rev AS DOUBLE) / promo.n / (CAST(base.rev AS DOUBLE) / base.n) AS uplift
FROM promo LEFT JOIN base ON base.segment IS NOT DISTINCT FROM promo.segment
"""
