"""Reference SQL (DuckDB dialect) for the approximate reports whose result is
exact: the heavy-hitter products, counted exactly."""

from __future__ import annotations

from emporium.plans.warehouse_sql import FACT_CTE

APPROX_TOP_PRODUCTS_SQL = FACT_CTE + """
, named AS (SELECT product_name FROM fact WHERE product_name IS NOT NULL)
SELECT product_name, count(*) AS est_lines FROM named GROUP BY 1
HAVING count(*) > (SELECT count(*) FROM named) * 0.01
"""
