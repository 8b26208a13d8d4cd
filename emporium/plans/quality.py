"""Data-quality checks: key uniqueness, NOT NULL columns, mart totals against
the fact, orphan references and the gap between the two cleaning paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import dates
from emporium.functions.numeric import rounded_ratio
from emporium.plans.warehouse import not_cancelled, reject_reason


def key_violations(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct keys (NULL a value), keys on several rows, excess rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    g = per_key.agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum((F.col("_n") > 1).cast("int")).alias("_dups"),
    )
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return g.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        rows.alias("rows"),
        F.col("distinct_keys").cast("bigint"),
        F.coalesce(F.col("_dups"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
        (rows - F.col("distinct_keys")).cast("bigint").alias("excess_rows"),
    )


def unique_key_check(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_violations(t, tables[t], k) for t, k in keys.items()])


def null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    g = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(c).isNull().cast("int")).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    long = g.selectExpr("rows", f"stack({len(columns)}, {pairs}) as (column_name, _nulls)")
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint"),
        F.coalesce(F.col("_nulls"), F.lit(0)).cast("bigint").alias("null_count"),
    )


def not_null_check(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_counts(t, tables[t], c) for t, c in columns.items()])


def mart_reconciliation(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    kept = fact.filter(not_cancelled(F.col("order_status")))
    checks = [
        ("daily_sales", marts["daily_sales"], "gross_revenue", fact),
        ("category_monthly", marts["category_monthly"], "gross_revenue", kept),
        ("customer_behavior", marts["customer_behavior"], "total_gross", kept),
        ("promotion_effect", marts["promotion_effect"], "gross_revenue",
         fact.filter(F.col("promotion_id").isNotNull())),
    ]
    zero = F.lit(0).cast("decimal(22,2)")
    rows = []
    for name, mart, col, lines in checks:
        mt = F.coalesce(mart.agg(F.sum(col)).scalar(), zero).cast("decimal(22,2)")
        ft = F.coalesce(lines.agg(F.sum("total_amount")).scalar(), zero).cast("decimal(22,2)")
        rows.append(
            fact.sparkSession.range(1).select(
                F.lit(name).alias("mart"), mt.alias("mart_total"), ft.alias("fact_total"),
                (mt - ft).alias("diff"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def orphan_reference_check(fact: DataFrame, dim_cust: DataFrame, dim_promo: DataFrame) -> DataFrame:
    """Fact lines whose customer or promotion is missing from its dimension, per month.

    Lines are first summed per (id, month), so only one row per id and month
    meets the dimension in the join.
    """
    f = fact.withColumn("year_month", dates.year_month(F.col("order_date")))
    month_lines = f.groupBy("year_month").agg(F.count(F.lit(1)).alias("month_lines"))

    def check(name: str, id_col: str, dim: DataFrame, lines: DataFrame) -> DataFrame:
        per = lines.groupBy(id_col, "year_month").agg(
            F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_gmv")
        )
        known = dim.select(F.col(id_col).alias("_known")).distinct()
        orphans = per.join(known, per[id_col] == known["_known"], "left_anti")
        g = orphans.groupBy("year_month").agg(
            F.sum("_lines").alias("orphan_lines"),
            F.count(id_col).alias("orphan_ids"),
            F.sum("_gmv").alias("orphan_gmv"),
        )
        return g.withColumn("check_name", F.lit(name))

    both = check("customer", "customer_id", dim_cust, f).unionByName(
        check("promotion", "promotion_id", dim_promo, f.filter(F.col("promotion_id").isNotNull()))
    )
    j = both.join(month_lines, "year_month")
    return j.select(
        "check_name",
        "year_month",
        F.col("orphan_lines").cast("bigint"),
        F.col("orphan_ids").cast("bigint"),
        "orphan_gmv",
        "month_lines",
        rounded_ratio(F.col("orphan_lines"), F.col("month_lines"), 4).alias("orphan_line_share"),
    )


def cleaning_path_reconciliation(fact: DataFrame, strict: DataFrame) -> DataFrame:
    def monthly(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(dates.year_month(F.col("order_date")).alias("year_month")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_lines"), F.sum("total_amount").alias(f"{prefix}_gmv")
        )

    j = monthly(fact, "fact").join(monthly(strict, "strict"), "year_month", "full")
    zero = F.lit(0).cast("decimal(22,2)")
    fg = F.coalesce(F.col("fact_gmv"), zero)
    sg = F.coalesce(F.col("strict_gmv"), zero)
    return j.select(
        "year_month",
        F.coalesce(F.col("fact_lines"), F.lit(0)).cast("bigint").alias("fact_lines"),
        fg.alias("fact_gmv"),
        F.coalesce(F.col("strict_lines"), F.lit(0)).cast("bigint").alias("strict_lines"),
        sg.alias("strict_gmv"),
        (fg - sg).alias("gmv_diff"),
    )


def release_audit(orders_raw: DataFrame, run: dict[str, DataFrame]) -> DataFrame:
    """Checks of a warehouse run before readers see it: ``check_name``,
    ``blocking`` (1 if a violation must keep the run back) and ``violations``.

    Every raw line must be in the fact or among the rejected ones, dimensions
    must not repeat a key, and marts must add up to the fact. Repeated lines and
    references to unknown customers or promotions are counted only."""
    fact = run["order_fact"]
    lines = orders_raw.agg(F.count(F.lit(1)) - F.count(reject_reason())).scalar()
    dims = ["dim_date", "dim_customer", "dim_promotion"]
    dim_keys = unique_key_check(run, {t: UNIQUE_KEYS[t] for t in dims})
    fact_keys = key_violations("order_fact", fact, UNIQUE_KEYS["order_fact"])
    orphans = orphan_reference_check(fact, run["dim_customer"], run["dim_promotion"])

    def check(name: str, blocking: int, found: DataFrame, violations: Column) -> DataFrame:
        n = F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")
        return found.agg(n).select(F.lit(name).alias("check_name"), F.lit(blocking).alias("blocking"), "violations")

    return reduce(DataFrame.unionByName, [
        check("row_accounting", 1, fact, F.abs(lines - F.count(F.lit(1)))),
        check("dimension_keys", 1, dim_keys, F.sum("excess_rows")),
        check("mart_totals", 1, mart_reconciliation(fact, run), F.count_if(F.col("diff") != 0)),
        check("repeated_fact_lines", 0, fact_keys, F.sum("excess_rows")),
        check("orphan_customers", 0, orphans.where("check_name = 'customer'"), F.sum("orphan_lines")),
        check("orphan_promotions", 0, orphans.where("check_name = 'promotion'"), F.sum("orphan_lines")),
    ])


UNIQUE_KEYS = {
    "ods_orders_raw": ["order_id", "line_no"],
    "ods_customers_raw": ["customer_id"],
    "ods_promotions_raw": ["promotion_id"],
    "dim_date": ["date_id"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_name"],
    "dim_promotion": ["promotion_id"],
    "order_fact": ["order_id", "line_no"],
    "daily_sales": ["order_date"],
    "customer_behavior": ["customer_id"],
    "promotion_effect": ["promotion_id"],
}

NOT_NULL_COLUMNS = {
    "ods_orders_raw": ["order_id"],
    "ods_customers_raw": ["customer_id"],
    "ods_promotions_raw": ["promotion_id"],
    "dim_customer": ["customer_id"],
    "dim_promotion": ["promotion_id"],
    "order_fact": ["order_id", "customer_id", "order_date"],
    "customer_behavior": ["customer_id"],
}
