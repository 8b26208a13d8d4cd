"""Runnable jobs: each takes a session and the folder of raw inputs.

Jobs that the warehouse defines as stored tables write them to the
:class:`~emporium.sources.store.TableStore` of that input folder and return the
stored rows; report jobs return their result DataFrame unexecuted.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import customers as _cust
from emporium.plans import extras as _ex
from emporium.plans import history as _hist
from emporium.plans import measure_cube as _cube
from emporium.plans import measures as _ms
from emporium.plans import promotions as _promo
from emporium.plans import quality as _q
from emporium.plans import reports
from emporium.plans import warehouse as wh
from emporium.plans.inputs import Inputs, StoredInputs
from emporium.sources import raw
from emporium.sources.schemas import FACT_COLUMNS, RAW_SCHEMAS
from emporium.sources.store import TableStore, new_run_id
from emporium.streaming.incremental import MonthlyFact

FACT_PARTITIONS = ["order_year", "order_month"]


def _store(spark: SparkSession, raw_dir: str, store: TableStore | None) -> TableStore:
    return store or TableStore.for_input(spark, raw_dir)


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table with its row count (computed lazily on the stored data)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_fact(store: TableStore, fact: DataFrame) -> DataFrame:
    """Store a run's fact by order month. Rows are dealt out by month first, so that a
    month is a few files; the hint lets Spark split the big months."""
    stored = store.write(fact.hint("rebalance", *FACT_PARTITIONS), "order_fact", partition_by=FACT_PARTITIONS)
    return stored.select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# raw layer and warehouse tables
# ---------------------------------------------------------------------------


def load_raw_tables(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the three raw inputs unchanged (declared types, etl_time kept)."""
    st = _store(spark, raw_dir, store)
    stored = {t: st.write(raw.read_raw(spark, raw_dir, t), f"raw/{t}") for t in RAW_SCHEMAS}
    return row_counts(stored)


def load_csv_exports(
    spark: SparkSession, export_dir: str, store: TableStore, loaded_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Store the CSV exports of a folder as the raw layer, replacing the one before.

    Every row is stamped with the time of this load, now unless given."""
    stamp = F.lit(loaded_at or datetime.now(timezone.utc)).alias(raw.LOAD_TIME)
    return {
        t: store.write(raw.read_raw(spark, export_dir, t, "csv").select("*", stamp), f"raw/{t}")
        for t in RAW_SCHEMAS
    }


def build_order_fact(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store the order-line fact by order year and month, replacing the one before."""
    st = _store(spark, raw_dir, store)
    return MonthlyFact(spark, st.path("order_fact")).replace(Inputs(spark, raw_dir).fact)


def rejected_order_lines(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the raw lines the fact drops, with their reason, beside the fact."""
    st = _store(spark, raw_dir, store)
    return st.write(wh.rejected_order_lines(Inputs(spark, raw_dir).orders), "order_fact_rejected")


def _stored(name: str, build):
    def job(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
        st = _store(spark, raw_dir, store)
        return st.write(build(Inputs(spark, raw_dir)), name)

    job.__name__ = f"build_{name}"
    job.__doc__ = f"Build and store ``{name}``, replacing the previous table."
    return job


build_dim_date = _stored("dim_date", lambda i: i.dim_date)
build_dim_customer = _stored("dim_customer", lambda i: i.dim_customer)
build_dim_product = _stored("dim_product", lambda i: i.dim_product)
build_dim_promotion = _stored("dim_promotion", lambda i: i.dim_promotion)
build_daily_sales = _stored("daily_sales", lambda i: i.daily_sales)
build_category_monthly = _stored("category_monthly", lambda i: i.category_monthly)
build_customer_behavior = _stored("customer_behavior", lambda i: i.customer_behavior)
build_promotion_effect = _stored("promotion_effect", lambda i: i.promotion_effect)


WAREHOUSE_RUN = "warehouse"


def write_warehouse_run(i: Inputs, rs: TableStore) -> dict[str, DataFrame]:
    """Write dimensions, fact and marts to ``rs`` in dependency order; marts are
    built from the fact and dimensions as stored there."""
    out: dict[str, DataFrame] = {}
    out["dim_date"] = rs.write(i.dim_date, "dim_date")
    out["dim_customer"] = rs.write(i.dim_customer, "dim_customer")
    out["dim_product"] = rs.write(i.dim_product, "dim_product")
    out["dim_promotion"] = rs.write(i.dim_promotion, "dim_promotion")
    fact = write_fact(rs, i.fact)
    out["order_fact"] = fact
    out["daily_sales"] = rs.write(wh.daily_sales(fact), "daily_sales")
    out["category_monthly"] = rs.write(wh.category_monthly(fact), "category_monthly")
    out["customer_behavior"] = rs.write(
        wh.customer_behavior(fact, out["dim_customer"]), "customer_behavior"
    )
    out["promotion_effect"] = rs.write(
        wh.promotion_effect(fact, out["dim_promotion"]), "promotion_effect"
    )
    return out


def _refresh(i: Inputs, st: TableStore) -> dict[str, DataFrame]:
    """Build a run and commit it last, so readers never see a half-finished one."""
    run_id = new_run_id()
    out = write_warehouse_run(i, st.run_store(WAREHOUSE_RUN, run_id))
    st.commit_run(WAREHOUSE_RUN, run_id)
    return out


def refresh_warehouse(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild dimensions, fact and marts as one run, in dependency order."""
    return row_counts(_refresh(Inputs(spark, raw_dir), _store(spark, raw_dir, store)))


def audited_warehouse_release(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the warehouse as a run that readers don't see yet, audit it, and
    release it only if no blocking check finds a violation.

    The audit is stored with the run, released or not. Until the run is
    committed, and for good if it fails or stops, readers keep the one before."""
    st = _store(spark, raw_dir, store)
    run_id = new_run_id()
    rs = st.run_store(WAREHOUSE_RUN, run_id)
    i = Inputs(spark, raw_dir)
    audit = rs.write(_q.release_audit(i.orders, write_warehouse_run(i, rs)), "audit")
    blocked = audit.where("blocking = 1 and violations > 0").count() > 0
    if not blocked:
        st.commit_run(WAREHOUSE_RUN, run_id)
    return audit.withColumn("released", F.lit(int(not blocked)))


def warehouse_tables(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """Tables of the newest committed warehouse run (building one if none exists)."""
    st = _store(spark, raw_dir, store)
    run_id = st.latest_run(WAREHOUSE_RUN)
    if run_id is None:
        refresh_warehouse(spark, raw_dir, st)
        run_id = st.latest_run(WAREHOUSE_RUN)
    rs = st.run_store(WAREHOUSE_RUN, run_id)
    names = ["dim_date", "dim_customer", "dim_product", "dim_promotion", "daily_sales",
             "category_monthly", "customer_behavior", "promotion_effect"]
    tables = {n: rs.read(n) for n in names}
    tables["order_fact"] = rs.read("order_fact").select(*FACT_COLUMNS)
    return tables


def compute_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact = t["order_fact"]
    return {
        "monthly_gmv_mom": reports.monthly_gmv_mom(fact),
        "pareto_category": reports.pareto_category(fact),
        "aarrr_funnel": reports.aarrr_funnel(fact, t["dim_customer"]),
        "cohort_retention": reports.cohort_retention(fact),
        "rfm_segments": reports.rfm_segments(t["customer_behavior"]),
        "basket_pairs": reports.basket_pairs(fact),
        "promotion_roi": reports.promotion_roi(fact, t["promotion_effect"], t["dim_promotion"]),
        "regional_sales": reports.regional_sales(fact, t["dim_customer"]),
        "customer_ltv": reports.customer_ltv(fact, t["customer_behavior"]),
        "weekday_heatmap": reports.weekday_heatmap(fact),
    }


def _publish(st: TableStore, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: st.write(df, f"reports/{name}") for name, df in compute_reports(t).items()}


def publish_reports(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Compute the ten reports from one committed warehouse run and store each."""
    st = _store(spark, raw_dir, store)
    return row_counts(_publish(st, warehouse_tables(spark, raw_dir, st)), "report_name")


def csv_exports_to_reports(
    spark: SparkSession, export_dir: str, store: TableStore | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """From CSV exports to published reports: load the files as the raw layer,
    rebuild the warehouse from it and publish the reports of that warehouse.

    Every table replaces the one before. Returns the rows of each."""
    st = _store(spark, export_dir, store)
    layers = {"raw": load_csv_exports(spark, export_dir, st, loaded_at)}
    layers["warehouse"] = _refresh(StoredInputs(st), st)
    layers["report"] = _publish(st, layers["warehouse"])
    counts = [row_counts(tables).select(F.lit(layer).alias("layer"), "*") for layer, tables in layers.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------------------
# reports straight from the raw inputs
# ---------------------------------------------------------------------------


def monthly_gmv_mom(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_gmv_mom(Inputs(spark, raw_dir).fact)


def pareto_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.pareto_category(Inputs(spark, raw_dir).fact)


def aarrr_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return reports.aarrr_funnel(i.fact, i.dim_customer)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.cohort_retention(Inputs(spark, raw_dir).fact)


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rfm_segments(Inputs(spark, raw_dir).customer_behavior)


def basket_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.basket_pairs(Inputs(spark, raw_dir).fact)


def promotion_roi(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return reports.promotion_roi(i.fact, i.promotion_effect, i.dim_promotion)


def regional_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return reports.regional_sales(i.fact, i.dim_customer)


def customer_ltv(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return reports.customer_ltv(i.fact, i.customer_behavior)


def weekday_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekday_heatmap(Inputs(spark, raw_dir).fact)


# ---------------------------------------------------------------------------
# measures, checks and further reports
# ---------------------------------------------------------------------------



def measures_overall(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ms.measures_overall(Inputs(spark, raw_dir).fact)


def measures_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ms.measures_by_month(Inputs(spark, raw_dir).fact)


def measures_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ms.measures_by_category(Inputs(spark, raw_dir).fact)


def measures_by_region_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _ms.measures_by_region_segment(i.fact, i.dim_customer)


def measures_by_promotion_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _ms.measures_by_promotion_type(i.fact, i.dim_promotion)


def gmv_period_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ms.gmv_period_growth(Inputs(spark, raw_dir).fact)


def high_value_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _ms.high_value_customers(i.fact, i.customer_behavior)


def dashboard_measure_cube(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store all monthly measures for every setting of the dashboard's slicers."""
    i = Inputs(spark, raw_dir)
    cube = _cube.dashboard_measure_cube(i.fact, i.dim_customer, i.customer_behavior)
    return _store(spark, raw_dir, store).write(cube, "dashboard_measure_cube")


def cohort_repeat_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ms.cohort_repeat_share(Inputs(spark, raw_dir).customer_behavior)


def _all_tables(i: Inputs) -> dict[str, DataFrame]:
    return {
        "ods_orders_raw": i.orders,
        "ods_customers_raw": i.customers,
        "ods_promotions_raw": i.promotions,
        "dim_date": i.dim_date,
        "dim_customer": i.dim_customer,
        "dim_product": i.dim_product,
        "dim_promotion": i.dim_promotion,
        "order_fact": i.fact,
        "daily_sales": i.daily_sales,
        "category_monthly": i.category_monthly,
        "customer_behavior": i.customer_behavior,
        "promotion_effect": i.promotion_effect,
    }


def unique_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _q.unique_key_check(_all_tables(Inputs(spark, raw_dir)), _q.UNIQUE_KEYS)


def not_null_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _q.not_null_check(_all_tables(Inputs(spark, raw_dir)), _q.NOT_NULL_COLUMNS)


def mart_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _q.mart_reconciliation(i.fact, _all_tables(i))


def orphan_reference_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _q.orphan_reference_check(i.fact, i.dim_customer, i.dim_promotion)


def cleaning_path_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _q.cleaning_path_reconciliation(i.fact, i.strict_orders)


def return_rate_by_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.return_rate_by_category_month(Inputs(spark, raw_dir).fact)


def repurchase_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    inputs = Inputs(spark, raw_dir)
    return _ex.repurchase_interval(inputs.fact, inputs.dim_customer)


def discount_depth_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.discount_depth_bands(Inputs(spark, raw_dir).fact)


def category_cross_sell_lift(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import baskets

    return baskets.category_cross_sell_lift(Inputs(spark, raw_dir).fact)


def ship_delay_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.ship_delay_by_month(Inputs(spark, raw_dir).fact)


def payment_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.payment_mix_by_month(Inputs(spark, raw_dir).fact)


def promo_vs_nonpromo_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.promo_vs_nonpromo_monthly(Inputs(spark, raw_dir).fact)


def late_line_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.late_line_report(wh.order_fact(Inputs(spark, raw_dir).orders, keep=["etl_time"]))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ex.top_products_per_category(Inputs(spark, raw_dir).dim_product)


def customer_360(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and store the wide customer table."""
    i = Inputs(spark, raw_dir)
    st = _store(spark, raw_dir, store)
    return st.write(_ex.customer_360(i.fact, i.customer_behavior, i.dim_customer), "customer_360")


def revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _hist.revenue_restatement(Inputs(spark, raw_dir).orders)


def rfm_segment_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _hist.rfm_segment_migration(Inputs(spark, raw_dir).fact)


def promotion_window_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _promo.promotion_window_audit(i.fact, i.dim_promotion)


def promotion_uplift_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _promo.promotion_uplift_by_segment(i.fact, i.dim_customer, i.dim_promotion)


def customer_region_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    i = Inputs(spark, raw_dir)
    return _cust.customer_region_drift(i.orders, raw.read_deliveries(spark, raw_dir), i.dim_customer)


def customer_revenue_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cust.customer_revenue_bridge(Inputs(spark, raw_dir).fact)


# ---------------------------------------------------------------------------
# month backfill of the stored fact
# ---------------------------------------------------------------------------


def backfill_fact_months(
    spark: SparkSession,
    raw_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Rebuild the stored order fact for the order months first..last ('YYYY-MM').

    Without a range, every month from the first to the last valid order month
    of the raw lines is rebuilt. Only the month partitions inside the range are
    replaced; returns the fact rows of the range after the run.
    """
    st = _store(spark, raw_dir, store)
    orders = raw.read_orders(spark, raw_dir)
    if first_month is None or last_month is None:
        span = wh.order_fact(orders).agg(
            F.date_format(F.min("order_date"), "yyyy-MM").alias("lo"),
            F.date_format(F.max("order_date"), "yyyy-MM").alias("hi"),
        ).first()
        if span["lo"] is None:
            return wh.order_fact(orders).limit(0)
        first_month = first_month or span["lo"]
        last_month = last_month or span["hi"]
    return MonthlyFact(spark, st.path("order_fact")).backfill(orders, first_month, last_month)


# ---------------------------------------------------------------------------
# approximate reports and larger baskets
# ---------------------------------------------------------------------------


def approx_monthly_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import approx

    return approx.approx_monthly_buyers(Inputs(spark, raw_dir).fact)


def approx_line_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import approx

    return approx.approx_line_value_quantiles(Inputs(spark, raw_dir).fact)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import approx

    return approx.approx_top_products(Inputs(spark, raw_dir).fact)


def approx_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import approx

    return approx.approx_rfm_scores(Inputs(spark, raw_dir).customer_behavior)


def frequent_category_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import baskets

    return baskets.frequent_category_sets(Inputs(spark, raw_dir).fact)


# ---------------------------------------------------------------------------
# learned models
# ---------------------------------------------------------------------------


def customer_cluster_segments(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    from emporium.plans import learned

    return learned.customer_cluster_segments(Inputs(spark, raw_dir).customer_behavior, k)


def churn_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import learned

    return learned.churn_propensity(Inputs(spark, raw_dir).fact)


def return_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import learned

    i = Inputs(spark, raw_dir)
    return learned.return_propensity(i.fact, i.dim_customer, i.dim_promotion)


def monthly_revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    from emporium.plans import learned

    return learned.monthly_revenue_forecast(Inputs(spark, raw_dir).fact)


def product_recommendations(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Suggest ten new products to every buyer, and store beside them how often
    such suggestions hit purchases that were held back from learning."""
    from emporium.plans import recommendations

    st = _store(spark, raw_dir, store)
    bought = recommendations.purchases(Inputs(spark, raw_dir).fact)
    st.write(recommendations.recommendation_hits(bought), "recommendation_hits")
    return st.write(recommendations.product_recommendations(bought), "product_recommendations")
