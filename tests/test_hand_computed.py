"""Results worked out by hand on a few made-up order lines."""

import datetime as dt
from decimal import Decimal as D

import pytest
from test_warehouse_fixtures import order

from emporium.operators import measures
from emporium.plans import analysis_jobs, baskets, extras, warehouse
from emporium.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PROMOTIONS
from emporium.sources.store import TableStore
from emporium.streaming import incremental, marts


def fact(spark, rows):
    return warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))


def test_price_volatility(spark):
    rows = [order("O1", 1, cat="one", price="9.99"), order("O2", 1, cat="same"), order("O3", 1, cat="same")]
    rows += [order("O4", 1, cat="two", price="10.00"), order("O5", 1, cat="two", price="12.00")]
    got = {r.category: r.price_volatility for r in warehouse.dim_product(spark.createDataFrame(rows, RAW_ORDERS)).collect()}
    assert got == {"one": 0.0, "same": 0.0, "two": 1.0}


def test_measures_of_no_lines_are_one_row(spark):
    (row,) = measures.evaluate(fact(spark, []), []).collect()
    assert (row.total_gmv, row.total_orders, row.total_customers, row.repurchase_rate) == (None, 0, 0, None)


def test_sets_count_orders_without_a_category_in_the_total_only(spark):
    rows = [order(f"A{i}", k, cat=c) for i in range(9) for k, c in enumerate("xy")]
    rows += [order(f"B{i}", 1, cat=None) for i in range(20)]
    assert baskets.frequent_category_sets(fact(spark, rows)).count() == 0
    rows += [order("A9", k, cat=c) for k, c in enumerate("xy")] + [order(f"C{i}", 1, cat="x") for i in range(10)]
    (one,) = baskets.frequent_category_sets(fact(spark, rows)).collect()
    assert (one.categories, one.order_cnt, one.order_pct) == (["x", "y"], 10, 25.0)
    rules = {r.consequent: r for r in baskets.category_cross_sell_lift(fact(spark, rows)).collect()}
    assert (rules["x"].antecedent, rules["x"].confidence, rules["x"].lift) == (["y"], 1.0, 2.0)
    assert (rules["y"].confidence, rules["y"].lift) == (0.5, 2.0)


def test_backfill_of_a_new_store_without_lines_is_empty(spark, tmp_path):
    raw = spark.createDataFrame([], RAW_ORDERS)
    assert incremental.MonthlyFact(spark, f"{tmp_path}/fact").backfill(raw, "2022-01", "2022-02").count() == 0


def test_only_a_missing_table_counts_as_none(spark, tmp_path):
    assert not marts._exists(spark, f"{tmp_path}/nothing")
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"made-up bytes, not a Parquet file")
    with pytest.raises(Exception):
        marts._exists(spark, f"{tmp_path}/broken")


def test_repurchase_interval(spark):
    days = [("C1", "01"), ("C1", "05"), ("C1", "05"), ("C2", "03"), ("C3", "01"), ("C3", "11")]
    lines = fact(spark, [order(f"O{i}", 1, cust=c, od=f"2022-01-{d}") for i, (c, d) in enumerate(days)])
    customers = spark.createDataFrame([("C1", "n", "consumer", "c", "r", "2021-05-01", dt.datetime(2024, 1, 1))], RAW_CUSTOMERS)
    got = {r.cohort_month: r for r in extras.repurchase_interval(lines, warehouse.dim_customer(customers)).collect()}
    assert set(got) == {"2021-05", None}
    one = got["2021-05"]
    assert (one.repeat_customers, one.interval_cnt, one.mean_days, one.median_days, one.p25_days) == (1, 2, 2.0, 2.0, 1.0)
    assert (got[None].repeat_customers, got[None].median_days) == (1, 10.0)


def test_discount_depth_bands(spark):
    rows = [order("O1", 1), order("O1", 2, disc="0.05"), order("O2", 1, disc="0.06"), order("O3", 1, disc="0.10", status="returned")]
    got = {r.band_top: r for r in extras.discount_depth_bands(fact(spark, rows)).collect()}
    assert set(got) == {D("0.00"), D("0.05"), D("0.10")}
    deep = got[D("0.10")]
    assert (deep.order_cnt, deep.line_cnt, deep.gross_revenue, deep.return_rate, deep.kept_revenue) == (2, 2, D("20.00"), 0.5, D("9.40"))


def test_cleaned_files_keep_every_text(spark, tmp_path):
    # Texts made up to look like marks of the file format.
    texts = ["", None, 'a "b",\nc', "\\N", "\\", "\\\\", "\\n", "\\\n", "a\\\\n", "\r\n", '\\"', '""', " x ", "漢\\r"]
    rows = [order(f"O{k}", 1, cat=text) for k, text in enumerate(texts)]
    tables = {"ods_orders_raw": (rows, RAW_ORDERS), "ods_customers_raw": ([], RAW_CUSTOMERS), "ods_promotions_raw": ([], RAW_PROMOTIONS)}
    for name, (held, schema) in tables.items():
        spark.createDataFrame(held, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore(spark, f"{tmp_path}/store")
    got = {r.order_id: r.category for r in analysis_jobs.clean_orders_strict(spark, str(tmp_path), store).collect()}
    assert got == {f"O{k}": text for k, text in enumerate(texts)}
    counts = {r[0]: r[1] for r in analysis_jobs.run_analysis_suite(spark, str(tmp_path), store).collect()}
    assert (counts["cleaned_orders"], counts["cleaned_customers"], counts["profile_overview"]) == (len(texts), 0, 1)
