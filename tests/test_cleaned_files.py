"""Cleaned files are compressed text with a header row."""

import datetime as dt
import gzip
from decimal import Decimal
from urllib.parse import urlparse

from emporium.plans import analysis_jobs
from emporium.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS
from emporium.sources.store import TableStore


def test_cleaned_files_are_small_and_keep_their_header(spark, tmp_path):
    lines = [
        (f"o{i}", 1, "a long product name", "c", "s", Decimal("10.00"), 1, Decimal("10.00"), None,
         "card", "paid", "u1", "east", "2024-01-05", None, None, dt.datetime(2024, 1, 6))
        for i in range(2000)
    ]
    orders = analysis_jobs.an.clean_orders_strict(spark.createDataFrame(lines, RAW_ORDERS)).coalesce(1)
    schema = analysis_jobs.CLEANED_ORDERS_SCHEMA
    back = analysis_jobs._csv(TableStore(spark, str(tmp_path)), orders, "orders", schema)
    assert sorted(back.collect()) == sorted(orders.collect())
    (path,) = [urlparse(f).path for f in back.inputFiles()]
    with open(path, "rb") as file:
        stored = file.read()
    text = gzip.decompress(stored)
    assert text.startswith(b"order_id,line_no,")
    assert len(stored) * 5 < len(text)


def test_the_cleaning_report_sorts_no_texts_that_it_only_counts(spark, tmp_path, monkeypatch):
    line = ("o1", 1, "a long product name", None, "s", Decimal("10.00"), 1, Decimal("10.00"), None,
            "card", "paid", "u1", "east", "2024-01-05", None, None, dt.datetime(2024, 1, 6))
    spark.createDataFrame([line], RAW_ORDERS).write.parquet(str(tmp_path / "ods_orders_raw.parquet"))
    spark.createDataFrame([], RAW_CUSTOMERS).write.parquet(str(tmp_path / "ods_customers_raw.parquet"))
    given, clean = [], analysis_jobs.an.clean_orders_strict
    monkeypatch.setattr(analysis_jobs.an, "clean_orders_strict", lambda orders: given.append(orders) or clean(orders))
    report = analysis_jobs.cleaning_report(spark, str(tmp_path)).where("table_name = 'orders'").collect()
    assert {r.column_name for r in report if r.null_share} == {"category", "ship_date", "promotion_id", "ship_interval"}
    assert given[0].select("product_name", "category", "customer_id").first() == ("", None, "")
