"""Buying spells kept current while raw order lines stream in.

A late line can extend a session or join two, so nothing is dropped for
lateness and no session is ever final. Each micro-batch stores its orders under
its own id; a batch replayed after a stop replaces them. The sessions of the
customers that it reaches are then cut anew from all their stored orders and
replace the ones before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import warehouse as wh
from emporium.plans.sessions import GAP_DAYS, orders_by_day, purchase_sessions
from emporium.sources.schemas import RAW_ORDERS
from emporium.sources.store import TableStore
from emporium.sources.versioned import in_partitions
from emporium.streaming.marts import StreamingMart, _touched, bucket_of, keyed_mart, raw_order_stream, upsert_by_key, write_partitions


def streaming_purchase_sessions(
    spark: SparkSession, source: str, store: TableStore, gap_days: int = GAP_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Take in every load file not yet read under ``source`` and return all sessions."""
    m = StreamingMart(spark, store, f"purchase_sessions_{gap_days}")
    empty = purchase_sessions(orders_by_day(wh.order_fact(spark.createDataFrame([], RAW_ORDERS))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = orders_by_day(wh.order_fact(batch)).withColumns({"_bucket": bucket_of("customer_id"), "_batch": F.lit(batch_id)})
        write_partitions(orders, m.lines_path, ["_bucket", "_batch"])
        if orders.isEmpty():
            return
        own = m.lines().where(F.col("_batch") == batch_id)
        stored = m.lines().where(in_partitions(["_bucket"], _touched(own, ["_bucket"])))
        reached = stored.join(own.select("customer_id").distinct(), "customer_id", "left_semi")
        upsert_by_key(spark, m.mart_path, purchase_sessions(reached, gap_days), "customer_id")

    m.run(raw_order_stream(spark, source, files_per_batch), handle)
    return keyed_mart(spark, m.mart_path, empty)
