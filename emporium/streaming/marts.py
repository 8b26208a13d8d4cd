"""Marts kept current from a stream of raw order lines.

Each micro-batch (``foreachBatch``) first stores its cleaned lines, partitioned
by the batch id, so a batch replayed after a restart replaces its own files
instead of adding them twice. Only the columns that the mart is computed from are
stored, as every later batch may read them again. It then recomputes only the mart slices the batch
touched: the order months of its lines (daily and category-month marts, whose
rows depend only on their month) or the hash buckets of its customers or
promotions. Late lines therefore update their own day or month, nothing is
dropped for lateness, and after the whole input the marts equal the batch
build. Progress lives in the query's checkpoint folder on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.ranking import ensure_checkpoint_dir, materialized
from emporium.plans import warehouse as wh
from emporium.sources.schemas import FACT_COLUMNS, RAW_ORDERS
from emporium.sources.store import TableStore
from emporium.sources.versioned import VersionedTable, in_partitions

NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
MONTH = ["order_year", "order_month"]
BUCKETS = 64
#: So many keys of a batch are sent to every task, to pick out their stored lines.
FEW_KEYS = 50_000

#: What each mart is computed from.
DAILY_COLUMNS = [
    "order_date", "order_id", "customer_id", "quantity", "total_amount", "actual_amount", "order_status", "is_promotion",
    *MONTH,
]
CATEGORY_COLUMNS = [
    "category", "sub_category", "order_id", "quantity", "unit_price", "total_amount", "actual_amount", "discount_rate",
    "order_status", *MONTH,
]
PROMOTION_COLUMNS = [
    "promotion_id", "order_id", "customer_id", "total_amount", "actual_amount", "discount_rate", "order_status",
]
CUSTOMER_COLUMNS = [
    "customer_id", "order_date", "order_id", "category", "quantity", "total_amount", "actual_amount", "order_status",
    "is_promotion",
]


def raw_order_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(RAW_ORDERS)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    Rows of one partition are brought together first, so that it gets a few
    files and not one from every task."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def bucket_of(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``. Only a missing or empty folder
    counts as none; any other error is raised, so that a failed read never
    passes for a new table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in NO_TABLE:
            return False
        raise


def _touched(df: DataFrame, cols: list[str]) -> list[tuple]:
    """Distinct partition values of a batch: at most one per month or bucket."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


class StreamingMart:
    """A mart recomputed per touched partition from stored stream lines."""

    def __init__(self, spark: SparkSession, store: TableStore, name: str):
        self.spark = spark
        self.store = store.sub(f"streams/{name}")
        self.lines_path = self.store.path("lines")
        self.mart_path = self.store.path("mart")
        self.checkpoint = self.store.path("_checkpoint")
        ensure_checkpoint_dir(spark)

    def run(self, stream: DataFrame, handle) -> None:
        q = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(self.lines_path)

    def add_lines(self, lines: DataFrame, batch_id: int, partition_by: list[str]) -> DataFrame:
        """Store a batch's lines and return them as stored, so that the batch is cleaned once."""
        lines = lines.withColumn("_batch", F.lit(batch_id))
        write_partitions(lines, self.lines_path, [*partition_by, "_batch"])
        return self.spark.read.schema(lines.schema).parquet(self.lines_path).where(F.col("_batch") == batch_id)

    def mart(self) -> DataFrame | None:
        return self.spark.read.parquet(self.mart_path) if _exists(self.spark, self.mart_path) else None


def streaming_daily_sales(spark: SparkSession, source: str, store: TableStore, files_per_batch=None) -> DataFrame:
    m = StreamingMart(spark, store, "daily_sales")

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = _touched(m.add_lines(wh.order_fact(batch).select(*DAILY_COLUMNS), batch_id, MONTH), MONTH)
        if not months:
            return
        recomputed = wh.daily_sales(m.lines().filter(in_partitions(MONTH, months)))
        write_partitions(recomputed, m.mart_path, MONTH)

    m.run(raw_order_stream(spark, source, files_per_batch), handle)
    mart = m.mart()
    if mart is None:
        return wh.daily_sales(wh.order_fact(spark.createDataFrame([], RAW_ORDERS)))
    return mart.select(*wh.daily_sales(wh.order_fact(spark.createDataFrame([], RAW_ORDERS))).columns)


def streaming_category_monthly(spark: SparkSession, source: str, store: TableStore, files_per_batch=None) -> DataFrame:
    m = StreamingMart(spark, store, "category_monthly")
    empty = wh.category_monthly(wh.order_fact(spark.createDataFrame([], RAW_ORDERS)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = _touched(m.add_lines(wh.order_fact(batch).select(*CATEGORY_COLUMNS), batch_id, MONTH), MONTH)
        if not months:
            return
        recomputed = wh.category_monthly(m.lines().filter(in_partitions(MONTH, months)))
        write_partitions(recomputed, m.mart_path, MONTH)

    m.run(raw_order_stream(spark, source, files_per_batch), handle)
    mart = m.mart()
    return empty if mart is None else mart.select(*empty.columns)


def upsert_by_key(
    spark: SparkSession, mart_path: str, recomputed: DataFrame, key: str, buckets: int = BUCKETS
) -> None:
    """Replace the rows of the recomputed keys in a mart stored by key bucket.

    Only the buckets holding a recomputed key are rewritten, all at once: their
    new contents are the old rows of other keys plus the recomputed rows. Keys
    are matched null-safely, so a NULL key is one key like any other.
    """
    # one row per recomputed key, read by the bucket pass and the write
    fresh = materialized(recomputed.withColumn("_bucket", bucket_of(key, buckets)))
    touched = _touched(fresh, ["_bucket"])
    if not touched:
        return
    mart = VersionedTable(spark, mart_path, ["_bucket"])
    old = mart.read(fresh.schema).filter(in_partitions(["_bucket"], touched))
    keys = fresh.select(F.col(key).alias("_k"))
    kept = old.join(keys, old[key].eqNullSafe(keys["_k"]), "left_anti")
    mart.commit(mart.stage(kept.unionByName(fresh).hint("rebalance", "_bucket")), touched)


def keyed_mart(spark: SparkSession, mart_path: str, rows: DataFrame) -> DataFrame:
    """The mart that :func:`upsert_by_key` keeps, with the columns of ``rows``."""
    return VersionedTable(spark, mart_path, ["_bucket"]).read(rows.withColumn("_bucket", F.lit(0)).schema).drop("_bucket")


def _update_keys(
    m: StreamingMart, batch_lines: DataFrame, key: str, build: Callable[[DataFrame], DataFrame]
) -> None:
    """Bring the rows of a batch's keys up to date in a mart stored by key bucket.

    ``build`` makes mart rows from all stored lines of their keys. A batch of few
    keys has only those recomputed. To pick out the lines of many keys, all stored
    lines would have to be shuffled; their buckets are recomputed whole instead."""
    in_buckets = batch_lines.groupBy("_bucket").agg(F.approx_count_distinct(key).alias("keys")).collect()
    touched = [(r["_bucket"],) for r in in_buckets]
    if not touched:
        return
    stored = m.spark.read.schema(batch_lines.schema).parquet(m.lines_path).filter(in_partitions(["_bucket"], touched))
    if sum(r["keys"] for r in in_buckets) <= FEW_KEYS:
        keys = F.broadcast(batch_lines.select(F.col(key).alias("_k")).distinct())
        upsert_by_key(m.spark, m.mart_path, build(stored.join(keys, stored[key].eqNullSafe(keys["_k"]), "left_semi")), key)
        return
    mart = VersionedTable(m.spark, m.mart_path, ["_bucket"])
    rows = build(stored).withColumn("_bucket", bucket_of(key))
    mart.commit(mart.stage(rows.hint("rebalance", "_bucket")), touched)


def streaming_promotion_effect(
    spark: SparkSession, source: str, store: TableStore, dim_promo: DataFrame, files_per_batch=None
) -> DataFrame:
    """Promotion rows of the promotions a batch reaches are recomputed from all
    their stored lines and upserted; other promotions keep their rows."""
    m = StreamingMart(spark, store, "promotion_effect")
    empty = wh.promotion_effect(wh.order_fact(spark.createDataFrame([], RAW_ORDERS)), dim_promo)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = wh.order_fact(batch).select(*PROMOTION_COLUMNS).filter(F.col("promotion_id").isNotNull())
        lines = m.add_lines(lines.withColumn("_bucket", bucket_of("promotion_id")), batch_id, ["_bucket"])
        _update_keys(m, lines, "promotion_id", lambda stored: wh.promotion_effect(stored, dim_promo))

    m.run(raw_order_stream(spark, source, files_per_batch), handle)
    return keyed_mart(spark, m.mart_path, empty)


def streaming_customer_behavior(
    spark: SparkSession, source: str, store: TableStore, dim_cust: DataFrame, files_per_batch=None
) -> DataFrame:
    """Customer rows of the customers a batch reaches are recomputed from all
    their stored lines and upserted. Recency depends on the latest order date of
    all lines, which moves for every customer, so stored rows keep their last
    order date and recency is taken at read time from the latest stored date."""
    m = StreamingMart(spark, store, "customer_behavior")
    empty = wh.customer_behavior(wh.order_fact(spark.createDataFrame([], RAW_ORDERS)), dim_cust)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = wh.order_fact(batch).select(*CUSTOMER_COLUMNS).withColumn("_bucket", bucket_of("customer_id"))
        lines = m.add_lines(lines, batch_id, ["_bucket"])
        _update_keys(m, lines, "customer_id", lambda stored: wh.customer_behavior(stored, dim_cust).drop("recency_days"))

    m.run(raw_order_stream(spark, source, files_per_batch), handle)
    if not _exists(spark, m.lines_path):
        return empty
    mart = keyed_mart(spark, m.mart_path, empty.drop("recency_days"))
    latest = m.lines().agg(F.max("order_date")).scalar()
    return mart.withColumn("recency_days", F.datediff(latest, F.col("last_order_date"))).select(
        *empty.columns
    )


def streaming_fact_ingest(spark: SparkSession, source: str, store: TableStore, files_per_batch=None) -> DataFrame:
    """Every raw line goes to the fact or, with its reason, to the quarantine."""
    m = StreamingMart(spark, store, "fact_ingest")
    quarantine = m.store.path("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        m.add_lines(wh.order_fact(batch), batch_id, MONTH)
        rejected = wh.rejected_order_lines(batch).withColumn("_batch", F.lit(batch_id))
        write_partitions(rejected, quarantine, ["_batch"])

    m.run(raw_order_stream(spark, source, files_per_batch), handle)
    if not _exists(spark, m.lines_path):
        return wh.order_fact(spark.createDataFrame([], RAW_ORDERS))
    return m.lines().select(*FACT_COLUMNS)


def quarantined_lines(spark: SparkSession, store: TableStore) -> DataFrame:
    path = store.sub("streams/fact_ingest").path("quarantine")
    return spark.read.parquet(path).drop("_batch")
