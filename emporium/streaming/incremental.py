"""Batch-wise merges that keep the order fact and the daily mart current.

Raw lines arrive in load batches (files landing in a folder, read with a file
stream and ``foreachBatch``; progress lives in the query's checkpoint on shared
storage, so a restart resumes after the last committed batch).

The merged fact holds one row per order line key ``(order_id, line_no)``: of all
lines of a key that pass the fact rules, the one with the latest ``etl_time``.
It is stored by order month, like the batch fact. A batch first finds the
stored rows of its keys (a scan of the key columns only, joined with the
batch's keys); the months of those rows and of the batch's own lines are the
only ones rewritten. Inside them, rows of other keys are carried over
unchanged and each batch key keeps its latest line, so new lines mostly
rewrite the newest months and a late line or correction rewrites its own
month. The rewritten months are committed together, and merging is idempotent,
so a batch replayed after a stop at any point gives the same table.

The daily mart is stored by order month. While a batch merges, the days that
gain, lose or change fact rows are recomputed from the merged months and the
other days of those months are carried over unchanged. The mart is committed
before the fact, so that a replayed batch still knows which days it changed.

A backfill rebuilds chosen order months of the batch fact from the raw layer
and puts them in the place of the old ones all at once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.ranking import stored as stored_once
from emporium.plans import warehouse as wh
from emporium.sources.schemas import FACT_COLUMNS, RAW_ORDERS
from emporium.sources.store import TableStore
from emporium.sources.versioned import VersionedTable, in_partitions
from emporium.streaming.marts import (
    MONTH,
    _exists,
    raw_order_stream,
    write_partitions,
)

KEY = ["order_id", "line_no"]
UPSERT_COLUMNS = FACT_COLUMNS + ["etl_time"]

_PROGRESS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("last_etl_time", T.TimestampType(), True),
        T.StructField("raw_lines", T.LongType(), False),
        T.StructField("merged_lines", T.LongType(), False),
        T.StructField("merged_at", T.TimestampType(), False),
    ]
)


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One row per key: the line with the greatest etl_time (ties: any one).

    ``max_by`` aggregates partially before the shuffle, so a key delivered
    many times costs one row per map task, not one per delivery."""
    value_cols = [c for c in lines.columns if c not in KEY]
    picked = lines.groupBy(*KEY).agg(
        F.max_by(F.struct(*value_cols), F.col("etl_time")).alias("_v")
    )
    return picked.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _same_key() -> Column:
    return (F.col("order_id") == F.col("_oid")) & (F.col("line_no") == F.col("_lno"))


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose key is not among the key rows ``_oid``/``_lno``."""
    return rows.join(keys.select("_oid", "_lno"), _same_key(), "left_anti")


class FactMerger:
    """The merged fact of one store: its table, progress log and checkpoint."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store.sub("streams/fact_upsert")
        self.table = VersionedTable(spark, self.store.path("fact"), MONTH)
        self.progress_path = self.store.path("progress")
        self.checkpoint = self.store.path("_checkpoint")

    def _schema(self) -> T.StructType:
        lines = self.spark.createDataFrame([], RAW_ORDERS)
        return wh.order_fact(lines, keep=["etl_time"]).select(*UPSERT_COLUMNS).schema

    def fact(self) -> DataFrame:
        return self.table.read(self._schema())

    def progress(self) -> DataFrame:
        if not _exists(self.spark, self.progress_path):
            return self.spark.createDataFrame([], _PROGRESS)
        return self.spark.read.parquet(self.progress_path).select(*_PROGRESS.fieldNames())

    def merge(
        self, batch: DataFrame, batch_id: int, follow: Callable[[list, DataFrame], None] | None = None
    ) -> None:
        """Merge one raw batch into the fact.

        ``follow`` gets the order dates whose fact rows the batch may change
        (dates of its passing lines and of the stored rows of its keys, at most
        one value per calendar day) and the months that hold them as they will
        be. It runs before the fact is committed: after a stop in between, the
        batch is merged again and still finds the days that its lines left."""
        # the batch's winning lines are read by several passes below, most of them
        # for their keys only; they are stored once (batch-sized)
        passing = stored_once(
            latest_per_key(wh.order_fact(batch, keep=["etl_time"])).select(*UPSERT_COLUMNS)
        )
        mine = passing.select(
            F.col("order_id").alias("_oid"), F.col("line_no").alias("_lno"), F.col("etl_time").alias("_at")
        )
        stored = self.fact()
        # stored rows of the batch's keys: corrected and repeated lines only, found in the key
        # columns. As files, their size is known: few are broadcast and no stored month is shuffled
        rivals = stored_once(
            stored.select(*KEY, "etl_time", "order_date", *MONTH).join(mine, _same_key())
            .select("_oid", "_lno", "order_date", *MONTH, (F.col("etl_time") > F.col("_at")).alias("_later"))
        )
        touched = passing.select("order_date", *MONTH).unionByName(rivals.select("order_date", *MONTH))
        day_rows = touched.distinct().collect()  # at most one row per calendar day
        if day_rows:
            months = sorted({(r["order_year"], r["order_month"]) for r in day_rows})
            scope = stored.filter(in_partitions(MONTH, months))
            kept = _without(scope, rivals.where(~F.col("_later")))
            merged = kept.unionByName(_without(passing, rivals.where("_later")))
            version = self.table.stage(merged.hint("rebalance", *MONTH))
            if follow:
                follow([r["order_date"] for r in day_rows], self.table.read_staged(self._schema(), version, months))
            self.table.commit(version, months)
        self._record(batch, passing, batch_id)

    def _record(self, batch: DataFrame, passing: DataFrame, batch_id: int) -> None:
        """Append the batch's progress row: its last load time and line counts."""
        raw_stats = batch.agg(F.max("etl_time"), F.count(F.lit(1))).first()
        merged_lines = passing.count()
        row = self.spark.createDataFrame(
            [(batch_id, raw_stats[0], raw_stats[1], merged_lines)],
            "batch_id long, last_etl_time timestamp, raw_lines long, merged_lines long",
        ).withColumn("merged_at", F.current_timestamp())
        write_partitions(row, self.progress_path, ["batch_id"])

    def run(self, source: str, handle, files_per_batch: int | None = None) -> None:
        q = (
            raw_order_stream(self.spark, source, files_per_batch)
            .writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def incremental_fact_upsert(
    spark: SparkSession, source: str, store: TableStore, files_per_batch: int | None = None
) -> DataFrame:
    """Merge every not yet committed load batch under ``source`` into the fact."""
    m = FactMerger(spark, store)
    m.run(source, lambda batch, batch_id: m.merge(batch, batch_id), files_per_batch)
    return m.fact()


# ---------------------------------------------------------------------------
# daily mart over the merged fact
# ---------------------------------------------------------------------------


def incremental_daily_sales(
    spark: SparkSession, source: str, store: TableStore, files_per_batch: int | None = None
) -> DataFrame:
    """Merge load batches into the fact and rewrite only the mart days they touch."""
    m = FactMerger(spark, store)
    mart = VersionedTable(spark, m.store.path("daily_sales"), MONTH)
    schema = wh.daily_sales(wh.order_fact(spark.createDataFrame([], RAW_ORDERS))).schema

    def rewrite_days(day_list: list, fact: DataFrame) -> None:
        days = spark.createDataFrame([(d,) for d in day_list], "_day date")
        months = sorted({(d.year, d.month) for d in day_list})
        old = mart.read(schema).filter(in_partitions(MONTH, months))
        kept = old.join(days, old["order_date"] == days["_day"], "left_anti")
        lines = fact.join(days, fact["order_date"] == days["_day"], "left_semi")
        mart.commit(mart.stage(kept.unionByName(wh.daily_sales(lines.select(*FACT_COLUMNS)))), months)

    m.run(source, lambda batch, batch_id: m.merge(batch, batch_id, rewrite_days), files_per_batch)
    return mart.read(schema)


# ---------------------------------------------------------------------------
# month backfill
# ---------------------------------------------------------------------------


def month_range(first_month: str, last_month: str) -> list[tuple[int, int]]:
    """Inclusive list of (year, month) between two 'YYYY-MM' labels."""
    y0, m0 = (int(x) for x in first_month.split("-"))
    y1, m1 = (int(x) for x in last_month.split("-"))
    out = []
    y, m = y0, m0
    while (y, m) <= (y1, m1):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


class MonthlyFact:
    """The order fact at ``path``, stored by order month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, MONTH)
        self.schema = wh.order_fact(spark.createDataFrame([], RAW_ORDERS)).schema

    def read(self) -> DataFrame:
        return self.table.read(self.schema)

    def replace(self, fact: DataFrame) -> DataFrame:
        self.table.replace(fact.hint("rebalance", *MONTH))
        return self.read()

    def backfill(self, orders_raw: DataFrame, first_month: str, last_month: str) -> DataFrame:
        """Rebuild the months from ``first_month`` to ``last_month`` ('YYYY-MM')
        from the raw lines and return their rows.

        The new months are written beside the old ones and take their place all
        at once, those without valid lines empty. A run that stops before that
        leaves every month as it was. Other months are never opened."""
        months = month_range(first_month, last_month)
        lo = _dt.date(*months[0], 1)
        y, m = months[-1]
        hi = _dt.date(y + (m == 12), m % 12 + 1, 1)
        rebuilt = wh.order_fact(orders_raw).filter((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)))
        self.table.commit(self.table.stage(rebuilt.hint("rebalance", *MONTH)), months)
        return self.read().filter(in_partitions(MONTH, months))
