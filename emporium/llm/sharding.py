"""Cutting a data set into shards of near-equal size.

Rows that must stay together form a group. Groups are given out by longest
processing time first: in order of size, each goes to the shard with the least
so far, found through a heap. The many small groups are first tied into
bundles by a hash, so that the schedule handles a number of units that depends
on the number of shards alone, never on the number of rows; only groups too
large for a bundle are scheduled one by one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.ranking import materialized

#: Bundles of small groups per shard; more make the shards' sizes closer.
BUNDLES = 512
#: A group above a shard's fair share divided by this is scheduled alone.
LARGE = 64
#: Rows of a shard numbered in one window, about, and the slices of a shard at least.
SLICE_ROWS, LEAST_SLICES = 1_000_000, 128


def longest_first(sizes: dict, n_shards: int) -> dict:
    """Shard of each unit: by size, the largest first, to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    shards = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        shards[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return shards


def assign_shards(rows: DataFrame, n_shards: int, together: Column, size: Column, order: Column) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot``, numbering each
    shard's rows without gaps from 0.

    Rows with equal ``together`` share a shard; null is a group like any other.
    ``size`` must not be negative, null counts as 0. ``order`` spreads and
    orders a shard's rows; ties and repeated rows get slots of their own. A
    group larger than a fair share makes its shard larger than the others, as
    it can't be cut. Columns named shard or slot are replaced."""
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(
        F.struct(*[rows[c] for c in kept]).alias("row") if kept else F.lit(None).alias("row"),
        F.xxhash64(together).alias("unit"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(order, together).alias("spread"),
    )
    groups = materialized(keyed.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    total, n_rows = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    large = F.col("size") > total / (n_shards * LARGE)
    bundle = F.pmod(F.xxhash64("unit"), F.lit(n_shards * BUNDLES))
    alone = {(1, r[0]): r[1] for r in groups.where(large).select("unit", "size").collect()}
    tied = {(0, r[0]): r[1] for r in groups.where(~large).groupBy(bundle).agg(F.sum("size")).collect()}
    shards = longest_first(alone | tied, n_shards)
    single = spark.createDataFrame([(k, s) for (kind, k), s in shards.items() if kind], "unit long, own_shard int")
    bundled = spark.createDataFrame([(k, s) for (kind, k), s in shards.items() if not kind], "bundle long, shard int")

    slices = max(LEAST_SLICES, n_rows // (n_shards * SLICE_ROWS))
    placed = (
        keyed.join(F.broadcast(single), "unit", "left")
        .withColumn("bundle", bundle)
        .join(F.broadcast(bundled), "bundle", "left")
        .select("row", "spread", F.coalesce("own_shard", "shard").alias("shard"), F.pmod("spread", F.lit(slices)).alias("slice"))
    )
    counts = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialized(counts.select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "slice").orderBy("spread")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "slice"])
        .select(*[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
