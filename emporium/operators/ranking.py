"""Global positions and equal-count tiles without a single-partition window.

``ntile`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned on a total sort key (Spark samples the key to pick
balanced bounds), sorted inside each partition, and numbered there; partition
sizes are summed into offsets (one small row per partition) and joined back.
The sort key must be total (end with a unique column) so that ties cannot pile
into one partition. The numbered rows are checkpointed to reliable storage
before sizes and positions are read from them, so both reads see the same
range bounds even after a lost executor forces recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.store import warehouse_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the warehouse root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{warehouse_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the reliable checkpoint folder and read back.

    For inputs that several passes read (model fitting, multi-pass
    aggregation): each pass reads the stored rows instead of recomputing the
    plan from the raw tables, and a lost executor recomputes nothing before
    the checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession) -> str:
    """A path of its own below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"


def stored(df: DataFrame, *partition_by: str, below: str | None = None) -> DataFrame:
    """``df`` written once to a folder of its own below the session's checkpoint
    folder and read back. For wide rows of which later steps read few columns:
    a checkpoint keeps whole rows uncompressed. The files go when the
    checkpoint folder is cleared, or with the folder ``below`` which they are put."""
    path = f"{below}/{uuid.uuid4().hex}" if below else new_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(
    df: DataFrame,
    order: list[Column],
    num_partitions: int | None = None,
    pos_col: str = "_pos",
    total_col: str = "_total",
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS),
        )
    )
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(every), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(total_col),
    )
    # one row per range partition: a bounded broadcast
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )


def with_running_sum(
    df: DataFrame, order: list[Column], weight: str, sum_col: str, total_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add the sum of ``weight`` up to and with each row in ``order``, and over all rows."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialized(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum(weight).alias("_size")).select(
        "_part",
        F.coalesce(F.sum("_size").over(every), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(total_col),
    )
    upto = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per range partition: a bounded broadcast
    return (
        ranged.withColumn(sum_col, F.sum(weight).over(upto)).join(F.broadcast(offsets), "_part")
        .withColumn(sum_col, F.col("_offset") + F.col(sum_col)).drop("_part", "_offset")
    )


def tile_of(pos: Column, total: Column, k: int) -> Column:
    """Tile 1..k of a 1-based position so that sizes differ by at most one and
    the larger tiles come first (the rule of SQL NTILE)."""
    q = F.floor(total / k)
    r = total - q * k
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def ntile(
    df: DataFrame,
    order: list[Column],
    k: int,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact NTILE(k) over ``order`` computed without a single-partition step."""
    pos = with_position(df, order, num_partitions, "_p", "_n")
    return pos.withColumn(out_col, tile_of(F.col("_p"), F.col("_n"), k)).drop("_p", "_n")


def ntile_by(df: DataFrame, group: str, order: list[Column], k: int, out_col: str) -> DataFrame:
    """Exact NTILE(k) over ``order`` within each value of ``group``.

    All groups are numbered in one go, so that a group of any size is spread
    over the tasks; ``group`` and ``order`` together must be total."""
    pos = with_position(df, [F.col(group), *order], pos_col="_p", total_col="_n").drop("_n")
    groups = pos.groupBy(F.col(group).alias("_group")).agg(F.min("_p").alias("_first"), F.count(F.lit(1)).alias("_size"))
    placed = pos.join(groups, F.col(group).eqNullSafe(F.col("_group")))
    tile = tile_of(F.col("_p") - F.col("_first") + 1, F.col("_size"), k)
    return placed.withColumn(out_col, tile).drop("_p", "_group", "_first", "_size")


def top_rows(
    df: DataFrame, order: list[Column], count: Column, num_partitions: int | None = None
) -> DataFrame:
    """Rows whose position in ``order`` is at most ``count`` (a column over the
    row total ``_total``), e.g. ``floor(_total * 0.2)`` for the top fifth."""
    pos = with_position(df, order, num_partitions, "_pos", "_total")
    return pos.filter(F.col("_pos") <= count).drop("_pos", "_total")
