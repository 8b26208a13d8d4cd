"""Mixing sources to target weights by systematic sampling.

A source's weight gives the share of the mix that it should fill, as far as
repeating its documents allows. Each document of a source is expected to be
taken the same number of times; these expected copies are summed along the
source's documents in order of size, one random offset is added, and a
document is emitted once for each whole number that its sum passes. So every
document comes within one copy of its expectation, and the sizes taken stay
close to the target, as neighbours in the order are alike in size.

The running sum needs no window over a whole source: documents fall into
cells of similar size, the cells' counts are summed first, and each cell then
numbers its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.ranking import materialized

#: Cells into which the documents of a source and size class are dealt.
SLICES = 64
#: Size classes for each doubling of the size.
CLASSES = 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``target`` for each row of ``source`` and ``source_size``.

    Sources in code-point order (null last) take the weights in turn. Together
    they get ``share`` times all sizes; a source stops at ``most`` times its own
    size, and what it leaves is shared by weight among the others. So each gets
    one level times its weight or its limit, and the level follows from the
    limits sorted by weight. One row per source is ordered in one task."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        capped.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    rows: DataFrame,
    source: Column,
    size: Column,
    order: Column,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, the number of
    times that the mix takes the row (0 or more, ``most`` rounded up at most).

    A null source is a source of its own; null sizes count as 0, and a source
    of size 0 is not taken. ``order`` and ``seed`` settle the order among rows
    of like size, so reruns agree. Columns of the three names are replaced."""
    kept = [c for c in rows.columns if c not in ("source_size", "target", "copies")]
    size = F.coalesce(size.cast("long"), F.lit(0))
    keyed = rows.select(
        F.struct(*[rows[c] for c in kept]).alias("row"),
        F.coalesce(source.cast("string"), F.lit("")).alias("name"),
        source.isNull().alias("unnamed"),
        size.alias("size"),
        F.floor(F.log2(size + 1) * CLASSES).cast("int").alias("class"),
        F.xxhash64(order, F.lit(seed)).alias("spread"),
    ).withColumn("slice", F.pmod("spread", F.lit(SLICES)).cast("int"))
    cell = ["unnamed", "name", "class", "slice"]
    cells = materialized(keyed.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    sizes = cells.groupBy("unnamed", "name").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.withColumn("source", F.when(~F.col("unnamed"), F.col("name"))), weights, share, most)
    before = Window.partitionBy("unnamed", "name").orderBy("class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("name", "unnamed", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    placed = materialized(
        cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(
            targets.select(F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("unnamed"), "source_size", "target"),
            ["unnamed", "name"],
        )
        .select(*cell, "before", "source_size", "target", rate.alias("rate"), offset.alias("offset"))
    )
    within = Window.partitionBy(*cell).orderBy("size", "spread")

    def passed(n: Column) -> Column:
        return F.floor(F.col("offset") + F.col("rate") * n)

    place = F.col("before") + F.col("place")
    return (
        keyed.withColumn("place", F.row_number().over(within))
        .join(placed, cell)
        .select(
            *[F.col("row")[c].alias(c) for c in kept],
            "source_size",
            "target",
            F.least(passed(place) - passed(place - 1), F.ceil("rate")).alias("copies"),
        )
    )
