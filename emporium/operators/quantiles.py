"""Exact percentiles with linear interpolation, computed distributed.

For n sorted values v[0..n-1] the p-th percentile is v[k] + (v[k+1]-v[k])*f
with (n-1)*p = k + f. Equal values are counted before anything is sorted, so a
column of few different values, such as amounts in cents, costs one aggregation.
A running sum of the counts over the sorted values tells where each one ends;
no task ever holds all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators import ranking


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    num_partitions: int | None = None,
) -> DataFrame:
    """One row with a double column per entry of ``probs`` (name -> p)."""
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    ends = ranking.with_running_sum(counts, [F.col("_v")], "_n", "_end", "_total", num_partitions)

    def at(index):
        """The value at a position from 0: the first whose run ends behind it."""
        return F.min(F.when(F.col("_end") > index, F.col("_v")))

    picked = []
    for name, p in probs.items():
        h = (F.col("_total") - 1) * F.lit(p)
        k = F.floor(h)
        picked += [
            at(k).alias(f"_{name}_lo"),
            at(F.least(k + 1, F.col("_total") - 1)).alias(f"_{name}_hi"),
            F.max(h - k).alias(f"_{name}_f"),
        ]
    g = ends.agg(*picked)
    return g.select(
        *[
            (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
            for n in probs
        ]
    )
