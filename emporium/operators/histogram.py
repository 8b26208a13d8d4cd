"""Equal-width histograms with a fixed number of bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fixed_bins(
    spark: SparkSession, df: DataFrame, value: str, bins: int, count_col: str = "cnt"
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins over [min, max].

    The last bin is closed; a constant column is widened by 0.5 on each side;
    empty bins are listed with count 0. Bin bounds are scalar subqueries, so
    the data is scanned for min/max and once more for the counts.
    """
    x = df.select(F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    lo0 = x.agg(F.min("_x")).scalar()
    hi0 = x.agg(F.max("_x")).scalar()
    lo = F.when(lo0 == hi0, lo0 - F.lit(0.5)).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + F.lit(0.5)).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((F.col("_x") - lo) / width), F.lit(bins - 1)).cast("int")
    counts = x.select(b.alias("_bin")).groupBy("_bin").agg(F.count(F.lit(1)).alias(count_col))
    every = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    j = every.join(counts, every["bin"] == counts["_bin"], "left")
    return j.select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col),
    )
