"""Samples that reruns repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def hashed_sample(rows: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """About ``n_rows`` rows (all, if there are no more) that differ in
    ``columns``, chosen by a hash of these. Rows that repeat them are one, so
    that what reaches the driver grows neither with copies nor with tasks."""
    place = F.xxhash64(*columns)
    share = min(1.0, n_rows / max(1, rows.agg(F.approx_count_distinct(place)).first()[0]))
    return rows.where(F.pmod(place, F.lit(_PARTS)) < F.lit(int(share * _PARTS))).dropDuplicates(list(columns))
