"""Tables whose partitions are replaced together or not at all.

New contents are written to a folder of their own. One appended log file then
names that folder for every partition it replaces, and readers take each
partition from the folder logged last. A write that stops part way is never
seen, what it was to replace stays as it was, and the write can be repeated.

A table has one writer at a time. Folders that no partition points to any more
are left for readers that still use them; they can be removed when none does.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def in_partitions(cols: list[str], values: list[tuple]):
    """Condition that the integer columns ``cols`` hold one of ``values``."""
    cond = F.lit(False)
    for value in values:
        same = F.lit(True)
        for name, x in zip(cols, value):
            same = same & F.col(name).eqNullSafe(F.lit(x))
        cond = cond | same
    return cond


class VersionedTable:
    """A Parquet table at ``path`` with integer partition columns of few values."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str]):
        self.spark = spark
        self.data, self.log = f"{path}/data", f"{path}/log"
        self.partition_by = partition_by
        fields = [T.StructField(c, T.IntegerType()) for c in partition_by]
        self.log_schema = T.StructType([*fields, T.StructField("version", T.StringType())])

    def _current(self) -> dict[tuple, str]:
        """The version of each partition: one row per partition ever written."""
        try:
            log = self.spark.read.schema(self.log_schema).parquet(self.log)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        latest = log.groupBy(*self.partition_by).agg(F.max("version"))
        return {tuple(r)[:-1]: r[-1] for r in latest.collect()}

    def stage(self, rows: DataFrame) -> str:
        """Write ``rows`` where no reader sees them; returns their version."""
        last = max(self._current().values(), default="v0")
        version = f"v{int(last[1:].split('-')[0]) + 1:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.data}/version={version}")
        return version

    def commit(self, version: str, partitions: list[tuple]) -> None:
        """Make a staged version the whole contents of ``partitions``; those it has no rows of are empty."""
        rows = [(*p, version) for p in partitions]
        self.spark.createDataFrame(rows, self.log_schema).coalesce(1).write.mode("append").parquet(self.log)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole contents of the table."""
        version = self.stage(rows)
        held = self.spark.read.schema(rows.schema).parquet(f"{self.data}/version={version}")
        written = {tuple(r) for r in held.select(*self.partition_by).distinct().collect()}
        self.commit(version, sorted(written | set(self._current())))

    def read(self, schema: T.StructType) -> DataFrame:
        """The committed rows; none if nothing was committed yet."""
        return self._read(schema, self._current())

    def read_staged(self, schema: T.StructType, version: str, partitions: list[tuple]) -> DataFrame:
        """``partitions`` as they will be once ``version`` is committed."""
        return self._read(schema, {tuple(p): version for p in partitions})

    def _read(self, schema: T.StructType, current: dict[tuple, str]) -> DataFrame:
        if not current:
            return self.spark.createDataFrame([], schema)
        held: dict[str, list[tuple]] = {}
        for partition, version in current.items():
            held.setdefault(version, []).append(partition)
        live = F.lit(False)
        for version, partitions in held.items():
            live = live | ((F.col("version") == version) & in_partitions(self.partition_by, partitions))
        folders = [f"{self.data}/version={v}" for v in held]
        columns = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        stored = self.spark.read.schema(columns).option("basePath", self.data).parquet(*folders)
        return stored.where(live).select(*schema.fieldNames())
