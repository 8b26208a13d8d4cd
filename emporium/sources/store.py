"""Where tables are written.

A :class:`TableStore` is a folder of Parquet tables on shared storage. Its root
comes from the session: ``spark.emporium.warehouse.dir`` when set, otherwise
the session's ``spark.sql.warehouse.dir`` (shared storage on a cluster), with
one sub-folder per input data set so that two inputs never share tables.

Whole-table writes replace the previous contents through Spark's overwrite
mode. Multi-table builds that must be read back as one consistent set write
into a fresh run folder and record the run in an append-only run log once all
of their tables are written; readers take the newest committed run, so a run
that stopped part way is never seen.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.emporium.warehouse.dir"

_RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def dataset_tag(raw_dir: str) -> str:
    """Short, stable folder name for an input directory."""
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", raw_dir.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/emporium"
    return root.rstrip("/")


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, raw_dir: str) -> "TableStore":
        return cls(spark, f"{warehouse_root(spark)}/{dataset_tag(raw_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def sub(self, name: str) -> "TableStore":
        return TableStore(self.spark, self.path(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
        header: bool = False,
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        w = df.write.mode("overwrite").format(fmt)
        if header:
            w = w.option("header", True)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.path(name))
        return self.read(name, fmt=fmt, schema=df.schema if fmt == "csv" else None,
                         header=header)

    def read(
        self,
        name: str,
        fmt: str = "parquet",
        schema: T.StructType | None = None,
        header: bool = False,
    ) -> DataFrame:
        r = self.spark.read.format(fmt)
        if schema is not None:
            r = r.schema(schema)
        if header:
            r = r.option("header", True)
        return r.load(self.path(name))

    # -- runs: consistent sets of tables -------------------------------------

    def run_store(self, kind: str, run_id: str) -> "TableStore":
        return TableStore(self.spark, self.path(f"runs/{kind}/{run_id}"))

    def commit_run(self, kind: str, run_id: str) -> None:
        """Record a finished run; only committed runs are ever read."""
        row = [(kind, run_id, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
        (
            self.spark.createDataFrame(row, _RUN_LOG_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(self.path("_run_log"))
        )

    def latest_run(self, kind: str) -> str | None:
        try:
            log = self.spark.read.schema(_RUN_LOG_SCHEMA).parquet(self.path("_run_log"))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = log.filter(F.col("kind") == kind).agg(F.max("run_id")).first()
        return row[0] if row else None
