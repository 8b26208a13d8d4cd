"""Intermediate tables kept as Parquet."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from emporium.operators.ranking import new_folder, stored

__all__ = ["new_folder", "short_lived", "stored"]


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[str]:
    """A new folder for tables that are read only inside the ``with`` block; it is removed after that."""
    folder = new_folder(spark)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
