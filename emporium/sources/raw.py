"""Readers for the raw exports: Parquet, or CSV with a header row.

CSV follows RFC 4180: fields with commas, quotes or line breaks stand in double
quotes, and a quote inside them is doubled. An empty field is NULL and a quoted
empty field an empty text, so that every value comes through unchanged. As
quoted line breaks keep Spark from splitting a file, each file is one task:
large exports should come as a folder of many files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.schemas import RAW_DELIVERIES, RAW_SCHEMAS

LOAD_TIME = "etl_time"

#: What the parser hands on for a quoted empty field; no text of an export holds a NUL.
_EMPTY_TEXT = "\0"
#: A header with other columns and a value that doesn't fit its type stop the load.
_CSV = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_TEXT,
    "maxCharsPerColumn": -1,
}


def raw_path(raw_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{table}.{fmt}"


def read_raw(
    spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one raw table under its declared schema; no type inference.

    CSV exports come without the load time, which is the loader's to set."""
    schema, path = RAW_SCHEMAS[table], raw_path(raw_dir, table, fmt)
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    columns = [f for f in schema if f.name != LOAD_TIME]
    given = spark.read.schema(T.StructType(columns)).options(**_CSV).csv(path)
    texts = {f.name for f in columns if isinstance(f.dataType, T.StringType)}
    return given.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def read_orders(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, raw_dir, "ods_orders_raw", fmt)


def read_customers(
    spark: SparkSession, raw_dir: str, fmt: str = "parquet"
) -> DataFrame:
    return read_raw(spark, raw_dir, "ods_customers_raw", fmt)


def read_promotions(
    spark: SparkSession, raw_dir: str, fmt: str = "parquet"
) -> DataFrame:
    return read_raw(spark, raw_dir, "ods_promotions_raw", fmt)


def read_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.schema(RAW_DELIVERIES).parquet(raw_path(raw_dir, "ods_deliveries_raw"))
