"""From raw documents to sharded training data.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the input tables, and returns the
documents that it keeps; ``run`` writes every step's result as Parquet in the
shared checkpoint folder and hands the reread table to the next. All steps but
the last return the columns of ``documents``. Documents are judged by their
texts, whether ids are missing, repeated or shared, and an empty table passes
through all steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm import decontamination, jobs, language_id, mixing, sharding, simhash_dedup
from emporium.operators.ranking import ensure_checkpoint_dir


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text to decide by. Ids may repeat, and texts
    that share one must not share their fate."""
    return docs.withColumn("_text", F.xxhash64("text"))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text hash is in the one column of ``removed``."""
    gone = removed.toDF("_gone").distinct()
    return _by_text(docs).join(gone, F.col("_text") == F.col("_gone"), "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose text is in no language: null, empty, or without
    letters. Without any label no language can be told, and texts with letters stay."""
    found = language_id.identify_language(_by_text(docs), language_id.train(docs), id_col="_text")
    return _without(docs, found.where(F.col("lang_pred") == language_id.UNDETERMINED).select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest
    id; of rows that repeat it, one stays."""
    marked = _by_text(docs)
    groups = simhash_dedup.simhash_groups(marked, jobs.SIMHASH_SHINGLE_WORDS, id_col="_text")
    group_of = groups.select(F.col("doc_id").alias("_member"), F.col("component_id").alias("_group")).distinct()
    first = F.row_number().over(Window.partitionBy("_group").orderBy(F.col("doc_id").asc_nulls_last(), "text"))
    grouped = marked.join(group_of, F.col("_text") == F.col("_member"))
    return grouped.withColumn("_place", first).where("_place = 1").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontamination.benchmark_overlap(_by_text(docs), jobs.read_table(spark, sf_dir, "benchmark"), id_col="_text")
    return _without(docs, found.where("n_hit > 0").select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    size = F.regexp_count("text", F.lit(jobs.SPACED_WORD))
    mixed = mixing.mix_sources(docs, F.col("source"), size, F.col("doc_id"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.withColumn("_copy", copies).select(*docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each row and its place in it; equal texts stay together."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return sharding.assign_shards(docs, jobs.SHARDS, F.col("text"), size, F.col("doc_id"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
