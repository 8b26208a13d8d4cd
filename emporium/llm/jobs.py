"""Jobs over the text tables: each applies one operator to a whole table.

Every job takes a session and the folder that holds the Parquet tables
``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings`` and
``conversations``, and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    html_text,
    language_id,
    line_dedup,
    mixing,
    passage_dedup,
    sharding,
    simhash_dedup,
    toxicity,
)

#: Runs of characters between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 8
SIMHASH_SHINGLE_WORDS = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in benchmark passages, and a digest of the items found."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    narrow = read_table(spark, folder, "documents").select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("group"),
    )
    placed = sharding.assign_shards(narrow, SHARDS, F.col("group"), F.col("size"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of the rows."""
    docs = read_table(spark, folder, "documents")
    held_out = language_id.id_remainder("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document by its SimHash fingerprint."""
    return simhash_dedup.simhash_groups(read_table(spark, folder, "documents"), SIMHASH_SHINGLE_WORDS)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    narrow = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size")
    )
    mixed = mixing.mix_sources(narrow, F.col("source"), F.col("size"), F.col("doc_id"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from the labels of four fifths of the rows."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = language_id.id_remainder("doc_id", 5) == 0
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors; the smallest id of a group is kept."""
    found = embedding_dedup.link_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and read them back: digests of the
    turns and of the text under the loss mask, and the string's length."""
    rows = conversations.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    chats = chat_format.format_chats(rows, "conv_id", "turn", "role", "parts")
    read = chats.select(
        "conv_id",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages")
    found = html_text.extract_text(pages.select("page_id", "url", "html"), html_text.train(pages), keep=("url",))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that other documents hold too, and which of them keeps it."""
    return passage_dedup.repeated_passages(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of the text that stays."""
    found = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def digest_repairs(repairs: DataFrame) -> DataFrame:
    """Repaired conversations with a digest in place of their messages."""
    said = F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return repairs.withColumn("repaired_sha256", F.sha2(F.array_join(said, "\n"), 256)).drop("repaired")
