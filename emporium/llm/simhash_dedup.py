"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most
shingles differ in few bits. To find all fingerprints within two bits without
comparing all pairs, each is cut into so few segments that in any such pair one
segment differs by one bit at most. Every segment is indexed once for each of
its bits with that bit taken out, an equality join brings together the
fingerprints that share such a variant, and the whole distance is verified.

A variant shared by many distinct fingerprints is not paired up. Its members
are joined through the values one bit away from them instead: two fingerprints
are within two bits exactly when they have such a value in common, so each
member costs 65 rows whatever the size of the crowd, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow import texts
from emporium.llm.components import connected_components
from emporium.operators.ranking import materialized

HASH_SEED = 42
MAX_BITS = 2
#: Distinct fingerprints up to which a shared variant is paired up directly.
CROWD = 32
#: Bytes of a text that are cut into words at a time.
SLAB = 1 << 22


def _word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs; each run starts with the last ``overlap``
    words of the one before."""
    start, carried = 0, []
    while start < len(data):
        end = start + SLAB
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        words = carried + data[start:end].split()
        yield words
        carried = words[-overlap:] if overlap else []
        start = end


def fingerprint(data: bytes | None, shingle_words: int) -> int:
    """SimHash of the text's shingles (repeats included), lower-casing A-Z.

    Words are cut at ASCII white space. A text with fewer words than a shingle
    counts as one shingle; no text or no words gives zero."""
    ones, total, short = np.zeros(64, np.int64), 0, []
    for words in _word_runs((data or b"").lower(), shingle_words - 1):
        short = words
        if len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
    if not total:
        if not short:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(short), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: ``doc_id`` and its ``fp`` as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in texts(batch.column(1))), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fp long")


def _variants(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per bit, with the bit's segment and without the bit."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return distinct.select("fp", F.posexplode(F.lit(signed)).alias("bit", "mask")).select(
        "fp", F.col("bit").cast("byte").alias("bit"), F.col("fp").bitwiseAND(F.col("mask")).alias("rest")
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a``, ``b``: links whose components are those of all pairs of the
    distinct fingerprints ``fp`` at ``max_bits`` (1 or 2) differing bits or fewer."""
    if max_bits not in (1, 2):
        raise ValueError("fingerprints are linked at 1 or 2 differing bits")
    variants = _variants(distinct, max_bits)
    shared = materialized(variants.groupBy("bit", "rest").agg(F.count("*").alias("n")).where("n > 1"))
    members = materialized(variants.join(shared, ["bit", "rest"]))
    few = members.where(F.col("n") <= CROWD)
    pairs = (
        few.select("bit", "rest", F.col("fp").alias("a"))
        .join(few.select("bit", "rest", F.col("fp").alias("b")), ["bit", "rest"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    bits = F.lit([-(1 << 63) if b == 63 else 1 << b for b in range(64)])
    crowded = members.where(F.col("n") > CROWD).select("fp").distinct()
    if max_bits == 1:
        near = crowded.select("fp", F.posexplode(bits).alias("bit", "mask")).select(
            "fp", "bit", F.col("fp").bitwiseAND(F.bitwise_not("mask")).alias("near")
        )
    else:
        near = crowded.select("fp", F.explode(F.concat(F.array(F.lit(0).cast("long")), bits)).alias("mask")).select(
            "fp", F.lit(0).alias("bit"), F.col("fp").bitwiseXOR(F.col("mask")).alias("near")
        )
    near = materialized(near)
    hubs = materialized(near.groupBy("bit", "near").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1"))
    through = near.join(hubs, ["bit", "near"]).where(F.col("fp") != F.col("b")).select(F.col("fp").alias("a"), "b")
    return pairs.union(through).distinct()


def simhash_groups(
    docs: DataFrame,
    shingle_words: int,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable through near-duplicate links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Equal fingerprints are one node, so a group of copies of any size costs one
    row in the search. Repeated rows each get a row; a null id is never the
    component of a group that holds another id. Extra columns are ignored."""
    marks = materialized(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialized(marks.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct.select("fp"), max_bits), "a", "b")
    rooted = materialized(
        distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
            "fp", "first_id", F.coalesce("component", "fp").alias("root")
        )
    )
    lowest = materialized(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = materialized(rooted.join(lowest, "root").select("fp", "component_id"))
    return marks.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
