"""Finding benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of a fixed number of words. A document
holds a window only if it holds every shingle of it, so it is enough to look
for one: the window's rarest shingle over the whole corpus, its necessary
prefix. Documents emit only the places of such shingles with the words around
them; an equality join brings them together with the windows, the window's
place and length are checked against the document's bounds, and its words are
compared one by one.

What is sent to the executors is a bitmap of fixed size, whatever the size of
the benchmark: a full bitmap lets more places through and costs time, never a
match. The windows themselves stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow import texts
from emporium.operators.ranking import materialized

WINDOW_WORDS = 10
#: Words of a shingle; a shorter window is one shingle.
SHINGLE_WORDS = 3
#: The bitmap has 2 to this power bits.
BITMAP_POWER = 24
#: Bytes of a text that are cut into words at a time.
SLAB = 1 << 20

_WORD = np.array([b >= 128 or chr(b).isascii() and (chr(b).isdigit() or chr(b).islower()) for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(n - 1, base, np.uint64))))


class WordHasher:
    """Places and 64-bit hashes of the words of lower-cased texts."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _run(self, data: bytes, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a = np.frombuffer(data, np.uint8)
        if len(a) >= len(self.up):
            self.up, self.down = _powers(_BASE, 2 * len(a) + 2), _powers(_INVERSE, 2 * len(a) + 2)
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = _WORD[a]
        turns = np.flatnonzero(np.diff(inside))
        starts, ends = turns[::2], turns[1::2]
        sums = np.zeros(len(a) + 1, np.uint64)
        np.cumsum((a.astype(np.uint64) + np.uint64(1)) * self.up[: len(a)], out=sums[1:])
        h = (sums[ends] - sums[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(32))) * _MIX
        return starts + offset, ends + offset, h ^ (h >> np.uint64(29))

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of all words; long texts go in slabs cut between words."""
        parts, start = [], 0
        while start < len(data) or not parts:
            end = min(start + SLAB, len(data))
            while end < len(data) and _WORD[data[end]]:
                end += 1
            parts.append(self._run(data[start:end], start))
            start = max(end, start + 1)
        return tuple(np.concatenate(x) for x in zip(*parts))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words from the words' hashes."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + n]) * _MIX
        out ^= out >> np.uint64(31)
    return out


def token_bitmap(tokens: DataFrame, power: int = BITMAP_POWER) -> np.ndarray:
    """Bitmap of the column ``token`` with 2 ** power bits; one row for each 64 of them at most reaches the driver."""
    rows = tokens.select(F.shiftrightunsigned("token", 64 - power).alias("slot")).select(
        F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit")
    )
    found = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (power - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint8)


def passing(bitmap: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Places of the tokens that the bitmap may hold."""
    slots = (tokens >> np.uint64(65 - (8 * len(bitmap)).bit_length())).astype(np.int64)
    return np.flatnonzero(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """Each window of each item once per shingle: ``item_id``, ``words`` (the
    window, space-joined), ``size`` in words, ``token`` and its ``place`` in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for item, data in zip(batch.column(0), texts(batch.column(1))):
                data = (data or b"").lower()
                starts, ends, hashes = hasher.words(data)
                if not len(starts):
                    continue
                size = min(window_words, len(starts))
                length = min(SHINGLE_WORDS, size)
                tokens = shingle_hashes(hashes, length).view(np.int64)
                words = [data[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist())]
                per = size - length + 1
                at = np.repeat(np.arange(len(words) - size + 1), per)
                place = np.tile(np.arange(per), len(words) - size + 1)
                for k in range(0, len(at), 10_000):
                    a, p = at[k : k + 10_000], place[k : k + 10_000]
                    yield pa.record_batch(
                        [
                            pa.array([item.as_py()] * len(a), pa.int64()),
                            pa.array([" ".join(words[i : i + size]) for i in a.tolist()], pa.string()),
                            pa.array(np.full(len(a), size, np.int32)),
                            pa.array(tokens[a + p]),
                            pa.array(p.astype(np.int32)),
                        ],
                        names=["item_id", "words", "size", "token", "place"],
                    )

    narrow = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "item_id long, words string, size int, token long, place int")


def _corpus_counts(texts_only: DataFrame, lengths: list[int], bitmap: np.ndarray) -> DataFrame:
    """How often each shingle that passes the bitmap occurs in the corpus."""
    shared = texts_only.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for data in texts(batch.column(0)):
                _, _, hashes = hasher.words((data or b"").lower())
                for length in lengths:
                    tokens = shingle_hashes(hashes, length)
                    found.append(tokens[passing(shared.value, tokens)])
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(token.view(np.int64)), pa.array(n.astype(np.int64))], names=["token", "n"])

    return texts_only.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


_PLACES = "row long, doc_id long, n_words long, token long, start long, first long, around array<string>"


def _places(docs: DataFrame, lengths: list[int], window_words: int, bitmap: np.ndarray) -> DataFrame:
    """One row per document with its number of words, and one per place of a
    shingle that passes the bitmap, with the words a window there could reach."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, row = WordHasher(), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = []
            for doc, data in zip(batch.column(0), texts(batch.column(1))):
                data = (data or b"").lower()
                starts, ends, hashes = hasher.words(data)
                n = len(starts)
                sizes.append(n)
                for length in lengths:
                    tokens = shingle_hashes(hashes, length)
                    at = passing(shared.value, tokens)
                    for k in range(0, len(at), 5_000):
                        part = at[k : k + 5_000]
                        first = np.maximum(part - (window_words - length), 0)
                        last = np.minimum(part + window_words, n)
                        around = [
                            [data[s:e].decode("utf-8", "replace") for s, e in zip(starts[i:j].tolist(), ends[i:j].tolist())]
                            for i, j in zip(first.tolist(), last.tolist())
                        ]
                        times = len(part)
                        yield pa.record_batch(
                            [
                                pa.array([row + len(sizes) - 1] * times, pa.int64()),
                                pa.array([doc.as_py()] * times, pa.int64()),
                                pa.array([n] * times, pa.int64()),
                                pa.array(tokens[part].view(np.int64)),
                                pa.array(part.astype(np.int64)),
                                pa.array(first.astype(np.int64)),
                                pa.array(around, pa.list_(pa.string())),
                            ],
                            names=["row", "doc_id", "n_words", "token", "start", "first", "around"],
                        )
            none = [None] * len(sizes)
            yield pa.record_batch(
                [
                    pa.array(np.arange(len(sizes)) + row),
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    *[pa.array(none, pa.int64())] * 3,
                    pa.array(none, pa.list_(pa.string())),
                ],
                names=["row", "doc_id", "n_words", "token", "start", "first", "around"],
            )
            row += len(sizes)

    return docs.mapInArrow(run, _PLACES)


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window) and ``item_ids`` (sorted as strings).

    Words are runs of ASCII digits, letters (A-Z lower-cased) and non-ASCII
    characters. An item shorter than a window is one window; an item or
    document that is null or has no words matches nothing. Repeated rows, and
    rows with a null id, each get their own row; repeated items count once.
    Extra columns are ignored."""
    windows = materialized(benchmark_windows(items, item_id_col, item_text_col, window_words))
    lengths = sorted(r[0] for r in windows.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect())
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = materialized(_corpus_counts(narrow.select("text"), lengths, token_bitmap(windows.select("token"))))
    # A window with a shingle that the corpus lacks occurs nowhere.
    rarest = (
        windows.select("words", "size", "token", "place").distinct()
        .join(counts, "token", "left")
        .groupBy("words", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("least"))
        .where("least.n > 0")
        .select("words", "size", "least.token", "least.place")
    )
    rarest = materialized(rarest)
    places = materialized(_places(narrow, lengths, window_words, token_bitmap(rarest.select("token"))))
    begins = F.col("start") - F.col("place")
    hits = (
        places.where("token is not null")
        .join(rarest, "token")
        .where((begins >= F.col("first")) & (begins + F.col("size") <= F.col("n_words")))
        .where(F.array_join(F.slice("around", (begins - F.col("first") + 1).cast("int"), F.col("size")), " ") == F.col("words"))
        .select("row", begins.alias("begins"), (begins + F.col("size")).alias("ends"), "words")
    )
    hits = materialized(hits.distinct())
    earlier = Window.partitionBy("row").orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("row", "begins", "ends").distinct()
        .withColumn("reached", F.coalesce(F.max("ends").over(earlier), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.lit(0), F.col("ends") - F.greatest("begins", "reached"))).alias("n_hit"))
    )
    named = (
        hits.select("row", "words").distinct()
        .join(windows.select("words", "item_id").distinct(), "words")
        .select("row", F.col("item_id").cast("string").alias("item")).distinct()
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("item")).alias("item_ids"))
    )
    found = covered.join(named, "row", "left")
    return (
        places.where("token is null").select("row", "doc_id", "n_words")
        .join(found, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
