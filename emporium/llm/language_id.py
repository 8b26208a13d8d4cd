"""Language identification by prediction by partial matching (PPM).

Each language has a byte-level context tree of variable order: how often each
symbol followed each context of up to three symbols in that language's texts.
A symbol unseen in a context is coded by an escape and the next shorter
context, with the symbols already ruled out excluded (escape method C). The
statistics are frozen after training, so a text's exact code length under a
language is a plain sum over its bytes, and the language that codes the text
shortest wins.

Training counts come from a bounded sample of labelled rows and are summed on
the cluster. All code lengths are tabulated once, so that scoring is two array
look-ups per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow import texts

UNDETERMINED = "und"
#: Labelled rows per language that training reads, about; the rest of the labels is not needed.
SAMPLE_ROWS = 1500
#: Most frequent four-symbol sequences kept of each language.
MOST_GRAMS = 100_000
#: Bound of the table of code lengths that is sent to the executors.
MODEL_BYTES = 96 << 20
#: Bytes of a text that are scored at a time.
SLAB = 1 << 20

_LETTER = re.compile(r"[^\W\d_]")


def _symbols() -> np.ndarray:
    """Byte to symbol: 0 for every ASCII byte that is no letter, a letter's
    lower case, and other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0
    for byte in range(ord("a"), ord("z") + 1):
        table[byte] = table[byte - 32] = byte
    return table


_SYMBOL = _symbols()


def _grams(data: bytes) -> np.ndarray:
    """Codes of each symbol with the three before it; the text begins after three gaps."""
    s = np.concatenate((np.zeros(3, np.uint32), _SYMBOL[np.frombuffer(data, np.uint8)].astype(np.uint32)))
    return s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]


@dataclass
class PpmModel:
    """Frozen statistics of all languages.

    ``compact`` maps a symbol to its place in the alphabet, ``row_of`` a code
    of three such places to the longest context kept, and ``bits`` holds the
    code length of each symbol after each context under each language."""

    languages: list[str]
    compact: np.ndarray
    row_of: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that each language's model needs for the whole text."""
        total, size = np.zeros(len(self.languages)), self.bits.shape[1]
        before = np.zeros(3, np.int64)
        for at in range(0, len(data), SLAB):
            part = np.frombuffer(data, np.uint8, min(SLAB, len(data) - at), at)
            s = np.concatenate((before, self.compact[_SYMBOL[part]]))
            rows = self.row_of[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            total += self.bits.reshape(-1, len(self.languages))[rows * size + s[3:]].sum(0, np.float64)
            before = s[-3:]
        return total

    def predict(self, data: bytes | None) -> tuple[str | None, float]:
        """The language that codes the text shortest and its share of the
        probability; ``und`` with 0 without text or letters, and none if the
        model knows no language."""
        if not data or not _LETTER.search(data.decode("utf-8", "replace")):
            return UNDETERMINED, 0.0
        if not self.languages:
            return None, 0.0
        bits = self.code_lengths(data)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _distribution(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context (rows) from its counts and the
    probabilities after its next shorter context."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    rest = np.where(counts > 0, 0, shorter)
    left = rest.sum(1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)
    scale = np.maximum(total + escape, 1)
    seen = counts / scale
    return np.where(total > 0, seen + escape / scale * rest / np.maximum(left, 1e-300), shorter)


def build_model(grams: pd.DataFrame) -> PpmModel:
    """The model from ``lang``, ``gram`` and ``n``."""
    languages = sorted(grams["lang"].unique())
    code = grams["gram"].to_numpy(np.int64)
    lang = np.searchsorted(languages, grams["lang"].to_numpy(str)) if languages else np.zeros(0, int)
    n = grams["n"].to_numpy(np.float64)
    used = np.unique(np.concatenate(([0], code & 255, code >> 8 & 255, code >> 16 & 255, code >> 24)))
    size = len(used) + 1  # the last place stands for all symbols never seen
    compact = np.full(256, size - 1, np.int64)
    compact[used] = np.arange(len(used))
    c = [compact[code >> shift & 255] for shift in (24, 16, 8, 0)]

    per_row = max(1, size * len(languages) * 4)
    context = (c[0] * size + c[1]) * size + c[2]
    # Shares, not counts: a language with few rows keeps its contexts too.
    often = np.bincount(context, n / np.maximum(np.bincount(lang, n), 1)[lang], size**3)
    most = max(0, MODEL_BYTES // per_row - size - 1)
    kept = np.flatnonzero(often)
    kept = np.sort(kept[np.argsort(-often[kept], kind="stable")[:most]])
    pairs = np.unique(kept % size**2)[: max(0, most - len(kept))]
    row_of = np.empty((size, size, size), np.int32)
    row_of[:] = np.arange(size)
    row_of.reshape(-1, size**2)[:, pairs] = size + np.arange(len(pairs))
    row_of.reshape(-1)[kept] = size + len(pairs) + np.arange(len(kept))

    bits = np.empty((size + len(pairs) + len(kept), size, len(languages)), np.float32)
    for k in range(len(languages)):
        own = lang == k
        a, b, d, s, w = (x[own] for x in (*c, n))
        zero = _distribution(np.bincount(s, w, size)[None], np.full((1, size), 1 / size))
        one = _distribution(np.bincount(d * size + s, w, size**2).reshape(size, size), zero)
        place = np.full(size**2, -1)
        place[pairs] = np.arange(len(pairs))
        at = place[b * size + d]
        two = _distribution(
            np.bincount(at[at >= 0] * size + s[at >= 0], w[at >= 0], len(pairs) * size).reshape(-1, size),
            one[pairs % size],
        )
        place3 = np.full(size**3, -1)
        place3[kept] = np.arange(len(kept))
        at = place3[(a * size + b) * size + d]
        shorter = place[kept % size**2]
        below = np.where((shorter >= 0)[:, None], two[shorter] if len(pairs) else one[kept % size], one[kept % size])
        three = _distribution(
            np.bincount(at[at >= 0] * size + s[at >= 0], w[at >= 0], len(kept) * size).reshape(-1, size), below
        )
        bits[..., k] = -np.log2(np.maximum(np.concatenate((one, two, three)), 1e-12))
    return PpmModel(languages, compact, row_of.reshape(-1), bits)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for lang in sorted(set(langs)):
            parts = [np.unique(_grams(t), return_counts=True) for x, t in zip(langs, texts(batch.column(1))) if x == lang and t]
            if parts:
                gram, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(which, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> PpmModel:
    """Fit the model on about ``sample_rows`` different texts of each language,
    on all of them where there are fewer.

    Texts are chosen by a hash, so a rerun trains the same model. Rows without
    language or text are ignored; without any row the model knows no language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()}
    if not sizes:
        return build_model(pd.DataFrame({"lang": [], "gram": [], "n": []}))
    # The counts are approximate: few texts are taken whole, whatever the count says.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / max(1, n - sample_rows / 10)))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()
    grams = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return build_model(grams.withColumn("rank", rank).where(F.col("rank") <= MOST_GRAMS).drop("rank").toPandas())


def identify_language(docs: DataFrame, model: PpmModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Reads nothing but the whole text. Null and empty texts and texts without
    letters are ``und`` with score 0; other texts have a null language if the
    model knows none."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PpmModel(**shared.value)
        for batch in batches:
            found = [model.predict(t) for t in texts(batch.column(1))]
            yield pa.record_batch(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, lang_pred string, score double")


def id_remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a fixed split of the rows."""
    return F.crc32(F.col(id_col).cast("string")) % parts
