"""Passages that repeat across documents, by MinHash banding of paragraphs.

Copied passages start and end anywhere, so line breaks can't be trusted to cut
them alike. A paragraph here is a fixed number of words from an anchor, the
word whose shingle has the smallest hash among its neighbours. As the text
itself decides where anchors stand, two documents that share a passage of
``PASSAGE_WORDS`` words share at least one whole paragraph in it.

Paragraphs are signed by MinHash, and those that agree in a band are brought
together: few are paired up, many are grouped once more by all their shingles
but one, which similar paragraphs share, so a band costs in proportion to its
size and loses no link. Each pair's exact Jaccard similarity is verified, equal
texts are one node with any number of places, and connected components cluster
what is to be removed.

A shared passage reaches beyond its paragraphs. Repeated paragraphs that follow
each other in two documents alike make one stretch, and only at the two ends of
a stretch are the words around it fetched and compared: it reaches as far as
both documents agree, and beyond an edited word if the whole stays similar
enough. So do stretches on both sides of edited words become one passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.arrow import texts
from emporium.llm.components import connected_components
from emporium.llm.decontamination import WordHasher, passing, shingle_hashes, token_bitmap
from emporium.llm.stored import short_lived, stored
from emporium.operators.ranking import materialized

SHINGLE_WORDS, LEAST_SIMILARITY = 5, 0.8
#: Words of a paragraph, and of the shortest copied passage that is found for certain.
PARAGRAPH_WORDS, PASSAGE_WORDS = 20, 30
#: Anchors stand at most so many words apart.
APART = PASSAGE_WORDS - PARAGRAPH_WORDS + 1
#: Words around a stretch that are compared: far enough to pass an edited word and reach the end of a short passage.
REACH = 40
#: Shingles that a passage needs for each edited word, which changes up to five of them.
PER_EDIT = math.ceil(SHINGLE_WORDS * (1 + LEAST_SIMILARITY) / (1 - LEAST_SIMILARITY) - 1e-9)
#: Bands of two MinHash values each. At a similarity of 0.8 one paragraph is
#: brought together with a chance of 87 %, and a passage holds several.
BANDS = 2
#: Different texts up to which a band is paired up directly.
CROWD = 12

#: Bits of a filter for each token it holds. Two of them are set: at 16 bits, up
#: to 16 of a thousand other tokens pass by chance, at 64 bits one.
BAND_BITS, END_BITS = 16, 64
#: A filter has 2 to these powers bits at least and at most; a fuller one lets more through and changes no result.
LEAST_POWER, MOST_POWER = 16, 29

#: Paragraphs that are signed at a time, and those of the text that reaches this number.
GROUP_PARAGRAPHS = 20_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _anchors(shingles: np.ndarray) -> np.ndarray:
    """Starts of the text's paragraphs."""
    n = len(shingles) - (PARAGRAPH_WORDS - SHINGLE_WORDS)
    if n <= 0:
        return np.zeros(0, np.int64)
    width = min(n, APART)
    found = []
    for at in range(0, n - width + 1, 1 << 16):
        part = shingles[at : min(at + (1 << 16) + width - 1, n)]
        found.append(np.lib.stride_tricks.sliding_window_view(part, width).argmin(1) + np.arange(at, at + len(part) - width + 1))
    # The first minimum of a moving window never moves back: repeats adjoin.
    places = np.concatenate(found)
    return places[np.diff(places, prepend=-1) > 0]


def _paragraphs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and shingle hashes of each paragraph of a text's word hashes."""
    shingles = shingle_hashes(hashes, SHINGLE_WORDS)
    starts = _anchors(shingles)
    return starts, shingles[starts[:, None] + np.arange(PARAGRAPH_WORDS - SHINGLE_WORDS + 1)]


def _text_hashes(shingles: np.ndarray) -> np.ndarray:
    """Hash of the paragraph from each word on, by the shingles that hold each of its words once."""
    n = max(0, len(shingles) - (PARAGRAPH_WORDS - SHINGLE_WORDS))
    side_by_side = np.stack([shingles[k : k + n] for k in range(0, PARAGRAPH_WORDS, SHINGLE_WORDS)])
    return shingle_hashes(side_by_side, len(side_by_side))[0]


def _keys(own: np.ndarray) -> np.ndarray:
    """Band keys of paragraphs from their shingle hashes."""
    lowest = np.stack([(own * m).min(1, initial=np.uint64(2**64 - 1)) for m in _MULTIPLIERS], 1)
    keys = [(lowest[:, 2 * b] ^ (lowest[:, 2 * b + 1] >> np.uint64(1))) * _MULTIPLIERS[b] for b in range(BANDS)]
    return np.stack(keys, 1)


def _in_groups(texts_held: Iterator[tuple]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of several texts' paragraphs at a time, at least ``GROUP_PARAGRAPHS`` unless they end."""
    held, n = [], 0
    for columns in texts_held:
        held.append(columns)
        n += len(columns[0])
        if n >= GROUP_PARAGRAPHS:
            yield tuple(np.concatenate(c) for c in zip(*held))
            held, n = [], 0
    if n:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """32-bit shingles of each paragraph, repeats told apart by their number: all are sets of one size."""
    short = np.sort((shingles >> np.uint64(32)).astype(np.uint32), 1)
    place = np.arange(short.shape[1])
    first = np.ones(short.shape, bool)
    first[:, 1:] = short[:, 1:] != short[:, :-1]
    repeat = place - np.maximum.accumulate(np.where(first, place, 0), 1)
    return (short + repeat.astype(np.uint32) * np.uint32(0x9E3779B1)).view(np.int32)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each band key. Paragraphs overlap and so share keys with
    their neighbours; that makes none of them repeated."""
    hasher = WordHasher()
    for batch in batches:
        held = (_paragraphs(hasher.words((t or b"").lower())[2])[1] for t in texts(batch.column(0)))
        for own, text in _in_groups((own, np.full(len(own), k, np.uint64)) for k, own in enumerate(held)):
            keys = _keys(own)
            _, once = np.unique(keys ^ (text[:, None] + np.uint64(1)) * _MULTIPLIERS[2], return_index=True)
            token, n = np.unique(keys.ravel()[once], return_counts=True)
            yield pa.record_batch([pa.array(token.view(np.int64)), pa.array(n.astype(np.int64))], names=["token", "n"])


_PLACES = "doc_id long, at long, text_hash long, key0 long, key1 long, shingles array<int>"
#: Of one side of a paragraph: the words from its outermost one on, and where a passage begins or ends that takes in none, one, two ... of them.
_SURROUNDINGS = "place long, is_head boolean, words binary, offsets binary"


def _turned(tokens: np.ndarray) -> np.ndarray:
    """The tokens with their halves swapped, which makes other bits of a bitmap stand for them."""
    return tokens << np.uint64(32) | tokens >> np.uint64(32)


def _filter_of(tokens: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with about ``bits`` bits for each row of the stored column ``token``, of which two are set."""
    power = min(max((tokens.count() * bits).bit_length(), LEAST_POWER), MOST_POWER)
    turned = F.shiftleft("token", 32).bitwiseOR(F.shiftrightunsigned("token", 32))
    return token_bitmap(tokens.select(F.explode(F.array("token", turned)).alias("token")), power)


def _let_through(bitmap: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Places of the tokens of which both bits are set."""
    found = passing(bitmap, tokens)
    return found[passing(bitmap, _turned(tokens[found]))]


def _place(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes that stand for the paragraphs of documents from a word on."""
    h = (at.astype(np.uint64) + doc.astype(np.uint64) * _MULTIPLIERS[0]) * _MULTIPLIERS[1]
    h = (h ^ (h >> np.uint64(32))) * _MULTIPLIERS[3]
    return h ^ (h >> np.uint64(29))


@F.pandas_udf(T.LongType())
def _place_of(doc: pd.Series, at: pd.Series) -> pd.Series:
    return pd.Series(_place(doc.to_numpy(), at.to_numpy()).view(np.int64))


def _signed(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple]:
    """Document, first word, text hash and shingle hashes of each text's paragraphs."""
    for doc, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
        shingles = shingle_hashes(hasher.words((data or b"").lower())[2], SHINGLE_WORDS)
        starts = _anchors(shingles)
        if len(starts):
            own = shingles[starts[:, None] + np.arange(PARAGRAPH_WORDS - SHINGLE_WORDS + 1)]
            yield np.full(len(starts), doc), starts, _text_hashes(shingles)[starts], own


def _surroundings(docs: DataFrame, ends: np.ndarray) -> DataFrame:
    """The words before the paragraphs whose place the bitmap lets through, and
    after those whose place it does with all bits turned."""
    shared = docs.sparkSession.sparkContext.broadcast(ends)

    def around(doc: int, data: bytes, hasher: WordHasher) -> Iterator[tuple]:
        begins, ends, hashes = hasher.words(data)
        starts = _anchors(shingle_hashes(hashes, SHINGLE_WORDS))
        places = _place(np.array([doc]), starts)
        heads, tails = _let_through(shared.value, places), _let_through(shared.value, ~places)
        if not len(heads) + len(tails):
            return
        # Offsets in characters: bytes that do not continue a character.
        chars = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))).astype(np.int32)
        short, begins, ends = (hashes >> np.uint64(48)).astype(np.uint16), chars[begins], chars[ends]
        for at, place in zip(starts[heads].tolist(), places[heads].view(np.int64).tolist()):
            first = max(0, at - REACH)
            yield place, True, short[first : at + 1][::-1].tobytes(), begins[first : at + 2][::-1].tobytes()
        for at, place in zip((starts[tails] + PARAGRAPH_WORDS).tolist(), places[tails].view(np.int64).tolist()):
            yield place, False, short[at - 1 : at + REACH].tobytes(), ends[at - 2 : at + REACH].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        names, types = [c.split()[0] for c in _SURROUNDINGS.split(", ")], [pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                rows = list(around(doc, (data or b"").lower(), hasher))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.mapInArrow(run, _SURROUNDINGS)


def _shared_words(own: list[bytes], first: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words two documents share on one side of stretches of ``lengths``
    words: without any edit, with edited words between, and the number of these."""
    width = REACH + 1
    a, b = (np.frombuffer(b"".join(w.ljust(2 * width, b"\0") for w in side), np.uint16).reshape(-1, width) for side in (own, first))
    held = np.minimum([len(w) // 2 for w in own], [len(w) // 2 for w in first])
    agree = (a == b) & (np.arange(width) < held[:, None])
    exact = np.where(agree.all(1), width, np.argmin(agree, 1))
    edits = np.cumsum(~agree, 1)
    # Behind an edited word a whole shingle must agree again.
    again = np.zeros(agree.shape, bool)
    again[:, SHINGLE_WORDS - 1 :] = np.lib.stride_tricks.sliding_window_view(agree, SHINGLE_WORDS, 1).all(2)
    whole = lengths[:, None] + np.arange(width) - (SHINGLE_WORDS - 1)
    reached = np.where(again & (whole >= PER_EDIT * edits), np.arange(1, width + 1), 0).max(1)
    reached = np.maximum(reached, exact)
    return exact, reached, np.where(reached > exact, edits[np.arange(len(edits)), reached - 1], 0)


_SIDES = (
    "doc_id long, first_doc_id long, run long, shift long, is_head boolean, agrees boolean, edits long, exact_word long, exact_offset long, exact_first long, "
    "word long, offset long, first_offset long"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        given = {name: batch.column(name) for name in batch.schema.names}
        head, at = given["is_head"].to_numpy(zero_copy_only=False), given["at"].to_numpy()
        exact, reached, edits = _shared_words(given["own_words"].to_pylist(), given["first_words"].to_pylist(), given["length"].to_numpy())
        columns = [given[c] for c in ("doc_id", "first_doc_id", "run", "shift", "is_head")] + [pa.array(exact > 0), pa.array(edits.astype(np.int64))]
        for n in (exact, reached):
            columns.append(pa.array(np.where(head, at + 1 - n, at + PARAGRAPH_WORDS - 1 + n)))
            for side in ("own_offsets", "first_offsets"):
                columns.append(pa.array([int.from_bytes(o[4 * k : 4 * k + 4], "little") for o, k in zip(given[side].to_pylist(), n.tolist())], pa.int64()))
        yield pa.record_batch(columns, names=[c.split()[0] for c in _SIDES.split(", ")])


def _places(docs: DataFrame, repeated: np.ndarray) -> DataFrame:
    """The paragraphs with a band key that the bitmap of repeated keys lets through."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            signed: set[int] = set()
            for columns in _in_groups(_signed(batch, hasher)):
                keys = _keys(columns[-1])
                kept = np.unique(_let_through(shared.value, keys.ravel()) // BANDS)
                doc, at, whole, own = (c[kept] for c in columns)
                # Copies of a paragraph in one batch share its signature: the first carries it.
                again = np.array([h in signed or signed.add(h) is not None for h in whole.tolist()], bool)
                offsets = np.concatenate(([0], np.cumsum(~again * own.shape[1]))).astype(np.int32)
                arrays = [
                    pa.array(doc),
                    pa.array(at),
                    pa.array(whole.view(np.int64)),
                    *(pa.array(np.ascontiguousarray(k).view(np.int64), mask=again) for k in keys[kept].T),
                    pa.ListArray.from_arrays(pa.array(offsets, mask=np.append(again, False)), pa.array(_numbered(own[~again]).ravel())),
                ]
                yield pa.record_batch(arrays, names=[c.split()[0] for c in _PLACES.split(", ")])

    return docs.mapInArrow(run, _PLACES)


def _sharing_all_but_one(texts: DataFrame) -> DataFrame:
    """Candidate links ``a``, ``b`` that join all texts which have the same shingles but for one.

    Two paragraphs reach the least similarity only if they differ in one
    shingle at most, so they meet under the digest of the others. As all texts
    under a digest are similar to each other, links to the first one join them."""
    hashed = texts.select("text_hash", F.transform("shingles", lambda s: F.xxhash64(s)).alias("hashes"))
    total = F.aggregate("hashes", F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h))
    digests = hashed.withColumn("total", total).select(
        "text_hash", F.explode(F.transform("hashes", lambda h: F.col("total").bitwiseXOR(h))).alias("rest")
    )
    first = digests.groupBy("rest").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("high")).where("a < high")
    return digests.join(first, "rest").select("a", F.col("text_hash").alias("b"))


def _similar(distinct: DataFrame, signed: DataFrame, folder: str | None = None) -> DataFrame:
    """``a``, ``b``: verified links that join all similar paragraph texts which share a band.

    Neighbouring paragraphs overlap and so are similar too. A band whose texts all
    have the same ``docs``, first and last document, is left out: a link would
    change nothing there. Texts meet by their hashes alone; only those that share
    a band fetch their shingles from ``signed``, which may hold a text more than once.
    What the links are read from is stored in ``folder``."""
    banded = distinct.select(F.explode(F.array("key0", "key1")).alias("key"), "text_hash", "docs")
    sizes = banded.groupBy("key").agg(
        F.count("*").alias("n"), F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), (F.min("docs") < F.max("docs")).alias("differ")
    )
    bands = materialized(sizes.where("n > 1 and differ").drop("differ"))
    banded = banded.drop("docs")
    members = materialized(banded.join(bands, "key"))
    held = stored(signed.join(members.select("text_hash").distinct(), "text_hash").dropDuplicates(["text_hash"]), below=folder)
    ends = members.where("n <= 3").select(F.col("text_hash").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    few = members.where((F.col("n") > 3) & (F.col("n") <= CROWD)).select("key", "text_hash")
    every = few.toDF("key", "a").join(few.toDF("key", "b"), "key").select("a", "b")
    crowded = members.where(F.col("n") > max(CROWD, 3)).select("text_hash").distinct()
    many = _sharing_all_but_one(held.join(crowded, "text_hash"))
    pairs = ends.union(every).union(many).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left, right = held.toDF("a", "left"), held.toDF("b", "right")
    common = F.size(F.array_intersect("left", "right"))
    return (
        materialized(pairs).join(left, "a").join(right, "b")
        .where(common >= LEAST_SIMILARITY * F.size(F.array_union("left", "right")))
        .select("a", "b")
    )


def _outer(rows: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Stretches or passages without those that lie inside another one of their document.

    Near its ends a copied passage can have anchors that its first document
    lacks, and so a later first document for the same words."""
    order = Window.partitionBy("doc_id").orderBy(begin, end.desc(), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("covered", F.max(end).over(order)).where(F.col("covered").isNull() | (end > F.col("covered"))).drop("covered")


def _stretches(places: DataFrame, named: DataFrame) -> DataFrame:
    """Runs of repeated paragraphs that adjoin or overlap in a document and all
    stand in one first document: ``head`` and ``tail`` are the outermost ones.

    In a text that repeats itself their order can differ in the first document."""
    # A paragraph that is only similar differs in an outermost word: next to a copied one it tells nothing new.
    beside = Window.partitionBy("doc_id").orderBy("at").rangeBetween(-PARAGRAPH_WORDS, PARAGRAPH_WORDS)
    repeated = places.join(named, "text_hash").where("doc_id <> first_doc_id").select(
        "doc_id", "first_doc_id", "at", (F.col("first_at") - F.col("at")).alias("shift"), "exact"
    )
    copied = repeated.withColumn("beside", F.max("exact").over(beside)).where("exact or not beside").select(
        "doc_id", "first_doc_id", F.struct("at", "shift").alias("own")
    )
    order = Window.partitionBy("doc_id", "first_doc_id").orderBy("own")
    goes_on = F.coalesce(F.col("own.at") - F.lag("own.at").over(order) <= PARAGRAPH_WORDS, F.lit(False))
    numbered = copied.withColumn("run", F.sum((~goes_on).cast("int")).over(order))
    runs = numbered.groupBy("doc_id", "first_doc_id", "run").agg(F.min("own").alias("head"), F.max("own").alias("tail"))
    sides = []
    for side in ("head", "tail"):
        at, shift = F.col(f"{side}.at"), F.col(f"{side}.shift")
        place, first_place = _place_of("doc_id", at), _place_of("first_doc_id", at + shift)
        sides.append(F.struct(at.alias("at"), place.alias("place"), first_place.alias("first_place"), shift.alias("shift")).alias(side))
    return _outer(runs, F.col("head.at"), F.col("tail.at")).select("doc_id", "first_doc_id", "run", *sides)


def _extended(stretches: DataFrame, around: DataFrame) -> DataFrame:
    """The stretches with as many words on both sides as the two documents share.

    ``first_word``, ``last_word``, ``begin`` and ``end`` tell where one lies in
    its document, those after ``first_`` where in the first one."""
    length = F.col("tail.at") - F.col("head.at") + PARAGRAPH_WORDS
    ends = stretches.select("doc_id", "first_doc_id", "run", length.alias("length"), F.inline(F.array(
        F.struct(F.lit(True).alias("is_head"), "head.*"), F.struct(F.lit(False).alias("is_head"), "tail.*")
    )))
    own = around.toDF("place", "is_head", "own_words", "own_offsets")
    first = around.toDF("first_place", "is_head", "first_words", "first_offsets")
    sides = ends.join(own, ["place", "is_head"]).join(first, ["first_place", "is_head"]).mapInArrow(_compare, _SIDES)

    def of(is_head: bool) -> Column:
        return F.max(F.when(F.col("is_head") == is_head, F.struct(
            "agrees", "edits", "shift", F.struct(F.col("exact_word").alias("word"), F.col("exact_offset").alias("offset"), F.col("exact_first").alias("first_offset")).alias("exact"),
            F.struct("word", "offset", "first_offset").alias("edited"),
        )))

    both = sides.groupBy("doc_id", "first_doc_id", "run").agg(of(True).alias("head"), of(False).alias("tail"))
    # A similar paragraph may stand a word further on in the first document. Then no outermost word agrees, and the
    # paragraphs beside it tell where the passage lies.
    both = both.where("head.agrees or tail.agrees")
    # Edits on both sides may together be too many: then one side ends before its first.
    whole = F.col("tail.edited.word") - F.col("head.edited.word") - (SHINGLE_WORDS - 1)
    too_many = whole < PER_EDIT * (F.col("head.edits") + F.col("tail.edits"))
    tail = F.when(too_many, F.col("tail.exact")).otherwise(F.col("tail.edited"))
    return both.withColumn("end", tail).select(
        "doc_id", "first_doc_id", F.col("head.shift").alias("shift"), F.col("tail.shift").alias("last_shift"),
        F.col("head.edited.word").alias("first_word"), F.col("end.word").alias("last_word"), F.col("head.edited.offset").alias("begin"),
        F.col("end.offset").alias("end"), F.col("head.edited.first_offset").alias("first_begin"), F.col("end.first_offset").alias("first_end"),
    )


def _joined(stretches: DataFrame) -> DataFrame:
    """Stretches of the same two documents made one where only edited words lie between them."""
    order = Window.partitionBy("doc_id", "first_doc_id").orderBy("first_word", "last_word")
    before = {c: F.lag(c).over(order) for c in ("first_word", "last_word", "last_shift")}
    n_edited, n_moved = F.col("first_word") - before["last_word"], F.col("shift") - before["last_shift"]
    lost = SHINGLE_WORDS - 1
    common = F.col("last_word") - F.col("first_word") + before["last_word"] - before["first_word"] - 2 * lost
    every = 2 * (F.col("last_word") - before["first_word"] - lost) + n_moved - common
    similar = (n_edited >= 0) & (n_edited + n_moved >= 0) & (common >= LEAST_SIMILARITY * every)
    first, last = F.col("first_word") + F.col("shift"), F.col("last_word") + F.col("last_shift")
    goes_on = F.coalesce(similar | (n_edited <= 0), F.lit(False))
    return stretches.withColumn("passage", F.sum((~goes_on).cast("int")).over(order)).groupBy("doc_id", "first_doc_id", "passage").agg(
        *[F.min(c).alias(c) for c in ("first_word", "begin")], *[F.max(c).alias(c) for c in ("last_word", "end")],
        F.min(F.least("first_begin", "first_end")).alias("first_begin"), F.max(F.greatest("first_begin", "first_end")).alias("first_end"),
        F.min(F.least(first, last)).alias("first_first_word"), F.max(F.greatest(first, last)).alias("first_last_word"),
    )


def _kept(passages: DataFrame) -> DataFrame:
    """What other documents share with their first one, as passages of that one; overlapping ones are one."""
    pieces = passages.groupBy(F.col("first_doc_id").alias("doc_id"), F.col("first_first_word").alias("first_word")).agg(
        F.max("first_last_word").alias("last_word"), F.min("first_begin").alias("begin"), F.max("first_end").alias("end")
    )
    order = Window.partitionBy("doc_id").orderBy("first_word")
    reached = F.max("last_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts_anew = (F.col("first_word") > F.coalesce(reached, F.lit(-1))).cast("int")
    return pieces.withColumn("reached", starts_anew).withColumn("passage", F.sum("reached").over(order)).groupBy("doc_id", "passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), (F.max("last_word") - F.min("first_word")).alias("n_words")
    )


def _copied_stretches(docs: DataFrame) -> DataFrame:
    """The stored stretches of all documents. The paragraphs take much more room and are removed once these are known."""
    with short_lived(docs.sparkSession) as folder:
        counts = docs.select("text").mapInArrow(_band_keys, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
        repeated = stored(counts.where("n > 1").select("token"), below=folder)
        places = stored(_places(docs, _filter_of(repeated, BAND_BITS)), below=folder)
        distinct = stored(
            places.groupBy("text_hash").agg(
                *(F.first(c, ignorenulls=True).alias(c) for c in ("key0", "key1")),
                F.min(F.struct("doc_id", "at")).alias("low"), F.max("doc_id").alias("high"),
            ),
            below=folder,
        )
        signed = places.where("shingles is not null").select("text_hash", "shingles")
        groups = connected_components(_similar(distinct.withColumn("docs", F.xxhash64("low.doc_id", "high")), signed, folder), "a", "b")
        rooted = distinct.join(groups, F.col("text_hash") == F.col("node"), "left").select(
            "text_hash", "low", "high", F.coalesce("component", "text_hash").alias("root")
        )
        shared = rooted.groupBy("root").agg(F.min("low").alias("first"), F.max("high").alias("high")).where("first.doc_id < high")
        # A paragraph that the first document holds itself stands where it does there, not where a similar one does.
        exact = F.col("low.doc_id") == F.col("first.doc_id")
        named = rooted.join(shared.select("root", "first"), "root").select(
            "text_hash", F.col("first.doc_id").alias("first_doc_id"), F.when(exact, F.col("low.at")).otherwise(F.col("first.at")).alias("first_at"), exact.alias("exact")
        )
        return stored(_stretches(places.select("doc_id", "at", "text_hash"), named))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that other documents hold too.

    ``begin`` and ``end`` are character offsets, ``n_words`` the passage's
    length, ``first_doc_id`` the smallest id among the documents of its
    cluster and ``kept`` whether this is that document. Passages with different
    first documents can overlap, and without those that are not ``kept`` each
    text is still held once.

    Null, empty and short texts hold no passage. Rows of one id are one
    document, and rows without an id are left alone: nothing of them is
    reported, and nothing counts as repeated because of them. Extra columns are
    ignored."""
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    stretches = _copied_stretches(narrow)
    outermost = F.array("head.place", "head.first_place", F.bitwise_not("tail.place"), F.bitwise_not("tail.first_place"))
    ends = _filter_of(stretches.select(F.explode(outermost).alias("token")), END_BITS)
    joined = _joined(_extended(stretches, stored(_surroundings(narrow, ends))))
    passages = stored(_outer(joined, F.col("begin"), F.col("end")))
    others = passages.select(
        "doc_id", "begin", "end", (F.col("last_word") - F.col("first_word")).alias("n_words"), "first_doc_id", F.lit(False).alias("kept")
    )
    kept = _kept(passages).select("doc_id", "begin", "end", "n_words", F.col("doc_id").alias("first_doc_id"), F.lit(True).alias("kept"))
    return others.union(kept)
