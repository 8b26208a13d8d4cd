"""Hard negatives: vectors that score nearly as high as an anchor's positives,
but carry another label.

Scores are inner products of whole numbers, so they are exact and ties are
real. They are searched by Fagin's threshold algorithm. A block of vectors has
its members listed by value in every dimension. An anchor reads all lists at
once, from the end where its own component makes products large, and scores in
full whatever it meets. What it has not met scores at most the sum of the
products where it stands; once that falls below the last place of everything
it looks for, the rest of the block stays unread.

Anchors are taken in chunks of bounded size that every task receives. Tasks
read their part of the table in blocks, carry each anchor's best rows from one
block to the next, and hand on those alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import new_folder, stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Anchors that are sent to the tasks at a time.
CHUNK = 20_000
#: Places of each list that an anchor reads first; every further step reads four times as many.
FIRST_STEP = 16


class Block:
    """Vectors of one length, with their order in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, 1)


class Window:
    """The ``n`` best rows of a range of scores; ties go to the smaller id."""

    def __init__(self, n: int, least: float = -np.inf, most: float = np.inf):
        self.n, self.least, self.most = n, least, most
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.must_reach()) & (scores <= self.most)
        if fits.any():
            ids, scores = np.concatenate((self.ids, ids[fits])), np.concatenate((self.scores, scores[fits]))
            order = np.lexsort((ids, -scores))
            _, first = np.unique(ids[order], return_index=True)
            top = order[np.sort(first)[: self.n]]
            self.ids, self.scores = ids[top], scores[top]

    def must_reach(self) -> float:
        """The last place's score, or the least of the range while places are free."""
        return self.scores[-1] if len(self.scores) == self.n else self.least


def search(block: Block, anchor: np.ndarray, allowed: np.ndarray, windows: list[Window]) -> int:
    """Offer the ``allowed`` rows of a block to the windows, best first, until
    no unread row can enter one. Returns how many rows were scored or passed over."""
    n = len(block.ids)
    lists = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, int)
    rising = anchor[lists] > 0
    met = np.zeros(n, bool)
    at, step = 0, FIRST_STEP
    while at < n:
        upto = min(n, at + step)
        seen = np.zeros(n, bool)
        seen[block.order[lists[rising], n - upto : n - at]] = True
        seen[block.order[lists[~rising], at:upto]] = True
        new = np.flatnonzero(seen & ~met & allowed)
        met |= seen
        scores = block.vectors[new] @ anchor
        for window in windows:
            window.offer(block.ids[new], scores)
        at, step = upto, step * 4
        reached = np.where(rising, block.values[lists, n - at], block.values[lists, at - 1])
        if all(reached @ anchor[lists] < window.must_reach() for window in windows):
            break
    return int(met.sum())


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column of lists in whole numbers: for each length, their rows and a matrix."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        given = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)
        sound = np.isfinite(given).all(1)
        # Doubles hold all sums of such products exactly.
        limit = np.floor(np.sqrt(2.0**53 / length))
        yield rows[sound], np.clip(np.floor(given[sound] * SCALE), -limit, limit)


def _task(anchors: pa.Table, windows_of: Callable[[int], list[Window]], same_label: bool) -> Callable:
    """A task's work: the windows of every anchor, filled from all blocks of its part of the table."""
    ids, labels = (anchors.column(k).to_numpy() for k in (0, 1))
    vectors = {int(row): v for rows, matrix in whole_vectors(anchors.column(2).combine_chunks()) for row, v in zip(rows, matrix)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = {row: windows_of(row) for row in vectors}
        for batch in batches:
            row_ids, row_labels = (batch.column(k).to_numpy() for k in (0, 1))
            for rows, matrix in whole_vectors(batch.column(2)):
                if not len(rows):
                    continue
                block = Block(row_ids[rows], row_labels[rows], matrix)
                for row, anchor in vectors.items():
                    if windows[row] and len(anchor) == matrix.shape[1]:
                        allowed = ((block.labels == labels[row]) == same_label) & (block.ids != ids[row])
                        search(block, anchor, allowed, windows[row])
        for row, filled in windows.items():
            for k, window in enumerate(filled):
                if len(window.ids):
                    size = len(window.ids)
                    columns = (np.full(size, ids[row]), np.full(size, k, np.int32), window.ids, window.scores.astype(np.int64))
                    yield pa.record_batch([pa.array(c) for c in columns], names=["anchor_id", "window", "id", "score"])

    return run


def _best(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` best rows of each anchor's window over all tasks, ``place`` counting from 0."""
    once = found.groupBy("anchor_id", "window", "id").agg(F.max("score").alias("score"))
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))), 1, n)
    listed = once.groupBy("anchor_id", "window").agg(ranked.alias("best"))
    return listed.select("anchor_id", "window", F.posexplode("best").alias("place", "row")).select(
        "anchor_id", "window", "place", F.col("row.id").alias("id"), (-F.col("row.below")).alias("score")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor's positives are the ``n_positives`` rows of its label that score
    highest with it. For each of them the ``n_negatives`` best rows of other
    labels are returned that score no higher than the positive and at least
    ``least_percent`` of it; a positive below zero has none.

    Rows with a null id or label, or a vector that is null, empty or holds a
    null or non-finite component, take no part; vectors of different length
    never meet. Rows that share an id count as one, and never as a partner of
    their own id. Components so large that scores would not be exact count as
    the largest that are. Extra columns are ignored."""
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    anchors = stored(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    chunks = -(-anchors.count() // CHUNK)
    rows = rows.drop("is_anchor")
    listed = "anchor_id long, window int, id long, score long"
    folder = new_folder(spark)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for chunk in range(chunks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toArrow()
        found = rows.mapInArrow(_task(own, lambda row: [Window(n_positives)], True), listed)
        positives = stored(_best(found, n_positives))
        scores = defaultdict(list)
        for r in positives.orderBy("anchor_id", "place").collect():
            scores[r.anchor_id].append(r.score)
        own_ids = own.column(0).to_pylist()

        def ranges(row: int, scores=scores, own_ids=own_ids) -> list[Window]:
            return [Window(n_negatives, -(-least_percent * s // 100), s) for s in scores[own_ids[row]]]

        negatives = _best(rows.mapInArrow(_task(own, ranges, False), listed), n_negatives)
        positive = positives.select("anchor_id", F.col("place").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        negatives.join(positive, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(folder)
    return spark.read.schema(out).parquet(folder) if chunks else spark.createDataFrame([], out)
