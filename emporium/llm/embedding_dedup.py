"""Near-duplicate vectors through a pivot-permutation index.

A few vectors of the table serve as reference points. Each vector is described
by its nearest ones in order: close vectors see nearly the same points. The
index holds, for every pair of reference points, the vectors that have both
among their nearest; two vectors meet there if the two points that they share
with the lowest numbers are that pair, so each candidate has at least two
points in common and is looked at once. Its cosine is then computed in full.

Where vectors lean one way, even linked ones see different points. The points
are then made fewer until the links of a sample are found, at worst two, under
which every vector meets every other.

Exact copies are one vector with a count. A list is cut into blocks, and each
pair of blocks is a task's work of bounded size; only the smallest vector that
each one reaches there and its number of partners leave it, never the pairs
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.sampling import hashed_sample
from emporium.operators.ranking import materialized

#: Reference points, and how many of them describe a vector.
PIVOTS, NEAREST = 256, 6
#: Vectors that reference points are chosen from, and the cosine that two of them may have.
SAMPLE, APART = 2000, 0.7
#: Share of the sample's own links that the reference points must bring together.
LEAST_FOUND = 0.99
#: Vectors of a block; longer lists are compared block by block.
BLOCK = 256

_LISTED = "key int, dim int, block int, vec long, copies long, pivots binary, vector binary"


def _nearest(cosines: np.ndarray) -> np.ndarray:
    """The nearest reference points of each vector, nearest first."""
    return np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST]


def _pivots(vectors: DataFrame, least: float) -> np.ndarray:
    """Up to ``PIVOTS`` vectors from a sample chosen by a hash of their id, cut
    or filled with zeros to one length: first those that are not alike, then
    others.

    Several points inside one dense group would be equally near to all of its
    members and so tell them nothing."""
    rows = [r[1] for r in sorted(hashed_sample(vectors, SAMPLE, "vec").select("vec", "embedding").collect())]
    sample = _unit([np.array(r) for r in rows], max(map(len, rows), default=1))
    cosines = sample @ sample.T
    alike = cosines > APART
    chosen: list[int] = []
    for k in range(len(sample)):
        if len(chosen) < PIVOTS and not alike[k, chosen].any():
            chosen.append(k)
    chosen += np.setdiff1d(np.arange(len(sample)), chosen)[: PIVOTS - len(chosen)].tolist()
    links = np.triu(cosines >= least, 1)
    while len(chosen) > 2:
        seen = np.zeros((len(sample), len(chosen)), np.float32)
        np.put_along_axis(seen, _nearest(cosines[:, chosen]), 1, axis=1)
        if (links & (seen @ seen.T >= 2)).sum() >= LEAST_FOUND * links.sum():
            break
        chosen = chosen[: len(chosen) // 2 if len(chosen) > 4 * NEAREST else 2]
    return sample[chosen]


def _unit(vectors: list[np.ndarray], dim: int) -> np.ndarray:
    out = np.zeros((len(vectors), dim))
    for row, v in zip(out, vectors):
        row[: min(dim, len(v))] = v[:dim]
    out /= np.maximum(np.abs(out).max(1, keepdims=True), 1e-300)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _listed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector once for every pair among its nearest reference points."""
    nearest = min(NEAREST, len(pivots))
    first, second = np.triu_indices(nearest, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                own = [np.array(v.as_py()) for v in batch.column(1)]
                near = _nearest(_unit(own, pivots.shape[1]) @ pivots.T)
                near = np.sort(near.astype(np.int16), axis=1)
                keys = near[:, first].astype(np.int32) * len(pivots) + near[:, second]
                row = np.repeat(np.arange(len(own)), len(first))
                packed = [v.tobytes() for v in own]
                seen = [n.tobytes() for n in near]
                vec, copies = (batch.column(k).to_numpy() for k in (0, 2))
                yield pa.record_batch(
                    [
                        pa.array(keys.ravel()),
                        pa.array(np.array([len(v) for v in own], np.int32)[row]),
                        pa.array((vec[row] * 0x9E3779B1 >> 7 & 0x7FFFFFFF).astype(np.int32)),
                        pa.array(vec[row]),
                        pa.array(copies[row]),
                        pa.array([seen[k] for k in row], pa.binary()),
                        pa.array([packed[k] for k in row], pa.binary()),
                    ],
                    names=["key", "dim", "block", "vec", "copies", "pivots", "vector"],
                )

    return vectors.select("vec", "embedding", "copies").mapInArrow(run, _LISTED)


def _smallest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``i``, ``j`` lead to."""
    low = np.arange(n)
    while (low[i] != low[j]).any():
        least = np.minimum(low[i], low[j])
        np.minimum.at(low, i, least)
        np.minimum.at(low, j, least)
        low = low[low]
    return low


def _links(rows: dict[str, np.ndarray], n_pivots: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the vectors of one pair of blocks: id, smallest one reachable and number of partners."""
    vec, order = np.unique(rows["vec"], return_index=True)
    side, copies = rows["block"][order], rows["copies"][order]
    x = np.stack([np.frombuffer(rows["vector"][k], np.float64) for k in order])
    x = _unit(list(x), x.shape[1])
    near = np.stack([np.frombuffer(rows["pivots"][k], np.int16) for k in order]).astype(np.int64)
    i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
    if rows["left"][0] != rows["right"][0]:
        i, j = (v[side[i] != side[j]] for v in (i, j))
    shared = (near[i][:, :, None] == near[j][:, None, :]).any(2)
    rank = np.cumsum(shared, 1)
    low = (near[i] * (shared & (rank == 1))).sum(1) * n_pivots + (near[i] * (shared & (rank == 2))).sum(1)
    own = (low == rows["key"][0]) & (rank[:, -1] >= 2) if len(i) else np.zeros(0, bool)
    i, j = i[own], j[own]
    n = np.zeros(len(vec), np.int64)
    np.add.at(n, i, copies[j])
    np.add.at(n, j, copies[i])
    linked = n > 0
    return vec[linked], vec[_smallest_reached(len(vec), i, j)][linked], n[linked]


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors at
    ``least_cosine`` or more) and ``component_id``, the smallest id reachable.

    Vectors that are null, zero, empty or hold a null or non-finite component
    link with nothing, and neither do vectors of different length. Rows with
    equal vectors link with each other. Extra columns are ignored."""
    given = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    usable = F.coalesce(sound & F.exists("embedding", lambda v: v != 0), F.lit(False))
    keyed = given.select("vec", F.when(usable, F.transform("embedding", lambda v: v + 0.0)).alias("embedding"))
    classes = materialized(
        keyed.where("embedding is not null and vec is not null").groupBy("embedding")
        .agg(F.min("vec").alias("vec"), F.count("*").alias("copies"))
    )
    pivots = _pivots(classes, least_cosine)
    listed = materialized(_listed(classes, pivots))
    # A list longer than a block is dealt out so that every two of its blocks meet once.
    long_lists = materialized(
        listed.groupBy("key", "dim").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
        .select("key", "dim", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (
        listed.join(long_lists, ["key", "dim"], "left")
        .withColumn("block", F.pmod("block", blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*listed.columns, F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
        .repartition("key", "dim", "left", "right")
        .sortWithinPartitions("key", "dim", "left", "right")
    )
    n_pivots = len(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_over: dict[str, np.ndarray] = {}
        names = ["key", "dim", "left", "right"]

        def groups() -> Iterator[dict[str, np.ndarray]]:
            nonlocal left_over
            for batch in batches:
                rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
                if left_over:
                    rows = {n: np.concatenate((left_over[n], v)) for n, v in rows.items()}
                turns = np.flatnonzero(np.any([rows[n][1:] != rows[n][:-1] for n in names], axis=0)) + 1
                cuts = [0, *turns.tolist()]
                for a, b in zip(cuts, cuts[1:]):
                    if b - a > 1:
                        yield {n: v[a:b] for n, v in rows.items()}
                left_over = {n: v[cuts[-1] :] for n, v in rows.items()}
            if left_over and len(left_over["key"]) > 1:
                yield left_over

        for group in groups():
            vec, smallest, n = _links(group, n_pivots, least_cosine)
            if len(vec):
                yield pa.record_batch([pa.array(vec), pa.array(smallest), pa.array(n)], names=["vec", "near", "n"])

    links = materialized(dealt.mapInArrow(run, "vec long, near long, n long"))
    groups = connected_components(links, "vec", "near")
    found = materialized(
        classes.join(links.groupBy("vec").agg(F.sum("n").alias("n")), "vec", "left")
        .join(groups.withColumnRenamed("node", "vec"), "vec", "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    )
    return keyed.join(found, "embedding", "left").select(
        F.col("vec").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec").alias("component_id")
    )
