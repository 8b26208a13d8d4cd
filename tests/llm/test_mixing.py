import random

import pytest
from pyspark.sql import functions as F

from emporium.llm.mixing import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight, stop sources at their limit, and share the excess again."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, still = share * sum(sizes.values()), {}, set(order)
    while still:
        level = left / sum(weight[s] for s in still)
        over = {s for s in still if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in still}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        still -= over
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "a", "a", "b", "ß", "", None, "z"]), int(rng.expovariate(0.01)), 0) for i in range(5000)]
    rows += [(9000, "nothing", 0, 1), (9001, "nothing", None, 1), (9002, "b", 7, 1), (9002, "b", 7, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target int")
    mix = lambda: mix_sources(docs, F.col("source"), F.col("size"), F.col("doc_id")).orderBy("doc_id", "copies").collect()
    got = mix()
    assert got == mix() and len(got) == len(rows)
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    want, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * (r["size"] or 0)
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=30)


def test_empty_table_and_only_empty_texts(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, source string, size long")
    mix = lambda d: mix_sources(d, F.col("source"), F.col("size"), F.col("doc_id")).collect()
    assert [r.copies for r in mix(docs)] == [0, 0]
    assert mix(docs.limit(0)) == []
