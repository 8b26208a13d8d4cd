import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import hard_negatives
from emporium.llm.hard_negatives import Block, Window, mine_hard_negatives, search

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows):
    usable = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * float(np.float32(x))) for x in v], label)
    out = []
    for a, (v, label) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(fits[:5])]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(500):
        v = centres[i % 6] + rng.normal(size=12) * 0.7
        rows.append((i, (v / np.linalg.norm(v)).round(1 + i % 3).tolist(), int(rng.integers(0, 4)), None))
    rows += [(500 + i, rows[i][1], i % 3, "x") for i in range(0, 60, 2)]
    rows += [(700, None, 1, None), (710, [], 1, None), (720, [None] + [0.1] * 11, 1, None), (730, [float("nan")] * 12, 1, None),
             (740, [float("inf")] * 12, 1, None), (750, [0.0] * 12, 1, None), (760, [0.3, 0.2], 1, None), (761, [0.3, 0.1], 1, None),
             (762, [0.3, 0.1], 2, None), (770, [0.1] * 12, None, None), (None, [0.1] * 12, 1, None)]
    return rows


@pytest.mark.parametrize("chunk", [9, 1000])
def test_finds_what_brute_force_finds(spark, monkeypatch, chunk):
    monkeypatch.setattr(hard_negatives, "CHUNK", chunk)
    rows = made_up_rows()
    df = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(3)
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows)
    assert len(want) > 500
    assert sorted(map(tuple, got)) == want


def test_stops_once_no_unread_row_can_win():
    rng = random.Random(2)
    vectors = np.array([[rng.randint(-9, 9), rng.randint(-9, 9)] for _ in range(5000)] + [[200, -200]] * 3, float)
    block = Block(np.arange(len(vectors)), np.zeros(len(vectors)), vectors)
    window = Window(2)
    assert search(block, np.array([5.0, -5.0]), np.ones(len(vectors), bool), [window]) < 100
    assert window.ids.tolist() == [5000, 5001] and window.scores.tolist() == [2000, 2000]


def test_empty_table_and_no_anchor(spark):
    df = spark.createDataFrame([(1, [0.5], 1, None)], SCHEMA)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(df, F.col("vec_id") > 5).count() == 0
    assert mine_hard_negatives(df, F.lit(True)).count() == 0
