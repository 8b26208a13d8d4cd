import numpy as np
import pytest

from emporium.llm import embedding_dedup as ed

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def plain_links(rows, least=0.9):
    unit = {}
    for i, v in rows:
        v = np.array([np.nan if x is None else x for x in v or [0]], np.float64)
        if np.isfinite(v).all() and v.any():
            unit[i] = v / np.linalg.norm(v)
    return {i: {j for j in unit if j != i and i in unit and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least} for i, _ in rows}


def component(links, i):
    seen, left = {i}, [i]
    while left:
        for j in links[left.pop()] - seen:
            seen.add(j)
            left.append(j)
    return min(seen)


def test_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(150):
        base = rng.standard_normal(32)
        rows += [base + 0.15 * rng.standard_normal(32) for _ in range(rng.integers(1, 4))]
    big = rng.standard_normal(32)
    rows += [big + 0.05 * rng.standard_normal(32) for _ in range(90)] + [big] * 40
    rows = [[float(x) for x in np.float32(r)] for r in rows]
    rows += [None, [], [0.0] * 32, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(rows))
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    want = plain_links(rows)
    total = sum(map(len, want.values()))
    for block in (256, 16):
        monkeypatch.setattr(ed, "BLOCK", block)
        got = {r.vec_id: r for r in ed.link_vectors(vectors).collect()}
        assert len(got) == len(rows)
        assert all(r.n_links <= len(want[i]) for i, r in got.items())
        assert sum(r.n_links for r in got.values()) >= 0.97 * total
        assert sum(r.component_id == component(want, i) for i, r in got.items()) >= 0.97 * len(rows)
        assert all(got[i].n_links == 0 and got[i].component_id == i for i, v in rows if not want[i])


def test_vectors_linked_only_through_a_later_one_are_one_component(spark):
    rows = [(i, [float(np.cos(np.radians(a))), float(np.sin(np.radians(a)))], None) for i, a in [(1, 0), (2, 50), (3, 25), (4, 75), (5, 180)]]
    found = {r.vec_id: (r.n_links, r.component_id) for r in ed.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (1, 1), 2: (2, 1), 3: (2, 1), 4: (1, 1), 5: (0, 5)}


@pytest.mark.parametrize("n, lean", [(2, 9.0), (400, 2.0), (400, 2.8)])
def test_links_are_found_where_all_vectors_lean_one_way(spark, n, lean):
    rng = np.random.default_rng(7)
    common = np.full(32, lean / 32**0.5)
    rows = [(i, [float(x) for x in np.float32(common + rng.standard_normal(32) / 32**0.5)]) for i in range(n)]
    want = plain_links(rows)
    got = {r.vec_id: r.n_links for r in ed.link_vectors(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()}
    assert sum(map(len, want.values())) > 0
    assert all(got[i] <= len(want[i]) for i in got) and sum(got.values()) >= 0.98 * sum(map(len, want.values()))


def test_empty_table(spark):
    assert ed.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
