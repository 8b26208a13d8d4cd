import random
import re

import pytest
import xxhash
from rows import odd_texts, words

from emporium.llm import simhash_dedup as sd
from emporium.llm.components import connected_components

DOCS = "doc_id long, text string, fp string"


def plain_fingerprint(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + k]) for i in range(len(w) - k + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", odd_texts())
def test_fingerprint_is_the_majority_of_the_shingle_hashes(text, monkeypatch):
    data = None if text is None else text.encode()
    assert sd.fingerprint(data, 3) == plain_fingerprint(text, 3)
    monkeypatch.setattr(sd, "SLAB", 7)
    assert sd.fingerprint(data, 3) == plain_fingerprint(text, 3)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = words(rng, 200)
    texts = odd_texts()
    for k in range(60):
        changed = list(base)
        changed[rng.randrange(200)] = f"new{k % 40}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(rng, 30)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in sd.simhash_groups(docs, 3).collect()}
    fps = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    want = plain_components(fps, lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 2)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == want


@pytest.mark.parametrize("crowd", [0, 3, 1000])
@pytest.mark.parametrize("bits", [1, 2])
def test_crowded_variants_lose_no_link(spark, monkeypatch, crowd, bits):
    monkeypatch.setattr(sd, "CROWD", crowd)
    rng = random.Random(3)
    fps = set()
    for _ in range(6):
        near = rng.getrandbits(64)
        for _ in range(12):
            fps.add(near)
            near ^= 1 << rng.randrange(64)
            if rng.random() < 0.4:
                near ^= 1 << rng.randrange(64)
            if rng.random() < 0.3:
                near ^= 0b111 << rng.randrange(61)
    signed = {f - (1 << 64) if f >> 63 else f for f in fps}
    links = sd.linked_fingerprints(spark.createDataFrame([(f,) for f in signed], "fp long"), bits)
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = plain_components(signed, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits)
    assert {f: got.get(f, f) for f in signed} == want


def test_components_of_chains_stars_and_odd_links(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (7, None), (3, 4), (300, 299)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}


def test_empty_and_repeated_rows(spark):
    assert sd.simhash_groups(spark.createDataFrame([], DOCS), 3).count() == 0
    rows = [(4, "a b c d", None), (4, "a b c d", None), (None, "a b c d", None)]
    got = sd.simhash_groups(spark.createDataFrame(rows, DOCS), 3).collect()
    assert len(got) == 3 and {r.component_id for r in got} == {4}
