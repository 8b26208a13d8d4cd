import os
import random

import numpy as np
from pyspark.sql import functions as F
from rows import odd_texts, words

from emporium.llm import passage_dedup as pd_
from emporium.llm.stored import stored


def test_passages_planted_anywhere_are_found_and_clean_texts_left_alone(spark, monkeypatch):
    rng = random.Random(6)
    exact, near = words(rng, 51), words(rng, 120)
    line = words(rng, 14)
    docs, planted = [], {}
    for i in range(120):
        text = words(rng, rng.randint(30, 200))
        text += line
        if i % 4 == 0:
            passage = exact
        elif i % 4 == 1:
            passage = list(near)
            passage[rng.randrange(120)] = f"changed{i}"
        else:
            passage = []
        at = rng.randint(0, len(text) - 14)
        # Words of its own on both sides, so that no two texts share more than the passage by chance.
        docs.append((i, " ".join([*text[:at], f"before{i}", *passage, f"after{i}", *text[at:]]) + " ß", "x"))
        if passage:
            planted[i] = " ".join(passage)
    docs += [(1000 + i, t, None) for i, t in enumerate(odd_texts())]
    frame = spark.createDataFrame(docs, "doc_id long, text string, kept string")
    for crowd in (pd_.CROWD, 0):
        monkeypatch.setattr(pd_, "CROWD", crowd)
        found = pd_.repeated_passages(frame).collect()
        assert {r.doc_id for r in found} == set(planted)
        text = {d[0]: d[1] for d in docs}
        for r in found:
            assert text[r.doc_id][r.begin : r.end] in planted[r.doc_id] and r.n_words >= 20
            assert r.first_doc_id <= r.doc_id and r.first_doc_id % 4 == r.doc_id % 4
            assert r.kept == (r.first_doc_id == r.doc_id)
        assert {r.first_doc_id for r in found if r.doc_id % 4 == 0} == {0}


def test_copies_are_reported_from_their_first_word_to_their_last(spark):
    rng = random.Random(3)
    docs, planted = [], {}
    for k, n in enumerate([50, 51, 75, 100, 300, 1000] * 5):
        passage = " ".join(words(rng, n))
        for i in (2 * k, 2 * k + 1):
            before, after = " ".join([*words(rng, 40), f"é{i}"]), " ".join([f"after{i}", *words(rng, 40)])
            docs.append((i, f"{before} {passage} {after}"))
            planted[i] = (len(before) + 1, len(before) + 1 + len(passage), n)
    found = pd_.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == sorted(planted)
    for r in found:
        begin, end, n = planted[r.doc_id]
        # A paragraph that differs in its outermost word is still similar enough.
        assert r.begin <= begin and r.end >= end and r.n_words <= n + 2


def test_edited_copies_are_found_as_one_passage(spark):
    rng = random.Random(9)
    docs, planted = [], {}
    for k in range(100):
        passage = words(rng, 60)
        for i in (2 * k, 2 * k + 1):
            own = [*passage]
            if i % 2:
                own[rng.randrange(21, 39)] = f"edited{k}"
            docs.append((i, " ".join([*words(rng, 40), f"before{i}", *own, f"after{i}", *words(rng, 40)])))
            planted[i] = " ".join(own)
    text = dict(docs)
    found = pd_.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    whole = {r.doc_id for r in found if planted[r.doc_id] in text[r.doc_id][r.begin : r.end]}
    assert whole == set(planted)


def test_one_copy_stays_when_a_text_joins_parts_of_others(spark):
    rng = random.Random(8)
    first, second = words(rng, 100), words(rng, 100)
    text = {i: " ".join([*words(rng, 30), f"before{i}", *held, f"after{i}", *words(rng, 30)]) for i, held in [(1, first), (5, first + second), (7, second)]}
    left = dict(text)
    for r in pd_.repeated_passages(spark.createDataFrame(list(text.items()), "doc_id long, text string")).collect():
        if not r.kept:
            left[r.doc_id] = left[r.doc_id][: r.begin] + "#" * (r.end - r.begin) + left[r.doc_id][r.end :]
    assert [sum(" ".join(part) in t for t in left.values()) for part in (first, second)] == [1, 1]


def test_no_link_is_lost_in_a_band_of_many_texts(spark):
    texts = [(100 * k + half, 7, -(100 * k + half), [100 * k + half + i for i in range(16)]) for k in range(20) for half in (0, 1)]
    frame = spark.createDataFrame(texts, "text_hash long, key0 long, key1 long, shingles array<int>").withColumn("docs", F.col("text_hash"))
    assert {tuple(r) for r in pd_._similar(frame, frame.select("text_hash", "shingles").union(frame.select("text_hash", "shingles"))).collect()} == {(100 * k, 100 * k + 1) for k in range(20)}


def test_repeated_shingles_are_numbered():
    found = pd_._numbered(np.array([[5, 3, 5, 5], [1, 2, 3, 4]], np.uint64) << np.uint64(32))
    assert [len(set(row)) for row in found.tolist()] == [4, 4]
    assert set(found[0].tolist()) == set(pd_._numbered(np.array([[5, 5, 3, 5]], np.uint64) << np.uint64(32))[0].tolist())


def test_rows_without_an_id_are_left_alone(spark):
    passage = " ".join(words(random.Random(2), 80))
    rows = [(None, passage), (None, passage), (4, passage), (None, None)]
    assert pd_.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    found = pd_.repeated_passages(spark.createDataFrame([*rows, (9, passage), (9, passage)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin, r.end, r.kept) for r in found) == [(4, 0, len(passage), True), (9, 0, len(passage), False)]


def test_empty_table(spark):
    assert pd_.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_filter_grows_with_its_tokens_and_lets_few_others_through(spark):
    rng = np.random.default_rng(4)
    for n in (0, 1000, 100_000):
        tokens, others = rng.integers(0, 2**64, n, np.uint64), rng.integers(0, 2**64, 100_000, np.uint64)
        frame = spark.createDataFrame([(t,) for t in tokens.view(np.int64).tolist()], "token long")
        bitmap = pd_._filter_of(frame, pd_.BAND_BITS)
        assert len(pd_._let_through(bitmap, tokens)) == n
        assert len(pd_._let_through(bitmap, others)) < 0.02 * len(others)
        assert 8 * len(bitmap) <= max(1 << pd_.LEAST_POWER, 2 * n * pd_.BAND_BITS)


def test_only_stretches_stay_stored_of_all_paragraphs(spark, monkeypatch):
    kept, removed = [], []

    def noted(df, *by, below=None):
        table = stored(df, *by, below=below)
        (removed if below else kept).append(table.inputFiles()[0].removeprefix("file:").replace("///", "/"))
        return table

    monkeypatch.setattr(pd_, "stored", noted)
    copied = " ".join(words(random.Random(8), 60))
    found = pd_.repeated_passages(spark.createDataFrame([(1, copied), (2, copied)], "doc_id long, text string"))
    assert {(r.doc_id, r.begin, r.end) for r in found.collect()} == {(k, 0, len(copied)) for k in (1, 2)}
    assert len(removed) == 4 and not any(map(os.path.exists, removed))
    assert all(map(os.path.exists, kept))
