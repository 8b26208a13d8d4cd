import random

import numpy as np
from rows import odd_texts, words

from emporium.llm import toxicity as tx

# The insults are made up for the test.
INSULTS = ["blargface", "zwobble", "quonkhead", "blarging"]


def labelled(rng, n):
    rows = []
    for i in range(n):
        text = words(rng, rng.randint(5, 40))
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return rows


def frames(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    model = tx.train(*frames(spark, labelled(rng, 600)))
    rows = labelled(rng, 150)
    found = {r.doc_id: r.score for r in tx.score_toxicity(frames(spark, rows)[0], model).collect()}
    assert sum((found[i] >= 0.5) == bool(y) for i, _, y in rows) >= 148


def test_odd_texts_and_no_labels(spark):
    docs, labels = frames(spark, [(i, t, None) for i, t in enumerate(odd_texts())])
    model = tx.train(docs, labels)
    assert model.stems == [] and np.array_equal(model.weights, tx.PRIOR)
    scores = [r.score for r in tx.score_toxicity(docs, model).collect()]
    assert len(scores) == len(odd_texts()) and max(scores) < 0.5
    assert tx.score_toxicity(docs.limit(0), model).count() == 0


def reading(text):
    x = tx.Grammar(["scum"]).readings(text.encode())
    return {r for r, v in zip(tx.READINGS, x[1:]) if v}


def test_clauses_are_read_as_a_whole(monkeypatch):
    assert reading("what scum") == {"I"}
    assert reading("You are scum!") == {"Iy"}
    assert reading("you are not scum") == {"Iyn"}
    assert reading("not that it matters to us but scum") == {"I"}
    assert reading("she said scum") == {"Iyr"}
    assert reading("you left. scum stays") == {"I"}
    assert reading("he will kill you") == {"Ty"}
    assert reading("nothing here") == set()
    monkeypatch.setattr(tx, "SLAB", 9)
    assert reading("nothing. you scum. more words") == {"Iy"}


def test_a_negated_insult_weighs_less_before_any_label_is_seen():
    weight = dict(zip(tx.READINGS, tx.PRIOR[1:]))
    assert weight["Iy"] > weight["I"] > weight["Ir"] > weight["Inr"]
