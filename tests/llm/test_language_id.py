import random

import numpy as np
from rows import odd_texts

from emporium.llm import language_id as li

STEMS = {"aa": ["mora", "tiku", "selo"], "bb": ["grzn", "skrt", "vlpo"], "cc": ["éàu", "ôir", "mora"]}


def sample(lang, rng, n=40):
    return " ".join("".join(rng.choice(STEMS[lang]) for _ in range(rng.randint(1, 2))) for _ in range(n))


def labelled(spark, n=60):
    rng = random.Random(1)
    rows = [(i, sample(lang, rng), lang) for i, lang in enumerate(sorted(STEMS) * n)]
    return spark.createDataFrame(rows + [(-1, None, "aa"), (-2, "mora", None)], "doc_id long, text string, lang string")


def test_held_out_texts_are_identified(spark):
    model = li.train(labelled(spark))
    rng = random.Random(2)
    rows = [(i, sample(lang, rng, 8), lang) for i, lang in enumerate(sorted(STEMS) * 20)]
    found = li.identify_language(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    truth = {r[0]: r[2] for r in rows}
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 58
    assert all(0 <= r.score <= 1 for r in found)


def test_code_lengths_are_those_of_a_distribution(spark):
    model = li.train(labelled(spark))
    assert np.allclose(np.exp2(-model.bits.astype(float)).sum(1), 1, atol=1e-3)


def test_slabs_do_not_change_the_code_length(spark, monkeypatch):
    model = li.train(labelled(spark))
    data = sample("bb", random.Random(4), 100).encode()
    whole = model.code_lengths(data)
    monkeypatch.setattr(li, "SLAB", 13)
    assert np.allclose(whole, model.code_lengths(data))


def test_small_bounds_still_give_a_distribution(spark, monkeypatch):
    monkeypatch.setattr(li, "MODEL_BYTES", 20_000)
    model = li.train(labelled(spark))
    assert np.allclose(np.exp2(-model.bits.astype(float)).sum(1), 1, atol=1e-3)
    assert model.predict(sample("bb", random.Random(4)).encode())[0] == "bb"


def test_a_language_with_few_rows_keeps_its_sequences(spark, monkeypatch):
    monkeypatch.setattr(li, "MOST_GRAMS", 60)
    rng = random.Random(5)
    rows = [(i, sample("aa", rng), "aa") for i in range(300)] + [(300, sample("bb", rng, 20), "bb")]
    model = li.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"] and model.predict(sample("bb", rng).encode())[0] == "bb"


def test_a_language_with_many_rows_of_few_texts_is_learned(spark):
    rng = random.Random(6)
    few = [sample("bb", rng) for _ in range(3)]
    rows = [(i, few[i % 3], "bb") for i in range(9000)] + [(i, sample("aa", rng), "aa") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for sample_rows in (3, 50):
        assert li.train(frame, sample_rows=sample_rows).languages == ["aa", "bb"]


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    found = {r.doc_id: r for r in li.identify_language(docs, li.train(labelled(spark))).collect()}
    assert len(found) == len(odd_texts())
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 8}
    empty = li.train(labelled(spark).limit(0))
    unlearned = {r.doc_id: r.lang_pred for r in li.identify_language(docs, empty).collect()}
    assert unlearned == {i: "und" if i in (0, 1, 2, 8) else None for i in range(len(odd_texts()))}
    assert li.identify_language(docs.limit(0), empty).count() == 0
