import random
import re

from rows import odd_texts, words

from emporium.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def cut(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(docs, items, size=10):
    out = {}
    for doc, text in docs:
        w, hit, found = cut(text), set(), set()
        for item, passage in items:
            p = cut(passage)
            n = min(size, len(p))
            for i in range(len(p) - n + 1 if p else 0):
                for at in range(len(w) - n + 1):
                    if w[at : at + n] == p[i : i + n]:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_matches_comparing_every_window(spark, monkeypatch):
    rng = random.Random(9)
    items = [(i, " ".join(words(rng, rng.choice([1, 2, 3, 5, 9, 10, 11, 25])))) for i in range(14)]
    items += [(14, items[7][1]), (15, None), (16, "..."), (17, "Same same same same same same same same same same same same"), (18, "漢字 ß")]
    docs = list(enumerate(odd_texts()))
    for i in range(100, 130):
        text = words(rng, rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            w = cut(rng.choice(items)[1])
            low = rng.randint(0, max(0, len(w) - 12))
            at = rng.randint(0, len(text))
            text[at:at] = w[low : low + rng.randint(8, 25)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text).title() if i % 2 else " ".join(text)))
    docs += [(200, "same " * 40), (201, "漢字, ß; 漢字 ß")]
    d = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, n_hit int")
    b = spark.createDataFrame([(*x, 2) for x in items], "item_id long, text string, doc_id int")
    want = plain_overlap([(i, t[:300] if t and len(t) > 50_000 else t) for i, t in docs], items)
    want[7] = (30_000, *want[7][1:])
    for slab in (dc.SLAB, 16):
        monkeypatch.setattr(dc, "SLAB", slab)
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in dc.benchmark_overlap(d, b).collect()}
        assert got == want


def test_empty_tables_null_ids_and_repeated_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, passage), (1, passage), (1, passage), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (5, passage)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_hit, tuple(r.item_ids)) for r in dc.benchmark_overlap(docs, items).collect())
    assert got == [(0, 12, ("5",)), (1, 12, ("5",)), (1, 12, ("5",)), (2, 0, ())]
    assert {r.n_hit for r in dc.benchmark_overlap(docs, items.limit(0)).collect()} == {0}
    assert dc.benchmark_overlap(docs.limit(0), items).count() == 0
