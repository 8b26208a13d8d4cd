import random
import re
from collections import defaultdict

import pytest
from rows import odd_texts, words

from emporium.llm import line_dedup
from emporium.llm.line_dedup import drop_repeated_lines


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows):
    """Text and number of dropped lines of each (id, text) row."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[line_key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if doc is None or len(line_key(x)) < 10 or min(holders[line_key(x)]) == doc]
        out.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    return out


def made_up_rows():
    rng = random.Random(5)
    pool = [" ".join(words(rng, rng.randint(1, 6))) for _ in range(150)] + ["ÄPFEL und Birnen", "äpfel und Birnen", "", "short"]
    pad = ["", " ", "\t", "\r", "\x0b ", " "]
    texts = [
        "\n".join(rng.choice(pad) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(pad) for _ in range(rng.randint(1, 30)))
        for _ in range(400)
    ]
    rows = [(rng.choice([i, i, i, i // 2]), text) for i, text in enumerate(texts)]
    rows += [(900 + i, t) for i, t in enumerate(odd_texts())] + [(None, texts[0]), (None, None), (3, texts[1]), (3, texts[1]), (-7, texts[2])]
    return rows


@pytest.mark.parametrize("batches", [1, 7])
def test_lines_stay_in_the_first_document_only(spark, monkeypatch, batches):
    monkeypatch.setattr(line_dedup, "BATCHES", batches)
    monkeypatch.setattr(line_dedup, "FANOUT", 2)
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, n_lines string, part int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "part", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_runs_are_merged_level_by_level(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FANOUT", 2)
    seen = line_dedup.SeenLines(spark)
    for k in range(7):
        seen.add(spark.createDataFrame([(h, h, k) for h in range(k * 2, k * 2 + 4)], "line long, check long, doc_id long"))
    assert [len(level) for level in seen.levels] == [1, 1, 1]
    assert sorted((r.line, r.doc_id) for r in seen.owners().collect()) == [(h, max(0, h // 2 - 1)) for h in range(16)]
    seen.close()


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
