from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.llm import chat_format as cf

PIECES = st.lists(st.sampled_from(["<|turn|>", "<|end|>", "<|text|>", "<", "|", "\\", "<\\|", "\n", "ok", "é\U0001f600", ""]), max_size=8).map("".join)


def formatted(spark, turns):
    rows = spark.createDataFrame([(*t, 0) for t in turns], "c long, n long, who string, text string, formatted int")
    chats = cf.format_chats(rows.withColumn("parts", cf.text_part(F.col("text"))), "c", "n", "who", "parts")
    return chats.select("*", cf.read_turns(F.col("formatted")).alias("turns"), cf.read_loss_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|end|>"]), PIECES), min_size=1, max_size=30))
def test_every_text_comes_back(spark, turns):
    # Roles and texts made of control strings, one conversation per three turns.
    rows = [(k // 3, k % 3, *t) for k, t in enumerate(turns)]
    for r in formatted(spark, rows):
        own = [t[2:] for t in rows if t[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for who, text in own if who == "assistant")


def test_order_nulls_and_repeated_rows(spark):
    rows = [(1, None, "assistant", "last"), (1, 2, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, "user", "b")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted(spark, rows)}
    assert got == {1: [("user", "a"), ("user", "a"), ("", ""), ("assistant", "last")], None: [("user", "b")]}
    assert formatted(spark, []) == []


def test_attachments_keep_their_place_and_size(spark):
    parts = [
        {"kind": "text", "text": "see <|image|>"}, {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        {"kind": "audio", "uri": "b.wav", "seconds": 1.0}, {"kind": "document", "uri": "c.pdf", "pages": 2}, {"kind": None}, {"kind": "image"},
    ]
    keys = ["kind", "text", "uri", "width", "height", "seconds", "pages"]
    rows = spark.createDataFrame([(1, 0, "assistant", [tuple(p.get(k) for k in keys) for p in parts]), (1, 1, "user", None)], f"c long, n long, who string, parts array<{cf.PART_TYPE}>")
    got = cf.format_chats(rows, "c", "n", "who", "parts").first()
    assert got.formatted == r"<|turn|>assistant<|text|>see <\|image|><|image|><|audio|><|document|><|unknown|><|image|><|end|><|turn|>user<|text|><|end|>"
    assert [(a.kind, a.uri, a.n_tokens) for a in got.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 25), ("document", "c.pdf", 2048), (None, None, 0), ("image", None, 0)]
    assert [(s.turn, s.begin) for s in got.loss] == [(0, len("<|turn|>assistant<|text|>"))]


KINDS = ["text", "image", "end", "turn|>", None]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(KINDS), PIECES), max_size=6), min_size=1, max_size=20))
def test_texts_in_several_parts_come_back(spark, messages):
    # Control strings cut anywhere between parts, and attachments that claim to be one.
    rows = [(k, 0, "user", [(kind, text, None, None, None, None, None) for kind, text in parts]) for k, parts in enumerate(messages)]
    chats = cf.format_chats(spark.createDataFrame(rows, f"c long, n long, who string, parts array<{cf.PART_TYPE}>"), "c", "n", "who", "parts")
    got = {r.conv_id: r.turns for r in chats.select("conv_id", cf.read_turns(F.col("formatted")).alias("turns")).collect()}
    for k, parts in enumerate(messages):
        placeholder = {"image": "<|image|>"}
        want = "".join(text if kind == "text" else placeholder.get(kind, "<|unknown|>") for kind, text in parts)
        assert [tuple(t) for t in got[k]] == [("user", want)]
