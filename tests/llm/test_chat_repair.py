import random
import re
import time

import pytest

from emporium.llm import chat_repair
from emporium.llm.chat_repair import Message, apply_edits, cheapest_edits, faults, repair_conversations


def brute_force(messages):
    """The best edits for every last role, extended message by message."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    states = {"": (0, "")}

    def inserted(states):
        out = dict(states)
        for _ in range(4):
            for last, (cost, audit) in list(out.items()):
                role = follows[last][-1]
                out[role] = min(out.get(role, (10**9, "")), (cost + 3, audit + "I"))
        return out

    for initial, fault in messages:
        new = {}

        def offer(role, cost, audit):
            new[role] = min(new.get(role, (10**9, "")), (cost, audit))

        for last, (cost, audit) in inserted(states).items():
            offer(last, cost + 4, audit + "D")
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                offer(follows[last][-1], cost + 3 + more, audit + "R")
                if initial and initial in follows[last]:
                    offer(initial, cost + more, audit + "K")
        states = new
    return min(v for k, v in inserted(states).items() if k in ("", "a"))


@pytest.mark.parametrize("stretch", [1, 4, 16])
def test_edits_are_the_cheapest_and_sort_first(monkeypatch, stretch):
    monkeypatch.setattr(chat_repair, "STRETCH", stretch)
    rng = random.Random(4)
    for _ in range(4000):
        weights = rng.choice([(8, 1, 1, 1), (1, 1, 1, 1), (2, 0, 0, 3)])
        messages = [Message(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.choices(["", "blank", "duplicate", "truncated"], weights)[0])
                    for _ in range(rng.randint(0, 12))]
        assert cheapest_edits(messages) == brute_force(messages), messages


def test_long_conversations_take_near_linear_time():
    rng = random.Random(6)
    messages = [Message(rng.choice("ssuuaat"), rng.choice(["", "", "blank", "truncated"])) for _ in range(10_000)]
    began = time.perf_counter()
    cost, audit = cheapest_edits(messages)
    assert time.perf_counter() - began < 20
    assert (cost, audit) == brute_force(messages)


# The conversations below are made up for these tests.
def test_faults_and_repaired_messages():
    rows = [("user", "Hi."), ("user", "Hi."), ("user", "\t\n "), ("assistant", "Well"), ("system", "Be kind.  ")]
    assert [m.fault for m in faults(rows)] == ["", "duplicate", "blank", "truncated", ""]
    assert apply_edits(rows, "KDDKRI") == [("user", "Hi."), ("assistant", "Well"), ("user", "Be kind.  "), ("assistant", "")]


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello!", "x"), (1, 5, "assistant", "Hello.", "x"), (1, 5, "assistant", "Hello.", "x"),
        (2, None, "assistant", "Yes?", None), (2, 2, None, None, None), (2, 3, "user", "Why", None),
        (3, 1, "user", "", None), (None, 1, "user", "Lost.", None),
        (4, 1, "user", "x" * 200_000 + ".", None), (4, 2, "assistant", "Ünïcode 漢字!", None),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert tuple(got[1])[1:8] == (3, 0, 1, 0, 1, 4, "KKKD")
    assert tuple(got[2])[1:8] == (0, 1, 0, 1, 2, 11, "IKDD")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert got[4].cost == 0 and got[4].repaired[1].text == "Ünïcode 漢字!"
    for r in got.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in r.repaired))


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
