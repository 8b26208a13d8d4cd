"""Conversations repaired at the lowest cost.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message. Messages may be blank, repeated,
cut off, missing or said by the wrong role. Every message can be kept (K),
given another role (R) or deleted (D), and empty messages can be inserted (I).

The cheapest edits are found by depth-first branch and bound. A stack holds
partial repairs. Each is cut off if what it has cost, plus the least that the
messages ahead must still cost, exceeds the best complete repair so far, or if
another partial repair reached the same place and last role at lower cost, or at
the same cost with edits that come first in the alphabet. When the stack is
empty, the best repair is proved to be the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
PADDING = " \t\n\x0b\x0c\r"
#: Roles by their initials, and which may follow which; "" is the beginning.
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What completes a conversation after its last message.
ENDINGS = {"": "", "s": "II", "u": "I", "a": ""}
#: Messages that are searched at once.
STRETCH = 16

OUT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role:string,text:string>>"
)


class Message(NamedTuple):
    initial: str
    fault: str


class Step(NamedTuple):
    """The last edit of a partial repair, linked to those before it."""

    before: "Step | None"
    edit: str
    depth: int


def edits_of(step: Step | None) -> str:
    edits = []
    while step:
        edits.append(step.edit)
        step = step.before
    return "".join(reversed(edits))


def comes_first(a: Step | None, b: Step | None) -> bool:
    """Whether the edits up to ``a`` sort before those up to ``b``. Only what
    lies after their last common step is looked at."""
    depth = min(a.depth if a else 0, b.depth if b else 0)
    shorter = bool(b and b.depth > depth)
    while a and a.depth > depth:
        a = a.before
    while b and b.depth > depth:
        b = b.before
    if a is b:
        return shorter
    while a.before is not b.before:
        a, b = a.before, b.before
    return a.edit < b.edit


class Ahead:
    """The least that the messages of a stretch, from a place on, must still cost.

    Blank and repeated messages must go and cut-off ones cost something either
    way. Beyond that, two neighbours that may not follow each other need an
    edit on one of them or between them, and the last message, if its role
    makes what lies beyond dearer, that difference or an edit. Neighbours that
    share no message add up."""

    def __init__(self, messages: list[Message], beyond: dict[str, int]):
        n = len(messages)
        self.messages, self.beyond, self.floor = messages, beyond, min(beyond.values())
        self.fixed, self.next, self.clashes = [0] * (n + 1), [n] * (n + 1), [0] * (n + 1)
        for k in range(n - 1, -1, -1):
            initial, fault = messages[k]
            if fault in ("blank", "duplicate"):
                self.fixed[k], self.next[k], self.clashes[k] = self.fixed[k + 1] + DELETE, self.next[k + 1], self.clashes[k + 1]
                continue
            self.fixed[k], self.next[k] = self.fixed[k + 1] + CUT_OFF * (fault == "truncated"), k
            after = self.next[k + 1]
            if after == n:
                self.clashes[k] = min(self._edit(k), beyond.get(initial, DELETE) - self.floor)
            elif messages[after].initial in FOLLOWS.get(initial, ""):
                self.clashes[k] = self.clashes[after]
            else:
                pair = min(self._edit(k), self._edit(after))
                self.clashes[k] = max(self.clashes[after], pair + self.clashes[self.next[after + 1]])

    def _edit(self, k: int) -> int:
        """The least that an edit on or beside message ``k`` adds to its fixed cost."""
        return DELETE - CUT_OFF if self.messages[k].fault == "truncated" else min(REROLE, INSERT)

    def least(self, k: int, last: str) -> int:
        first = self.next[k]
        if first == len(self.messages):
            return self.fixed[k] + self.beyond[last]
        clashes = self.clashes[first]
        if self.messages[first].initial not in FOLLOWS[last]:
            clashes = max(clashes, self._edit(first) + self.clashes[self.next[first + 1]])
        return self.fixed[k] + clashes + self.floor


def search(messages: list[Message], last: str, beyond: dict[str, int]) -> tuple[int, str, str]:
    """The cheapest edits of a stretch that follows a message of role ``last``:
    their cost with what lies beyond, their initials and the last role after them."""
    ahead, n = Ahead(messages, beyond), len(messages)
    best: tuple[int, Step | None, str] | None = None
    reached: dict[tuple[int, str], tuple[int, Step | None]] = {(0, last): (0, None)}
    stack: list[tuple[int, int, str, int, Step | None]] = [(ahead.least(0, last), 0, last, 0, None)]
    while stack:
        bound, k, last, cost, step = stack.pop()
        if reached[k, last][1] is not step or best and bound > best[0]:
            continue
        if k == n:
            if best is None or bound < best[0] or comes_first(step, best[1]):
                best = bound, step, last
            continue
        initial, fault = messages[k]
        turn, cut_off = FOLLOWS[last][-1], CUT_OFF * (fault == "truncated")
        ways = [("I", k, turn, INSERT), ("D", k + 1, last, DELETE)]
        if fault not in ("blank", "duplicate"):
            ways.append(("R", k + 1, turn, REROLE + cut_off))
            if initial and initial in FOLLOWS[last]:
                ways.append(("K", k + 1, initial, cut_off))
        promising = []
        for edit, at, role, price in ways:
            spent = cost + price
            bound = spent + ahead.least(at, role)
            new = Step(step, edit, step.depth + 1 if step else 1)
            known = reached.get((at, role))
            worse = known and (known[0] < spent or known[0] == spent and not comes_first(new, known[1]))
            if not worse and not (best and bound > best[0]):
                reached[at, role] = spent, new
                promising.append((bound, at, role, spent, new))
        # The most promising one is taken next.
        stack += sorted(promising, key=lambda way: (-way[0], -ord(way[4].edit)))
    return best[0], edits_of(best[1]), best[2]


def cheapest_edits(messages: list[Message]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; ties go to the initials that sort first.

    Long conversations are solved from their end, one stretch at a time: what
    was found behind a stretch is the exact cost of what lies beyond it."""
    beyond = {role: INSERT * len(ending) for role, ending in ENDINGS.items()}
    starts = range(0, len(messages), STRETCH)
    solved = []
    for at in reversed(starts):
        roles = FOLLOWS if at else [""]
        found = {role: search(messages[at : at + STRETCH], role, beyond) for role in roles}
        beyond = {role: cost for role, (cost, _, _) in found.items()}
        solved.append(found)
    edits, last = [], ""
    for found in reversed(solved):
        _, initials, last = found[last]
        edits.append(initials)
    return beyond[""], "".join(edits) + ENDINGS[last]


def faults(rows: list[tuple[str, str]]) -> list[Message]:
    """The first fault of each message: blank, duplicate, truncated or none."""
    seen, out = set(), []
    for row in rows:
        said = row[1].strip(PADDING)
        fault = "blank" if not said else "duplicate" if row in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add(row)
        out.append(Message(row[0][:1], fault))
    return out


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    out, given, last = [], iter(rows), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(given)
        if edit != "D":
            role = role if edit == "K" else ROLES[FOLLOWS[last][-1]]
            out.append((role, text))
            last = role[0]
    return out


def _repaired(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    messages = faults(rows)
    cost, audit = cheapest_edits(messages)
    placed = [t for t in turns if t is not None]
    gaps = max(placed) - min(placed) + 1 - len(set(placed)) if placed else 0
    counts = [sum(m.fault == kind for m in messages) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(not b.initial or b.initial not in FOLLOWS.get(a.initial or "-", ()) for a, b in zip(messages, messages[1:]))
    return gaps, *counts, illegal, cost, audit, [dict(zip(("role", "text"), row)) for row in apply_edits(rows, audit)]


def repair_conversations(messages: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest edits and the
    messages after them.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``blank``, ``duplicate`` and ``truncated`` the messages by their first
    fault: nothing but white space, role and text said before, no ``.``, ``!``
    or ``?`` at the end. ``audit`` names the edits by their initials.

    Messages go by turn, those without one first, ties by role and text. Null
    roles and texts are empty. Messages without a conversation are left out.
    Extra columns are ignored. A conversation is repaired as a whole, and so in
    one task, in time near-linear in its length."""
    said = F.struct(
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    talks = (
        messages.select(F.col(conv).cast("long").alias("conv_id"), said.alias("said")).where("conv_id is not null")
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", "said.turn", "said.role", "said.text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (conv_id.as_py(), *_repaired(turns.as_py(), list(zip(roles.as_py(), texts.as_py()))))
                for conv_id, turns, roles, texts in zip(*batch.columns)
            ]
            names = [field.split()[0] for field in OUT.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)

    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(message)]
    schema = pa.schema(list(zip([field.split()[0] for field in OUT.split(", ")], types)))
    return talks.mapInArrow(run, OUT)
