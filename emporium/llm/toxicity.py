"""Toxicity scores from a weighted finite-state grammar of clauses.

Single words say little: "you are scum" and "he never called her scum" share
theirs. Small transducers therefore read each clause word by word. One spots
insults and threats, one knows whether someone is addressed, one how far a
negation reaches, and one whether the words are reported speech. Composed,
they are one machine that gives every match its reading, such as a negated
insult in reported speech, and each reading has a weight of its own.

The insults' stems and the weights are learned from a bounded sample of
labelled texts. Weights start from what the readings mean in plain language
and move as far as the labels demand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow import texts
from emporium.llm.decontamination import WordHasher, shingle_hashes
from emporium.operators.ranking import materialized

#: Labelled rows of each class that training reads, about.
SAMPLE_ROWS = 5000
#: Stems are word beginnings of this many letters.
STEM_LETTERS = range(4, 9)
#: A stem has this many toxic texts and this share of them at least, and toxic
#: texts hold it e to this power times as often as others.
LEAST_TEXTS, LEAST_SHARE, LEAST_ODDS = 4, 0.002, 3.0
MOST_STEMS = 5000
#: Characters of a text that are read at a time, cut between clauses where it can be.
SLAB = 1 << 20

# Word classes of English, German, French and Spanish.
ADDRESSED = "you your yourself he she they them du dich dir ihr euch sie tu toi vous il elle ils tú te usted ustedes él ella ellos".split()
NEGATING = "not no never nobody isn't aren't don't nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún".split()
REPORTING = "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
THREATENING = "kill murder hurt destroy töten umbringen vernichten tuer détruire matar destruir".split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNRo"
SYMBOLS = INSULT + THREAT + TARGET + NEGATION + REPORT + OTHER
#: Words that a negation reaches.
REACH = 3


@dataclass(frozen=True)
class Transducer:
    """A finite-state machine; ``moves`` maps state and symbol to state and output."""

    start: object
    moves: dict

    def compose(self, other: "Transducer") -> "Transducer":
        """The machine that reads each symbol with both and puts out both outputs."""
        start, moves = (self.start, other.start), {}
        open_states = [start]
        while open_states:
            a, b = state = open_states.pop()
            for symbol in SYMBOLS:
                (x, left), (y, right) = self.moves[a, symbol], other.moves[b, symbol]
                if (state, symbol) not in moves:
                    moves[state, symbol] = ((x, y), left + right)
                    open_states.append((x, y))
        return Transducer(start, moves)


def _remembers(symbol: str, output: str) -> Transducer:
    """Puts ``output`` on matches after ``symbol`` was read."""
    moves = {(s, x): (s or x == symbol, output if s and x in (INSULT, THREAT) else "") for s in (False, True) for x in SYMBOLS}
    return Transducer(False, moves)


def clause_grammar() -> Transducer:
    matches = Transducer(0, {(0, x): (0, x if x in (INSULT, THREAT) else "") for x in SYMBOLS})
    negation = Transducer(0, {
        (left, x): (REACH if x == NEGATION else max(0, left - 1), "n" if left and x in (INSULT, THREAT) else "")
        for left in range(REACH + 1) for x in SYMBOLS
    })
    return matches.compose(_remembers(TARGET, "y")).compose(negation).compose(_remembers(REPORT, "r"))


READINGS = [kind + y + n + r for kind in (INSULT, THREAT) for y in ("", "y") for n in ("", "n") for r in ("", "r")]
#: Where the weights start: an insult or threat counts, more so if someone is addressed, less if negated or reported.
PRIOR = np.array([-3.0] + [(4.0 if x[0] == INSULT else 3.0) + ("y" in x) - 2.5 * ("n" in x) - 1.5 * ("r" in x) for x in READINGS])


def _slabs(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + SLAB
        cut = max(text.rfind(c, start, end) for c in ".\n ") if end < len(text) else -1
        end = cut + 1 if cut > start else end
        yield text[start:end]
        start = end


class Grammar:
    """The composed machine with a lexicon of insult stems."""

    def __init__(self, stems: list[str]):
        machine = clause_grammar()
        self.start, self.moves = machine.start, machine.moves
        self.stems = frozenset(stems)
        self.lengths = sorted({len(s) for s in stems})
        self.classes = {w: c for words, c in ((ADDRESSED, TARGET), (NEGATING, NEGATION), (REPORTING, REPORT), (THREATENING, THREAT)) for w in words}

    def _symbol(self, word: str) -> str:
        if any(word[:n] in self.stems for n in self.lengths if n <= len(word)):
            return INSULT
        return self.classes.get(word, OTHER)

    def readings(self, data: bytes | None) -> np.ndarray:
        """1 and, for each reading, whether the text has none, one or more matches (0, 1, 1.5)."""
        found: Counter = Counter()
        for part in _slabs((data or b"").decode("utf-8", "replace").lower()):
            symbols = {w: self._symbol(w) for w in set(_WORD.findall(part))}
            if not {INSULT, THREAT} & set(symbols.values()):
                continue
            for clause in _CLAUSE.split(part):
                read = [symbols.get(w, OTHER) for w in _WORD.findall(clause)]
                if INSULT in read or THREAT in read:
                    state = self.start
                    for symbol in read:
                        state, output = self.moves[state, symbol]
                        if output:
                            found[output] += 1
        return np.array([1.0] + [min(found[r], 2) * 0.5 + 0.5 if found[r] else 0.0 for r in READINGS])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for label, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            stems = set()
            for part in _slabs((data or b"").decode("utf-8", "replace").lower()):
                for word in set(_WORD.findall(part)):
                    stems.update(word[:n] for n in STEM_LETTERS if n <= len(word))
            counts[label].update(stems)
        stems = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(stems, pa.string()), *(pa.array([counts[k][s] for s in stems], pa.int64()) for k in (0, 1))]
        yield pa.record_batch(columns, names=["stem", "clean", "toxic"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of each text's three-word shingles, which near copies mostly share."""
    hasher = WordHasher()
    for batch in batches:
        hashes = [shingle_hashes(hasher.words((t or b"").lower())[2], 3) for t in texts(batch.column(1))]
        least = np.array([h.min(initial=np.uint64(2**64 - 1)) for h in hashes], np.uint64)
        yield pa.record_batch([*batch.columns, pa.array(least.view(np.int64))], names=["label", "text", "sketch"])


def choose_stems(counts: pd.DataFrame, n_clean: int, n_toxic: int) -> list[str]:
    """The shortest word beginnings that toxic texts hold far more often than
    others. One is passed over if the next letter rules out clean texts and
    hardly any toxic ones."""
    odds = np.log((counts["toxic"] + 0.5) / (n_toxic + 1)) - np.log((counts["clean"] + 0.5) / (n_clean + 1))
    seen = {s: (clean, toxic) for s, clean, toxic in zip(counts["stem"], counts["clean"], counts["toxic"])}
    vague = {
        s[:-1] for s, (clean, toxic) in seen.items()
        if s[:-1] in seen and clean < seen[s[:-1]][0] and toxic >= 0.9 * seen[s[:-1]][1]
    }
    chosen: set[str] = set()
    for stem in sorted(counts["stem"][odds >= LEAST_ODDS], key=lambda s: (len(s), s)):
        if stem not in vague and not any(stem[:n] in chosen for n in STEM_LETTERS):
            chosen.add(stem)
    return sorted(chosen)


def fit_weights(x: np.ndarray, y: np.ndarray, pull: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards ``PRIOR``."""
    w = PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - PRIOR)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
    return w


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from about ``SAMPLE_ROWS`` labelled texts of each class.

    The rows are chosen by a hash of their id, so a rerun learns the same. Of
    near copies one is read, or their rare words would pass for insults.
    Labels other than 0 and 1 and rows without text are ignored; with no label
    at all the weights stay where they start and no insult is known."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and _id is not null")
    sizes = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, SAMPLE_ROWS / sizes.get(1, 1))).otherwise(min(1.0, SAMPLE_ROWS / sizes.get(0, 1)))
    sample = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["_id"])
    rows = materialized(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where("text is not null")
        .join(F.broadcast(sample), "_id")
        .select("label", "text").mapInArrow(_sketched, "label int, text string, sketch long")
        .groupBy("label", "sketch").agg(F.min("text").alias("text")).select("label", "text")
    )
    found = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    counts = (
        rows.mapInArrow(_stem_counts, "stem string, clean long, toxic long")
        .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * found.get(1, 0)))
        .where(F.col("toxic") / found.get(1, 1) > F.col("clean") / found.get(0, 1))
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "stem").limit(MOST_STEMS)
    )
    stems = choose_stems(counts.toPandas(), found.get(0, 0), found.get(1, 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            yield pa.record_batch(
                [batch.column(0), pa.array([grammar.readings(t).tolist() for t in texts(batch.column(1))], pa.list_(pa.float64()))],
                names=["label", "x"],
            )

    seen = rows.mapInArrow(read, "label int, x array<double>").groupBy("label", "x").count().orderBy("label", "x").toPandas()
    if not len(seen):
        return ToxicityModel(stems, PRIOR)
    times = seen["count"].to_numpy()
    return ToxicityModel(stems, fit_weights(np.repeat(np.stack(seen["x"]), times, 0), np.repeat(seen["label"].to_numpy(float), times)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1.

    Reads nothing but the whole text. A null or empty text scores like any
    other without a match. Repeated rows and extra columns change nothing."""
    stems, weights = model.stems, model.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            x = np.array([grammar.readings(t) for t in texts(batch.column(1))]).reshape(-1, len(weights))
            score = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
            yield pa.record_batch([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, score double")
