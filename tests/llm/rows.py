"""Rows made up for the tests of the text operators."""

import random

SYLLABLES = ["ba", "ke", "ti", "lo", "mu", "ra", "sen", "dor", "fi", "gu"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """No text, no words, one word, mixed white space, other scripts and a long text."""
    return [None, "", " \n\t ", "word", "word", "a\x0bb\x0cc\r\nd", "Ünïcode   text 漢字 \U0001f600", "x " * 30_000, "!!! ???"]
