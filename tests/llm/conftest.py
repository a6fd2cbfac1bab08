"""Small made-up documents for the corpus operators, with odd rows among them."""

from __future__ import annotations

import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `__row` string, node int, quality string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words))


def made_up() -> list[str | None]:
    rng = random.Random(5)
    base = prose(rng, 150)
    texts: list[str | None] = [None, "", " \n\t ", "one two", "One  TWO", "one two", "é" * 300, "7" * 5000, "ab " * 400]
    for k in range(40):  # near copies, each with a few words changed
        words = base.split()
        for _ in range(k % 7):
            words[rng.randrange(150)] = prose(rng, 1)
        texts.append(" ".join(words))
    passage = prose(rng, 90)
    for _ in range(25):
        texts.append(f"{prose(rng, 60)}\nThe same footer, page {rng.randrange(1000)} of the book\n{prose(rng, 50)} {passage} {prose(rng, 30)}")
    texts += [texts[-1], texts[-1], prose(rng, 3000)]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """Ids repeat and are missing, and extra columns bear names that the operators use inside."""
    rows = [(k if k % 17 else None, t, "en" if k % 5 else None, f"s{k % 3}", None, "x", 1, "y") for k, t in enumerate(made_up())]
    return spark.createDataFrame(rows + rows[20:22], SCHEMA)
