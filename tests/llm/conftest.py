"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone walk light Über café naïve green seven old quick market window paper 中文 house north wind salt glass".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, repeated lines, and texts that are null, empty or blank."""
    rng = random.Random(5)
    out: dict[int, str | None] = {k: sentence(rng, rng.choice([3, 20, 80, 300])) for k in range(60)}
    passage = sentence(rng, 40)
    for k in range(60, 80):
        source = out[rng.randrange(60)].split(" ")
        for _ in range(rng.randrange(4)):
            source[rng.randrange(len(source))] = "changed"
        out[k] = " ".join(source)
    for k in range(80, 90):
        out[k] = f"{sentence(rng, 30)} {passage}\n{sentence(rng, 10)}"
    out |= {90: None, 91: "", 92: " \t\n ", 93: "one", 94: "One", 95: "a b c", 96: "a  b\tc", 97: "same same same " * 40}
    out |= {98: "x\u0085y  z " * 20, 99: "line one\nline one\n\nline one \n" * 3, 100: "word " * 20000, 101: "w" * 70000}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with a clashing extra column and without order."""
    rows = [(k, t, f"src{k % 3}" if k % 7 else None, "extra") for k, t in texts.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, component_id string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")
