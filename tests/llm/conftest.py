"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

COMMON = "the of and to in a is that for it was on are as with his they at be this".split()


def prose(seed: int, words: int) -> str:
    """Invented text of common words and random ones, in lines."""
    pick = random.Random(seed)
    chosen = [pick.choice(COMMON) if pick.random() < 0.5 else f"w{pick.randrange(5000)}" for _ in range(words)]
    return ". ".join(" ".join(chosen[i : i + 12]) for i in range(0, words, 12)).replace(". w1", ".\nW1")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Documents with null, empty, blank, very long, repeated and near equal
    texts, and one without an id."""
    rows = [(i, prose(i, 40 + 7 * i)) for i in range(1, 30)]
    long = prose(99, 20_000)
    near = prose(5, 75).split(" ")
    near[30] = "changed"
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, long), (44, "Two words"), (45, "two  WORDS"), (46, "word")]
    rows += [(50, prose(5, 75)), (51, " ".join(near)), (52, prose(6, 82).upper()), (53, long + " more"), (54, "日本語 ß <|endoftext|> é")]
    return [*rows, rows[3], (None, prose(7, 89))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with further columns whose names the library uses."""
    rows = [(i, t, f"s{(i or 0) % 3}", "x", i) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, line string, row long").repartition(3)
