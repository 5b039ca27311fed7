"""Personal data: identifiers by their patterns, revealing words by counting."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from platecheck.llm import disclosure
from platecheck.llm.identifiers import KINDS, find_identifiers

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_pattern(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                kind == 0
                or kind == 1 and all(int(part) <= 255 for part in m[0].split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == 3 and 9 <= len(digits) <= 15
            )
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_identifiers_match_the_patterns():
    # Made-up texts of pieces that identifiers are made of.
    pick = random.Random(11)
    pieces = ["@", ".", "a", "b-c", "+", "1", "23", "255.", "+1 (", ") ", " ", "-", "4111 1111 1111 1111", "é", "x@y.z", "\n", "10.0.0.1", "+49 30 1234567"]
    found = 0
    for _ in range(4000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(1, 25)))
        assert find_identifiers(text) == by_pattern(text)
        found += len(by_pattern(text))
    assert found > 3000


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "300." * 10**6, "1 " * 10**6, "+1" + "(" * 10**6, "@a" * 10**6, "a@" + "b" * 10**6):
        assert find_identifiers(text) == []


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters: Quillfeather's number follows the name each time, and
    one exact copy of a text with another number is sent to many."""
    pick = random.Random(2)
    common = [f"word{i}" for i in range(40)]
    rows = []
    for i in range(60):
        filler = " ".join(pick.choice(common) for _ in range(30))
        rows.append((i, filler))
        if i % 5 == 0:
            rows.append((100 + i, f"{filler} ask Mr QuillFeather at +1 (555) 010-{2000} {filler}"))
        if i % 10 == 0:
            rows.append((200 + i, f"{filler} Quillfeather says hello, ünd é"))
        rows.append((300 + i, "onlyhere is copied with copied@mail.example to all"))
    rows += [(400, None), (401, ""), (None, "no id, x@y.example"), (200, rows[0][1])]
    return spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, start long, word string").repartition(3)


def test_revealing_words_are_found(letters):
    found = disclosure.find_private_spans(letters, ["doc_id", "text"])
    rows = found.withColumn("clean", disclosure.sanitise(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == letters.count()
    for r in rows:
        text = r.text or ""
        spans = [tuple(s) for s in r.spans]
        assert [s for s in spans if s[1] < len(KINDS)] == by_pattern(text)
        words = {text[a:b].lower() for a, kind, b in spans if kind >= len(KINDS)}
        assert words == {w for w in ("quillfeather", "ask", "mr", "at") if re.search(rf"(?i)\b{w}\b", text)}
        if r.text:
            assert "quillfeather" not in r.clean.lower() and not by_pattern(r.clean)


def test_empty_table(letters):
    assert disclosure.find_private_spans(letters.limit(0)).isEmpty()
