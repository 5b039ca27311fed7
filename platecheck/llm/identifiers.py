"""Personal identifiers that a fixed form gives away: email and IP addresses,
card and phone numbers.

Each finder takes time in proportion to the text, also for long runs of
characters that almost match."""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _valid_ip(text: str) -> bool:
    parts = (part.lstrip("0") for part in text.split("."))
    return all(len(part) < 4 and int(part or 0) < 256 for part in parts)


def _valid_card(text: str) -> bool:
    digits = _NOT_DIGITS.sub("", text)
    if not 12 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _valid_phone(text: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", text)) <= 15


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every identifier in characters, in order;
    ``kind`` is a place in ``KINDS``.  Kinds are searched independently."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _valid_ip), (2, _CARD, _valid_card), (3, _PHONE, _valid_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


def same_identifier(text: str) -> str:
    """Equal for different spellings of an identifier."""
    return text.lower() if "@" in text else re.sub(r"[ ()-]", "", text)
