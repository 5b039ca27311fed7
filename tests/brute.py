"""Plain-Python versions of the message and feed rules, used to check the
Spark operators row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

INSPECTION_TEXT = [
    "camis", "dba", "boro", "zipcode", "cuisine_description", "critical_flag", "grade",
    "violation_code", "violation_description", "inspection_type",
]
INSPECTION_ORDER = [
    "camis", "dba", "boro", "zipcode", "cuisine_description", "inspection_date", "critical_flag",
    "score", "grade", "grade_date", "violation_code", "violation_description", "inspection_type",
    "bbl",
]
LOT_ORDER = [
    "address", "zipcode", "borough", "assesstot", "yearbuilt", "sanitboro", "policeprct",
    "comarea", "retailarea", "unitstotal", "bbl",
]


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_strict(text: str):
    """Exactly one standard JSON value (no NaN / Infinity); duplicate keys
    keep the last value."""
    return json.loads(text, parse_constant=_reject_constant)


def rejection_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        parsed = parse_strict(text)
    except ValueError:
        return "malformed_json"
    return None if isinstance(parsed, dict) else "not_object"


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _number(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
        if "_" in v:
            return None
    else:
        return None
    return x if math.isfinite(x) else None


def _integer(v, bits: int):
    if _number(v) is None:
        return None
    # From the number as written: a double is not exact above 2**53.
    exact = Decimal(v.strip() if isinstance(v, str) else repr(v))
    n = int(exact.to_integral_value(ROUND_HALF_UP))
    limit = 2 ** (bits - 1)
    return n if -limit <= n < limit else None


def _date(v):
    if not isinstance(v, str):
        return None
    head = v[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def decode_inspection(obj: dict) -> list:
    out = []
    for name in INSPECTION_ORDER:
        v = obj.get(name)
        if name in ("inspection_date", "grade_date"):
            out.append(_date(v))
        elif name == "score":
            out.append(_integer(v, 32))
        elif name == "bbl":
            out.append(_integer(v, 64))
        else:
            out.append(_as_text(v))
    return out


def decode_lot(obj: dict) -> list:
    out = []
    for name in LOT_ORDER:
        v = obj.get(name)
        if name in ("assesstot", "comarea", "retailarea"):
            out.append(_number(v))
        elif name in ("yearbuilt", "sanitboro", "policeprct", "unitstotal"):
            out.append(_integer(v, 32))
        elif name == "bbl":
            out.append(_integer(v, 64))
        else:
            out.append(_as_text(v))
    return out


def pages_read(pages: list[dict]) -> list[dict]:
    """The final attempt of every page a crawl read, in crawl order."""
    final = {}
    for page in pages:
        key = (page["dataset"], page["run_id"], page["page_offset"])
        if key not in final or page["attempt"] > final[key]["attempt"]:
            final[key] = page
    runs = {}
    for key, page in final.items():
        runs.setdefault(key[:2], []).append(page)
    read = []
    for run_pages in runs.values():
        for page in sorted(run_pages, key=lambda p: p["page_offset"]):
            if page["status"] != 200:
                raise RuntimeError("page failed")
            read.append(page)
            if json.loads(page["body"]) == []:
                break
    return read


def feed_elements(pages: list[dict], max_rows: int = 500_000) -> list[tuple]:
    out = []
    for page in pages_read(pages):
        for i, element in enumerate(json.loads(page["body"])):
            position = page["page_offset"] + i
            if position < max_rows:
                out.append((page["dataset"], page["run_id"], position, element))
    return out
