"""Reference SQL for the queries, as DuckDB text over views named after the
landing tables (``inspections``, ``lots``).

Each query has its own ``sql/<name>.sql`` file holding one SELECT.  A first
line ``-- uses: a, b`` names the other files it reads as common table
expressions; ``reference_sql`` prepends those, in dependency order, so
every returned statement runs on its own.  Files listed in
``BUILDING_BLOCKS`` are shared steps rather than queries.  The statements
are written independently of the Spark code, from the definitions of the
results, and serve as its test.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

BUILDING_BLOCKS = {
    "inspections_cleaned",
    "lots_cleaned",
    "violation_counts",
    "restaurant_stats_visits",
    "score_value_pairs",
    "visit_score_value_pairs",
}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [item.strip() for item in first[len("-- uses:") :].split(",") if item.strip()]


def _body(text: str) -> str:
    return "\n".join(
        line for line in text.splitlines() if not line.startswith("-- uses:")
    ).strip()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    ctes = [f"{dep} AS (\n{_body(_text(dep))}\n)" for dep in _dependencies(name, [])]
    body = _body(_text(name))
    return f"WITH {',\n'.join(ctes)}\n{body}" if ctes else body


def reference_queries() -> dict[str, str]:
    """Reference SQL of every query that has one."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    return {name: reference_sql(name) for name in names if name not in BUILDING_BLOCKS}
