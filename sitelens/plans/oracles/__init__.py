"""Reference SQL of the reports, written for DuckDB over the raw tables.

Each ``<report>.sql`` states what the report of the same name returns, in plain
SQL, so comparing it with the Spark plan checks the rewrites as well. Views
named after the raw tables must exist; the current load is the latest load in
``site_events`` and the reporting day its date.
"""

from __future__ import annotations

import re
from importlib import resources

# ``<<name>>`` inside a file stands for the SQL of report ``name``, inlined as
# a subquery, so a report built on another states it once.
_PLACEHOLDER = re.compile(r"<<(\w+)>>")


def _raw() -> dict[str, str]:
    out: dict[str, str] = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8").strip()
    return out


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular reference SQL: {' -> '.join(seen + (name,))}")
    return _PLACEHOLDER.sub(lambda m: _expand(m.group(1), raw, seen + (name,)), raw[name])


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every report with reference SQL."""
    raw = _raw()
    return {name: _expand(name, raw) for name in sorted(raw)}
