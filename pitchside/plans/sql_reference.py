"""Reference SQL (DuckDB dialect) stating what jobs return, for tests.

Each ``<name>.sql`` file beside this module computes the job of the same name
over the tables registered as views under their own names. Files whose names
start with ``_`` are shared common-table-expression fragments; a marker
``/*include:NAME*/`` stands for the fragment ``_NAME.sql``. A file's leading
comments give the result key (``-- key: a, b``; empty for one-row results)
and, where rounding allows a last-digit difference, a tolerance
(``-- atol: 0.0011``).
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"/\*include:(\w+)\*/")


def _expand(text: str) -> str:
    while True:
        match = _INCLUDE.search(text)
        if not match:
            return text
        fragment = (_SQL_DIR / f"_{match.group(1)}.sql").read_text().strip()
        text = text[:match.start()] + fragment + text[match.end():]


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared fragments filled in."""
    return _expand((_SQL_DIR / f"{name}.sql").read_text())


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_key(name: str) -> list[str]:
    """Columns that identify a row of job ``name``'s result (empty for one row)."""
    head = (_SQL_DIR / f"{name}.sql").read_text().splitlines()[0]
    keys = head.split(":", 1)[1] if head.startswith("-- key:") else ""
    return [k.strip() for k in keys.split(",") if k.strip()]


def reference_tolerance(name: str) -> float:
    """Absolute tolerance for floating-point columns of job ``name``."""
    for line in (_SQL_DIR / f"{name}.sql").read_text().splitlines()[:3]:
        if line.startswith("-- atol:"):
            return float(line.split(":", 1)[1])
    return 1e-9
