"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` computes what the job of that name returns, over views
named like the base tables (``ratings``, ``movies``, ``profiles`` ...). Files
starting with ``_`` are shared sub-queries; a ``{name}`` token in any file is
replaced by the sub-query ``_name.sql``. The SQL is written for DuckDB and is
used by the tests as an independent check of the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_TOKEN = re.compile(r"\{([a-z_]+)\}")


@cache
def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _expand(text: str) -> str:
    return _TOKEN.sub(lambda m: _expand(_raw("_" + m.group(1))), text)


def reference_sql(job: str) -> str:
    return _expand(_raw(job))


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
