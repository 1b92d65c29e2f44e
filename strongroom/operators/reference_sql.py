"""Reference SQL: each query's result stated declaratively, for testing the jobs.

The ``sql/`` folder beside this module holds one file per query, named for
what it computes, written in a portable analytic dialect (run by DuckDB in the
tests). Shared parts, such as the conformed silver tables, are their own files
and are included with ``{{name}}``; ``{{as_of}}`` is the run time.
"""

from __future__ import annotations

import re
from pathlib import Path

from strongroom.schemas import AS_OF_DEFAULT

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, as_of: str = AS_OF_DEFAULT, transactions_source: str = "transactions_raw",
                  extra_dirs: tuple[Path, ...] = ()) -> str:
    """The SQL text of ``name`` with every include resolved."""
    dirs = (SQL_DIR, *extra_dirs)

    def load(n: str, depth: int = 0) -> str:
        if depth > 20:
            raise RecursionError(f"include cycle at {n}")
        for d in dirs:
            path = d / f"{n}.sql"
            if path.exists():
                text = path.read_text()
                break
        else:
            raise FileNotFoundError(f"no reference SQL named {n}")
        return _INCLUDE.sub(lambda m: resolve(m.group(1), depth + 1), text).strip()

    def resolve(key: str, depth: int) -> str:
        if key == "as_of":
            return as_of
        if key == "transactions_source":
            return transactions_source
        return load(key, depth)

    return load(name)
