"""DuckDB SQL stating what some jobs return, used to test them.

Each statement lives in its own file under ``sql/``, named for what it
computes, and reads the delivered tables registered as views under their
table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
