"""DuckDB SQL stating what some queries return, used to test them.

Each statement reads the snapshot tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _load() -> dict[str, str]:
    if not _SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ORACLE_SQL = _load()
