"""DuckDB reference queries for validating job results on a single machine.

Each query is stored next to its job as `sql/<job>.sql` and expects the source tables as views. The
queries favor readability over speed and are implemented independently of the Spark jobs. A
`${name}` placeholder expands to the contents of `plans/sql/shared/<name>.sql`.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGE_ROOT = resources.files("strataframe")
_SQL_DIRS = (_PACKAGE_ROOT / "plans" / "sql", _PACKAGE_ROOT / "streaming" / "sql")
_SHARED_SQL_DIR = _SQL_DIRS[0] / "shared"


def load_job_specifications() -> dict[str, str]:
    """Load the reference SQL for every job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): expand_sql_fragments(file.read_text("utf-8"))
        for sql_dir in _SQL_DIRS
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with the shared SQL fragment of that name."""

    def load_fragment(match: re.Match) -> str:
        return expand_sql_fragments(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text("utf-8")
        )

    return re.sub(r"\$\{(\w+)\}", load_fragment, sql)
