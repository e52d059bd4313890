"""What the jobs return, stated as SQL for DuckDB over the raw tables."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The statement in sql/<name>.sql, where `{other}` stands for another one in brackets."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda m: f"({reference_sql(m[1])})", text)
