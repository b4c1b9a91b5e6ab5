"""Plain SQL statements that state what some jobs return, for checking them.

Each ``sql/<name>.sql`` file is a DuckDB-dialect statement over the tables
registered as views under their own names.  ``{name}`` inside a statement
stands for the body of the shared statement ``name.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


SHARED = ["current_posts", "keyed_versions", "current_posts_refs", "post_version_history", "current_author_profiles"]


def statement(name: str) -> str:
    """The complete statement ``name``, with shared parts (``{part}``) filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for _ in range(4):
        for part in SHARED:
            key = "{" + part + "}"
            if key in text:
                text = text.replace(key, (SQL_DIR / f"{part}.sql").read_text())
    return text


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
