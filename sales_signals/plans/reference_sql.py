"""DuckDB SQL stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is a query over views ``pos_lines``,
``social_posts`` and ``lexicon``; files that use the enriched table ``e``
are prefixed with the common table expressions of ``sql/enriched.sql``.
"""

from __future__ import annotations

from importlib import resources

_BASE = "enriched"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _BASE)


def statement(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _read(name).strip().rstrip(";")
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()
    if not body.upper().startswith("-- STANDALONE"):
        body = code
        base = _read(_BASE).strip().rstrip(";")
        if body[:5].upper() == "WITH ":
            body = base + ",\n" + body[5:]
        else:
            body = base + "\n" + body
    return body
