"""Reference SQL for some of the jobs, written for DuckDB over the stored tables (each table
registered as a view under its name). The files sit in ``sql/`` beside this module, one per
job, named after the job they state."""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))


def load(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
