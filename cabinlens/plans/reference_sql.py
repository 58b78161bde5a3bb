"""DuckDB SQL stating what some queries return, over the raw tables registered as views
under their table names.  Used to check the Spark queries against an independent engine."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files("cabinlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("cabinlens.plans").joinpath("sql", f"{name}.sql").read_text()
