"""Reference SQL files stating what some queries return (DuckDB dialect)."""
from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → reference SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
