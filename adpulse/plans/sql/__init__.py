"""DuckDB statements that state what some jobs return, over tables named as in the data folder.

They serve as independent checks of the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the available statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The statement for ``name``, without its leading comment lines."""
    text = (_HERE / "{}.sql".format(name)).read_text(encoding="utf-8")
    return "\n".join(l for l in text.splitlines() if not l.startswith("--")).strip()
