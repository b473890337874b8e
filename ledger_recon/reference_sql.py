"""Reference SQL of the jobs, for checking them on an independent SQL engine.

Each ``<name>.sql`` beside the plans states what the job of that name
returns over tables registered under their own names. ``{{other}}``
stands for the text of ``other.sql``, so shared steps are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)
