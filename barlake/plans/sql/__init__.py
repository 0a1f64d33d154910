"""Reference SQL (DuckDB dialect) stating what a query returns, one file per
query, over the stored tables registered as views under their names. A file may
use the result of another one as ``{{name}}``."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has reference SQL."""
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

    def whole(text: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({whole(texts[m[1]])})", text)

    return {name: whole(text) for name, text in texts.items()}
