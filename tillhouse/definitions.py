"""Reference DuckDB SQL that defines the expected result of each query.

Each package keeps ``sql/<query>.sql`` next to its code, and tests compare the Spark output against
it. The SQL is written for clarity, not for scale. ``{{name}}`` expands to the shared fragment
``_name.sql`` or to the SQL of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definitions() -> dict[str, str]:
    """Return fully expanded SQL by query name. The SQL expects views named after the tables."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {
        path.stem.lstrip("_"): path.read_text(encoding="utf-8") for path in sql_files
    }

    def render_sql(name: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: f"(\n{render_sql(match[1])})", templates[name]
        )

    return {
        path.stem: render_sql(path.stem)
        for path in sql_files
        if not path.stem.startswith("_")
    }
