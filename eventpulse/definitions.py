"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each ``.sql`` file is stored next to the code it describes and favours clarity over scalability.
The tests compare every job's output with that of its definition. A ``{{name}}`` placeholder
includes ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_definition(name: str) -> str:
    """Load the named definition as a single self-contained SQL statement."""
    return expand_includes(definition_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with that definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
