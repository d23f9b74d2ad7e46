"""Reference implementations of the queries in plain SQL (DuckDB dialect), not tuned for scale.

The Spark code is tested against these definitions. Besides the input tables, a file may read the
results of the dependencies listed in its ``-- uses:`` line. A ``{name start end}`` placeholder
expands to another file's query over that sales window.
"""

from __future__ import annotations

import re
from datetime import date
from importlib.resources import files
from string import Template

from basketlens.config import Config
from basketlens.periods import DateRange

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WINDOW_OVERRIDE_PATTERN = re.compile(r"\{(\w+) ([\d-]+) ([\d-]+)\}")


def definition(name: str, window: DateRange = Config.window) -> str:
    """Build a self-contained SQL statement that computes the named result from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    template = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    rendered_sql = template.safe_substitute(
        window_start=window.start, window_end=window.end
    )
    return _WINDOW_OVERRIDE_PATTERN.sub(_expand_window_override, rendered_sql)


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the named SQL file and its transitive dependencies, in topological order."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def _expand_window_override(match: re.Match) -> str:
    name, *bounds = match.groups()
    return f"({definition(name, DateRange(*map(date.fromisoformat, bounds)))})"
