"""Reference SQL definitions of the queries, for validating results on a single machine.

Each package keeps them in its ``sql`` folder, written for DuckDB over views named after the
source tables. They state every rule in the most direct way and share no code with the Spark
jobs, which the tests compare them with. A ``-- uses:`` line lists the definitions that a file
depends on.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_EARLIER_OVERRIDES = {
    "cost_scores": "earlier_cost_scores",
    "aoc_scores": "earlier_aoc_scores",
}
_REVISED_OVERRIDES = {"level_rules": "revised_level_rules"}

# Each variant is a base definition with some of its CTEs or source tables overridden.
_VARIANTS = {
    "numeric_scores": ("publish_scores", {"pillar_scores": "numeric_pillar_scores"}),
    "specialty_aoc_scores": (
        "publish_scores",
        {"pillar_scores": "specialty_aoc_pillar_scores"},
    ),
    "current_cost_scores": ("publish_scores", {"cost_scores": "latest_cost_rows"}),
    "snapshot_scores": ("publish_scores", _EARLIER_OVERRIDES),
    "reverted_release": ("publish_scores", _EARLIER_OVERRIDES),
    "earlier_raw_scores": ("raw_scores", _EARLIER_OVERRIDES),
    "standard_level_rules": ("level_rules", {}),
    "revised_raw_scores": ("raw_scores", _REVISED_OVERRIDES),
    "audit_stored_release": ("audit_totals", _REVISED_OVERRIDES),
}


def is_defined(name: str) -> bool:
    """Return whether a definition with this name exists."""
    return name in _SQL_FILES or name in _VARIANTS


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    base_name, overrides = _VARIANTS.get(name, (name, {}))
    ctes: dict[str, str] = {}
    for cte_name in (*overrides, base_name):
        _add_step(cte_name, overrides, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {base_name}\n"


def _add_step(name: str, overrides: Mapping[str, str], ctes: dict[str, str]) -> None:
    """Add a definition's SQL to ``ctes``, after recursively adding its dependencies."""
    if name in _VARIANTS:
        ctes[name] = build_definition_sql(name)
    elif name not in ctes:
        sql = _SQL_FILES[overrides.get(name, name)].read_text()
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                _add_step(dependency, overrides, ctes)
        ctes[name] = sql
