"""Reference implementations of the queries in DuckDB SQL, to verify the Spark plans independently.

Each file is named after the result it computes and declares any dependencies on other files with
a `-- uses: a, b` line. Files prefixed with an underscore are helper CTEs, not standalone queries.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    stems = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(stem for stem in stems if not stem.startswith("_"))


def load_sql(name: str) -> str:
    """Build a self-contained SQL statement over the source tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, body)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
