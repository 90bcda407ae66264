"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file holds the query of one job over the stored tables,
registered as views under their table names.  A first line
``-- uses: <cte>`` prepends a shared common table expression
(the ``cte_*.sql`` files), which spells out the
cleaning rules once; ``{{cte}}`` puts one inside a subquery.  The tests compare every job with its SQL.
"""

from __future__ import annotations

import re
from importlib import resources

USES_PREFIX = "-- uses:"


def _read(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(cte_\w+)\}\}", lambda cte: _read(cte[1]).strip(), text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        stem = entry.name[:-4] if entry.name.endswith(".sql") else None
        if stem and not stem.startswith("cte_"):
            names.append(stem)
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full reference SQL of a job, shared expressions included."""
    body = _read(name)
    first, _, rest = body.partition("\n")
    if not first.startswith(USES_PREFIX):
        return body
    ctes = [c.strip() for c in first[len(USES_PREFIX):].split(",") if c.strip()]
    shared = ",\n".join(_read(c).strip() for c in ctes)
    rest = rest.strip()
    if rest.upper().startswith("SELECT"):
        return f"WITH {shared}\n{rest}"
    return f"WITH {shared},\n{rest}"
