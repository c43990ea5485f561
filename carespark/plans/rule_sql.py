"""Plain-SQL statements of the rule behind each relation, for testing the jobs.

Every ``<relation>.sql`` file beside this module is one ``SELECT`` over the
raw export tables or over other relations by name.  :func:`rule_sql`
inlines the relations it depends on as common table expressions, giving a
self-contained query that any SQL engine with the raw tables registered as
views (DuckDB in the tests) can run.  The statements use correlated
subqueries and other naive forms on purpose: they state the rule, while the
Spark jobs choose scalable plans.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Relations each statement reads, other than raw export tables.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "stg_patients": (),
    "stg_encounters": (),
    "stg_conditions": (),
    "stg_observations": (),
    "stg_medications": (),
    "stg_procedures": (),
    "planned_procedure_encounters": ("stg_procedures",),
    "chronic_condition_onset": ("stg_conditions",),
    "active_patients": ("stg_encounters",),
    "latest_hba1c": ("stg_observations",),
}


@cache
def statement(name: str) -> str:
    """The SELECT of one relation, without its dependencies."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDENCIES.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def rule_sql(name: str) -> str:
    """Self-contained SQL for a relation over the raw tables."""
    if name not in DEPENDENCIES:
        raise KeyError(f"no reference SQL for {name}")
    order: list[str] = []
    _order(name, order)
    ctes = [f"{dep} AS (\n{statement(dep)}\n)" for dep in order[:-1]]
    body = statement(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return f"WITH {', '.join(ctes)}\n{body}"


def relations_with_sql() -> list[str]:
    return list(DEPENDENCIES)
