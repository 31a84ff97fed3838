"""Independent SQL statements of what the named queries compute (DuckDB dialect).

They read the raw tables registered as views under their own names
(``raw_sales``, ``raw_sales_prior``) and are used to test the Spark plans on
the same input.  They state results, not the distributed strategy: medians,
for instance, use the engine's exact ``median`` over the whole group.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("deedflow.operators") / "sql"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.name[:-4] for p in _SQL_DIR.iterdir()
                  if p.name.endswith(".sql") and p.name != "validated.sql")


def reference_sql(name: str) -> str:
    """The statement for one query, with the shared validated-rows CTE filled in."""
    body = _read(name)
    if "{validated}" in body:
        cte = "\n".join(line for line in _read("validated").splitlines() if not line.startswith("--"))
        body = body.replace("{validated}", cte.strip())
    return body.strip()
