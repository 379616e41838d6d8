"""Reference SQL for checking jobs against an independent engine (DuckDB).

Every job whose result plain SQL can state has a reference statement over
views named like the input tables (``rating_events``, ``movies``,
``rating_csv_lines``, ``rec_requests``).  Shared steps - the current ratings
R, the hash splits, the mean-baseline predictions - are common table
expressions composed in dependency order by :func:`cte_sql`.  The reference
statements themselves live beside the jobs they check
(``cinerank/plans/*_sql.py``).
"""

from __future__ import annotations

from cinerank.plans.common_sql import CTES


def _ordered(names: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(name: str) -> None:
        if name in seen:
            return
        for dep in CTES[name][1]:
            visit(dep)
        seen.append(name)

    for n in names:
        visit(n)
    return seen


def cte_sql(names: list[str], body: str, extra: str | None = None) -> str:
    """``WITH`` the named shared steps (and their dependencies), then ``extra`` CTEs, then ``body``."""
    parts = [f"{n} AS (\n{CTES[n][0].strip()}\n)" for n in _ordered(names)]
    if extra:
        parts.append(extra.strip())
    return "WITH " + ",\n".join(parts) + "\n" + body.strip() if parts else body.strip()


def oracle_queries() -> dict[str, str]:
    """Query name -> standalone DuckDB SQL."""
    from cinerank.plans import (
        cleaning_sql,
        ingest_sql,
        modeling_sql,
        profiling_sql,
        recommending_sql,
        streams_sql,
    )

    out: dict[str, str] = {}
    for mod in (cleaning_sql, ingest_sql, profiling_sql, modeling_sql, recommending_sql, streams_sql):
        out.update(mod.REFERENCE_SQL)
    return out
