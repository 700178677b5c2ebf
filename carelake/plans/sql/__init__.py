"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each ``<job>.sql`` file is a query over the landed tables registered as views under their names
(``admissions``, ``admission_messages``, ``score_requests``, ``lineage_events``). ``layers.sql``
holds the shared Bronze, Silver and Gold definitions every query starts from.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def query_sql(name: str) -> str:
    """Full DuckDB text of one job's reference query (shared layer definitions prepended)."""
    return _read("layers").rstrip() + "\n" + _read(name)


def reference_sql() -> dict[str, str]:
    """Every job that has a reference query, by name."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql") and p.name != "layers.sql"]
    return {n: query_sql(n) for n in sorted(names)}
