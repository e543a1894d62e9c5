"""Reference SQL of the reports, for checking the Spark jobs against a second engine.

Each ``<name>.sql`` file beside this module states one report in plain SQL
(DuckDB dialect) over the export tables, using the shared definitions of
``sales_views.sql`` (staged tables, dimensions, the fact and the core
aggregates). ``reference_sql(name)`` returns one self-contained query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
VIEWS_FILE = "sales_views.sql"


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != VIEWS_FILE)


def reference_sql(name: str) -> str:
    """One query: the shared definitions followed by report ``name``."""
    views = (_HERE / VIEWS_FILE).read_text().rstrip()
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{views}\nSELECT * FROM (\n{body}\n) AS report"
