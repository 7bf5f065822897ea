"""Reference SQL (DuckDB dialect) stating what queries return, for tests.

Each ``<query>.sql`` file sits in the package folder of the code it checks;
this module only collects them by name.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent.parent


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every ``.sql`` file in the library."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_ROOT.rglob("*.sql"))}
