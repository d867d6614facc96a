"""DataFrame -> DataFrame building blocks of the network analysis.

Some operators have a reference query in DuckDB SQL beside their module
(``<name>.sql``) stating what they return over the same tables; the test
suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the operators as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
