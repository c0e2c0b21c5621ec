"""SQL twins of the queries: the same answers stated in plain SQL.

Each `sql/<query>.sql` file computes, over the source tables registered as
views under their own names (DuckDB dialect), what the Spark query of the
same name returns. They serve as an independent statement of the rules for
the tests; queries whose output has open choices (surrogate keys) or
needs the CSV parser have no twin.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def twins() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
