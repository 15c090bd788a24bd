"""DuckDB SQL reference implementations that tests use to cross-check job results.

Each file in ``sql/`` contains one query and is named after what it computes. The queries favor
readability over scalability. A header comment declares a query's dependencies:

* ``-- uses: a`` provides the table ``a``.
* ``-- uses: a of b`` provides the table ``a_of_b``: query ``a`` with the result of query
  ``b`` substituted for ``outage_readings``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_query_names() -> list[str]:
    """Return the sorted names of all queries."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _load_query_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    queries = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        query, _, source_query = dependency.partition(" of ")
        queries |= _load_query_with_dependencies(source_query or query)
        if source_query:
            queries[f"{query}_of_{source_query}"] = (
                f"WITH outage_readings AS (FROM {source_query})\nFROM ({build_statement(query)})\n"
            )
    return queries | {name: sql}


def build_statement(name: str) -> str:
    """Build a single SQL statement for query ``name`` that depends only on the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_query_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
