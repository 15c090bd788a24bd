"""DuckDB reference queries that tests compare results against, written for clarity over scale."""

from importlib import resources


def load_sql_query(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which reads from the ``documents`` table."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
