"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favour clarity over scalability, so they serve both as a precise specification of
each result and as an independent check of it. ``shared.sql`` defines the common table expressions
(CTEs) that they share.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)
_SHARED_SQL_FILE = "shared.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to build a self-contained statement."""
    return f"{_SQL_DIR.joinpath(_SHARED_SQL_FILE).read_text('utf-8')}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Load the SQL statement of each job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_SQL_FILE
    }
